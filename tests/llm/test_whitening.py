from dataclasses import asdict
from fractions import Fraction

import numpy as np
import pytest

from daymark.llm import queries, queries_sql
from daymark.llm.documents import read_corpus
from daymark.llm.whitening import (
    ExactMean,
    WhiteningModel,
    covariance,
    deduplicate_vectors,
    quantise_embeddings,
)
from tests.llm.corpora import make_corpus_df, with_clashing_columns, write_corpus
from tests.llm.test_queries import run_sql
from tests.support import assert_rows_equal

INVALID_VECTORS = [
    None,
    [1.0, None, 1.0],
    [float("nan"), 1.0],
    [float("inf")],
    [0.0, float("-inf")],
]


def make_vectors_df(spark, rows: list[list[int]]):
    return spark.createDataFrame([(row,) for row in rows], "vector array<bigint>")


def make_correlated_vectors(count: int, dim: int) -> list[list[float]]:
    rng = np.random.default_rng(1)
    return (rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim)) - 3).tolist()


def assert_whitening_matches_svd(spark, corpus_dir: str) -> None:
    input_rows = (
        read_corpus(spark, corpus_dir, "embeddings").orderBy("vec_id").collect()
    )
    valid_rows = [
        row
        for row in input_rows
        if row[1] is not None and np.isfinite(np.array(row[1], float)).all()
    ]
    points = np.floor(256 * np.array([row.embedding for row in valid_rows]))
    unique_points = np.unique(points, axis=0)
    _, singular_values, components = np.linalg.svd(
        unique_points - unique_points.mean(axis=0), full_matrices=False
    )
    expected = (
        (points - unique_points.mean(axis=0))
        @ components[:4].T
        / singular_values[:4]
        * np.sqrt(len(unique_points))
    )

    result = queries.whitened_embeddings(spark, corpus_dir)
    actual = result.toPandas().sort_values(["vec_id", "component"])
    assert list(zip(actual.vec_id, actual.component)) == [
        (row.vec_id, axis) for row in valid_rows for axis in (1, 2, 3, 4)
    ]
    whitened = actual.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained,
        np.tile(singular_values[:4] ** 2 / (singular_values**2).sum(), len(valid_rows)),
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-10
    deviations = result.select("vec_id", "n", "deviation").distinct()
    assert_rows_equal(deviations, run_sql(queries_sql.EMBEDDING_DEVIATIONS, corpus_dir))


def test_sample_embeddings_are_whitened(spark, sample_dir):
    assert_whitening_matches_svd(spark, sample_dir)


def test_fit_ignores_duplicate_and_invalid_vectors(spark, tmp_path):
    points = make_correlated_vectors(200, 6)
    embeddings = list(
        enumerate(
            [
                *points,
                *[points[0]] * 100,
                *INVALID_VECTORS,
                [0.0] * 6,
                [-0.0] * 6,
                [0.001] * 6,
            ]
        )
    )
    assert_whitening_matches_svd(
        spark, write_corpus(tmp_path, dict(embeddings=embeddings))
    )


@pytest.mark.parametrize(("mean", "spread"), [(0, 100), (10**17, 3), (0, 2**63 - 1)])
def test_covariance_is_exact_regardless_of_partitioning(spark, mean, spread):
    rows = (np.random.default_rng(2).integers(-spread, spread, (37, 3)) + mean).tolist()
    means = [Fraction(sum(column), len(rows)) for column in zip(*rows)]
    expected = [
        [
            float(
                sum((row[i] - means[i]) * (row[j] - means[j]) for row in rows)
                / len(rows)
            )
            for j in range(3)
        ]
        for i in range(3)
    ]
    for vectors in (
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows).coalesce(1),
    ):
        assert covariance(vectors, ExactMean.of(vectors)).tolist() == expected


def test_whitening_all_components_yields_identity_covariance(spark):
    df = quantise_embeddings(
        make_corpus_df(
            spark, "embeddings", list(enumerate(make_correlated_vectors(9000, 32)))
        ).coalesce(1)
    )
    model = WhiteningModel.fit(df)
    whitened = np.array(
        [row.whitened for row in model.transform(df).select("whitened").collect()]
    )
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(32), atol=1e-8)
    subset_error = np.abs(np.cov(whitened[:50].T, bias=True) - np.eye(32)).max()
    assert model.identity_error(df.where("vec_id < 50")) == pytest.approx(subset_error)


@pytest.mark.parametrize(
    ("rows", "explained"),
    [
        ([], []),
        ([[]], []),
        ([[4, 5]], []),
        ([[0, 0, 0], [1, 2, 3], [2, 4, 6]], [1]),
        ([[1, 1], [1], [0, 1], []], [0.5, 0.5]),
    ],
    ids=["no rows", "no entries", "one row", "on a line", "ragged and tied"],
)
def test_drops_zero_variance_components(spark, rows, explained):
    vectors = make_vectors_df(spark, rows)
    model = WhiteningModel.fit(vectors, 4)
    assert (
        model.explained == pytest.approx(explained)
        and model.identity_error(vectors) < 1e-12
    )
    assert [len(row.whitened) for row in model.transform(vectors).collect()] == [
        len(explained)
    ] * len(rows)


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert queries.whitened_embeddings(spark, empty_corpus_dir).collect() == []


def test_handles_extreme_values_duplicates_and_extra_columns(spark):
    embeddings = make_corpus_df(
        spark, "embeddings", [(None, [3e38]), (1, [-3e38]), (1, [-3e38])]
    )
    clashing_df = with_clashing_columns(embeddings).withColumnsRenamed(
        dict(size="vector", count="whitened", run="deviation")
    )
    df = quantise_embeddings(clashing_df)
    actual = (
        WhiteningModel.fit(deduplicate_vectors(df))
        .transform(df)
        .select("vec_id", "whitened", "deviation", "hash")
    )
    assert list(map(tuple, actual.collect())) == [
        (None, [1], None, "extra"),
        *[(1, [-1], None, "extra")] * 2,
    ]


@pytest.mark.parametrize(
    "rows", [[], [[10**17, 2, -3], [10**17 + 4, 1, 5], [10**17 + 1, 9, 0]]]
)
def test_model_save_load_round_trip(spark, tmp_path, rows):
    vectors = make_vectors_df(spark, rows)
    path = str(tmp_path / "model")
    fitted = WhiteningModel.fit(vectors)
    fitted.save(spark, path)
    loaded = WhiteningModel.load(spark, path)
    np.testing.assert_equal(asdict(loaded), asdict(fitted))
    assert loaded.identity_error(vectors) < 1e-12
