import random
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daymark.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpora import make_corpus_df, with_clashing_columns
from tests.support import collect_multiset, make_df

DIMENSIONS = ["source", "lang", "n_chars"]


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    expected = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    columns = [f"x{axis}" for axis in range(axes)]
    grid = make_df(
        spark, dict.fromkeys(columns, "bigint"), product(range(2**bits), repeat=axes)
    )
    curve = sorted(
        grid.select(
            hilbert_index([F.col(name) for name in columns], bits), *columns
        ).collect()
    )
    assert [point[0] for point in curve] == list(range(2 ** (axes * bits)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(curve)
    )


@pytest.mark.parametrize("count", [5, 1003])
def test_shards_are_balanced_hilbert_ranges_despite_skew(spark, count):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "t",
            *(
                ("en", "hot", 1)
                if doc_id % 2
                else (rng.choice(["de", None]), f"s{doc_id % 9}", doc_id)
            ),
        )
        for doc_id in range(count)
    ]
    sharded = assign_shards(make_corpus_df(spark, "documents", rows), DIMENSIONS, 16)
    actual = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    assert_balanced_and_contiguous(actual, 16)
    assert actual == sorted(actual, key=lambda row: (row.curve_index, row.doc_id))
    assert collect_multiset(
        assign_shards(
            make_corpus_df(spark, "documents", rows[::-1]).repartition(3),
            DIMENSIONS,
            16,
        )
    ) == collect_multiset(sharded)


def test_filter_on_either_dimension_can_skip_most_files(spark, tmp_path):
    rng = random.Random(0)
    rows = [(doc_id, rng.random(), rng.expovariate(1) ** 3) for doc_id in range(4000)]
    points = make_df(spark, dict(doc_id="bigint", quality="double", age="double"), rows)
    write_shards(
        assign_shards(points, ["quality", "age"], 64), str(tmp_path / "shards")
    )
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(len(file["doc_id"]) for file in files) == 4000
    for column in ("quality", "age"):
        assert (
            sum(min(file[column]) <= 0.3 <= max(file[column]) for file in files)
            < len(files) / 4
        )


def test_preserves_duplicates_nulls_and_clashing_columns(spark):
    docs = with_clashing_columns(
        make_corpus_df(
            spark, "documents", [(1, "a", "en", "web", 1)] * 3 + [(None,)] * 2
        )
    )
    actual = assign_shards(docs, DIMENSIONS, 2).collect()
    assert_balanced_and_contiguous(actual, 2)
    assert Counter((row.doc_id, row.position) for row in actual) == {
        (1, "extra"): 3,
        (None, "extra"): 2,
    }
