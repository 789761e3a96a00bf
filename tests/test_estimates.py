"""Tests for approximate queries and ML models, validated against exact results or held-out data."""

from collections import Counter, defaultdict
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymark.analytics.neighbours import _IvfIndex, find_most_correlated
from daymark.learning.anomalies import fit_profiles, score_quotes
from daymark.learning.risk_classes import assign_risk_classes
from daymark.learning.volume_forecast import volume_examples
from daymark.plans import models
from daymark.queries import markets_sql
from daymark.sources.inputs import read_input, read_inputs
from tests.support import (
    QUERIES,
    assert_rows_equal,
    collect_multiset,
    make_df,
    make_index_quotes,
    quote,
    make_quotes_df,
    run_sql,
    values,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])


@pytest.fixture
def folder(request, tables):
    return request.getfixturevalue(tables)


def fetch_sql_rows(sql, folder):
    return list(zip(*run_sql(sql, folder).to_pydict().values()))


@parametrize_datasets
def test_active_instrument_counts_are_within_tolerance(spark, folder):
    actual_rows = values(QUERIES["approx_active_instruments"](spark, folder))
    for actual, expected in zip(
        actual_rows,
        sorted(fetch_sql_rows(markets_sql.ACTIVE_INSTRUMENTS, folder)),
        strict=True,
    ):
        assert actual == (*expected[:3], pytest.approx(expected[3], rel=0.03))


@parametrize_datasets
def test_quantiles_are_within_rank_error(spark, folder):
    actual_rows = values(QUERIES["approx_return_quantiles"](spark, folder))
    for actual, (*key, returns) in zip(
        actual_rows,
        sorted(fetch_sql_rows(markets_sql.SORTED_MONTHLY_RETURNS, folder)),
        strict=True,
    ):
        count = len(returns)
        assert actual[:3] == (*key, count)
        for quantile, estimate in zip((0.01, 0.5, 0.99), actual[3:]):
            min_rank = max(floor((quantile - 0.002) * count), 1)
            max_rank = min(ceil((quantile + 0.002) * count + 1), count)
            assert returns[min_rank - 1] <= estimate <= returns[max_rank - 1]


@parametrize_datasets
def test_most_traded_instruments_are_exact(spark, folder):
    assert values(QUERIES["approx_most_traded"](spark, folder)) == sorted(
        fetch_sql_rows(markets_sql.MOST_TRADED, folder)
    )


def get_recent_returns_matrix(folder, market_filter):
    """Return the codes of instruments with enough quotes and their returns matrix for the latest 60 sessions."""
    rows = [
        row[1:]
        for row in fetch_sql_rows(markets_sql.RECENT_RETURNS, folder)
        if market_filter(row[0])
    ]
    matrix = np.zeros((len(rows), 60))
    for series, (_, sessions, returns) in zip(matrix, rows):
        series[np.array(sessions) - 1] = returns
    return [row[0] for row in rows], matrix


def check_neighbours(result, codes, matrix):
    exact_corr = np.corrcoef(matrix)
    index_by_code = {code: n for n, code in enumerate(codes)}
    np.fill_diagonal(exact_corr, -np.inf)
    sorted_corr = -np.sort(-exact_corr)
    neighbours_by_code = defaultdict(list)
    within_tolerance = []
    for code, rank, other_code, correlation in values(result):
        assert correlation == pytest.approx(
            exact_corr[index_by_code[code], index_by_code[other_code]], abs=1e-6
        )
        within_tolerance.append(
            correlation >= sorted_corr[index_by_code[code], rank - 1] - 0.03
        )
        neighbours_by_code[code].append((rank, other_code, correlation))
    assert set(neighbours_by_code) == set(codes)
    for ranks, other_codes, correlations in (
        zip(*matches) for matches in neighbours_by_code.values()
    ):
        assert list(ranks) == list(range(1, min(6, len(codes)))) and len(
            set(other_codes)
        ) == len(ranks)
        assert list(correlations) == sorted(correlations, reverse=True)
    assert np.mean(within_tolerance) >= 0.9


@parametrize_datasets
def test_similar_funds_approximate_exact_nearest_neighbours(spark, folder):
    codes, matrix = get_recent_returns_matrix(folder, lambda market: market == "mf")
    has_variance = np.ptp(matrix, axis=1) > 0
    check_neighbours(
        QUERIES["similar_funds"](spark, folder),
        list(np.array(codes)[has_variance]),
        matrix[has_variance],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_neighbour_search_handles_noise_and_scaled_duplicates(spark):
    noise = np.random.default_rng(1).normal(size=(800, 60))
    matrix = np.vstack([noise, np.outer(np.arange(1, 401), noise[0])])
    codes = [f"F{n}" for n in range(len(matrix))]
    rows = [*zip(codes, matrix.tolist()), ("CONSTANT", [0.1] * 60)]
    series = make_df(spark, {"code": "string", "series": "array<double>"}, rows)
    check_neighbours(find_most_correlated(series), codes, matrix)


def test_near_duplicates_use_bounded_groups_and_probe_one_cell(spark, monkeypatch):
    group_sizes = []
    query_counts = []
    original_tiles = _IvfIndex.tiles

    def spy_on_tiles(*args):
        sides = original_tiles(*args)
        group_sizes.extend(
            row["count"]
            for side in sides
            for row in side.groupBy("cell", "row", "column").count().collect()
        )
        query_counts.append(sides[0].select("shape_id").distinct().count())
        return sides

    monkeypatch.setattr(_IvfIndex, "tiles", spy_on_tiles)
    noise = np.random.default_rng(1).normal(size=(1500, 60))
    matrix = np.vstack([noise[:300], noise[0] + 1e-4 * noise[300:]])
    codes = [f"F{n}" for n in range(len(matrix))]
    series = make_df(
        spark,
        {"code": "string", "series": "array<double>"},
        zip(codes, matrix.tolist()),
    )
    check_neighbours(find_most_correlated(series, group_size=40), codes, matrix)
    assert max(group_sizes) < 65 and query_counts[0] == 1500 and query_counts[1] < 300


@parametrize_datasets
def test_return_factors_match_principal_components(spark, folder):
    _, matrix = get_recent_returns_matrix(folder, lambda market: market != "idx")
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(matrix.T))
    factors_pdf = (
        QUERIES["return_factors"](spark, folder)
        .orderBy("factor_no", F.desc("session_date"))
        .toPandas()
    )
    assert factors_pdf.factor_no.tolist() == [1] * 60 + [2] * 60 + [3] * 60
    for factor_no, factor in factors_pdf.groupby("factor_no"):
        assert factor.variance_share.tolist() == pytest.approx(
            [eigenvalues[-factor_no] / eigenvalues.sum()] * 60
        )
        assert abs(factor.weight @ eigenvectors[:, -factor_no]) == pytest.approx(1)


@parametrize_datasets
def test_risk_clusters_converge_and_are_tighter_than_volatility_quintiles(
    spark, warehouse, folder
):
    clusters_pdf = models.cluster_risk_profiles(
        warehouse, read_input(spark, folder, "quote_history")
    ).toPandas()
    features = clusters_pdf[["volatility", "beta"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(clusters_pdf.cluster_id).mean()
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    nearest_cluster = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_cluster == clusters_pdf.cluster_id).mean() >= 0.95

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(clusters_pdf.cluster_id) <= compute_inertia(
        (clusters_pdf.volatility.rank(method="first") - 1) * 5 // len(clusters_pdf)
    )
    cluster_sizes = values(
        warehouse.table("models/risk_centres").read(), "cluster_id", "instruments"
    )
    assert dict(cluster_sizes) == Counter(clusters_pdf.cluster_id)


@pytest.mark.parametrize("different", [1, 3, 5])
def test_few_distinct_profiles_get_one_risk_class_each(spark, different):
    rows = [("mf", str(n), 0.01 * (n if n < different else 0), None) for n in range(60)]
    exposure = make_df(
        spark,
        dict(market="string", code="string", volatility="double", beta="double"),
        rows,
    )
    assert (
        assign_risk_classes(exposure).select("cluster_id").distinct().count()
        == different
    )


def test_fund_classifier_beats_majority_baseline_without_label_leakage(
    spark, warehouse, large_dir
):
    quotes, master = read_inputs(spark, large_dir, "quote_history", "instruments")
    predictions = models.classify_funds(warehouse, quotes, master)
    assert_rows_equal(
        predictions.drop("predicted"), run_sql(markets_sql.FUND_LABELS, large_dir)
    )
    labelled_pdf = predictions.toPandas().dropna(subset="label")
    holdout_pdf = labelled_pdf[labelled_pdf.code.str.endswith(("0", "1"))]
    accuracy = (holdout_pdf.label == holdout_pdf.predicted).mean()
    baseline_accuracy = (
        holdout_pdf.label == labelled_pdf.drop(holdout_pdf.index).label.mode()[0]
    ).mean()
    assert len(holdout_pdf) >= 100 and accuracy >= baseline_accuracy + 0.25
    report = warehouse.report("fund_category_quality").read().first()
    assert (report.funds, report.accuracy, report.baseline_accuracy) == pytest.approx(
        (len(holdout_pdf), accuracy, baseline_accuracy)
    )

    masked_master = master.withColumn(
        "category",
        F.when(F.col("code").rlike("[01]$"), "?").otherwise(F.col("category")),
    )
    masked_predictions = models.classify_funds(warehouse, quotes, masked_master)
    assert collect_multiset(
        masked_predictions.select("code", "predicted")
    ) == collect_multiset(predictions.select("code", "predicted"))


@pytest.mark.parametrize(("category", "expected"), [(" growth ", "GROWTH"), ("", None)])
def test_fund_classifier_handles_single_class_or_no_labels(
    spark, warehouse, awkward_dir, category, expected
):
    quotes, master = read_inputs(spark, awkward_dir, "quote_history", "instruments")
    predictions = models.classify_funds(
        warehouse, quotes, master.withColumn("category", F.lit(category))
    )
    assert {row.predicted for row in predictions.collect()} == {expected}


def test_volume_forecast_beats_previous_volume_baseline(spark, warehouse, large_dir):
    forecasts = models.forecast_volumes(
        warehouse, read_input(spark, large_dir, "quote_history")
    )
    assert_rows_equal(
        forecasts.drop("predicted"), run_sql(markets_sql.RECENT_LOG_VOLUMES, large_dir)
    )
    forecasts_pdf = forecasts.toPandas()
    model_mse, baseline_mse = (
        ((forecasts_pdf[column] - forecasts_pdf.log_volume) ** 2).mean()
        for column in ("predicted", "baseline")
    )
    assert (
        len(forecasts_pdf) >= 1000
        and np.isfinite(forecasts_pdf.predicted).all()
        and model_mse <= 0.85 * baseline_mse
    )
    report = warehouse.report("volume_quality").read().first()
    assert (report.predicted_error, report.baseline_error) == pytest.approx(
        (model_mse, baseline_mse)
    )


@pytest.mark.parametrize(
    ("name", "exact"),
    [
        ("classify_fund_category", markets_sql.FUND_LABELS),
        ("forecast_volume", markets_sql.RECENT_LOG_VOLUMES),
    ],
    ids=["categories", "volumes"],
)
def test_every_edge_case_row_gets_a_prediction(spark, awkward_dir, name, exact):
    predictions = QUERIES[name](spark, awkward_dir).dropna(subset="predicted")
    assert_rows_equal(predictions.drop("predicted"), run_sql(exact, awkward_dir))


@pytest.mark.parametrize(
    "last_day", [15, 31], ids=["nothing to learn from", "constant training data"]
)
def test_constant_volume_is_forecast_unchanged(spark, warehouse, last_day):
    days = range(1, last_day + 1)
    quotes = make_quotes_df(
        spark,
        [
            *make_index_quotes(*days),
            *(quote("nse", "A", n, 1, volume=100) for n in days),
        ],
    )
    actual_rows = values(
        models.forecast_volumes(warehouse, quotes), "quote_date", "predicted"
    )
    assert actual_rows == [(n, pytest.approx(np.log(100))) for n in days[5:][-20:]]


def test_volume_features_have_no_lookahead_bias(spark):
    def build_features(volume_from_day_9):
        rows = [
            quote("nse", "A", n, 1, volume=volume_from_day_9 if n >= 9 else n)
            for n in range(1, 12)
        ]
        examples = volume_examples(
            make_quotes_df(spark, [*rows, *make_index_quotes(*range(1, 12))])
        )
        return values(
            examples.where(F.day("quote_date") <= 9),
            "quote_date",
            "baseline",
            "level",
            "offsets",
        )

    assert build_features(5) == build_features(5000) != []


def test_anomalous_incoming_quotes_are_flagged_for_review(spark):
    rng = np.random.default_rng(1)
    volatility_by_code = dict(CALM=0.002, WILD=0.08, BUSY=0.002, ZERO=0.002, FINE=0.002)
    history = [
        quote(
            "nse",
            code,
            n,
            100 * np.exp(rng.normal(0, volatility)),
            volume=int(rng.integers(800, 1200)),
        )
        for code, volatility in volatility_by_code.items()
        for n in range(1, 30)
    ]
    history = make_quotes_df(spark, [*history, *make_index_quotes(*range(1, 31))])
    incoming_by_code = dict(
        CALM=(115, 1000),
        WILD=(115, 1000),
        BUSY=(100, 10**6),
        ZERO=(0, 0),
        FINE=(100, None),
        NEW=(5, 5),
    )
    batches = [
        quote("nse", code, 30, nav, volume=volume, run_no=2)
        for code, (nav, volume) in incoming_by_code.items()
    ]
    batches = make_quotes_df(
        spark, [*batches, quote("nse", "FINE", 30, 1000, run_no=1)]
    )
    assert values(
        score_quotes(batches, history, fit_profiles(history)),
        "code",
        "needs_review",
        "reason",
    ) == [
        ("BUSY", True, "volume"),
        ("CALM", True, "price_move"),
        ("FINE", False, None),
        ("NEW", False, None),
        ("WILD", False, None),
        ("ZERO", True, "not_positive"),
    ]


def test_anomaly_scoring_flags_scale_jumps_with_low_review_rate(spark, sample_dir):
    scores_pdf = QUERIES["score_quote_anomalies"](spark, sample_dir).toPandas()
    assert len(scores_pdf) == len(
        fetch_sql_rows(
            "SELECT DISTINCT market, code, quote_date FROM quote_batches", sample_dir
        )
    )
    jumps_pdf = scores_pdf[
        scores_pdf.nav.astype(float) > 7 * scores_pdf.prev_nav.astype(float)
    ]
    assert len(jumps_pdf) and jumps_pdf.needs_review.all()
    assert scores_pdf.needs_review.mean() < 0.03
