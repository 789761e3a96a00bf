"""Version history and revision counts for quotes refetched across runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.model import MEASURES, QUOTE_COLUMNS, QUOTE_KEY
from daymark.operators.revisions import PRECEDENCE, REFETCH_DAYS, filter_to_changed_days


def quote_versions(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each key in ``batches``, with versions valid from ``from_run`` until ``to_run``.

    The stored value counts as run 0, and ``to_run`` is null on the current version.
    """
    run_window = Window.partitionBy(QUOTE_KEY).orderBy("run_no")
    changed = _values_with_previous(history, batches).filter(
        ~F.col("value").eqNullSafe(F.col("previous"))
    )
    return changed.select(
        *QUOTE_KEY,
        F.row_number().over(run_window).alias("version_no"),
        F.coalesce("run_no", F.lit(0)).alias("from_run"),
        F.lead("run_no").over(run_window).alias("to_run"),
        *(F.col("value")[name].alias(name) for name in MEASURES),
    )


def quotes_as_of_run(versions: DataFrame, run_no: int) -> DataFrame:
    """Return a point-in-time snapshot of the versioned quotes after ``run_no`` was applied."""
    is_effective = (F.col("from_run") <= run_no) & F.coalesce(
        F.col("to_run") > run_no, F.lit(True)
    )
    return versions.filter(is_effective).select(QUOTE_COLUMNS)


def revision_counts(
    history: DataFrame, batches: DataFrame, overlap_days: int = REFETCH_DAYS
) -> DataFrame:
    """Count new, revised, unchanged, conflicting and late keys per run and market.

    A key is late if it is dated more than ``overlap_days`` before the market's latest date prior to that run.
    The late count shows whether the refetch window is wide enough.
    """
    value = F.col("value")
    previous = F.col("previous")
    count_exprs: dict[str, Column] = {
        "row_count": F.sum("row_count"),
        "key_count": F.count("*"),
        "conflict_keys": F.count_if("has_conflict"),
        "new_keys": F.count_if(previous.isNull()),
        "revised_keys": F.count_if(value != previous),
        "same_keys": F.count_if(value == previous),
    }
    batch_values = _values_with_previous(history, batches).filter(
        F.col("run_no").isNotNull()
    )
    daily_counts = batch_values.groupBy("run_no", "market", "quote_date").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    latest_stored_dates = history.groupBy("market").agg(
        F.max("quote_date").alias("quote_date")
    )
    prior_runs_window = (
        Window.partitionBy("market")
        .orderBy("run_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged_counts = daily_counts.unionByName(
        latest_stored_dates, allowMissingColumns=True
    ).withColumn(
        "is_late",
        F.datediff(F.max("quote_date").over(prior_runs_window), "quote_date")
        > overlap_days,
    )
    late_keys = F.sum(F.when(F.col("is_late"), F.col("key_count")).otherwise(0))
    return (
        flagged_counts.filter(F.col("run_no").isNotNull())
        .groupBy("run_no", "market")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            late_keys.alias("late_keys"),
        )
    )


def _values_with_previous(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the ``value`` and ``previous`` value per key and run. The stored row sorts first, with a null run."""
    value = F.struct(*PRECEDENCE)
    run_values = batches.groupBy(*QUOTE_KEY, "run_no").agg(
        F.max(value).alias("value"),
        (F.min(value) != F.max(value)).alias("has_conflict"),
        F.count("*").alias("row_count"),
    )
    history_on_batch_dates = filter_to_changed_days(history, batches)
    matched_history = history_on_batch_dates.join(
        batches.select(QUOTE_KEY).distinct(), QUOTE_KEY, "left_semi"
    )
    combined = run_values.unionByName(
        matched_history.select(*QUOTE_KEY, value.alias("value")),
        allowMissingColumns=True,
    )
    return combined.withColumn(
        "previous", F.lag("value").over(Window.partitionBy(QUOTE_KEY).orderBy("run_no"))
    )
