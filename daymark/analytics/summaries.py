"""Market-wide summaries that use partial aggregation to avoid skew from a dominant market or code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.model import FILL, INSTRUMENT_KEY
from daymark.operators.asof import priced
from daymark.operators.skew import lookup_join
from daymark.storage.scratch import materialize

# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14

TABLE_TOTAL_TYPES = {
    "table_name": "string",
    "market": "string",
    "row_count": "bigint",
    "code_count": "bigint",
    "fill_count": "bigint",
    "total": "decimal(28,4)",
}


def monthly_activity(quotes: DataFrame) -> DataFrame:
    """Count traded quotes and build a mergeable HyperLogLog sketch of their ``codes`` per market and month."""
    active_quotes = priced(quotes).filter(
        F.col("volume").isNull() | (F.col("volume") > 0)
    )
    # Hash the codes first because the sketch ignores empty strings.
    code_sketch = F.hll_sketch_agg(F.xxhash64("code"), _SKETCH_BITS)
    return active_quotes.groupBy(
        "market", F.trunc("quote_date", "month").alias("month_start")
    ).agg(F.count("*").alias("quote_count"), code_sketch.alias("codes"))


def active_instruments(activity: DataFrame) -> DataFrame:
    """Estimate distinct instruments per month, per year and overall by merging the monthly sketches."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        activity.withColumn("period_name", F.explode(periods))
        .groupBy("market", "period_name")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("active_codes"),
        )
    )


def return_quantiles(returns: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of daily returns per market and month."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = F.percentile_approx(
        "day_return", list(quantiles.values()), round(1 / rank_error)
    )
    return returns.groupBy(
        "market", F.trunc("quote_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("return_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles))
    )


def most_traded(trades: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the instruments that account for at least ``min_share`` of their market's trades.

    Counts are exact: partial aggregation limits the shuffle to one row per instrument and task.
    """
    counts = (
        trades.dropna(subset=INSTRUMENT_KEY)
        .groupBy(INSTRUMENT_KEY)
        .agg(F.count("*").alias("trade_count"))
    )
    counts = materialize(counts, "trade-counts")
    market_totals = counts.groupBy("market").agg(
        F.sum("trade_count").alias("market_trades")
    )
    counts_with_totals = lookup_join(counts, market_totals, ["market"], "inner")
    return counts_with_totals.filter(
        F.col("trade_count") >= min_share * F.col("market_trades")
    )


def archive_totals(quotes: DataFrame) -> DataFrame:
    """Compute an archive's control totals per market and year."""
    return quotes.groupBy("market", F.year("quote_date").alias("quote_year")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("code").alias("code_count"),
        F.min("quote_date").alias("first_date"),
        F.max("quote_date").alias("last_date"),
        F.sum("nav").cast("decimal(28,4)").alias("nav_sum"),
        F.sum("volume").alias("volume_sum"),
    )


def fill_totals(processed_archive: DataFrame) -> DataFrame:
    """Compute the processed archive's control totals per market and year, including a count of gap-filled rows."""
    return processed_archive.groupBy(
        "market", F.year("quote_date").alias("quote_year")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("origin") == FILL).alias("fill_count"),
        F.max("quote_date").alias("last_date"),
        F.sum("nav").cast("decimal(28,4)").alias("nav_sum"),
    )


def table_totals(
    history: DataFrame, master: DataFrame, portfolio: DataFrame
) -> DataFrame:
    """Compute control totals per table and market. ``total`` sums history closes or portfolio quantities."""

    def select_control_columns(
        table_name: str, df: DataFrame, amount: Column, is_fill: Column
    ) -> DataFrame:
        market = F.coalesce("market", F.lit("unknown"))
        return df.select(F.lit(table_name), market, "code", amount, is_fill)

    combined = (
        select_control_columns(
            "history", history, F.col("nav"), F.col("origin") == FILL
        )
        .union(select_control_columns("master", master, F.lit(None), F.lit(False)))
        .union(
            select_control_columns("portfolio", portfolio, F.col("qty"), F.lit(False))
        )
        .toDF("table_name", "market", "code", "amount", "is_fill")
    )
    return combined.groupBy("table_name", "market").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("code").alias("code_count"),
        F.count_if("is_fill").alias("fill_count"),
        F.sum("amount").cast("decimal(28,4)").alias("total"),
    )


def instrument_totals(
    history: DataFrame, calendar: DataFrame, master: DataFrame, pruned_master: DataFrame
) -> DataFrame:
    """Compute control totals for every listed or quoted instrument, with its ``status``: kept, pruned or unlisted."""
    calendar_dates = calendar.withColumnRenamed("cal_date", "quote_date")
    totals = (
        history.join(F.broadcast(calendar_dates), "quote_date", "left")
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("quote_count"),
            F.sum("nav").cast("decimal(28,4)").alias("nav_sum"),
            F.sum("volume").alias("volume_sum"),
            F.min("seq").alias("last_seq"),
        )
    )
    master_with_status = master.join(
        pruned_master.select(*INSTRUMENT_KEY, F.lit("kept").alias("status")),
        INSTRUMENT_KEY,
        "left",
    )
    listed = master_with_status.fillna({"status": "pruned"}).select(
        *INSTRUMENT_KEY, "status", *master.drop(*INSTRUMENT_KEY).columns
    )
    return listed.join(totals, INSTRUMENT_KEY, "full").fillna(
        {"status": "unlisted", "quote_count": 0}
    )
