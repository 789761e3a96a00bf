"""Building the instrument master from overlapping source lists."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.choices import choose
from daymark.functions.text import ascii_upper
from daymark.model import (
    FUNDS,
    INSTRUMENT_KEY,
    MASTER_COLUMNS,
    NSE,
    OPEN_ENDED,
    PLACEHOLDER_ISINS,
)
from daymark.operators.revisions import upsert
from daymark.operators.skew import lookup_join

# The category of NSE instruments that have futures and options.
DERIVATIVES_CATEGORY = "FNO"
GROWTH_CATEGORY = "Growth"


def union_source_lists(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources, tagging each row with its source's ``list_name``."""
    tagged = (
        df.select(F.lit(name).alias("list_name"), *MASTER_COLUMNS)
        for name, df in sources.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def merge_masters_by_priority(
    source_rows: DataFrame, priority: Iterable[str]
) -> DataFrame:
    """Return each instrument's complete rows from the first list in ``priority`` that contains it."""
    ranked = source_rows.withColumn(
        "rank", choose(F.col("list_name"), {name: n for n, name in enumerate(priority)})
    )
    min_ranks = ranked.groupBy(INSTRUMENT_KEY).agg(F.min("rank").alias("rank"))
    return lookup_join(
        ranked, min_ranks, [*INSTRUMENT_KEY, "rank"], "left_semi"
    ).select(source_rows.columns)


def get_distinct_instruments(df: DataFrame) -> DataFrame:
    return df.select(INSTRUMENT_KEY).distinct()


def find_unmatched_codes(codes: DataFrame, master: DataFrame) -> DataFrame:
    """Return the instruments in ``codes`` that are missing from ``master``."""
    return codes.join(get_distinct_instruments(master), INSTRUMENT_KEY, "left_anti")


def dedupe_master(df: DataFrame) -> DataFrame:
    """Deduplicate by instrument, keeping the greatest ``inst_type``, so series EQ is preferred, then BZ, then BE."""
    window = Window.partitionBy(INSTRUMENT_KEY).orderBy(
        F.desc("inst_type"), "inst_name", "isin", "category"
    )
    # Spark applies this limit in each task before the shuffle, so a heavily duplicated code causes no skew.
    return (
        df.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select(MASTER_COLUMNS)
    )


def upsert_master(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the deduplicated ``incoming`` instruments. Instruments absent from every list are retained."""
    return upsert(master, incoming, INSTRUMENT_KEY)


def with_load_outcome(
    before: DataFrame, after: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the master ``after`` a load, with each row's ``outcome``: added, changed, same or unlisted."""
    values = F.struct(*(name for name in MASTER_COLUMNS if name not in INSTRUMENT_KEY))
    joined = after.join(
        before.select(*INSTRUMENT_KEY, values.alias("old")), INSTRUMENT_KEY, "left"
    ).join(
        incoming.select(*INSTRUMENT_KEY, F.lit(True).alias("is_listed")),
        INSTRUMENT_KEY,
        "left",
    )
    outcome = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("old").isNull(), "added")
        .when(F.col("old") == values, "same")
        .otherwise("changed")
    )
    return joined.select(*MASTER_COLUMNS, outcome.alias("outcome"))


def tag_derivatives(master: DataFrame, codes: DataFrame) -> DataFrame:
    """Assign the derivatives category to the NSE instruments in ``codes``. Existing tags are never removed."""
    tags = codes.select(
        F.lit(NSE).alias("market"), "code", F.lit(DERIVATIVES_CATEGORY).alias("tag")
    )
    tagged = master.join(tags.distinct(), INSTRUMENT_KEY, "left")
    return tagged.withColumn("category", F.coalesce("tag", "category")).select(
        master.columns
    )


def select_growth_funds(master: DataFrame) -> DataFrame:
    """Return open-ended growth funds, matching type and category case-insensitively."""
    return master.filter(
        (F.col("market") == FUNDS)
        & (ascii_upper(F.col("inst_type")) == OPEN_ENDED.upper())
        & (ascii_upper(F.col("category")) == GROWTH_CATEGORY.upper())
    )


def filter_known_isins(df: DataFrame) -> DataFrame:
    """Return the rows whose ``isin`` is neither null nor a placeholder."""
    return df.filter(~F.col("isin").isin(*PLACEHOLDER_ISINS))
