"""Decode per-instrument quote files whose timestamps are encoded as anchors and day offsets.

A line starting with ``a1514800800`` has a timestamp in epoch seconds and sets the anchor. A line starting
with ``3`` is dated three days after the most recent anchor. All other lines are metadata.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.dates import SECONDS_PER_DAY, epoch_to_date
from daymark.functions.fields import field
from daymark.model import INSTRUMENT_KEY, QUOTE_COLUMNS
from daymark.operators.ordered import LAST_NON_NULL, OrderedGroups
from daymark.sources.lines import file_name_part, add_pushdown_barrier, with_fields
from daymark.sources.prices import parse_measures

EXCHANGE_ZONE = "Asia/Kolkata"

_FIELD_POSITIONS = dict(
    time=1, nav=2, adjclose=2, high_px=3, low_px=4, open_px=5, volume=6
)

# Anchor digits beyond this length are fractional seconds.
_ANCHOR_DIGITS = 10
# An offset needs at least this many digits to pass year 9999 from any anchor. Shorter ones need no ``raw_line``.
_OFFSET_OVERFLOW_DIGITS = 7


def decode_offset_files(files: DataFrame, time_zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Decode quotes from whole files (``file_id``, ``file_name``, ``file_text``) named ``<market>.<code>.*``.

    Consecutive lines with the same date in ``time_zone`` are deduplicated to the first, even if its close is
    zero or unparseable and that date ends up with no quote. Lines dated past year 9999 get a rejection ``reason``.
    """
    max_file_bytes = files.agg(F.max(F.octet_length("file_text"))).first()[0] or 0
    lines = OrderedGroups.of(
        _parse_timestamped_lines(files),
        ["file_id"],
        ["line_no"],
        max_group_rows=(max_file_bytes + 1) // 2,
    )
    deduplicated_df = _drop_repeated_dates(
        _decode_anchor_offsets(lines, time_zone)
    ).withColumns(parse_measures())
    is_date_overflow = F.col("quote_date").isNull()
    return deduplicated_df.filter(is_date_overflow | (F.col("nav") != 0)).select(
        "file_id",
        *QUOTE_COLUMNS,
        "line_no",
        "raw_line",
        F.when(is_date_overflow, "past_year_9999").alias("reason"),
    )


def get_valid_offset_quotes(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("reason").isNull()).select("file_id", *QUOTE_COLUMNS)


def get_rejected_offset_lines(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("reason").isNotNull()).select(
        "file_id", *INSTRUMENT_KEY, "line_no", "raw_line", "reason"
    )


def _parse_timestamped_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "file_id",
        file_name_part(1).alias("market"),
        file_name_part(2).alias("code"),
        F.posexplode(F.split("file_text", "\n")).alias("position", "raw_line"),
    )
    extracted_df = with_fields(lines).select(
        "file_id",
        (F.col("position") + 1).alias("line_no"),
        *INSTRUMENT_KEY,
        *(field(position).alias(name) for name, position in _FIELD_POSITIONS.items()),
        F.when(
            F.length(field(_FIELD_POSITIONS["time"])) >= _OFFSET_OVERFLOW_DIGITS,
            F.col("line"),
        ).alias("raw_line"),
    )
    return add_pushdown_barrier(extracted_df).filter(
        F.col("time").rlike(r"\Aa?[0-9]+\z")
    )


def _decode_anchor_offsets(lines: OrderedGroups, time_zone: str) -> OrderedGroups:
    time = F.col("time")
    row_anchor = F.when(
        time.startswith("a"), F.substring(time, 2, _ANCHOR_DIGITS).try_cast("bigint")
    )
    anchor = F.coalesce(row_anchor, "last_anchor")
    offset_days = F.when(time.startswith("a"), 0).otherwise(time.try_cast("bigint"))
    quote_date = epoch_to_date(
        F.try_add(anchor, F.try_multiply(offset_days, F.lit(SECONDS_PER_DAY))),
        time_zone,
    )
    with_anchors = lines.preceding(LAST_NON_NULL, last_anchor=row_anchor)
    return with_anchors.transform(
        lambda df: df.filter(anchor.isNotNull()).withColumn("quote_date", quote_date)
    )


def _drop_repeated_dates(lines: OrderedGroups) -> DataFrame:
    # Wrap the date in a struct so that LAST_NON_NULL does not skip a previous row whose date is null.
    with_previous = lines.preceding(
        LAST_NON_NULL, previous=F.struct("quote_date")
    ).rows()
    return with_previous.filter(
        F.coalesce(F.col("quote_date") != F.col("previous.quote_date"), F.lit(True))
    )
