"""Parse published instrument lists into the instrument master schema.

Each reader takes list lines (``list_name``, ``raw_line``) and returns distinct rows. Empty fields remain
empty strings, and a code appears more than once if its list has conflicting rows for it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.functions.dates import parse_date
from daymark.functions.fields import field
from daymark.functions.text import empty_to_null, fold_to_ascii, remove_substring
from daymark.model import BSE, FUNDS, MASTER_COLUMNS, NSE, OPEN_ENDED
from daymark.sources.lines import drop_noise_rows, add_pushdown_barrier, with_fields
from daymark.sources.prices import PRICE_LAYOUTS

FUND_LIST, NSE_LIST = "fund", "nse"
BSE_SCRIP = "bse_scrip"
BSE_DAILY = "bse_daily"
BSE_LISTING = "bse_listing"

# Substring that identifies the scrip file among the members of its zip archive.
SCRIP_MEMBER = "SCRIP_"

# The NSE series included in the master, and the BSE equity segment code.
LISTED_SERIES = ("EQ", "BE", "BZ")
EQUITY_SEGMENT = "E"

# Substrings that identify download form lines whose options are not fund houses.
FUND_HOUSE_EXCLUDE_MARKERS = (
    "Ended Schemes",
    "Interval Fund",
    "Hard Copy",
    "Email",
    "NavDownMFName",
    "NavDownType",
)

_OPTION_PATTERN = '<option value="([^"]*)">([^<]*)</option>'


def ingest_fund_houses(pages: DataFrame) -> DataFrame:
    """Extract distinct (``house_id``, ``house_name``) options from saved copies of the fund download form."""
    lines = drop_noise_rows(
        pages.select(F.explode(F.split("html", "\n")).alias("raw_line")),
        FUND_HOUSE_EXCLUDE_MARKERS,
    )
    options = lines.select(
        F.explode(F.regexp_extract_all("raw_line", F.lit(_OPTION_PATTERN), 0)).alias(
            "option"
        )
    )
    fund_houses = options.select(
        F.lit(FUNDS).alias("market"),
        F.regexp_extract("option", _OPTION_PATTERN, 1).alias("house_id"),
        F.trim(F.regexp_extract("option", _OPTION_PATTERN, 2)).alias("house_name"),
    )
    return fund_houses.filter(F.col("house_id") != "").distinct()


def ingest_fund_master(list_lines: DataFrame) -> DataFrame:
    """Return master rows for open-ended funds. A missing ISIN falls back to the fund code."""
    return _build_master_rows(
        _split_list_fields(list_lines, FUND_LIST),
        FUNDS,
        wanted=field(4) == OPEN_ENDED,
        code=field(2),
        inst_name=field(6),
        isin=F.coalesce(empty_to_null(field(10)), field(2)),
        inst_type=field(4),
        category=field(5),
    )


def ingest_nse_master(list_lines: DataFrame) -> DataFrame:
    """Return master rows for NSE-listed shares, with the series as ``inst_type`` and names folded to ASCII."""
    return _build_master_rows(
        _split_list_fields(list_lines, NSE_LIST),
        NSE,
        wanted=field(3).isin(*LISTED_SERIES),
        code=field(1),
        inst_name=fold_to_ascii(field(2)),
        isin=field(7),
        inst_type=field(3),
    )


def ingest_bse_scrip_master(list_lines: DataFrame) -> DataFrame:
    """Return master rows for the equity segment of the pipe-delimited BSE scrip file."""
    return _build_master_rows(
        _split_list_fields(list_lines, BSE_SCRIP, separator="|"),
        BSE,
        wanted=field(6) == EQUITY_SEGMENT,
        code=field(1),
        inst_name=field(4),
        isin=field(18),
        inst_type=field(7),
    )


def ingest_bse_listing(list_lines: DataFrame) -> DataFrame:
    """Parse the BSE web listing. Names are folded to ASCII, with ``&amp;`` unescaped and ``-$`` removed."""
    name = F.replace(fold_to_ascii(field(3)), F.lit("&amp;"), F.lit("&"))
    return _build_master_rows(
        _split_list_fields(drop_noise_rows(list_lines, ["Security Code"]), BSE_LISTING),
        BSE,
        wanted=F.lit(True),
        code=field(1),
        inst_name=remove_substring(name, "-$"),
        isin=field(7),
        inst_type=remove_substring(field(5), " "),
    )


def ingest_bse_daily_master(price_lines: DataFrame) -> DataFrame:
    """Return the instruments in the latest BSE price file, determined by quote date rather than file name."""
    layout = PRICE_LAYOUTS[BSE]
    positions = dict(code=1, inst_name=2, isin=15, inst_type=3, category=4)
    parsed_df = with_fields(price_lines.filter(F.col("market") == BSE)).select(
        *(field(position).alias(name) for name, position in positions.items()),
        parse_date(field(layout.positions["quote_date"]), layout.date_format).alias(
            "seen_on"
        ),
    )
    valid_df = add_pushdown_barrier(parsed_df).filter(
        (F.col("code") != "") & F.col("seen_on").isNotNull()
    )
    last_seen_df = valid_df.groupBy(*positions).agg(F.max("seen_on").alias("seen_on"))
    cleaned_columns = [
        remove_substring(F.col(name), "&").alias(name) for name in positions
    ]
    return (
        latest_snapshot(last_seen_df, "seen_on")
        .select(F.lit(BSE).alias("market"), *cleaned_columns)
        .distinct()
    )


def latest_snapshot(df: DataFrame, date_column: str) -> DataFrame:
    """Return the rows with the latest ``date_column`` value."""
    max_date_df = df.agg(F.max(date_column).alias(date_column))
    return df.join(F.broadcast(max_date_df), date_column, "left_semi")


def _split_list_fields(
    list_lines: DataFrame, list_name: str, separator: str = ","
) -> DataFrame:
    return with_fields(list_lines.filter(F.col("list_name") == list_name), separator)


def _build_master_rows(
    lines: DataFrame, market: str, wanted: Column, **columns: Column
) -> DataFrame:
    columns = {"market": F.lit(market), "category": F.lit(""), **columns}
    master_df = lines.select(
        *(columns[name].alias(name) for name in MASTER_COLUMNS),
        wanted.alias("is_wanted"),
    )
    return (
        add_pushdown_barrier(master_df)
        .filter(F.col("is_wanted") & (F.col("code") != ""))
        .drop("is_wanted")
        .distinct()
    )
