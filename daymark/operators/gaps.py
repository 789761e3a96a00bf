"""Forward-filling of trading sessions on which an instrument has no quote.

A *fill* copies the five prices of the latest earlier row, including nulls, with a volume of 0. Instead of
cross joining instruments and sessions to find gaps, each row looks ahead to the next one and emits the
sessions between them. An instrument has one row per date, so the calendar bounds the size of every window
partition. Indices define the sessions and are never filled.
"""

from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from daymark.functions.choices import choose
from daymark.functions.dates import date_literal
from daymark.model import (
    FILL,
    INDEX,
    INSTRUMENT_KEY,
    MEASURES,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    RUN,
    order_keys_code_first,
)
from daymark.operators.asof import last_rows
from daymark.operators.revisions import with_null_run_no, select_run_quote_columns
from daymark.operators.sessions import (
    date_bounds,
    filter_trading_days,
    session_dates,
    build_span_predicates,
)
from daymark.operators.skew import fits_broadcast
from daymark.runtime import in_bounded_tasks

# Up to this many incoming quotes, broadcast their instruments to avoid shuffling other instruments' history.
_FEW_QUOTES = 100_000


def fill_full_history(quotes: DataFrame) -> DataFrame:
    """Forward-fill every session from each instrument's first quote to the last quote of its market.

    Rows on non-trading days are ignored. ``source_date`` is the date on which a row's prices were observed.
    """
    sessions = session_dates(quotes)
    observed = filter_trading_days(quotes.filter(F.col("market") != INDEX), sessions)
    next_date = F.lead("quote_date").over(
        Window.partitionBy(INSTRUMENT_KEY).orderBy("quote_date")
    )
    end_date = F.coalesce(
        F.date_sub(next_date, 1),
        _span_bound_by_market(date_bounds(observed).collect(), "last_date"),
    )
    spans = observed.withColumns(
        {"source_date": F.col("quote_date"), "until": end_date}
    )
    days = spans.withColumn("quote_date", F.explode(F.sequence("source_date", "until")))
    is_filled = F.col("quote_date") != F.col("source_date")
    filled = filter_trading_days(days, sessions).withColumn(
        "volume", _zero_volume_if_filled(is_filled)
    )
    return filled.select(*QUOTE_COLUMNS, is_filled.alias("is_filled"), "source_date")


def compute_gap_fills(
    history: DataFrame, increment: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the fills required by one increment, each with its ``source_date``.

    ``increment`` has one row per key, all on sessions, and overrides ``history``. Its instruments are
    filled from its first to its last date in their market. A gap with no earlier row is left unfilled.
    """
    single_run = increment.withColumn("run_no", F.lit(1).cast("bigint"))
    known_sessions = sessions.select("quote_date", F.lit(1).alias("since_run"))
    return compute_gap_fills_by_run(history, single_run, known_sessions).drop("run_no")


def compute_gap_fills_by_run(
    history: DataFrame, runs: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the fills that applying several increments in order would produce, each with its ``run_no``.

    ``since_run`` in ``sessions`` is the first run in which a date is a session. A run sees only its own and
    earlier runs' rows and fills. The history is read and shuffled once for all runs.
    """
    incoming = select_run_quote_columns(runs).filter(F.col("market") != INDEX)
    spans = date_bounds(
        incoming, ["run_no", "market"], F.count("*").alias("row_count")
    ).collect()
    rows = _find_fill_source_candidates(
        _union_for_incoming_instruments(history, incoming, spans), sessions
    )
    for run_no in sorted({span.run_no for span in spans}):
        rows = _add_fills(
            rows, run_no, [span for span in spans if span.run_no == run_no], sessions
        )
    fills = rows.filter(F.col("source_date") != F.col("quote_date"))
    return fills.select(*QUOTE_COLUMNS, "source_date", "run_no")


def get_history_for_gap_fill(
    history: DataFrame, spans: list[Row], covered: DataFrame | None = None
) -> DataFrame:
    """Return the rows within each market's date span, plus the latest earlier row per instrument.

    A source row may be years old, so older rows cannot be pruned. They are aggregated map-side, except for those
    of ``covered`` instruments, which are known to need no earlier row and are few enough to broadcast.
    """
    is_earlier, is_within = build_span_predicates(spans)
    earlier = history.filter(is_earlier)
    if covered is not None:
        earlier = earlier.join(F.broadcast(covered), INSTRUMENT_KEY, "left_anti")
    return (
        history.filter(is_within)
        .select(QUOTE_COLUMNS)
        .unionByName(last_rows(earlier, MEASURES))
    )


def with_origin(
    quotes: DataFrame, origin: Column | str, *extra_columns: str
) -> DataFrame:
    """Project quotes to the processed archive schema with the given ``origin``."""
    return quotes.select(*QUOTE_COLUMNS, F.lit(origin).alias("origin"), *extra_columns)


def append_fills(quotes: DataFrame, fills: DataFrame, *extra_columns: str) -> DataFrame:
    """Union a run's quotes with their fills, distinguished by ``origin``."""
    return with_origin(quotes, RUN, *extra_columns).unionByName(
        with_origin(fills, FILL, *extra_columns)
    )


def with_fill_flag(archived: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the quote columns and any ``extra_columns``, and add ``is_filled``."""
    return archived.select(
        *QUOTE_COLUMNS, *extra_columns, (F.col("origin") == FILL).alias("is_filled")
    )


def build_expected_keys(
    increment: DataFrame, sessions: DataFrame, spans: list[Row]
) -> DataFrame:
    """Return the keys an increment should cover: its instruments on every session in their market's span."""
    instruments = (
        increment.filter(F.col("market") != INDEX).select(INSTRUMENT_KEY).distinct()
    )
    days = F.sequence(
        *(
            _span_bound_by_market(spans, bound).cast("date")
            for bound in ("first_date", "last_date")
        )
    )
    return filter_trading_days(
        instruments.withColumn("quote_date", F.explode(days)), sessions
    )


def find_gaps(
    history: DataFrame, increment: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the expected keys missing from both inputs, including those with no earlier row to fill from."""
    spans = date_bounds(increment.filter(F.col("market") != INDEX)).collect()
    _, is_within = build_span_predicates(spans)
    existing_keys = (
        history.filter(is_within).select(QUOTE_KEY).union(increment.select(QUOTE_KEY))
    )
    return build_expected_keys(increment, sessions, spans).join(
        existing_keys, QUOTE_KEY, "left_anti"
    )


def _union_for_incoming_instruments(
    history: DataFrame, incoming: DataFrame, spans: list[Row]
) -> DataFrame:
    """Union the stored and incoming rows of each incoming instrument, listing its runs in ``sent_in``."""
    keys = order_keys_code_first(INSTRUMENT_KEY)
    incoming_count = sum(span.row_count for span in spans)
    instruments = incoming.groupBy(keys).agg(F.collect_set("run_no").alias("sent_in"))
    covered = (
        _find_instruments_quoted_at_start(history, spans)
        if incoming_count > _FEW_QUOTES
        else None
    )
    rows = with_null_run_no(
        get_history_for_gap_fill(history, spans, covered)
    ).unionByName(incoming)
    _, is_within = build_span_predicates(spans)
    row_count = history.filter(is_within).count() + incoming_count
    if incoming_count <= _FEW_QUOTES:
        return in_bounded_tasks(
            rows.join(F.broadcast(instruments), keys), keys, row_count
        )
    rows, instruments = (
        in_bounded_tasks(df, keys, row_count) for df in (rows, instruments)
    )
    return rows.join(instruments.hint("shuffle_hash"), keys)


def _find_instruments_quoted_at_start(
    history: DataFrame, spans: list[Row]
) -> DataFrame | None:
    """Return the instruments that need no row from before their market's span, or None if too many to broadcast."""
    first_days = {
        span.market: span.first_date
        for span in sorted(spans, key=itemgetter("first_date"), reverse=True)
    }
    _, is_first = build_span_predicates(
        [
            Row(market=name, first_date=day, last_date=day)
            for name, day in first_days.items()
        ]
    )
    quoted = history.filter(is_first).select(INSTRUMENT_KEY)
    return quoted if fits_broadcast(quoted) else None


def _find_fill_source_candidates(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the possible fill source rows, with their ``source_date`` and the date of the ``next_stored`` row.

    Most stored rows are followed by another no later than the next session. These cannot be sources and are dropped.
    """
    day = F.col("quote_date")
    is_stored = F.col("run_no").isNull()
    next_sessions = sessions.select(
        day, F.lead(day).over(Window.orderBy(day)).alias("next_session")
    )
    candidates = rows.withColumns(
        {"source_date": day, "next_stored": _next_quote_date(is_stored)}
    )
    has_no_gap = (
        F.col("next_stored") <= F.coalesce("next_session", F.date_add(day, 1))
    ).eqNullSafe(True)
    joined = candidates.join(F.broadcast(next_sessions), "quote_date", "left")
    return joined.filter(~(is_stored & has_no_gap)).select(candidates.columns)


def _add_fills(
    rows: DataFrame, run_no: int, spans: list[Row], sessions: DataFrame
) -> DataFrame:
    """Return the rows plus the fills that one run generates from them within each market's span."""
    day = F.col("quote_date")
    first_date = _span_bound_by_market(spans, "first_date")
    last_date = _span_bound_by_market(spans, "last_date")
    is_visible = F.coalesce(F.col("run_no") <= run_no, F.lit(True))
    next_date = F.least(_next_quote_date(is_visible), "next_stored")
    start = F.greatest(F.date_add(day, 1), first_date)
    end = F.least(F.date_sub("next_date", 1), last_date)
    has_gap = is_visible & F.array_contains("sent_in", run_no) & (start <= end)
    days = F.when(has_gap, F.array_prepend(F.sequence(start, end), day)).otherwise(
        F.array(day)
    )

    exploded = rows.withColumn("next_date", next_date).select(
        "*", F.posexplode(days).alias("step", "day")
    )
    is_fill = F.col("step") > 0
    known_sessions = sessions.select(day.alias("day"), "since_run")
    valid_rows = exploded.join(F.broadcast(known_sessions), "day", "left").filter(
        ~is_fill | (F.col("since_run") <= run_no)
    )
    row_run_no = F.when(is_fill, run_no).otherwise(F.col("run_no"))
    filled = valid_rows.withColumns(
        {
            "quote_date": F.col("day"),
            "volume": _zero_volume_if_filled(is_fill),
            "run_no": row_run_no,
        }
    )
    return filled.select(rows.columns)


def _span_bound_by_market(spans: list[Row], bound: str) -> Column:
    return choose(
        F.col("market"), {span.market: date_literal(span[bound]) for span in spans}
    )


def _next_quote_date(counts: Column) -> Column:
    """Return the date of the instrument's next row where ``counts`` is true. A superseded row gets its own date."""
    newest_first = Window.partitionBy(order_keys_code_first(INSTRUMENT_KEY)).orderBy(
        F.desc("quote_date"), F.desc("run_no")
    )
    later_rows = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return F.min(F.when(counts, F.col("quote_date"))).over(later_rows)


def _zero_volume_if_filled(is_fill: Column) -> Column:
    return F.when(is_fill, 0).otherwise(F.col("volume"))
