"""Test helpers for building small DataFrames and tables and comparing results."""

import importlib
import re
from collections import Counter
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daymark.model import MASTER_TYPES, QUOTE_TYPES, RUN_QUOTE_TYPES, TRADE_TYPES
from daymark.plans.nightly import Delivery
from daymark.queries.catalog import all_queries
from daymark.sources.inputs import INPUT_TYPES
from daymark.storage.tables import Table

QUERIES = all_queries()

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def day(day_number: int) -> date:
    """Return the given day of January 2018. January 1 was a Monday."""
    return date(2018, 1, day_number)


def to_arrow(schema: dict[str, str], rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing values with null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    columns = {}
    for name, dtype in schema.items():
        values = [record.get(name) for record in records]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else round(Decimal(str(value)), 4)
                for value in values
            ]
            columns[name] = pa.array(
                values, pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, schema: dict[str, str], rows: Iterable) -> DataFrame:
    return spark.createDataFrame(to_arrow(schema, rows))


def quote(market: str, code: str, day_number: int, nav: float, **overrides) -> dict:
    return (
        dict(market=market, code=code, quote_date=day(day_number), nav=nav) | overrides
    )


def make_index_quotes(*day_numbers: int, **overrides) -> list[dict]:
    return [
        quote("idx", "BROAD50", day_number, 100 + day_number, **overrides)
        for day_number in day_numbers
    ]


def make_quotes_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(
        spark, RUN_QUOTE_TYPES if rows and "run_no" in rows[0] else QUOTE_TYPES, rows
    )


def make_master_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, MASTER_TYPES, rows)


def make_trades_df(spark: SparkSession, *trades: tuple) -> DataFrame:
    """Build trades for one stock from (side, quantity, price, day) tuples, assigning trade IDs in order."""
    rows = [
        (trade_id, "bank", "nse", "ACME", None, side, qty, price, day(day_number))
        for trade_id, (side, qty, price, day_number) in enumerate(trades, start=1)
    ]
    return make_df(spark, TRADE_TYPES, rows)


def price_lines(spark: SparkSession, run_no: int, *quotes: tuple) -> DataFrame:
    """Build a run's synthetic price lines from (market, code, day, close) tuples for January 2018."""
    templates = {
        "idx": "{},{}-01-2018,1,1,1,{},x,x,5",
        "nse": "{0},EQ,1,1,1,{2},1,x,0,x,{1}-JAN-2018",
        "mf": "{0};Name;{2};;;{1}-Jan-2018",
    }
    rows = [
        (n, run_no, None, market, "f", templates[market].format(*rest))
        for n, (market, *rest) in enumerate(quotes)
    ]
    return make_df(spark, INPUT_TYPES["price_lines"], rows)


def make_delivery(spark: SparkSession, lines: DataFrame) -> Delivery:
    names = ("list_lines", "broker_lines", "house_pages", "derivative_codes")
    return Delivery(lines, *(make_df(spark, INPUT_TYPES[name], []) for name in names))


def read_stored_rows(table: Table) -> Counter:
    """Read a table's rows with their partition directories, avoiding a Spark job so comparing many tables is fast."""
    row_counts = Counter()
    for uri in table.read().inputFiles() if table.exists() else []:
        partition = tuple(uri.split("/write_id=")[1].split("/")[1:-1])
        row_counts.update(
            (partition, str(row))
            for row in pq.ParquetFile(uri.removeprefix("file://")).read().to_pylist()
        )
    return row_counts


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals to floats and January 2018 dates to day numbers."""

    def normalise(value):
        if isinstance(value, date) and (value.year, value.month) == (2018, 1):
            return value.day
        return float(value) if isinstance(value, Decimal) else value

    rows = [
        tuple(map(normalise, row)) for row in df.select(*columns or ["*"]).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def write_inputs(input_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables, empty unless ``tables`` has rows for them."""
    for name, schema in INPUT_TYPES.items():
        pq.write_table(
            to_arrow(schema, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def run_sql(sql: str, input_dir: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``input_dir``, with optional overrides from ``tables``."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.from_arrow(table).create(name)
        for name in INPUT_TYPES.keys() - tables.keys():
            if (path := Path(input_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def assert_rows_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floating-point values use a tolerance."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    exact_cols = [
        column.name for column in actual.schema if not pa.types.is_floating(column.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    if not all(
        actual[name].equals(expected[name].cast(actual[name].type))
        for name in exact_cols
    ):
        actual_rows, expected_rows = (
            Counter(zip(*table.select(exact_cols).to_pydict().values()))
            for table in (actual, expected)
        )
        raise AssertionError(
            f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"
        )
    for name in set(actual.column_names) - set(exact_cols):
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
        )
