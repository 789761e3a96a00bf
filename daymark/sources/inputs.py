"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from daymark.model import MASTER_TYPES, QUOTE_TYPES, TRADE_TYPES, to_ddl
from daymark.runtime import create_empty_df
from daymark.storage.files import Folder

_RUN_TYPES = dict(run_no="bigint", landed_at="timestamp")

INPUT_TYPES = {
    "quote_history": QUOTE_TYPES,
    "quote_batches": {**_RUN_TYPES, **QUOTE_TYPES},
    "run_markers": dict(run_no="bigint", row_count="bigint"),
    "instruments": MASTER_TYPES,
    "trades": TRADE_TYPES,
    "derivative_codes": dict(code="string"),
    "corporate_actions": dict(
        notice_id="bigint",
        market="string",
        code="string",
        ex_date="date",
        shares_before="bigint",
        shares_after="bigint",
        status="string",
    ),
    "price_lines": dict(
        line_id="bigint",
        **_RUN_TYPES,
        market="string",
        file_name="string",
        raw_line="string",
    ),
    "staged_lines": dict(line_id="bigint", file_name="string", raw_line="string"),
    "list_lines": dict(line_id="bigint", list_name="string", raw_line="string"),
    "broker_lines": dict(
        line_id="bigint",
        feed="string",
        file_name="string",
        line_no="bigint",
        raw_line="string",
    ),
    "feed_zips": dict(file_id="bigint", file_name="string", zip_bytes="binary"),
    "offset_files": dict(file_id="bigint", file_name="string", file_text="string"),
    "house_pages": dict(page_id="bigint", html="string"),
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TYPES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]


def read_optional_inputs(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read input tables, returning an empty DataFrame for each missing table. ``data_dir`` itself must exist."""
    root = Folder(spark, data_dir)
    if not root.exists():
        raise FileNotFoundError(f"there is no input folder at {data_dir}")
    return [
        (
            read_input(spark, data_dir, table)
            if root.exists(f"{table}.parquet")
            else create_empty_df(spark, INPUT_TYPES[table])
        )
        for table in tables
    ]


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_arrival: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(to_ddl(INPUT_TYPES[table]))
    if files_per_arrival:
        reader = reader.option("maxFilesPerTrigger", files_per_arrival)
    basename = f"{table}.parquet"
    # The file stream source only accepts a single file if its path is a glob pattern.
    pattern = (
        basename if Folder(spark, data_dir).is_folder(basename) else f"{{{basename}}}"
    )
    return reader.parquet(f"{data_dir}/{pattern}")
