"""Canonical CSV format for exchanging quotes and lists with other systems.

Files are comma-separated and have no header. Quote files encode nulls as ``NULL``. List files quote every
value and write nulls as unquoted empty fields to distinguish them from empty strings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.dates import ISO_DATE, parse_date
from daymark.functions.fields import field
from daymark.model import (
    INSTRUMENT_KEY,
    MASTER_TYPES,
    MEASURES,
    QUOTE_COLUMNS,
    QUOTE_KEY,
    QUOTE_TYPES,
)
from daymark.runtime import exceeds_task_row_limit, get_partition_count
from daymark.sources.lines import file_name_part, add_pushdown_barrier, with_fields
from daymark.sources.prices import parse_measures
from daymark.sources.records import SPLIT, read_records, add_running_total
from daymark.storage.scratch import materialize

NULL_TOKEN = "NULL"

# Matches a comma and the field after it. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r',((?:"[^"]*+")++|[^,]*+)'


@dataclass(frozen=True)
class Relation:
    """Schema, sort key and serialization options for a canonical CSV file."""

    types: Mapping[str, str]
    key: Sequence[str]
    null_token: str = ""
    quote_all: bool = False


QUOTES = Relation(QUOTE_TYPES, QUOTE_KEY, null_token=NULL_TOKEN)
MASTER = Relation(MASTER_TYPES, INSTRUMENT_KEY, quote_all=True)
CALENDAR = Relation({"seq": "bigint", "cal_date": "date"}, ["cal_date"])
DERIVATIVES = Relation({"code": "string"}, ["code"], quote_all=True)


def format_canonical_line(relation: Relation) -> Column:
    """Return a column expression that serializes a row as a canonical CSV line."""
    field_exprs = []
    for name, data_type in relation.types.items():
        text = F.col(name).cast("string")
        if data_type == "string":
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            text = (
                quoted
                if relation.quote_all
                else F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
            )
        field_exprs.append(F.coalesce(text, F.lit(relation.null_token)))
    return F.concat_ws(",", *field_exprs)


def export_canonical_csv(
    df: DataFrame, path: str, relation: Relation, lines_per_file: int | None = None
) -> None:
    """Write ``df`` to a new directory at ``path``, partitioned by ``market`` if the sort key includes it.

    Files are written in parallel, and rows are sorted by key across the part files in each directory.
    """
    partition_cols = [name for name in relation.key if name == "market"]
    if exceeds_task_row_limit(row_count := df.count()):
        repartitioned_df = df.repartitionByRange(
            get_partition_count(df.sparkSession, row_count), *relation.key
        )
        sorted_df = repartitioned_df.sortWithinPartitions(*relation.key)
    else:
        sorted_df = df.orderBy(*relation.key)
    lines_df = sorted_df.select(
        *partition_cols, format_canonical_line(relation).alias("line")
    )
    lines_df.write.partitionBy(*partition_cols).option(
        "maxRecordsPerFile", lines_per_file or 0
    ).text(path)


def scan_canonical_csv(spark: SparkSession, path: str, relation: Relation) -> DataFrame:
    """Read the files under ``path`` as typed rows, with ``csv_line`` and its source position from ``read_records``.

    Only an unquoted null token in a non-key column is read as null, so ``NULL`` is a valid instrument code.
    A malformed line fails the job; use ``validate_quote_lines`` for files that may contain malformed lines.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), "csv_line"), F.lit(_FIELD_PATTERN)
    )
    fields_df = add_pushdown_barrier(
        read_records(spark, path)
        .withColumnRenamed("record", "csv_line")
        .withColumn("fields", fields)
    )
    field_count_check = F.assert_true(
        F.size("fields") == len(relation.types),
        F.concat(F.lit("malformed line: "), "csv_line"),
    )
    typed_cols = []
    for position, (name, data_type) in enumerate(relation.types.items()):
        text = F.get("fields", position)
        unescaped_value = F.replace(
            F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        unquoted_value = (
            text if name in relation.key else F.nullif(text, F.lit(relation.null_token))
        )
        typed_cols.append(
            F.when(text.startswith('"'), unescaped_value)
            .otherwise(unquoted_value)
            .cast(data_type)
            .alias(name)
        )
    return fields_df.filter(field_count_check.isNull()).select(
        *typed_cols, *SPLIT, "place", "csv_line"
    )


def number_exported_lines(exported_df: DataFrame) -> DataFrame:
    """Assign each scanned ``csv_line`` a 1-based ``line_no`` within its market partition."""
    file_sort_keys = (
        F.regexp_extract("file_path", r"part-(\d+)-[^/]*c(\d+)\.txt$", group).cast(
            "int"
        )
        for group in (1, 2)
    )
    lines_df = materialize(
        exported_df.select("market", *SPLIT, "place", "csv_line"), "lines"
    )
    numbered_df = add_running_total(
        lines_df, "lines_before", F.lit(1), "market", [*file_sort_keys, "split_start"]
    )
    return numbered_df.select(
        "market", (F.col("lines_before") + 1).alias("line_no"), "csv_line"
    )


def validate_quote_lines(lines_df: DataFrame) -> DataFrame:
    """Validate lines from canonical quote files named ``<market>.<anything>`` against the quote schema.

    Adds ``verdict`` (``ok`` or the first failed check) and the quote columns, which are null for invalid lines.
    """
    fields_df = with_fields(lines_df).withColumns(
        {name: field(position) for position, name in enumerate(QUOTE_COLUMNS, start=1)}
    )
    typed_df = fields_df.withColumns(
        {
            "quote_date": parse_date(F.col("quote_date"), ISO_DATE),
            **parse_measures(),
            **{f"has_{name}": F.col(name) != NULL_TOKEN for name in MEASURES},
        }
    )
    validation_status = (
        F.when(F.size("fields") != len(QUOTE_COLUMNS), "field_count")
        .when(F.col("market") != file_name_part(1), "bad_market")
        .when(F.col("code").isin("", NULL_TOKEN), "bad_code")
        .when(F.col("quote_date").isNull(), "bad_date")
        .when(F.col("nav").isNull(), "bad_nav")
        .when(
            reduce(
                or_, (F.col(f"has_{name}") & F.col(name).isNull() for name in MEASURES)
            ),
            "bad_measure",
        )
        .otherwise("ok")
    )
    validated_df = add_pushdown_barrier(
        typed_df.select(
            *lines_df.columns, validation_status.alias("verdict"), *QUOTE_COLUMNS
        )
    )
    return validated_df.withColumns(
        {name: F.when(F.col("verdict") == "ok", F.col(name)) for name in QUOTE_COLUMNS}
    )
