"""Corpus table schemas, and the whitespace and word definitions shared by the operators."""

import logging
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)

# Whitespace is the space character plus the five control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

CORPUS_TYPES = {
    "documents": dict(
        doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
    ),
    "embeddings": dict(vec_id="bigint", embedding="array<float>"),
    "pages": dict(page_id="bigint", url="string", html="string"),
    "benchmark": dict(item_id="bigint", text="string"),
    "conversations": dict(
        conv_id="bigint", turn="bigint", role="string", text="string"
    ),
}
DOCUMENT_COLUMNS = list(CORPUS_TYPES["documents"])


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns declared in its schema."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet").select(
        *CORPUS_TYPES[table_name]
    )


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``doc_id`` and ``columns`` with one row per id, for operators that use the id as a key.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the greatest when ordered
    by ``columns`` is kept. Texts are shuffled only if there are duplicate ids. A warning reports the number of rows
    dropped for each reason.
    """
    has_id = F.col("doc_id").isNotNull()
    row_count = F.col("count")
    drop_counts = F.sum(F.when(~has_id, row_count)), F.sum(
        F.when(has_id, row_count - 1)
    )
    null_id_count, duplicate_count = (
        docs.groupBy("doc_id").count().agg(*map(F.zeroifnull, drop_counts)).first()
    )
    if null_id_count or duplicate_count:
        _log.warning(
            "leaving out %d rows without a doc_id and %d that repeat one",
            null_id_count,
            duplicate_count,
        )
    docs = docs.select("doc_id", *columns).filter(has_id)
    if not duplicate_count:
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select("doc_id", "row.*")
    )


def null_to_empty(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
