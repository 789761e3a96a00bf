"""Build a sharded training data mix from raw documents.

    spark-submit corpus_pipeline.py --inputs tables --output shards

The input folder contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes the Spark session, the
previous stage's output and the input folder. Its result is written to shared storage before the next stage starts.
Stages read texts of any length without truncation, ignore extra columns, and return empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm.decontamination import find_contamination
from daymark.llm.documents import DOCUMENT_COLUMNS, deduplicate_by_id, read_corpus
from daymark.llm.jaccard import JaccardJoin
from daymark.llm.language import has_letter, train_language_model
from daymark.llm.mixing import Mix
from daymark.llm.queries import SHARDS, cycling_weights
from daymark.llm.sharding import assign_shards, write_shards
from daymark.operators.skew import lookup_join
from daymark.runtime import get_session
from daymark.storage.scratch import materialize, create_scratch_folder, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or a low language score, and fill in missing language labels.

    Each row is evaluated independently, including duplicates. If there are no labels to train on, every document
    that contains a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    accepted = model.predict(docs).filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the smallest id of each group of near duplicates, once. Texts without words stay; rows without an id go."""
    components = JaccardJoin.of(docs).components()
    return _exclude_documents(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap or a null id, and deduplicate the rest by id."""
    contamination = find_contamination(docs, read_corpus(spark, input_dir, "benchmark"))
    return _exclude_documents(docs, contamination.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target share of the word count.

    Documents with no words or a null id are dropped. A null source is treated as a separate source.
    """
    mixed = Mix.of(docs, cycling_weights).documents(docs, "source", "lang")
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def shard(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Assign each row a shard and slot, clustered by source, language and length. Duplicates and nulls are kept."""
    return assign_shards(
        docs.select(*DOCUMENT_COLUMNS), ["source", "lang", "n_chars"], SHARDS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages and return the mixed documents with their ``curve_index``, ``shard`` and ``slot``."""
    docs = read_corpus(spark, input_dir, "documents")
    staging_dir = create_scratch_folder(spark, "stages")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, input_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded.select("doc_id"), "unwanted")
    return lookup_join(
        deduplicate_by_id(docs, *DOCUMENT_COLUMNS[1:]),
        excluded_ids,
        ["doc_id"],
        "left_anti",
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("--inputs", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(get_session("corpus-pipeline"), args.inputs), args.output)


if __name__ == "__main__":
    main()
