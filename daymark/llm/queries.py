"""Queries that apply each operator to a full corpus table, hashing texts so that runs are easy to compare."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm.chat import ChatTemplate, format_conversations, masked_text
from daymark.llm.decontamination import find_contamination
from daymark.llm.documents import deduplicate_by_id, null_to_empty, read_corpus
from daymark.llm.exact_dedup import find_exact_duplicates, normalized_text
from daymark.llm.html_text import extract_main_text
from daymark.llm.infilling import Infilling, fill_in_middle, restore_text
from daymark.llm.jaccard import JaccardJoin
from daymark.llm.language import train_language_model
from daymark.llm.license_signatures import CORE_SIGNATURES
from daymark.llm.licenses import distinct_labels, scan_licenses
from daymark.llm.line_dedup import apply_keep_bitmaps, keep_bitmaps
from daymark.llm.mixing import Mix, Source
from daymark.llm.sharding import assign_shards
from daymark.llm.substring_dedup import remove_repeated_passages
from daymark.llm.whitening import (
    WhiteningModel,
    deduplicate_vectors,
    quantise_embeddings,
)

SHARDS = 16
COMPONENTS = 4
INFILLING = Infilling(seed=7, rate=100)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by 5-word shingles and a Jaccard similarity of 0.8."""
    return (
        JaccardJoin.of(read_corpus(spark, sf_dir, "documents"))
        .components()
        .drop("class_id")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_corpus(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in three or more documents."""
    docs = read_corpus(spark, sf_dir, "documents")
    cleaned = apply_keep_bitmaps(docs, keep_bitmaps(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once in the corpus."""
    cleaned = remove_repeated_passages(read_corpus(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    docs = read_corpus(spark, sf_dir, "documents")
    digests = deduplicate_by_id(docs, "text").select(
        "doc_id", _sha256(normalized_text()).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of each document is covered by word 13-grams from the benchmark."""
    overlap = find_contamination(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by source, language and size."""
    text_bytes = null_to_empty("text").cast("binary")
    doc_metadata = read_corpus(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, ["source", "lang", "size"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def source_mix_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix the same size as the corpus."""
    return Mix.of(read_corpus(spark, sf_dir, "documents"), cycling_weights).usage()


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's licenses and locate the three most common notices, including suppressed matches."""
    core_rules = [signature.name for signature in CORE_SIGNATURES]
    scanned = scan_licenses(read_corpus(spark, sf_dir, "documents"))
    core_matches = F.col("base")
    return scanned.withColumn(
        "base", F.filter("detections", lambda match: match["rule"].isin(core_rules))
    ).select(
        "doc_id",
        "n_words",
        F.size(core_matches).cast("bigint").alias("n_base"),
        F.array_min(core_matches["start"]).alias("first_word"),
        F.array_max(core_matches["start"]).alias("last_word"),
        F.array_join(distinct_labels(core_matches), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union("labels", core_matches["label"])), ","
        ).alias("labels"),
        "score",
        "terms",
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project embeddings onto the top four principal components of the distinct vectors, scaled to unit variance."""
    quantised = quantise_embeddings(read_corpus(spark, sf_dir, "embeddings"))
    distinct_vectors = deduplicate_vectors(quantised)
    model = WhiteningModel.fit(distinct_vectors, COMPONENTS)
    coords = model.transform(quantised).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "value")
    )
    return coords.select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.centre.count).cast("bigint").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(model.explained).cast("array<double>"), "axis").alias("explained"),
        F.lit(model.identity_error(distinct_vectors)).alias("identity_error"),
    )


def infilling_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build line-level fill-in-the-middle samples, hashing each sample and the text restored from it alone."""
    return fill_in_middle(read_corpus(spark, sf_dir, "documents"), INFILLING).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256("rearranged").alias("output_sha256"),
        _sha256(restore_text(INFILLING)).alias("restored_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute digests and counts using only the formatted texts and loss masks.

    Each part is parsed in the task that formats it. Multi-part conversations are reassembled only for hashing.
    """
    template = ChatTemplate()
    parsed = format_conversations(turns, template).withColumn(
        "turns", template.parse(F.col("formatted"))
    )
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = dict(
        listing=F.array_join(turn_texts, ""),
        trained=masked_text(F.col("formatted"), F.col("loss_mask"), template),
    )
    counts = dict(
        n_turns=F.size("turns").cast("bigint"),
        formatted_chars=F.length("formatted").cast("bigint"),
    )
    parts = parsed.withColumns(texts | counts)
    reassembled = (
        parts.filter(F.col("parts") > 1)
        .groupBy("conv_id")
        .agg(
            *(
                F.array_join(
                    F.sort_array(F.collect_list(F.struct("part", name)))[name], ""
                ).alias(name)
                for name in texts
            ),
            *(F.sum(name).alias(name) for name in counts),
        )
    )
    return (
        parts.filter(F.col("parts") == 1)
        .select(*reassembled.columns)
        .unionByName(reassembled)
        .select(
            "conv_id",
            "n_turns",
            _sha256("listing").alias("turns_sha256"),
            F.length("trained").cast("bigint").alias("loss_chars"),
            _sha256("trained").alias("loss_sha256"),
            "formatted_chars",
        )
    )


def cycling_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2 and 3."""
    return [1 + i % 3 for i in range(len(sources))]


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)
