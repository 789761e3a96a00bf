"""Language identification using sparse logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled documents. Weights are trained on a bounded sample partitioned
across *trainers*, parallel tasks whose FTRL states are then averaged. One fifth of the sample is held out to
calibrate the scores. Feature hashing keeps the model size independent of the corpus size.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.llm.arrays import run_offsets
from daymark.llm.ftrl import Ftrl, fit_temperature, softmax
from daymark.llm.parcels import Buckets
from daymark.llm.words import split_batches_by_bytes, slice_texts_by_bytes, encode_utf8
from daymark.storage.scratch import materialize

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_MAX_FEATURE_BITS = 18

_EXAMPLES_PER_TRAINER = 2500
_CALIBRATION_STRIDE = 5
_CHUNK_BYTES = 2**19

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. ``weights`` has one row per language and one column per hashed n-gram."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, replacing any columns with those names.

        Predictions depend only on the full ``text``. Nulls in other columns and duplicate rows pass through, and
        empty input produces empty output. Texts that are null or contain no letters get ``und`` with score 0, as do
        all texts if the model has no languages. Ties are broken by language name, in ascending order.
        """

        @F.arrow_udf("lang_pred string, score double")
        def classify_udf(texts: pa.Array) -> pa.Array:
            probabilities = softmax(self.logits(texts) / self.temperature)
            labels = pa.array(self.languages, pa.string()).take(
                probabilities.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [labels, probabilities.max(axis=1)], ["lang_pred", "score"]
            )

        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if self.languages:
            prediction = F.when(has_letter(), classify_udf("text")).otherwise(
                prediction
            )
        # The inline generator stops Spark from copying the UDF call into downstream filters and evaluating it twice.
        return docs.drop("lang_pred", "score").select(
            "*", F.inline(F.array(prediction))
        )

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized sublinear TF-IDF vectors in COO format: rows, features and values."""
        rows, features, counts = _ngram_counts(texts, len(self.idf))
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return (
            rows,
            features,
            values / np.sqrt(np.bincount(rows, values**2), dtype=np.float32)[rows],
        )

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits with one row per text and one column per language."""
        logits = np.zeros((len(texts), len(self.languages)))
        for chunk in slice_texts_by_bytes(texts, _CHUNK_BYTES):
            rows, features, values = self.vectors(texts[chunk])
            row_starts = run_offsets(rows)[:-1]
            for label, weights in enumerate(self.weights):
                logits[chunk.start + rows[row_starts], label] = np.add.reduceat(
                    values * weights[features], row_starts
                )
        return logits


def train_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    optimizer: Ftrl = Ftrl(),
    max_weights: int = 2**23,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Up to ``max_examples`` distinct, untruncated texts are sampled by hash, balanced across languages as far as the
    data allows. The quota is at least one per language and trainer, even if that exceeds ``max_examples``. If no rows
    qualify, the model has no languages.

    Any number of languages is supported. The model is sent to every task, so its size is capped at ``max_weights``:
    more languages mean fewer hashed features.
    """
    labelled = docs.select("text", "lang").filter(
        F.col("lang").isNotNull() & has_letter()
    )
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.count("*"), F.approx_count_distinct("text"))
        .orderBy("lang")
        .collect()
    )
    doc_counts, distinct_counts = (
        {row.lang: row[column] for row in lang_stats} for column in (1, 2)
    )
    num_features = 2 ** min(
        max(max_weights // max(len(doc_counts), 1), 2).bit_length() - 1,
        _MAX_FEATURE_BITS,
    )
    idf = _idf(labelled, sum(doc_counts.values()), num_features)
    model = LanguageModel(
        list(doc_counts), idf, np.zeros((len(doc_counts), num_features), np.float32)
    )
    if not doc_counts:
        return model
    trainers = math.ceil(
        min(sum(doc_counts.values()), max_examples) / _EXAMPLES_PER_TRAINER
    )
    sample = materialize(
        _sample_examples(labelled, distinct_counts, max_examples, trainers), "examples"
    )
    is_holdout = F.col("rank") % _CALIBRATION_STRIDE == 0
    model = replace(
        model,
        weights=_train_weights(model, sample.filter(~is_holdout), trainers, optimizer),
    )
    return replace(
        model, temperature=_calibrate_temperature(model, sample.filter(is_holdout))
    )


def has_letter() -> Column:
    """Return whether ``text`` contains a Unicode letter, or false if it is null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _ngram_counts(
    texts: pa.Array, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the hashed n-grams of the lowercased texts. Return rows, features and counts, sorted by row.

    Non-letter ASCII characters are treated as whitespace, and each text is padded with a space on both sides.
    """
    cleaned = (
        b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split()).decode(
            errors="replace"
        )
        for text in encode_utf8(texts)
    )
    padded = [f" {text.lower()} " for text in cleaned]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    dtype = np.promote_types(np.min_scalar_type(len(padded) * num_features), np.uint32)
    bits = num_features.bit_length() - 1
    row_keys = np.repeat(
        np.arange(len(padded), dtype=dtype) << bits, [len(text) for text in padded]
    )

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        start_row_keys = row_keys[: len(hashes)]
        keys.append(
            (start_row_keys | (hashes >> (32 - bits)))[
                start_row_keys == row_keys[offset:]
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        (unique_keys >> bits).astype(np.intp),
        (unique_keys & (num_features - 1)).astype(np.intp),
        counts,
    )


def _idf(labelled: DataFrame, num_docs: int, num_features: int) -> np.ndarray:
    """Compute smoothed inverse document frequencies. Each task emits one partial count per observed feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_features, np.int64)
        for chunk in split_batches_by_bytes(batches, _CHUNK_BYTES):
            doc_freqs += np.bincount(
                _ngram_counts(chunk["text"], num_features)[1], minlength=num_features
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders bigint"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(num_features)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["holders"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    labelled: DataFrame,
    distinct_counts: dict[str, int],
    max_examples: int,
    trainers: int,
) -> DataFrame:
    """Return a stratified sample with ``label`` (the language index), ``trainer`` and ``rank`` within each such pair."""
    quota = max(max_examples // (len(distinct_counts) * trainers), 1)
    label = (F.array_position(F.lit(list(distinct_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    hashed = labelled.select(
        "text", label.alias("label"), F.xxhash64("text").alias("draw")
    )
    # Only the lowest hashes are sampled, so prefilter to a few times the quota and drop the text before shuffling.
    fractions = F.lit(
        [
            (2 * quota + 50) * trainers / max(count, 1)
            for count in distinct_counts.values()
        ]
    )
    ranked = (
        hashed.filter(F.col("draw") / 2.0**64 + 0.5 <= F.get(fractions, "label"))
        .select(
            "label",
            "draw",
            F.pmod("draw", F.lit(trainers)).cast("int").alias("trainer"),
        )
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("trainer", "label").orderBy("draw")),
        )
        .filter(F.col("rank") <= quota)
    )
    return hashed.join(F.broadcast(ranked), ["label", "draw"]).drop("draw").distinct()


def _train_weights(
    model: LanguageModel, examples: DataFrame, trainers: int, optimizer: Ftrl
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        vectors, is_seen = [], np.zeros(len(model.idf), bool)
        sorted_shard = shard.sort_by([("rank", "ascending"), ("label", "ascending")])
        for chunk in split_batches_by_bytes(sorted_shard.to_batches(), _CHUNK_BYTES):
            rows, features, values = model.vectors(chunk["text"])
            is_seen[features] = True
            row_bounds = pairwise(np.searchsorted(rows, np.arange(len(chunk) + 1)))
            vectors += [
                (features[a:b], values[a:b], y)
                for (a, b), y in zip(row_bounds, chunk["label"].to_pylist())
            ]
        dense_indices = np.cumsum(is_seen, dtype=np.int32) - 1
        seen_features = np.flatnonzero(is_seen)
        vectors = [
            (dense_indices[features], values, label)
            for features, values, label in vectors
        ]
        z, n = optimizer.train(vectors, len(seen_features), len(model.languages))
        return pa.table({"feature": seen_features, "z": list(z), "n": list(n)})

    states = Buckets(examples, "trainer", trainers).apply(
        train_shard, "feature bigint, z array<float>, n array<float>"
    )
    exploded_states = states.select(
        "feature", F.posexplode(F.arrays_zip("z", "n")).alias("label", "state")
    )
    mean_states = exploded_states.groupBy("feature", "label").agg(
        *(
            (F.sum(F.col("state")[name]) / trainers).cast("float").alias(name)
            for name in ("z", "n")
        )
    )
    active_states = mean_states.filter(F.abs("z") > optimizer.l1).toArrow()
    labels, features, z, n = (
        active_states[name].to_numpy() for name in ("label", "feature", "z", "n")
    )
    weights = np.zeros_like(model.weights)
    weights[labels, features] = optimizer.weights(z, n)
    return weights


def _calibrate_temperature(model: LanguageModel, examples: DataFrame) -> float:
    @F.arrow_udf("array<double>")
    def compute_logits_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.logits(texts)), pa.list_(pa.float64()))

    scored = examples.select(
        "label", compute_logits_udf("text").alias("logits")
    ).toArrow()
    logits = np.array(scored["logits"].to_pylist()).reshape(-1, len(model.languages))
    return fit_temperature(logits, scored["label"].to_numpy())
