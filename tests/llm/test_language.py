import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymark.llm.documents import read_corpus
from daymark.llm.ftrl import Ftrl, fit_temperature, softmax
from daymark.llm.language import _sample_examples, train_language_model
from daymark.llm.queries import language_predictions
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_corpus_df,
    with_clashing_columns,
)
from tests.support import collect_multiset

# Synthetic training sentences.
SENTENCES = {
    "en": [
        "the weather is fine today",
        "they walked through the town",
        "which of these things is worth the while",
    ],
    "el": [
        "ο καιρός είναι καλός σήμερα",
        "περπάτησαν μέσα στην πόλη",
        "ποιο από αυτά αξίζει τον κόπο",
    ],
    "ru": [
        "сегодня хорошая погода",
        "они гуляли по городу",
        "что из этого стоит внимания",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, text, lang) for lang, texts in SENTENCES.items() for text in texts * 2
    ]
    invalid_rows = [(None, None, "xx"), (None, "123", "yy"), (None, "no label", None)]
    return train_language_model(
        with_clashing_columns(make_corpus_df(spark, "documents", rows + invalid_rows))
    )


def reference_ngram_counts(text: str, hash_bits: int) -> Counter:
    words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
    padded = f" {' '.join(words).lower()} "
    counts = Counter()
    for start in range(len(padded)):
        state = 1
        for char in padded[start : start + 4]:
            state = (state ^ (state >> 15) ^ ord(char)) * 0x9E3779B1 % 2**32
            counts[state >> (32 - hash_bits)] += 1
    return counts


def test_tfidf_predictions_match_reference(spark, model):
    hash_bits = len(model.idf).bit_length() - 1
    train_counts = [
        reference_ngram_counts(text, hash_bits)
        for texts in SENTENCES.values()
        for text in texts * 2
    ]
    doc_freq = Counter(feature for counts in train_counts for feature in counts)

    def reference_predict(text: str) -> tuple:
        tfidf = {
            feature: (1 + math.log(count))
            * (1 + math.log((1 + len(train_counts)) / (1 + doc_freq[feature])))
            for feature, count in reference_ngram_counts(text, hash_bits).items()
        }
        scale = math.hypot(*tfidf.values()) * model.temperature
        exp_logits = [
            math.exp(
                sum(value * float(row[feature]) for feature, value in tfidf.items())
                / scale
            )
            for row in model.weights
        ]
        return model.languages[exp_logits.index(max(exp_logits))], pytest.approx(
            max(exp_logits) / sum(exp_logits), rel=1e-4
        )

    texts = [
        "The town, THE weather!",
        "η πόλη\nείναι",
        "они 2 гуляли the town",
        "x",
        "é😀\tαυτά",
        "по " * 500,
    ]
    actual = collect_by_id(
        model.predict(make_documents_df(spark, texts).coalesce(1)), "lang_pred", "score"
    )
    assert actual == dict(enumerate(map(reference_predict, texts)))


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labelled = language_predictions(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = labelled.filter("held_out and lang_pred <> 'und'").collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert len(held_out) > 200 and accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.05)


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, sample_dir, "documents")
    relabelled = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        collect_by_id(language_predictions(spark, str(corpus_dir)), "score")
        for corpus_dir in (sample_dir, tmp_path)
    )
    assert after == pytest.approx(before)


def test_supports_multiple_scripts_and_marks_texts_without_letters_undetermined(
    spark, model
):
    russian_with_english_prefix = (
        "the town " * 20 + "они гуляли по городу, сегодня хорошая погода " * 20_000
    )
    docs = make_documents_df(
        spark,
        [
            "THE TOWN",
            "η πόλη είναι",
            russian_with_english_prefix,
            None,
            "",
            "12 + 3 = 15 😀",
        ],
    )
    actual = collect_by_id(
        model.predict(with_clashing_columns(docs)), "lang_pred", "score"
    )
    assert model.languages == ["el", "en", "ru"]
    assert [actual[doc_id][0] for doc_id in range(3)] == ["en", "el", "ru"]
    assert [actual[doc_id] for doc_id in range(3, 6)] == [("und", 0)] * 3


def test_predict_preserves_duplicate_rows(spark, model):
    assert len(
        set(
            rows := model.predict(
                make_corpus_df(spark, "documents", [(None, "the")] * 2)
            ).collect()
        )
    ) < len(rows)


def test_learns_300_languages_within_max_weights(spark):
    def make_text(language: int, seed: int) -> str:
        return "".join(
            random.Random(seed).choices(
                [" ", *(chr(0x4E00 + 4 * language + n) for n in range(4))], k=30
            )
        )

    rows = [
        (None, make_text(language, seed), f"l{language}")
        for language in range(300)
        for seed in range(2)
    ]
    model = train_language_model(
        make_corpus_df(spark, "documents", rows), max_weights=2**21
    )
    actual = collect_by_id(
        model.predict(
            make_documents_df(
                spark, [make_text(language, 9) for language in range(300)]
            )
        ),
        "lang_pred",
    )
    assert model.weights.size <= 2**21 and actual == {
        language: f"l{language}" for language in range(300)
    }


def test_large_language_is_downsampled_before_ranking(spark, capsys):
    labelled = spark.range(30_000).select(
        F.greatest("id", F.lit(10_000)).cast("string").alias("text")
    )
    sample = _sample_examples(
        labelled.withColumn("lang", F.lit("en")),
        {"en": 20_000},
        max_examples=100,
        trainers=1,
    )
    sample.explain()
    assert re.search(r"Filter .*xxhash64.*0\.0125\)*\n.*Range", capsys.readouterr().out)
    assert collect_multiset(sample.select("text")) == collect_multiset(
        labelled.distinct().orderBy(F.xxhash64("text")).limit(100)
    )


def test_ties_are_broken_alphabetically(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    assert collect_by_id(
        zero_weight_model.predict(make_documents_df(spark, ["the"])),
        "lang_pred",
        "score",
    ) == {0: ("el", 1 / 3)}


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, ["some text"])
    assert collect_by_id(
        train_language_model(docs).predict(docs), "lang_pred", "score"
    ) == {0: ("und", 0)}


def test_l1_penalty_zeroes_weights_of_noise_features():
    rng = np.random.default_rng(0)
    examples = [
        (np.array([label, rng.integers(2, 500)]), np.ones(2), label)
        for label in rng.integers(2, size=1000)
    ]
    learner = Ftrl(l1=1)
    weights = learner.weights(*learner.train(examples, 500, 2))
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and (weights[2:] == 0).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.1)
