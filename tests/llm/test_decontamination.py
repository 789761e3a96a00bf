import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymark.llm.decontamination import find_contamination
from daymark.llm.wu_manber import WuManberTables
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    make_documents_df,
    random_text,
    make_corpus_df,
    with_clashing_columns,
)


def brute_force(
    texts: list[str], items: list[tuple[int, str]], ngram_size: int
) -> dict:
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    result = {}
    for doc_id, words in enumerate(map(tokenize, texts)):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
        ):
            width = min(ngram_size, len(item_words))
            ngrams = [
                item_words[i : i + width] for i in range(len(item_words) - width + 1)
            ]
            for start in (
                i for i in range(len(words)) if words[i : i + width] in ngrams
            ):
                hit_positions.update(range(start, start + width))
                matched_item_ids.add(str(item_id))
        result[doc_id] = (len(words), len(hit_positions), sorted(matched_item_ids))
    return result


@pytest.mark.parametrize(
    "table_bytes", [2**27, 2], ids=["roomy tables", "saturated tables"]
)
def test_hits_match_brute_force(spark, monkeypatch, table_bytes):
    monkeypatch.setattr("daymark.llm.decontamination._WORDS_PER_BUILDER", 40)
    rng = random.Random(0)
    vocabulary = ["a", "B", "b", "É", "é", "42", "abcdefghij", "abcdefghik"]

    def make_text(min_words: int, max_words: int) -> str:
        return rng.choice([" ", ", ", "_", "\n"]).join(
            rng.choices(vocabulary, k=rng.randint(min_words, max_words))
        )

    texts = [make_text(0, 300) for _ in range(60)] + ["rare", ""]
    items = [(item_id, make_text(3, 12)) for item_id in range(25)] + [
        (100, "RARE!"),
        (101, "..."),
        (7, "42 42"),
    ]
    result = find_contamination(
        make_documents_df(spark, texts),
        make_corpus_df(spark, "benchmark", items),
        4,
        5,
        table_bytes,
    )
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == brute_force(
        texts, items, 4
    )


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = random_text(1, 13)
    halves = " ".join(item.split(" ")[:6]), " ".join(item.split(" ")[6:])
    docs = make_documents_df(
        spark,
        [
            f"{random_text(2, 247)} {item}",
            f"{item} {random_text(3, 248)}",
            *halves,
            None,
        ],
    )
    result = collect_by_id(
        find_contamination(docs, make_corpus_df(spark, "benchmark", [(1, item)])),
        "hits",
        "contaminated",
    )
    assert result == {
        0: ([(247, 260)], True),
        1: ([(0, 13)], False),
        2: ([], False),
        3: ([], False),
        4: ([], False),
    }


def test_handles_null_ids_duplicate_ids_and_extra_columns_in_both_inputs(spark):
    docs = make_corpus_df(
        spark, "documents", [(1, "x y z"), (1, "x y z"), (None, "x"), (2, "z")]
    )
    benchmark = make_corpus_df(
        spark, "benchmark", [(5, "x"), (5, "x"), (5, "y"), (None, "z"), (6, None)]
    )
    result = find_contamination(
        with_clashing_columns(docs), with_clashing_columns(benchmark)
    )
    assert collect_by_id(result, "hits", "item_ids") == {
        1: ([(0, 3)], ["5"]),
        2: ([(0, 1)], []),
    }


def test_shift_table_skips_most_positions_without_missing_matches():
    rng = np.random.default_rng(0)
    patterns = rng.integers(2**63, size=1300, dtype=np.uint64)
    text = rng.integers(2**63, size=50_000, dtype=np.uint64)
    match_offsets = np.arange(0, 49_000, 127)
    for index, start in enumerate(match_offsets):
        text[start : start + 13] = patterns[index % 100 * 13 :][:13]
    tables = WuManberTables.empty(len(patterns), 2**20)
    tables.add(patterns, np.arange(100) * 13, 13)
    assert tables.candidates(text, 13).tolist() == match_offsets.tolist()
    assert np.minimum(tables.shifts, 12).mean() > 10
    assert len(tables.unshifted(text, 13)) < 1.2 * len(match_offsets)


def test_tables_respect_memory_limit_regardless_of_benchmark_size():
    tables = WuManberTables.empty(10**12, 2**16)
    assert tables.shifts.nbytes + tables.occupied.nbytes == 2**16


def test_scans_documents_once_when_benchmark_exceeds_table_size(spark):
    items = [(item_id, random_text(item_id, 40)) for item_id in range(2000)]
    texts = [
        f"{random_text(5000 + doc_id, 30)} {items[doc_id * 50][1]}"
        for doc_id in range(40)
    ]
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(text):
        read_count.add(1)
        return text

    docs = make_documents_df(spark, texts).withColumn(
        "text", F.udf(count_reads, "string")("text")
    )
    result = find_contamination(
        docs, make_corpus_df(spark, "benchmark", items), table_bytes=2**16
    )
    assert collect_by_id(result, "hits", "item_ids") == {
        doc_id: ([(30, 70)], [str(doc_id * 50)]) for doc_id in range(40)
    }
    assert read_count.value == len(texts)


def test_handles_skew_from_passage_shared_by_most_documents_and_items(
    spark, as_if_huge
):
    preamble = random_text(1, 13)
    items = [(item_id, f"{preamble} question {item_id}") for item_id in range(12)]
    texts = [f"{doc_id} {preamble} and {preamble}" for doc_id in range(100)] + [
        random_text(2, 30)
    ]
    result = find_contamination(
        make_documents_df(spark, texts), make_corpus_df(spark, "benchmark", items)
    )
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == brute_force(
        texts, items, 13
    )
