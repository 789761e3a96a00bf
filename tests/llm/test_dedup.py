"""Exact, line and passage deduplication."""

import random
from collections import Counter

import numpy as np
import pytest

from daymark.llm.exact_dedup import document_identities, find_exact_duplicates
from daymark.llm.line_dedup import apply_keep_bitmaps, keep_bitmaps
from daymark.llm.relays import group_digests
from daymark.llm.substring_dedup import CountMinConfig, remove_repeated_passages
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_text,
    make_corpus_df,
    with_clashing_columns,
    split_words,
)

BOILERPLATE_LINE = "this line is long enough to count"


def test_exact_dedup_groups_only_identical_texts(spark, any_size):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(400)] + [
        "abababé"
    ] * 200
    expected = {
        doc_id: (texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(
            find_exact_duplicates(make_documents_df(spark, texts), block_bytes=2),
            "keep_id",
            "group_size",
        )
        == expected
    )


def test_document_identities_are_independent_of_row_order(spark):
    texts = {doc_id: random_text(doc_id % 7, 5) for doc_id in range(30)}
    forward_df, reversed_df = (
        make_documents_df(spark, dict(items))
        for items in (texts.items(), reversed(texts.items()))
    )
    identities = [
        collect_by_id(document_identities(docs, 32), "level", "name")
        for docs in (forward_df, reversed_df)
    ]
    assert identities[0] == identities[1]


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ["a b", "a\t\n b", " a b", "A b", None, "", "a b"])
    )
    assert collect_by_id(result_df, "keep_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
    }


def test_boilerplate_line_is_kept_only_in_last_document(spark):
    docs = make_documents_df(
        spark,
        [
            f"{BOILERPLATE_LINE}\nown line {doc_id}\n {BOILERPLATE_LINE.upper()}"
            for doc_id in range(300)
        ],
    )
    texts = collect_by_id(apply_keep_bitmaps(docs, keep_bitmaps(docs)), "text")
    assert (
        texts.pop(299)
        == f"{BOILERPLATE_LINE}\nown line 299\n {BOILERPLATE_LINE.upper()}"
    )
    assert texts == {doc_id: f"own line {doc_id}" for doc_id in range(299)}


def test_line_dedup_requires_three_documents_and_twenty_code_points(spark):
    in_two_docs = "\n".join([BOILERPLATE_LINE] * 5)
    too_short = "é" * 19
    long_enough = "😀" * 20
    docs = make_documents_df(
        spark,
        [
            f"{in_two_docs}\n{too_short}\n{long_enough}",
            f"{in_two_docs}\n{too_short}\n{long_enough}",
            f"{too_short}  \n{long_enough}",
        ],
    )
    assert collect_by_id(apply_keep_bitmaps(docs, keep_bitmaps(docs)), "n_dropped") == {
        0: 1,
        1: 1,
        2: 0,
    }


def test_bitmaps_omit_groups_with_no_dropped_lines(spark):
    lines = ["x"] * 200
    lines[0] = lines[191] = BOILERPLATE_LINE
    docs = make_documents_df(
        spark, ["\n".join(lines), BOILERPLATE_LINE, BOILERPLATE_LINE]
    )
    bitmaps = keep_bitmaps(docs)
    assert collect_by_id(bitmaps, "keep") == {0: {0: ~1, 2: 2**63 - 1}, 1: {0: ~1}}
    assert collect_by_id(apply_keep_bitmaps(docs, bitmaps), "text") == {
        0: "\n".join(["x"] * 198),
        1: "",
        2: BOILERPLATE_LINE,
    }


def reference_remove_repeats(texts: list, window: int) -> dict[int, tuple[str, int]]:
    tokenized = [split_words(text) for text in texts]
    ngrams = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    result = {}
    for doc_id, words in enumerate(tokenized):
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams[doc_id])
            if counts[ngram] > 1
            for offset in range(window)
        }
        result[doc_id] = (
            " ".join(word for pos, word in enumerate(words) if pos not in removed),
            len(removed),
        )
    return result


@pytest.mark.parametrize(
    "sketch",
    [CountMinConfig(), CountMinConfig(width=4, depth=1)],
    ids=["roomy", "saturated"],
)
def test_passage_removal_matches_brute_force_for_any_sketch_size(spark, sketch):
    rng = random.Random(0)
    vocabulary = ["a", "A", "é", "abcdefgh", "abcdefghi", "abcdefghij" * 3]
    texts = [
        rng.choice(" \t\n").join(rng.choices(vocabulary, k=rng.randint(0, 40)))
        for _ in range(200)
    ] + [None]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), window=6, sketch=sketch, part_bytes=1000
    )
    expected = reference_remove_repeats(texts, 6)
    assert collect_by_id(result_df, "text", "n_removed") == expected
    assert 20 < sum(n_removed > 0 for _, n_removed in expected.values()) < 180


@pytest.mark.parametrize("fan_out", [7, 4], ids=["one level", "two levels"])
def test_passage_removal_with_relays_matches_brute_force(spark, fan_out):
    notice = random_text(0, 9)
    texts = [
        f"{random_text(seed, 20)} {random_text(1000 + seed // 2, seed % 12)} {notice * (seed % 3)}"
        for seed in range(1, 200)
    ]
    texts += [None, "", "too short"]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts),
        6,
        CountMinConfig(width=256),
        part_bytes=800,
        fan_out=fan_out,
    )
    assert collect_by_id(result_df, "text", "n_removed") == reference_remove_repeats(
        texts, 6
    )


def test_relays_handle_no_duplicate_candidates(spark):
    texts = [random_text(1, 40), None]
    result_df = remove_repeated_passages(make_documents_df(spark, texts), fan_out=3)
    assert collect_by_id(result_df, "text", "n_removed") == reference_remove_repeats(
        texts, 35
    )


def test_removed_passages_are_reported_as_spans(spark):
    passage = random_text(1, 35)
    too_short = random_text(2, 34)
    docs = make_documents_df(
        spark, [f"before {passage} between {passage} {too_short}", f"other {too_short}"]
    )
    assert collect_by_id(remove_repeated_passages(docs), "removed") == {
        0: [(1, 36), (37, 72)],
        1: [],
    }


def test_sketch_never_underestimates_and_filters_most_singletons():
    keys = np.random.default_rng(0).integers(2**32, size=20_000).astype(np.uint32)
    keys = np.append(keys, keys[:1000])
    estimates = CountMinConfig(width=2**17).estimate(keys, np.ones(len(keys), np.uint8))
    assert estimates.min() == 1 and estimates[:1000].min() == 2
    assert (estimates[1000:20_000] > 1).mean() < 0.02


def test_group_digests_compares_high_and_low_bits():
    high = np.array([7, 7, 7, 7, 1], np.uint64)
    low = np.array([1, 2, 1, 2, 1], np.uint64)
    order, offsets = group_digests(high, low)
    assert [sorted(group) for group in np.split(order, offsets[1:-1])] == [
        [4],
        [0, 2],
        [1, 3],
    ]


def test_duplicate_ids_count_as_one_document_and_extra_columns_are_ignored(spark):
    text = f"{BOILERPLATE_LINE}\n{random_text(1, 40)}"
    docs = with_clashing_columns(
        make_corpus_df(
            spark,
            "documents",
            [(1, text)] * 3 + [(None, text), (2, "a"), (2, "b"), (3, None)],
        )
    )
    assert collect_by_id(find_exact_duplicates(docs), "group_size") == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert collect_by_id(apply_keep_bitmaps(docs, keep_bitmaps(docs)), "text") == {
        1: text,
        2: "b",
        3: "",
    }
    assert collect_by_id(remove_repeated_passages(docs), "text") == {
        1: text.replace("\n", " "),
        2: "b",
        3: "",
    }
