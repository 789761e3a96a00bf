import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymark.llm import jaccard
from daymark.llm.jaccard import JaccardJoin
from daymark.llm.tiles import local_components
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
    make_corpus_df,
    with_clashing_columns,
    split_words,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(texts: list, width: int, threshold: str) -> tuple[dict, dict]:
    """Return similar pairs and each document's shingle count and connected component.

    Pairs include only the first document of each distinct shingle set.
    """
    shingle_sets = [shingles(text, width) for text in texts]
    labels = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    pairs = {}
    for left, right in combinations(
        sorted({label for label in labels if shingle_sets[label]}), 2
    ):
        similarity = Fraction(
            len(shingle_sets[left] & shingle_sets[right]),
            len(shingle_sets[left] | shingle_sets[right]),
        )
        if similarity >= Fraction(threshold):
            pairs[left, right] = float(similarity)
    for left, right in pairs:
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = [min_label if label == max_label else label for label in labels]
    return pairs, {
        doc_id: (len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    }


def make_overlapping_texts() -> list[str | None]:
    """Generate near-duplicates around the threshold, a chain of overlapping texts, mixes of shared passages and unrelated texts."""
    rng = random.Random(0)
    original = random_text(1, 120)
    chain_words = random_text(2, 400).split(" ")
    passages = [random_text(seed, 25) for seed in range(10, 16)]
    texts = [
        *(replace_random_words(original, seed, seed % 5) for seed in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(rng.sample(passages, rng.randint(1, 6))) for _ in range(80)),
        *(f"{passages[0]} {random_text(seed, 30)}" for seed in range(100, 140)),
        *(None, "", " ", "tiny text", "Tiny\nTEXT", "tiny"),
    ]
    rng.shuffle(texts)
    return texts


def make_templated_texts(count: int) -> list[str]:
    """Generate texts from one template with twelve fields of four possible values each.

    Every third text copies the previous one with three fields resampled.
    """
    rng, clauses, texts, values = (
        random.Random(0),
        [random_text(seed, 7) for seed in range(13)],
        [],
        [],
    )
    for doc_id in range(count):
        resampled_fields = rng.sample(range(12), 3) if doc_id % 3 == 2 else range(12)
        values = [
            rng.randrange(4) if field in resampled_fields else values[field]
            for field in range(12)
        ]
        body = " ".join(
            f"{clause} value{value}" for clause, value in zip(clauses, values)
        )
        texts.append(f"{body} {clauses[12]}" + f" ref{doc_id}" * (doc_id % 5 == 0))
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "sizing"),
    [
        (5, "0.8", {}),
        (5, "0.8", dict(block_rows=8, bucket_entries=200)),
        (2, "0.5", dict(block_rows=32)),
    ],
    ids=["defaults", "hot shingles and small blocks", "loose"],
)
def test_pairs_and_components_match_brute_force(spark, width, threshold, sizing):
    texts = make_overlapping_texts()
    expected_pairs, expected_components = brute_force(texts, width, threshold)
    join = JaccardJoin.of(
        make_documents_df(spark, texts), width, float(threshold), **sizing
    )
    assert sorted(
        ((left, right), similarity)
        for left, right, similarity in join.pairs().collect()
    ) == sorted(expected_pairs.items())
    assert (
        collect_by_id(join.components(), "n_shingles", "component_id")
        == expected_components
    )


def test_templated_text_pairs_match_brute_force(spark):
    texts = make_templated_texts(450)
    expected_pairs, _ = brute_force(texts, 5, "0.8")
    actual = (
        JaccardJoin.of(make_documents_df(spark, texts), block_rows=8).pairs().collect()
    )
    assert sorted(
        ((left, right), similarity) for left, right, similarity in actual
    ) == sorted(expected_pairs.items())
    assert 50 < len(expected_pairs) < 150


def test_components_match_brute_force_with_cell_partitioning(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_COPIES_PER_ENTRY", 0)
    texts = make_overlapping_texts() + make_templated_texts(90)
    result_df = JaccardJoin.of(
        make_documents_df(spark, texts), block_rows=8
    ).components()
    assert (
        collect_by_id(result_df, "n_shingles", "component_id")
        == brute_force(texts, 5, "0.8")[1]
    )


def test_tiling_prunes_most_pairs_of_templated_texts_with_hot_shingles(spark):
    join = JaccardJoin.of(
        make_documents_df(spark, make_templated_texts(3000)),
        block_rows=8,
        bucket_entries=4000,
    )
    left_size = F.size("ours")
    right_size = F.size("theirs")
    n_pairs = F.when(
        F.col("theirs").isNull(), left_size * (left_size - 1) / 2
    ).otherwise(left_size * right_size)
    tiles = join._tiles(join.matrix.withColumn("centre", F.lit(None).cast("bigint")))
    assert tiles.agg(F.sum(n_pairs)).first()[0] < 0.1 * 3000**2 / 2


def test_splitting_hot_keys_preserves_components(spark, as_if_huge):
    texts = make_overlapping_texts() + [random_text(1, 120)] * 150
    result_df = JaccardJoin.of(
        make_documents_df(spark, texts), block_rows=16
    ).components()
    assert (
        collect_by_id(result_df, "n_shingles", "component_id")
        == brute_force(texts, 5, "0.8")[1]
    )


def test_hot_shingles_over_broadcast_limit_fall_back_to_join(spark, monkeypatch):
    docs = make_documents_df(spark, make_overlapping_texts())
    expected = collect_by_id(
        JaccardJoin.of(docs, bucket_entries=200).matrix, "columns", "weights"
    )
    monkeypatch.setattr("daymark.llm.incidence._SENT_HOT_SHINGLES", 3)
    assert (
        collect_by_id(
            JaccardJoin.of(docs, bucket_entries=200).matrix, "columns", "weights"
        )
        == expected
    )


def test_threshold_is_inclusive(spark):
    first = random_text(1, 104).split(" ")
    second = random_text(2, 104).split(" ")
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    assert JaccardJoin.of(make_documents_df(spark, texts)).pairs().collect() == [
        (0, 1, 0.8)
    ]


def test_near_duplicate_cluster_with_near_misses_needs_few_tiles(spark, monkeypatch):
    recorded_counts = []
    find_block_pairs = jaccard._meeting_blocks

    def spy_block_pairs(bounds):
        block_pairs = find_block_pairs(bounds)
        recorded_counts.append(
            (bounds.select("block").distinct().count(), block_pairs.count())
        )
        return block_pairs

    monkeypatch.setattr(jaccard, "_meeting_blocks", spy_block_pairs)
    original = random_text(1, 200)
    near_duplicates = [
        replace_random_words(original, seed, 1) + f" copy{seed}" for seed in range(600)
    ]
    near_misses = [
        f"{random_text(seed, 28)} {original.split(' ', 28)[-1]}"
        for seed in range(600, 900)
    ]
    actual = collect_by_id(
        JaccardJoin.of(
            make_documents_df(spark, near_duplicates + near_misses), block_rows=16
        ).components(),
        "component_id",
    )
    assert actual == {doc_id: 0 if doc_id < 600 else doc_id for doc_id in range(900)}
    [(n_blocks, n_block_pairs)] = recorded_counts
    assert n_blocks > 50 and n_block_pairs < 10


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    text = random_text(1, 30)
    docs = make_corpus_df(
        spark,
        "documents",
        [(5, text), (5, text), (5, None), (None, text), (7, text), (8, None)],
    )
    result_df = JaccardJoin.of(with_clashing_columns(docs)).components()
    assert collect_by_id(result_df, "n_shingles", "component_id") == {
        5: (26, 5),
        7: (26, 5),
        8: (0, 8),
    }


def test_local_components_follow_long_chains():
    chain = np.random.default_rng(0).permutation(1000)
    ids, labels = local_components(
        np.append(chain[:-1], 2001), np.append(chain[1:], 2000)
    )
    assert dict(zip(ids, labels)) == dict.fromkeys(range(1000), 0) | {
        2000: 2000,
        2001: 2000,
    }


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin.of(make_documents_df(spark, []), threshold=0)
