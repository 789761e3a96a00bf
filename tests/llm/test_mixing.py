import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymark.llm.mixing import Mix, capped_targets, permute
from daymark.llm.queries import cycling_weights
from tests.llm.corpora import (
    collect_by_id,
    make_corpus_df,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_multiset


def corpus() -> list[tuple]:
    """Build documents of unique words prefixed with their doc ID, including an oversized, a tiny and an empty source."""
    rng = random.Random(0)
    sources = ["big"] * 120 + ["mid"] * 50 + [None] * 30 + ["tiny", "Zero"]
    sizes = [
        0 if source == "Zero" else rng.choice([1, 7, 30, 150]) for source in sources
    ]
    return [
        (
            doc_id,
            "\n".join(f"{doc_id}:{word_index}" for word_index in range(size)),
            "en",
            source,
        )
        for doc_id, (source, size) in enumerate(zip(sources, sizes))
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return make_corpus_df(spark, "documents", corpus())


@pytest.fixture(scope="module")
def mix(docs):
    return Mix.of(docs, cycling_weights, block_tokens=16, shard_slots=10)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), max_size=8))
def test_capped_targets_match_iterative_redistribution(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    capped = set()
    while True:
        budget = sum(sizes) - sum(3 * sizes[i] for i in capped)
        uncapped_weight = sum(weights) - sum(weights[i] for i in capped)
        expected = [
            3 * sizes[i] if i in capped else Fraction(budget * w, uncapped_weight)
            for i, w in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if expected[i] > 3 * size}
        ):
            break
        capped |= over_cap
    assert capped_targets(sizes, weights, Fraction(sum(sizes)), 3) == expected


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 1000])
def test_permute_returns_key_dependent_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (11, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or (first == second).mean() < 0.1


def test_sources_meet_targets_within_repetition_cap(mix):
    usage = mix.usage().collect()
    tokens_by_source = Counter()
    for row in usage:
        tokens_by_source[row.source] += row.taken
        assert (
            row.size * (row.target // max(row.source_size, 1))
            <= row.taken
            <= 3 * row.size
        )
    assert tokens_by_source == {row.source: round(row.target) for row in usage}
    assert (
        tokens_by_source["tiny"]
        == 3 * next(row.size for row in usage if row.source == "tiny")
        and tokens_by_source["Zero"] == 0
    )
    assert tokens_by_source["mid"] / tokens_by_source["big"] == pytest.approx(
        3 / 2, abs=0.01
    )


def test_token_counts_match_across_blocks_documents_and_usage(docs, mix):
    blocks = mix.blocks(docs).collect()
    tokens = Counter(token for block in blocks for token in block.tokens)
    assert tokens == Counter(
        word for row in mix.documents(docs).collect() for word in split_words(row.text)
    )
    assert Counter(int(token.split(":")[0]) for token in tokens.elements()) == +Counter(
        collect_by_id(mix.usage(), "taken")
    )
    assert max(tokens.values()) == 3
    assert sum(len(block.tokens) != 16 for block in blocks) <= 3 * 5


def test_shards_are_balanced_and_interleave_sources(mix):
    slots = mix.slots.collect()
    counts = Counter(slot.shard for slot in slots)
    expected = [
        (shard, slot) for shard in range(len(counts)) for slot in range(counts[shard])
    ]
    assert sorted((slot.shard, slot.slot) for slot in slots) == expected
    assert len(counts) > 32 and set(counts.values()) <= {9, 10, 11}
    assert len({(slot.shard, slot.source_no) for slot in slots}) > 2.5 * len(counts)


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    same_seed, other_seed = (
        Mix.of(docs.repartition(3), cycling_weights, 1, 3, 16, 10, seed)
        for seed in (0, 1)
    )
    assert (
        collect_multiset(same_seed.spans())
        == collect_multiset(mix.spans())
        != collect_multiset(other_seed.spans())
    )


def test_handles_duplicates_nulls_extra_columns_and_unweighted_sources(spark):
    rows = [(1, "a  b", "en", "web")] * 2 + [
        (None, "c", "en", "web"),
        (2, None, "en", "web"),
        (3, "d e", None, "spam"),
    ]
    docs = with_clashing_columns(make_corpus_df(spark, "documents", rows))
    mix = Mix.of(docs, {"web": 0.5})
    assert collect_by_id(mix.usage(), "size", "taken") == {
        1: (2, 4),
        2: (0, 0),
        3: (2, 0),
    }
    assert collect_multiset(mix.documents(docs, "size")) == {(1, "a  b", "extra"): 2}
