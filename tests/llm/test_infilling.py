"""All texts here are made up for the tests."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymark.llm.infilling import (
    CHARACTER,
    LINE,
    Infilling,
    Sample,
    fill_in_middle,
    restore_text,
    rotate,
)
from daymark.llm.queries import INFILLING
from tests.llm.corpora import (
    make_edge_case_texts,
    make_corpus_df,
    with_clashing_columns,
)
from tests.support import collect_multiset

UNIT_PATTERNS = {LINE: r"[^\n]*\n|[^\n]+", CHARACTER: r"(?s)."}
FRAGMENTS = ["\n", "\r\n", "<", "<P", "<M", "S>", ">", "<S>", "é", "😀", "\x00", "word"]


def reference_infill(infilling: Infilling, doc_id: int | None, text: str) -> tuple:
    units = re.findall(UNIT_PATTERNS[infilling.unit], text)
    digest = sha256(f"{infilling.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or draws[2] % 100 >= infilling.rate
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:low])
    middle = "".join(units[low:high])
    suffix = "".join(units[high:])
    if draws[3] % 100 < infilling.suffix_first_rate:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    st.integers(),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_rearrange_matches_reference_and_round_trips(text, doc_id, unit):
    infilling = Infilling(seed=3, rate=90, unit=unit)
    sample = infilling.rearrange(doc_id, text.encode())
    assert (*sample[:-1], sample.rearranged.decode()) == reference_infill(
        infilling, doc_id, text
    )
    assert infilling.restore(sample.rearranged, sample.form).decode() == text


@pytest.mark.parametrize(
    ("start", "pivot"), [(0, 0), (0, 1), (7, 2**17 + 8), (2**16, 599_999), (5, 600_000)]
)
def test_rotate_swaps_blocks_larger_than_scratch_buffer(start, pivot):
    data = b"".join(number.to_bytes(3, "big") for number in range(200_000))
    buffer = bytearray(data)
    rotate(buffer, start, pivot)
    assert buffer == data[:start] + data[pivot:] + data[start:pivot]


def test_formats_match_configured_rates_and_split_points_vary_by_seed():
    text = b"line\n" * 50
    samples = [
        Infilling(rate=60, suffix_first_rate=25).rearrange(doc_id, text)
        for doc_id in range(4000)
    ]
    proportions = {
        form: count / len(samples)
        for form, count in Counter(sample.form for sample in samples).items()
    }
    assert proportions == pytest.approx(dict(plain=0.4, psm=0.45, spm=0.15), abs=0.03)
    assert (
        len(
            {
                Infilling(seed, rate=100).rearrange(1, text).prefix_chars
                for seed in range(20)
            }
        )
        > 10
    )


def test_supports_custom_sentinel_tokens():
    infilling = Infilling(
        rate=100,
        prefix=b"<|fim_prefix|>",
        middle=b"<|mid|>",
        suffix="<▁suffix>".encode(),
    )
    for doc_id in range(20):
        sample = infilling.rearrange(doc_id, text := b"a <P>\nb <|\nmid|>\n\xff")
        assert (
            sample.form != "plain"
            and infilling.restore(sample.rearranged, sample.form) == text
        )


@pytest.mark.parametrize(
    "choice",
    [dict(prefix=b"@@"), dict(middle=b"<P>"), dict(suffix=b""), dict(unit="page")],
)
def test_rejects_ambiguous_sentinels_and_unknown_units(choice):
    with pytest.raises(ValueError):
        Infilling(**choice)


def test_handles_edge_cases_duplicate_rows_and_extra_columns(spark):
    texts = [*make_edge_case_texts(), "has <M> in it\n", "é\n" * 200_000]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (5, "another\ntext"),
        (None, "no\nid"),
        (-(2**63), "a\nb\n"),
    ]
    docs = with_clashing_columns(
        make_corpus_df(spark, "documents", rows)
    ).withColumnsRenamed({"size": "form", "count": "units"})
    samples = fill_in_middle(docs, INFILLING)
    result_df = samples.select(
        "doc_id", *Sample._fields, restore_text(INFILLING), "hash"
    )
    expected = (
        (doc_id, *reference_infill(INFILLING, doc_id, text or ""), text or "", "extra")
        for doc_id, text in rows
    )
    assert collect_multiset(result_df) == Counter(expected)
    assert fill_in_middle(docs.limit(0), INFILLING).collect() == []
