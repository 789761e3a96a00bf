"""The notices here are made up for the tests, from the wording of the licenses. None applies to this file."""

import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import Phase, find, given, settings
from hypothesis import strategies as st

from daymark.llm import queries, queries_sql
from daymark.llm.license_signatures import (
    FAMILY,
    NAME,
    PERMISSIVE,
    SIGNATURES,
    TEXT,
    build_signatures,
)
from daymark.llm.licenses import Scanner, scan_licenses
from tests.llm.corpora import (
    ascii_lower,
    collect_by_id,
    make_edge_case_texts,
    random_text,
    make_corpus_df,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.test_queries import CORPORA, run_sql
from tests.support import assert_rows_equal, collect_multiset

SCANNER = Scanner()
BSD_OPENING = """Copyright (c) Nobody. All rights reserved. Redistribution and use in source and binary forms are
    permitted ... in the documentation and/or other materials provided with the distribution."""

NOTICES = {
    "Released under the MIT License.": ["mit"],
    " * Licensed under the Apache\n * License, Version 2.0 (the 'License');": [
        "apache-2"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2", "mit"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Homemade-1.0": ["unknown"],
    "Distributed under the Homemade Garden Licence": ["unknown"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License v3": ["lgpl-3"],
    "the GNU Affero General Public License as published by\n# the Free Software Foundation, either version 3": [
        "agpl-3"
    ],
    "It uses the GNU General Public Licence.": ["gpl"],
    "Dual: GPLv2+ or MPL 2.0": ["gpl-2", "mpl-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": ["cc-by-nc-nd"],
    "available under a Creative Commons Attribution-ShareAlike 4.0 International License": [
        "cc-by-sa"
    ],
    f"{BSD_OPENING} THIS SOFTWARE IS PROVIDED": ["bsd-2-clause"],
    f"{BSD_OPENING} 3. Neither the name of Nobody": ["bsd-3-clause"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© Personne. TOUS DROITS RÉSERVÉS.": ["all-rights-reserved"],
    "Unauthorised copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "Not licensed under the GNU General Public License v2, but under the ISC license": [
        "isc"
    ],
    "This photograph is not in the public domain.": [],
    "Er kam mit 0 Punkten. Submit license plates. It runs under Apache 2.4.": [],
    "A driving license, an Apache helicopter and artistic license under the stars": [],
}


def get_unsuppressed_labels(text: str, scanner: Scanner = SCANNER) -> list[str]:
    _, detections = scanner.scan(text.encode())
    return sorted(
        {
            detection.signature.label
            for detection in detections
            if not detection.suppressed_by
        }
        - {None}
    )


@cache
def examples() -> list[str]:
    """Generate one matching string for each signature."""
    fast_settings = settings(phases=[Phase.generate], database=None)
    alphabet = st.characters(
        categories=["Ll", "Nd"], max_codepoint=127, include_characters=" éÉ"
    )
    strategies = (
        st.from_regex(signature.pattern, fullmatch=True, alphabet=alphabet)
        for signature in SIGNATURES
    )
    return [find(strategy, bool, settings=fast_settings) for strategy in strategies]


def reference_scan(text: str) -> set[tuple]:
    """Scan by brute force: try every signature and resolve overlaps by pairwise comparison."""
    normalised = " ".join(
        ["", *re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)), ""]
    )
    candidates = [
        (
            -rule.evidence.priority,
            rule_index,
            frozenset(
                range(*(normalised.count(" ", 0, offset) for offset in match.span()))
            ),
        )
        for rule_index, rule in enumerate(SIGNATURES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised)
    ]

    def is_subsumed(candidate: tuple, other: tuple) -> bool:
        return (
            other[:2] < candidate[:2]
            if candidate[2] == other[2]
            else candidate[2] < other[2] and other[0] <= candidate[0]
        )

    unsuppressed = []
    for candidate in sorted(candidates):
        overlaps_higher_priority = any(
            other[0] < candidate[0] and other[2] & candidate[2]
            for other in unsuppressed
        )
        if not overlaps_higher_priority and not any(
            is_subsumed(candidate, other) for other in candidates
        ):
            unsuppressed.append(candidate)
    return {
        (
            candidate[1],
            min(candidate[2]),
            max(candidate[2]) + 1,
            candidate in unsuppressed,
        )
        for candidate in candidates
    }


@pytest.mark.parametrize("notice", NOTICES)
def test_notice_gets_most_specific_label(notice):
    assert (
        get_unsuppressed_labels(f"{random_text(1, 30)}\n{notice}\n{random_text(2, 30)}")
        == NOTICES[notice]
    )


def test_every_signature_passes_prefilter_and_yields_its_label():
    assert len({signature.name for signature in SIGNATURES}) == len(SIGNATURES) > 200
    for signature, example in zip(SIGNATURES, examples()):
        assert signature in [
            detection.signature for detection in SCANNER.scan(example.encode())[1]
        ]
        assert get_unsuppressed_labels(example) == (
            [signature.label] if signature.label else []
        ), example


@settings(deadline=None, max_examples=300)
@given(st.data())
def test_scanner_matches_brute_force(data):
    phrases = st.sampled_from([*examples(), *NOTICES]).map(str.split)
    fragments = st.tuples(phrases, st.integers(0, 2), st.integers(1, 40)).map(
        lambda args: args[0][args[1] : args[2]]
    )
    text = " ".join(
        word for words in data.draw(st.lists(fragments, max_size=12)) for word in words
    )
    actual = {
        (detection.place, detection.start, detection.end, not detection.suppressed_by)
        for detection in SCANNER.scan(text.encode())[1]
    }
    assert actual == reference_scan(text)


def test_overlaps_are_resolved_by_containment_priority_and_rule_order():
    rules = dict(
        first=(NAME, "b c"),
        tied=(NAME, "b c"),
        longer=(NAME, "b c d"),
        beside=(NAME, "x b"),
    )
    rules |= dict(weaker=(FAMILY, "a b c"), stronger=(TEXT, "y b"))
    scanner = Scanner(
        [
            build_signatures(name, PERMISSIVE, (evidence, "b", pattern))[0]
            for name, (evidence, pattern) in rules.items()
        ]
    )
    expected = {
        "a b c": ["first"],
        "b c d": ["longer"],
        "x b c": ["beside", "first"],
        "y b c d": ["stronger"],
    }
    assert {
        text: get_unsuppressed_labels(text, scanner) for text in expected
    } == expected


def test_detections_include_matched_words_and_suppressing_rule(spark):
    [row] = scan_licenses(
        make_corpus_df(spark, "documents", [(1, "Été: CC BY-SA!")])
    ).collect()
    assert [
        (detection.start, detection.end, detection.words, detection.suppressed_by)
        for detection in row.detections
    ] == [
        (1, 4, "cc by sa", None),
        (1, 3, "cc by", row.detections[0].rule),
    ]


def test_handles_edge_cases_duplicate_rows_and_extra_columns(spark):
    multi_license_text = "MIT license; images CC-BY-NC"
    long_text = f"{random_text(3, 100_000)} " + "under the MIT license " * 20_000
    rows = [
        (None, multi_license_text),
        (1, multi_license_text),
        (1, multi_license_text),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    docs = with_clashing_columns(
        make_corpus_df(spark, "documents", rows)
    ).withColumnsRenamed(dict(size="labels", run="detections"))
    result_df = scan_licenses(docs).selectExpr(
        "doc_id", "n_words", "array_join(labels, ' ')", "terms", "score", "hash"
    )
    expected = [
        (doc_id, 6, "cc-by-nc mit", "non-commercial", 0.85) for doc_id in (None, 1, 1)
    ]
    expected += [
        (2, 0, "", None, 0),
        (3, 0, "", None, 0),
        (4, 180_000, "mit", "permissive", 0.85),
    ]
    assert collect_multiset(result_df) == Counter((*row, "extra") for row in expected)


def test_suppressed_core_notice_retains_position_and_label(spark, tmp_path):
    texts = [
        "CC BY-NC-SA, cc by nc",
        "not released under the MIT license",
        "under the MIT licence",
        "écc by nc",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        dict(documents=list(enumerate([*texts, *NOTICES, *make_edge_case_texts()]))),
    )
    result_df = queries.license_findings(spark, corpus_dir)
    assert_rows_equal(
        result_df.drop("labels", "score", "terms"),
        run_sql(queries_sql.CORE_LICENSE_NOTICES, corpus_dir),
    )
    assert collect_by_id(result_df.filter("doc_id < 4"), "labels") == {
        0: "cc-by-nc,cc-by-nc-sa",
        1: "mit",
        2: "mit",
        3: "",
    }


@pytest.mark.parametrize("corpus", CORPORA)
def test_core_notices_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    result_df = queries.license_findings(spark, corpus_dir).drop(
        "labels", "score", "terms"
    )
    assert_rows_equal(result_df, run_sql(queries_sql.CORE_LICENSE_NOTICES, corpus_dir))
