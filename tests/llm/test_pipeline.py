from collections import Counter

import pytest

import corpus_pipeline
from daymark.llm.documents import DOCUMENT_COLUMNS, read_corpus
from daymark.llm.queries_sql import BENCHMARK_OVERLAP, NEAR_DUPLICATE_GROUPS
from daymark.storage.scratch import materialize
from tests.llm.corpora import (
    replace_random_words,
    odd_corpus,
    random_text,
    make_corpus_df,
    with_clashing_columns,
    split_words,
    write_corpus,
)
from tests.llm.test_queries import run_sql
from tests.support import collect_multiset


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (doc_id, random_text(doc_id, 100), "xx", "abc"[doc_id % 3], 1)
        for doc_id in range(60)
    ]
    dirty_rows = [
        (100, "1234 5678 !!!", "xx", "a", 1),
        (101, None, None, None, None),
        (102, clean_rows[0][1], "xx", "a", 1),
        (103, replace_random_words(clean_rows[1][1], 0, 1), "xx", "a", 1),
        (104, f"{random_text(104, 80)} {random_text(999, 20)}", "xx", "a", 1),
        (105, random_text(105, 100), None, "c", 1),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        dict(documents=clean_rows + dirty_rows, benchmark=[(1, random_text(999, 30))]),
    )
    docs = read_corpus(spark, corpus_dir, "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, corpus_dir), name)
        outputs.append(docs.collect())

    ids_by_stage = [{row.doc_id for row in rows} for rows in outputs]
    assert [ids - set(range(60)) for ids in ids_by_stage[:3]] == [
        {102, 103, 104, 105},
        {104, 105},
        {105},
    ]
    assert ids_by_stage[2] >= set(range(60)) and {row.lang for row in outputs[0]} == {
        "xx"
    }
    mixed, sharded = outputs[3:]
    assert Counter(row.source for row in mixed for _ in split_words(row.text)) == dict(
        a=1017, b=2033, c=3050
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row[:5] for row in sharded) == Counter(map(tuple, mixed))
    assert {row.shard for row in sharded} == set(range(16))


EDGE_CASE_ROWS = odd_corpus()["documents"]
INPUT_ROWS = [
    *EDGE_CASE_ROWS,
    *EDGE_CASE_ROWS[10:20],
    (None, "no id", "en", None, None),
]


@pytest.fixture
def on_odd_rows(spark, odd_corpus_dir):
    """Return a function that runs a stage on edge-case and duplicate rows with extra columns and collects the output."""

    def run_stage(stage, rows: list[tuple] = INPUT_ROWS) -> Counter:
        result = stage(
            spark,
            with_clashing_columns(make_corpus_df(spark, "documents", rows)),
            odd_corpus_dir,
        )
        assert (
            result.columns[:5] == DOCUMENT_COLUMNS and "position" not in result.columns
        )
        return collect_multiset(result.select(DOCUMENT_COLUMNS))

    return run_stage


def test_language_filter_keeps_all_rows_with_letters_in_monolingual_corpus(on_odd_rows):
    rows = [
        (doc_id, text, lang and "xx", *rest) for doc_id, text, lang, *rest in INPUT_ROWS
    ]
    expected = [
        (doc_id, text, "xx", *rest)
        for doc_id, text, _, *rest in rows
        if any(map(str.isalpha, text or ""))
    ]
    assert on_odd_rows(corpus_pipeline.keep_known_languages, rows) == Counter(expected)
    multilingual_result = on_odd_rows(corpus_pipeline.keep_known_languages)
    assert multilingual_result and {row[:2] for row in multilingual_result} <= {
        row[:2] for row in expected
    }


@pytest.mark.parametrize(
    ("stage", "sql", "stays"),
    [
        (
            corpus_pipeline.drop_near_duplicates,
            NEAR_DUPLICATE_GROUPS,
            "doc_id = component_id",
        ),
        (corpus_pipeline.drop_contaminated, BENCHMARK_OVERLAP, "NOT contaminated"),
    ],
    ids=["near duplicates", "contaminated"],
)
def test_filter_stage_keeps_each_valid_document_once(
    on_odd_rows, odd_corpus_dir, stage, sql, stays
):
    valid_ids = run_sql(f"FROM ({sql}) WHERE {stays}", odd_corpus_dir)[
        "doc_id"
    ].to_pylist()
    assert len(valid_ids) < len(EDGE_CASE_ROWS) and on_odd_rows(stage) == Counter(
        row for row in EDGE_CASE_ROWS if row[0] in valid_ids
    )


def test_mixing_preserves_total_word_count_and_uses_only_input_words(on_odd_rows):
    input_by_id = {row[0]: row for row in EDGE_CASE_ROWS}
    total_words = 0
    for doc_id, text, lang, source, n_chars in on_odd_rows(
        corpus_pipeline.mix_sources
    ).elements():
        assert (
            Counter()
            < Counter(split_words(text))
            <= Counter(split_words(input_by_id[doc_id][1]))
        )
        assert (lang, source, n_chars) == (*input_by_id[doc_id][2:4], len(text))
        total_words += len(split_words(text))
    assert total_words == pytest.approx(
        sum(len(split_words(row[1])) for row in EDGE_CASE_ROWS), abs=2
    )


def test_sharding_preserves_edge_case_rows(on_odd_rows):
    assert on_odd_rows(corpus_pipeline.shard) == Counter(INPUT_ROWS)


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    result = corpus_pipeline.run(spark, empty_corpus_dir)
    assert (
        result.columns == [*DOCUMENT_COLUMNS, "curve_index", "shard", "slot"]
        and result.isEmpty()
    )
