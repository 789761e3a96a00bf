import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pytest

from daymark.llm import queries, queries_sql
from daymark.llm.chat import format_conversations
from daymark.llm.documents import CORPUS_TYPES, deduplicate_by_id, read_corpus
from daymark.llm.mixing import Mix, capped_targets
from tests.llm.corpora import ascii_lower, collect_by_id, make_corpus_df, split_words
from tests.support import assert_rows_equal

CORPORA = ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"]
QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.shared_line_removal,
    queries.repeated_passage_removal,
    queries.exact_duplicate_groups,
    queries.benchmark_overlap,
    queries.infilling_samples,
]
QUERIES_WITHOUT_SQL = {
    queries.page_texts: "pages",
    queries.shard_assignment: "documents",
    queries.source_mix_usage: "documents",
    queries.language_predictions: "documents",
}


def run_sql(sql: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORPUS_TYPES:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_rows_equal(
        query(spark, corpus_dir),
        run_sql(getattr(queries_sql, query.__name__.upper()), corpus_dir),
    )


@pytest.mark.parametrize("corpus", CORPORA)
def test_conversation_digests_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    digests = queries.conversation_digests(
        read_corpus(spark, corpus_dir, "conversations")
    )
    assert_rows_equal(
        digests.drop("formatted_chars"),
        run_sql(queries_sql.CONVERSATION_DIGESTS, corpus_dir),
    )


@pytest.mark.parametrize("corpus", CORPORA[1:])
@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_returns_one_row_per_input_row(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    input_rows = read_corpus(spark, corpus_dir, QUERIES_WITHOUT_SQL[query]).collect()
    assert sorted(row[0] for row in query(spark, corpus_dir).collect()) == sorted(
        row[0] for row in input_rows
    )


def collect_documents(spark, corpus_dir: str) -> list:
    return read_corpus(spark, corpus_dir, "documents").fillna({"text": ""}).collect()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("corpus", CORPORA[:2])
def test_shared_line_removal_matches_python_reference(spark, request, corpus):
    def normalise(line: str) -> str:
        return ascii_lower(line.strip(string.whitespace))

    corpus_dir = request.getfixturevalue(corpus)
    ids_by_line = defaultdict(set)
    expected = {}
    lines_by_id = {
        doc.doc_id: doc.text.split("\n") for doc in collect_documents(spark, corpus_dir)
    }
    for doc_id, line in (
        (doc_id, line)
        for doc_id in lines_by_id
        for line in lines_by_id[doc_id]
        if len(normalise(line)) >= 20
    ):
        ids_by_line[normalise(line)].add(doc_id)
    for doc_id, lines in lines_by_id.items():
        retained = [
            line
            for line in lines
            if len(ids_by_line[normalise(line)]) < 3
            or max(ids_by_line[normalise(line)]) == doc_id
        ]
        expected[doc_id] = (
            len(lines),
            len(lines) - len(retained),
            digest("\n".join(retained)),
        )
    assert (
        collect_by_id(
            queries.shared_line_removal(spark, corpus_dir),
            "n_lines",
            "n_dropped",
            "kept_sha256",
        )
        == expected
    )


@pytest.mark.parametrize("corpus", CORPORA[:2])
def test_shard_assignment_matches_global_sort_by_curve_index(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    actual = queries.shard_assignment(spark, corpus_dir).collect()
    texts = {doc.doc_id: doc.text for doc in collect_documents(spark, corpus_dir)}
    shard_sizes = Counter()
    for position, row in enumerate(
        sorted(actual, key=lambda row: (row.curve_index, row.doc_id))
    ):
        text = texts.pop(row.doc_id).encode()
        shard = position * 16 // len(actual)
        assert row[1:7] == (
            len(text) + 1,
            crc32(text),
            "rows",
            shard,
            shard_sizes[shard],
            None,
        )
        shard_sizes[shard] += 1
    assert not texts


@pytest.mark.parametrize("corpus", CORPORA[:2])
def test_source_mix_usage_matches_slices_of_concatenated_tokens(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    docs = {
        doc.doc_id: (doc.source, len(split_words(doc.text)))
        for doc in collect_documents(spark, corpus_dir)
    }
    sources = sorted(
        {source for source, _ in docs.values()},
        key=lambda source: (source is None, source),
    )
    mix = Mix.of(read_corpus(spark, corpus_dir, "documents"), queries.cycling_weights)
    token_doc_ids = defaultdict(list)
    for row in mix.layout.orderBy("position").collect():
        token_doc_ids[docs[row.doc_id][0]] += [row.doc_id] * docs[row.doc_id][1]
    sampled_counts = Counter()
    for slot in mix.slots.collect():
        sampled_counts.update(
            token_doc_ids[sources[slot.source_no]][slot.block * mix.block_tokens :][
                : slot.tokens
            ]
        )
    sizes = [len(token_doc_ids[source]) for source in sources]
    targets = dict(
        zip(
            sources,
            capped_targets(
                sizes, [1 + n % 3 for n in range(len(sizes))], Fraction(sum(sizes)), 3
            ),
        )
    )
    assert collect_by_id(
        queries.source_mix_usage(spark, corpus_dir),
        "size",
        "source_size",
        "target",
        "taken",
    ) == {
        doc_id: (
            size,
            len(token_doc_ids[source]),
            float(targets[source]),
            sampled_counts[doc_id],
        )
        for doc_id, (source, size) in docs.items()
    }


@pytest.mark.parametrize("corpus", CORPORA[:2])
def test_formatted_conversations_round_trip_through_reference_parser(
    spark, request, corpus
):
    def unescape(text: str) -> str:
        return re.sub(r"&#(\d+);", lambda match: chr(int(match[1])), text)

    turns = read_corpus(spark, request.getfixturevalue(corpus), "conversations")
    expected = defaultdict(list)
    parsed = defaultdict(list)
    loss_texts = defaultdict(list)
    for turn in (
        turns.fillna("").orderBy(turns.turn.asc_nulls_last(), "role", "text").collect()
    ):
        expected[turn.conv_id].append((turn.role, turn.text))
    for part in format_conversations(turns).orderBy("part").collect():
        escaped_turns = re.findall(
            r"<\|(.*?)\|>\n(.*?)</s>\n", part.formatted, re.DOTALL
        )
        parsed[part.conv_id] += [tuple(map(unescape, turn)) for turn in escaped_turns]
        loss_texts[part.conv_id] += [
            unescape(part.formatted.encode()[slice(*span)].decode())
            for span in part.loss_mask
        ]
    assert parsed == expected
    assert loss_texts == {
        conv_id: [text for role, text in messages if role == "assistant"]
        for conv_id, messages in expected.items()
    }


def test_deduplicate_by_id_logs_null_and_duplicate_id_counts(spark, caplog):
    docs = make_corpus_df(
        spark, "documents", [(None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, "e")]
    )
    assert collect_by_id(deduplicate_by_id(docs, "text"), "text") == {1: "d", 2: "e"}
    assert "2 rows without a doc_id and 1 that repeat one" in caplog.text
