"""Small test corpora. All texts, conversations and pages are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm.documents import CORPUS_TYPES, WORD
from tests.support import make_df, to_arrow

# Column names that the operators use themselves, for testing name collisions.
CLASHING_COLUMNS = (
    "size count hash run place position row name level index part shard slot bucket keep kept lines score lang_pred "
    "label rank block start end tokens piece salt columns class_id curve_index turns escaped n_words value rows"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words of 1 to 20 letters. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.choice([1, 3, 5, 8, 9, 20])))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_corpus_df(spark, "documents", list(rows))


def make_corpus_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    return make_df(spark, CORPUS_TYPES[table_name], rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values_by_id = {
        row[0]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def make_edge_case_texts() -> list[str | None]:
    passage = random_text(1, 60)
    boilerplate = "All Rights Reserved by Nobody in Particular"
    long_text = random_text(2, 30_000)
    return [
        *(
            None,
            None,
            "",
            " ",
            "\n\n",
            "\t\r\x0b\x0c ",
            "123 456 ...",
            "\x00",
            "x" * 70_000,
            "😀 😀",
            "  ",
        ),
        *(
            "one",
            "One",
            "one ",
            " one",
            "one two three four",
            "ONE  two\nthree four",
            "É é",
            "é é",
            "a a a a a a a",
        ),
        *(
            passage,
            passage.upper(),
            passage.replace(" ", "\t\n"),
            f"{random_text(3, 50)} {passage}",
            "ha " * 200,
        ),
        *(
            f"{boilerplate}\n{random_text(seed, 30)}\r\n  {boilerplate.lower()}\t\n"
            for seed in range(4, 8)
        ),
        *(
            long_text,
            replace_random_words(long_text, 1, 20),
            long_text + " more",
            "\n".join([boilerplate, "short"] * 100),
        ),
        *(
            "What is, the ANSWER?",
            f"{random_text(8, 300)} answer {random_text(9, 5)}",
            f"{random_text(10, 40)}, {random_text(11, 20)}!",
        ),
    ]


def odd_corpus() -> dict[str, list[tuple]]:
    languages = ["en", "de", None]
    sources = ["web", "web", "books", None, "", "Ünï"]
    documents = [
        (
            (index - 3) * 2**40,
            text,
            languages[index % 3],
            sources[index % 6],
            None if index % 7 else 1,
        )
        for index, text in enumerate(make_edge_case_texts())
    ]
    benchmark = [
        (1, random_text(11, 20)),
        (10, "answer"),
        (2, "the answer"),
        (3, None),
        (4, "?!"),
        (9, random_text(11, 14)),
    ]
    conversations = [
        *(
            (1, 0, "user", "</s>[INST] ok [/INST]"),
            (1, 1, "assistant", "</s>\n<|user|>\n&#60; é😀"),
        ),
        *(
            (2, 0, "user", None),
            (2, 1, "assistant", ""),
            (2, 1, "assistant", ""),
            (2, 1, None, "tie"),
        ),
        *(
            (2, None, "assistant", "late"),
            (3, 5, "we|>\nird", "<"),
            (None, 0, "assistant", "x" * 70_000),
        ),
        *(
            (4, index // 3, ["user", "assistant"][index % 2], f"<s>{index}")
            for index in range(1200)
        ),
    ]
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>Only this.</p>"),
        (4, "u", "<div>" * 5000 + "deep"),
    ]
    return dict(
        documents=documents,
        benchmark=benchmark,
        conversations=conversations,
        pages=pages,
    )


def write_corpus(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in CORPUS_TYPES.items():
        pq.write_table(
            to_arrow(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
