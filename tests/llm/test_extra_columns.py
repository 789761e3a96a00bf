"""Operators that add columns preserve all other columns, regardless of name. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from daymark.llm.infilling import Infilling, fill_in_middle
from daymark.llm.licenses import scan_licenses
from daymark.llm.whitening import WhiteningModel, quantise_embeddings
from tests.llm.corpora import make_documents_df

# Column names typical of flattened JSON and spreadsheets.
SPECIAL_COLUMN_NAMES = ["meta.url", "page title", "back`tick"]


def whiten(docs):
    quantised_df = quantise_embeddings(docs.withColumn("embedding", F.array("doc_id")))
    return WhiteningModel.fit(quantised_df).transform(quantised_df)


def rearrange(docs):
    return fill_in_middle(docs, Infilling())


@pytest.mark.parametrize("operator", [scan_licenses, whiten, rearrange])
def test_columns_with_special_character_names_are_preserved(spark, operator):
    docs = make_documents_df(spark, ["one\ntwo", None]).select(
        "*", *(F.lit(name).alias(name) for name in SPECIAL_COLUMN_NAMES)
    )
    assert [
        [row[name] for name in SPECIAL_COLUMN_NAMES] for row in operator(docs).collect()
    ] == [SPECIAL_COLUMN_NAMES] * 2
