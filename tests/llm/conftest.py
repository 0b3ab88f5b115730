"""Small corpora for the operator tests."""

from __future__ import annotations

import os

import pytest

#: Rows that every operator must take: nulls, empty, blank and very long texts, repeated
#: rows and ids, and columns whose names the operators use themselves.
ODD_COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, key int, part int, score string, word int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two three four five six"), (4, "one two three four five six"),
            (4, "another text under a repeated id"), (None, "no id here but words enough"), (5, "é" * 300), (6, "long words here " * 20000),
            (7, "123 456 ..."), (8, "x")]
    return spark.createDataFrame([(i, t, "en" if t and i != 5 else None, None, len(t or ""), "n", 1, 2, "s", 3) for i, t in rows], ODD_COLUMNS)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
