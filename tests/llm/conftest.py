"""Small document tables made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies int, row long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(id, text)`` pairs, with extra columns named like outputs."""
    def make(rows, lang="en"):
        return spark.createDataFrame(
            [(i, t, lang, None if i is None else f"s{i % 3}", len(t or ""), 7, 8)
             for i, t in rows], SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Nulls, empty and long texts, repeated rows and characters of several bytes."""
    words = " ".join(f"wörd{i * i % 97} of the" for i in range(3000))
    return make_docs([(1, words), (2, words[:900]), (2, words[:900]), (3, None), (4, ""),
                      (None, "no id"), (5, " \t\n"), (6, "x"), (7, "日本語 " * 40), (8, "日本語 " * 40),
                      (9, "a\x00b " * 30), (10, words[400:2000] + " ending"), (11, "12 34 !!")])


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
