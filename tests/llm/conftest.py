"""Rows that the corpus tests share. All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and extra columns named like those of the operators."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    rows = [
        (1, "The cat sat on the mat and looked at the rain outside for a while.", "en", "a", 66, "x", 1),
        (2, None, None, None, None, None, None),
        (3, "", "en", "a", 0, "x", 1),
        (4, " \n\t ", "fr", None, 4, "x", None),
        (5, long, "en", "b", len(long), "x", 1),
        (6, "Ünïcödé 漢字 😀 text with\x1codd \x00 characters " * 5, "de", "a", 200, "x", 1),
        (7, "The cat sat on the mat and looked at the rain outside for a while.", "en", "a", 66, "x", 1),
        (7, "The cat sat on the mat and looked at the rain outside for a while.", "en", "a", 66, "x", 1),
        (None, "no id", "en", "a", 5, "x", 1),
        (9, "x" * 100_000, "es", "a", 100_000, "x", 1),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, kept string, id int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
