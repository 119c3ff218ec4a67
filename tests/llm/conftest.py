"""Rows that every text operator must survive."""

from __future__ import annotations

import pytest

# Made-up texts: null, empty, blank, tied, repeated, very short, very long, and odd characters.
ODD_TEXTS = [None, "", " \n\t ", "same text twice", "same text twice", "a", "x" * 300_000, "word " * 40_000,
             "  née \U0001f600 <|im_end|> \r\n\r\n end", "\x00 null byte", "same  text\ntwice"]


@pytest.fixture
def odd_docs(spark):
    """Documents with clashing column names, a null id and a repeated one."""
    rows = [(i, t, "x", True, 0) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x", None, 1), (3, "again", None, False, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, kept boolean, component_id long").repartition(3)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
