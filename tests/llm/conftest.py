"""Frames of documents that the tests of the text operators build.

All texts here, credentials included, are made up for the tests.
"""

from __future__ import annotations

import pytest

FILLER = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"


@pytest.fixture()
def documents(spark):
    """A function from (doc_id, text) rows to a frame with clashing extra columns."""
    def build(rows):
        rows = [(i, t, None, 7, "x") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words int, secrets string")
    return build


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "!!! ???"), (5, "é"), (6, FILLER), (6, FILLER), (None, FILLER),
       (7, "ab " * 30_000), (8, FILLER.upper()), (9, "\U0001F600 token = \"abcdefghijklmnop\" end")]


@pytest.fixture()
def odd(documents):
    """Null and empty texts, a null id, a repeated row, ties and a very long text."""
    return documents(ODD)
