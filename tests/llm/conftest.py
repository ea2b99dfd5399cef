"""Small DataFrames for the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from texts; ids count from 0 unless given."""

    def build(texts, ids=None, extra=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en", "made", len(t or "")) for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
