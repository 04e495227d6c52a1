from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty, blank and very long texts, repeated rows and copies."""
    words = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \n\t ", "one", words, words, words.upper(), "w " * 40_000, "\n".join(["same line here"] * 30), "é ß 漢字 " * 30]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", None) for i, t in enumerate(texts)]
    rows += [rows[4], (None, words, "en", "s0", 5), (None, None, None, None, None)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
