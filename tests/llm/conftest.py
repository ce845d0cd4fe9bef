"""The session of the other tests, and small rows with the odd cases that every corpus operator must stand."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, found string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, repeated and very long texts, null keys, and columns named like the operators' own."""
    long_text = " ".join(f"word{i % 977} of{i}" for i in range(30_000))
    texts = [
        None,
        "",
        " \t\n ",
        "One two three four five six seven eight nine ten eleven.",
        "One two three four five six seven eight nine ten eleven.",
        "Ünïcödé 漢字 😀 text, with ÄÖ and password=hunter2hunter2 inside",
        "12345 67890 !!!",
        "word",
        long_text,
        long_text + " and a little more",
    ]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (3, texts[3], "en", "s0", "x", "y")], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
