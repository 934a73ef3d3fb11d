"""Small made-up rows with everything odd in them."""

import pytest
from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row_number int, fp string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Missing values, empty and very long texts, repeated rows, and columns named like results."""
    prose = "the committee met on monday and passed the bill after a long debate about water prices in the north"
    long_text = " ".join(f"word{i % 977} and" for i in range(60_000))
    rows = [(1, prose), (2, prose + " today"), (2, prose + " today"), (3, ""), (4, None), (None, prose), (5, "  \t\n "),
            (6, "one"), (7, long_text), (8, long_text + " end"), (9, "mail bob@example.com or +44 20 7946 0018, you idiot"),
            (10, 'token = "0123456789abcdef0123456789abcdef" Ünïcödé 🙂 ΣΑΣ'), (11, "x" * 100_000)]
    return spark.createDataFrame(
        [Row(i, t, None, None if n % 3 else f"s{n % 2}", len(t or ""), "kept", n, "kept") for n, (i, t) in enumerate(rows)],
        SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
