"""Small document tables with odd rows, shared by the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty and blank ones, a long one, a repeated row, ties and a null id."""
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 7))) for _ in range(300)]

    def text(n: int) -> str:
        return " ".join(draw.choice(words) for _ in range(n))

    rows = [(i, f"{text(draw.randint(1, 60))}\n{text(12)}.", "en", f"s{i % 4}", None) for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "en", "s0", 0), (62, " \t\n ", "en", None, 4), (63, text(9_000), "de", "s1", None)]
    rows += [(64, rows[3][1], "en", "s2", None), (65, rows[3][1].upper(), "en", "s2", None), rows[5], (None, "an id is missing here", "en", "s0", 21)]
    # columns with names that the operators use for their own results
    return spark.createDataFrame(rows, DOCS).withColumns({"size": F.lit("x"), "score": F.lit(1), "_text": F.lit("y")}).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def texts(odd_docs):
    return [(r["doc_id"], r["text"]) for r in odd_docs.select("doc_id", "text").collect()]
