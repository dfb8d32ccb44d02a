"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from modelyard.llm.passages import drop_repeated_passages


def brute_force(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in texts]
    first: dict = {}
    for (i, _), own in zip(texts, words):
        for at in range(len(own) - width + 1) if i is not None else ():
            window = tuple(own[at : at + width])
            first[window] = min(i, first.get(window, i))
    for (i, _), own in zip(texts, words):
        gone = set()
        for at in range(len(own) - width + 1) if i is not None else ():
            if first[tuple(own[at : at + width])] < i:
                gone.update(range(at, at + width))
        yield i, len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone)


def test_repeated_passages_go_from_later_documents(spark, odd_docs, no_docs, texts):
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdé　") for _ in range(3)) for _ in range(400)]
    shared = [" ".join(draw.choices(words, k=draw.randint(8, 30))) for _ in range(12)]  # made-up passages
    more = [(i, "\n".join([" ".join(draw.choices(words, k=draw.randint(0, 40))), draw.choice(shared), "x " * draw.randint(0, 20), draw.choice(shared)])) for i in range(100, 260)]
    more += [(300, more[5][1]), (99, more[7][1]), (301, more[5][1] + " end"), (120, shared[0])]
    docs = odd_docs.select("doc_id", "text", "_text").unionByName(spark.createDataFrame(more, "doc_id long, text string").withColumn("_text", F.lit("y")))
    for width in (13, 4):
        want = Counter(brute_force(texts + more, width))
        assert Counter(map(tuple, drop_repeated_passages(docs, width).collect())) == want
        # a sketch that is too small lets windows through that occur once
        assert sum(n * r[2] for r, n in want.items()) > 500
    assert Counter(map(tuple, drop_repeated_passages(docs, 13, most_bits=20, most_copies=0).collect())) == Counter(brute_force(texts + more, 13))
    assert drop_repeated_passages(no_docs).count() == 0
