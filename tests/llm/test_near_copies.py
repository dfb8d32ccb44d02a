"""SimHash groups, repeated lines, edit fingerprints and embeddings against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash

from modelyard.llm.components import connected_components
from modelyard.llm.embeddings import near_vectors
from modelyard.llm.order_minhash import add_fingerprint, likeness
from modelyard.llm.simhash import near_links, simhash_groups


def roots(size: int, linked) -> list[int]:
    """Smallest node that each node's links lead to, by plain search."""
    root = list(range(size))
    for i in range(size):
        if root[i] == i:
            todo = [i]
            while todo:
                at = todo.pop()
                for j in np.nonzero(linked[at])[0].tolist():
                    if root[j] == j and j > i:
                        root[j] = i
                        todo.append(j)
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(6, 90)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {k: 5 for k in range(5, 90)}


def test_links_in_split_buckets_connect_the_same_values(spark):
    draw = np.random.default_rng(1)
    values = np.unique(draw.integers(0, 1 << 62, 5)[:, None] ^ (np.int64(1) << draw.integers(0, 63, (5, 40))))
    linked = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    want = {int(values[i]): int(values[r]) for i, r in enumerate(roots(len(values), linked)) if linked[i].sum() > 1}
    for tile_rows in (16, 4_096):
        assert dict(connected_components(near_links(frame, 4, tile_rows)).collect()) == want


def test_simhash_groups(odd_docs, no_docs, texts):
    prints = []
    for _, text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    values = np.array(prints, np.uint64)
    group = roots(len(values), np.bitwise_count(values[:, None] ^ values[None]) <= 4)
    first = {g: min((texts[i][0] for i in range(len(group)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    got = Counter((i, f % 2**64, c) for i, f, c in simhash_groups(odd_docs).collect())
    assert got == Counter((i, p, first[g]) for (i, _), p, g in zip(texts, prints, group))
    assert simhash_groups(no_docs).count() == 0


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_fingerprints_see_edits_and_order(spark):
    words = [f"w{i}" for i in range(400)]
    text, swapped = " ".join(words), " ".join(words[200:] + words[:200])
    rows = [(text, text, 1.0, 1.0), (text, " ".join(words[:200] + ["x"] * 200), 0.3, 0.8), (text, " ".join(reversed(words)), 0.0, 0.2), (text, swapped, 0.4, 0.99), ("", None, 1.0, 1.0), ("a", "a", 1.0, 1.0), ("a", "b", 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "a string, b string, low double, high double")
    frame = add_fingerprint(add_fingerprint(frame, "a", "fa"), "b", "fb").withColumn("near", likeness("fa", "fb"))
    for row in frame.collect():
        assert row["low"] <= row["near"] <= row["high"], row


def test_near_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    vectors = [*(centres[draw.integers(0, 6, 150)] + 0.1 * draw.normal(size=(150, 16))), *draw.normal(size=(50, 16))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, vectors[0].tolist()), (201, (2 * vectors[0]).tolist())]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] + [1.0] * 15), (304, [1.0] * 3), (305, [])]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    want = {(i, n - 1, r if r < 200 else r) for i, n, r in zip((i for i, _ in rows), linked.sum(1).tolist(), roots(len(rows), linked))}
    for tile_rows in (20, 1_024):
        got = {tuple(r) for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), missed=0.0001, tile_rows=tile_rows).collect()}
        assert {r for r in got if r[0] >= 300} == {(i, 0, i) for i, _ in odd}
        assert len(got & want) >= 0.98 * len(want)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
