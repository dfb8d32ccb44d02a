"""Hard negatives against a plain search of all rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from modelyard.llm.hard_negatives import TREE, best_matches, build_tree, cover, mine_hard_negatives


def brute_force(rows, positives=5, negatives=10):
    kept = {i: (y, [int(np.floor(x * 256)) for x in v]) for i, v, y in rows if i is not None and y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (label, vector) in kept.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, y) for i, (y, v) in kept.items() if i != a and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(i, -s) for s, i, y in scored if y != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, positive, r + 1, i, -p, s) for r, (i, s) in enumerate(inside[:negatives])]
    return sorted(out)


def test_negatives_are_those_of_a_plain_search(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 6))
    vectors = centres[draw.integers(0, 12, 700)] + draw.normal(size=(700, 6)) * draw.choice([0.05, 0.6], (700, 1))
    rows = [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(700 + i, rows[i][1], i % 4) for i in range(0, 90, 3)]  # equal vectors, and thus ties
    rows += [(800, None, 1), (810, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (820, [float("nan")] * 6, 1), (830, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    rows += [(840, [0.0] * 6, 2), (850, [1.0, 2.0], 2), (851, [1.5, 2.0], 2), (852, [1.0, 1.0], 3), rows[10]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({"id": F.lit("x"), "score": F.lit(1)})
    want = brute_force(rows)
    for tree_rows in (100, 8_192):
        got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, tree_rows=tree_rows, anchor_rows=30)
        assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 1_000
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_cover_radii_hold_and_children_share_out_their_parent():
    draw = np.random.default_rng(5)
    unit = np.repeat(draw.normal(size=(40, 5)), 30, axis=0) + 0.05 * draw.normal(size=(1_200, 5))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    order, nodes = cover(unit)
    assert sorted(order) == list(range(1_200)) and len(nodes) > 40
    for n in nodes:
        own = unit[order[n["start"] : n["end"]]]
        assert np.arccos(np.clip(own @ unit[order[n["centre"]]], -1, 1)).max() <= n["radius"] + 1e-12
        if n["children"]:
            children = nodes[n["child"] : n["child"] + n["children"]]
            assert children["start"].tolist() == [n["start"], *children["end"][:-1]] and children["end"][-1] == n["end"]


def test_anchors_of_all_trees_are_not_broadcast(spark, capsys):
    rows = spark.range(40).selectExpr("id", "id % 2 as label", "array(id, 1L) as vector", "2 as width", "cast(id % 4 as int) as shard")
    trees = rows.groupBy("width", "shard").applyInArrow(build_tree, TREE)
    window = F.array(F.expr("named_struct('positive_id', 0L, 'low', -100L, 'high', 10000L)"))
    best_matches(rows.drop("shard").withColumn("windows", window), trees, 4, True, 3, 10).explain()
    assert "Broadcast" not in capsys.readouterr().out
