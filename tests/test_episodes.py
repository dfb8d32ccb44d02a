"""Few-shot episodes: sampling, prototypes, distances, predictions and metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import episodes as E

SUPPORT = [("a", 1, [0.0, 0.0]), ("a", 2, [2.0, 0.0]), ("a", 3, [1.0, 3.0]), ("b", 4, [3.0, 5.0]), ("b", 5, [5.0, 5.0]), ("b", 6, [4.0, 5.0])]
QUERIES = [("a", 7, [1.0, 1.0]), ("b", 8, [4.0, 5.0])]


def _members(spark):
    rows = [(0, lab, "support", i, v) for lab, i, v in SUPPORT] + [(0, lab, "query", i, v) for lab, i, v in QUERIES]
    return spark.createDataFrame(rows, "episode_id bigint, label string, role string, item_id bigint, vector array<double>")


def test_worked_episode_default(spark):
    scored = E.score_episodes(_members(spark))
    q = scored.where("item_id = 7").first()
    assert q["labels"] == ["a", "b"]
    assert [round(d, 6) for d in q["distances"]] == [0.0, 5.0]
    assert q["predicted"] == "a"
    near = {r["item_id"]: r for r in E.nearest_prototype(scored).collect()}
    assert round(-near[7]["log_prob_true"], 6) == 0.006715


def test_worked_episode_compat(spark):
    scored = E.score_episodes(_members(spark), compat=True, n_way=2)
    q = scored.where("item_id = 7").first()
    assert [round(d, 6) for d in q["distances"]] == [0.707108, 8.200611]
    assert q["predicted"] == "b"
    near = E.nearest_prototype(scored).where("item_id = 7").first()
    assert round(-near["log_prob_true"], 6) == 7.494059


def test_ties_go_to_the_lowest_label(spark):
    rows = [
        (0, "b", "support", 1, [1.0, 0.0]),
        (0, "a", "support", 2, [-1.0, 0.0]),
        (0, "a", "query", 3, [0.0, 0.0]),
        (0, "b", "query", 4, [0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "episode_id bigint, label string, role string, item_id bigint, vector array<double>")
    assert {r["predicted"] for r in E.score_episodes(df).collect()} == {"a"}


def _items(spark, n_classes=7, per_class=12, dim=4, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    item = 0
    for c in range(n_classes):
        size = per_class - (c % 3) * 4  # uneven classes, one smaller than support + query
        for _ in range(size):
            rows.append((item, f"c{c}", [float(v) for v in rng.normal(c, 1.0, dim)]))
            item += 1
    return spark.createDataFrame(rows, "item_id bigint, label string, vector array<double>"), rows


def _brute_force(members):
    """Episode metrics computed with plain loops over the collected members."""
    out = {}
    for ep in sorted({m["episode_id"] for m in members}):
        rows = [m for m in members if m["episode_id"] == ep]
        support = {}
        for m in rows:
            if m["role"] == "support":
                support.setdefault(m["label"], []).append(np.array(m["vector"]))
        qs = [m for m in rows if m["role"] == "query"]
        labels = sorted({m["label"] for m in qs})
        protos = np.array([np.mean(support[lab], axis=0) for lab in labels])
        losses, hits = [], []
        for q in qs:
            d = np.sqrt(((protos - np.array(q["vector"])) ** 2).sum(axis=1))
            z = -d
            logp = z - (z.max() + math.log(np.exp(z - z.max()).sum()))
            losses.append(-logp[labels.index(q["label"])])
            hits.append(labels[int(np.argmin(d))] == q["label"])
        out[ep] = (len(qs), float(np.mean(losses)), float(np.mean(hits)))
    return out


def test_evaluation_matches_brute_force(spark):
    items, _ = _items(spark)
    members = E.sample_episodes(items, 6, 3, 3, 5, 11).collect()
    want = _brute_force(members)
    got = {r["episode_id"]: r for r in E.evaluate_few_shot(items, 6, 3, 3, 5, 11).collect()}
    assert set(got) == set(want)
    for ep, (n, loss, acc) in want.items():
        assert got[ep]["n_queries"] == n
        assert got[ep]["loss"] == pytest.approx(loss, abs=1e-9)
        assert got[ep]["accuracy"] == pytest.approx(acc, abs=1e-12)


def _member_key(r):
    return (r["episode_id"], r["label"], r["role"], r["item_id"])


def test_sampling_is_disjoint_exact_and_partition_free(spark):
    items, rows = _items(spark)
    sizes = {}
    for _, lab, _ in rows:
        sizes[lab] = sizes.get(lab, 0) + 1
    a = E.sample_episodes(items, 10, 4, 3, 5, 99)
    b = E.sample_episodes(items.repartition(7), 10, 4, 3, 5, 99)
    ra, rb = sorted(map(_member_key, a.collect())), sorted(map(_member_key, b.collect()))
    assert ra == rb
    per = {}
    for ep, lab, role, item in ra:
        per.setdefault((ep, lab), {"support": set(), "query": set()})[role].add(item)
    classes_per_episode = {}
    for (ep, lab), roles in per.items():
        classes_per_episode.setdefault(ep, set()).add(lab)
        assert not roles["support"] & roles["query"]
        assert len(roles["support"]) == min(3, sizes[lab])
        assert len(roles["query"]) == min(5, max(0, sizes[lab] - 3))
    assert all(len(v) == 4 for v in classes_per_episode.values())


def test_too_few_classes_is_an_error(spark):
    items, _ = _items(spark, n_classes=2)
    with pytest.raises(ValueError):
        E.evaluate_few_shot(items, 1, 3, 1, 1, 0).collect()


def test_label_codes_match_matrix_rows(spark):
    items, _ = _items(spark)
    members = E.sample_episodes(items, 4, 3, 2, 2, 5)
    queries = members.where("role = 'query'")
    protos = E.class_prototypes(members.where("role = 'support'"))
    matrices = {r["episode_id"]: r["labels"] for r in E.prototype_matrix(protos, queries).collect()}
    for r in E.episode_label_codes(queries).collect():
        assert matrices[r["episode_id"]][r["code"]] == r["label"]


def test_frames_drop_an_incomplete_last_frame(spark):
    metrics = spark.createDataFrame([(i, float(i), 0.5) for i in range(7)], "episode_id bigint, loss double, accuracy double")
    got = E.frame_metrics(metrics, 3).orderBy("frame").collect()
    assert [(r["frame"], r["loss"], r["accuracy_pct"]) for r in got] == [(1, 1.0, 50.0), (2, 4.0, 50.0)]
    summary = E.summarize_episodes(metrics).first()
    assert summary["n_episodes"] == 7 and summary["accuracy_pct"] == pytest.approx(50.0)


def test_prototype_is_the_support_mean(spark):
    protos = {r["label"]: r["prototype"] for r in E.class_prototypes(_members(spark).where(F.col("role") == "support")).collect()}
    assert protos == {"a": [1.0, 1.0], "b": [4.0, 5.0]}
