"""Attention, score vectors, metrics, checkpoints and fitted final layers."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from modelyard.models import checkpoint as CK
from modelyard.models import fitting as M
from modelyard.operators import attention as A
from modelyard.operators.metrics import classification_metrics


def _steps(spark, rows):
    return spark.createDataFrame(rows, "group_id bigint, pos int, vector array<double>, valid boolean")


def test_attention_worked_example(spark):
    steps = _steps(spark, [(1, 0, [1.0, 0.0], True), (1, 1, [0.0, 1.0], True), (2, 0, [1.0, 0.0], False), (2, 1, [0.0, 1.0], False)])
    weighted = A.attention_weights(steps, [[1.0, 0.0], [0.0, 1.0]], [1.0, 0.0])
    w = {(r["group_id"], r["pos"]): r["weight"] for r in weighted.collect()}
    assert round(w[(1, 0)], 6) == 0.6817 and round(w[(1, 1)], 6) == 0.3183
    assert w[(2, 0)] == 0.0 and w[(2, 1)] == 0.0
    pooled = {r["group_id"]: r["pooled"] for r in A.attention_pool(weighted, 2).collect()}
    assert [round(v, 6) for v in pooled[1]] == [0.6817, 0.3183]
    assert pooled[2] == [0.0, 0.0]


def test_attention_matches_numpy_and_survives_large_scores(spark):
    rng = np.random.default_rng(2)
    W, b, u = rng.normal(size=(3, 3)), rng.normal(size=3), rng.normal(size=3) * 50
    rows = [(g, p, rng.normal(size=3).tolist(), bool(p % 4 != 3)) for g in range(4) for p in range(6)]
    got = {(r["group_id"], r["pos"]): r["weight"] for r in A.attention_weights(_steps(spark, rows), W.tolist(), u.tolist(), b.tolist()).collect()}
    for g in range(4):
        xs = [np.array(r[2]) for r in rows if r[0] == g]
        m = np.array([r[3] for r in rows if r[0] == g], dtype=float)
        s = np.array([u @ np.tanh(W @ x + b) for x in xs])
        e = m * np.exp(s - s.max())
        want = e / (e.sum() + 1e-7 * np.exp(-s.max()))
        assert np.allclose([got[(g, p)] for p in range(6)], want)


def test_classification_metrics_clip(spark):
    df = spark.createDataFrame([([1.0, 0.0], 1, "val"), ([0.25, 0.75], 1, "val")], "probs array<double>, label int, split string")
    r = classification_metrics(df).first()
    assert r["loss"] == pytest.approx((-math.log(1e-7) - math.log(0.75)) / 2)
    assert r["accuracy"] == 0.5 and r["n"] == 2


def test_checkpoint_round_trip_and_checks(spark, scratch_dir):
    tensors = {"conv.weight": np.arange(6.0).reshape(2, 3), "conv.bias": np.array([0.5, -0.5])}
    path = os.path.join(scratch_dir, "model")
    CK.save_model(CK.numpy_to_weights(spark, tensors), {"width": 3}, path)
    weights, config = CK.load_model(spark, path, [("conv.weight", [2, 3]), ("conv.bias", [2])])
    back = CK.weights_to_numpy(weights)
    assert config == {"width": 3}
    assert all(np.array_equal(back[k], v) for k, v in tensors.items())
    with pytest.raises(ValueError, match="missing"):
        CK.load_model(spark, path, [("conv.weight", [2, 3]), ("conv.bias", [2]), ("fc.weight", [1])])
    with pytest.raises(ValueError, match="shape"):
        CK.load_model(spark, path, [("conv.weight", [3, 2]), ("conv.bias", [2])])


def _separable(spark, n=240, dim=6, classes=3, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        c = i % classes
        v = rng.normal(0, 0.3, dim)
        v[c] += 2.0
        rows.append((i, c, v.tolist(), "val" if i % 5 == 0 else "train"))
    return spark.createDataFrame(rows, "item_id bigint, label int, vector array<double>, split string")


def test_softmax_layer_beats_frequency_baseline(spark, scratch_dir):
    report = {r["split"]: r for r in M.fit_and_evaluate_softmax(_separable(spark), os.path.join(scratch_dir, "m")).collect()}
    assert report["val"]["loss"] < report["val"]["baseline"]
    assert report["val"]["accuracy"] > 0.9


def test_episode_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    support, support_y = rng.normal(size=(6, 4)), np.array([0, 0, 1, 1, 2, 2])
    query, query_y = rng.normal(size=(4, 4)), np.array([0, 1, 2, 2])
    P = rng.normal(size=(3, 4))
    loss, _, grad = M.episode_gradient(support, support_y, query, query_y, P)
    eps = 1e-6
    for i in range(3):
        for j in range(4):
            Q = P.copy()
            Q[i, j] += eps
            up = M.episode_gradient(support, support_y, query, query_y, Q)[0]
            Q[i, j] -= 2 * eps
            down = M.episode_gradient(support, support_y, query, query_y, Q)[0]
            assert grad[i, j] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-7)
    assert loss > 0


def test_news_category_baseline_counts(spark, small_tables):
    from modelyard.plans import text

    report = {r["split"]: r for r in text.news_category_baseline_fit(spark, small_tables).collect()}
    labelled = text.labelled_corpus(spark, small_tables).count()
    assert set(report) == {"train", "val"}
    assert report["train"]["n"] + report["val"]["n"] == labelled
    assert report["val"]["n"] == labelled // 5
    assert all(math.isfinite(r["loss"]) and math.isfinite(r["baseline"]) for r in report.values())


def test_episodic_fit_of_one_solver_is_the_same_in_rounds(spark):
    items = _separable(spark, n=120, dim=4, classes=4).drop("split")
    P1, h1 = M.fit_episodic_projection(items, 3, 12, 0.05, 0.9, 3, 2, 2, 7, solvers=1)
    P2, h2 = M.fit_episodic_projection(items, 3, 12, 0.05, 0.9, 3, 2, 2, 7, solvers=1, round_steps=5)
    assert np.allclose(P1, P2)
    assert h1["step"].tolist() == list(range(12)) and np.allclose(h1["loss"], h2["loss"])


def test_parallel_solvers_learn_to_ignore_noise(spark):
    # made-up items whose classes differ in the first two of six dimensions; the others are loud noise
    draw = np.random.default_rng(5)
    centres = np.array([[0, 0], [3, 0], [0, 3], [3, 3]])
    rows = [(i, f"c{i % 4}", [*(centres[i % 4] + draw.normal(size=2) * 0.4), *(draw.normal(size=4) * 3)]) for i in range(480)]
    items = spark.createDataFrame([(i, y, [float(x) for x in v]) for i, y, v in rows], "item_id long, label string, vector array<double>")
    train, held = items.where("item_id % 5 != 0"), items.where("item_id % 5 = 0")
    P, history = M.fit_episodic_projection(train, 6, 60, 0.01, 0.9, 4, 5, 5, 7, solvers=4, round_steps=20)
    assert history["step"].tolist() == list(range(60)) and (history["loss"] >= 0).all()
    before, after = (M.held_out_accuracy(held, p, 40, 4, 5, 5, 8) for p in (None, P))
    assert after > before + 0.1 and after > 0.85
