"""Training-log history: restarts, repeated deliveries, curves, best epochs, reports and merges."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from modelyard.operators import history as H
from modelyard.sources.history_store import TRAINING_LOG_SCHEMA, HistoryStore

T0 = dt.datetime(2020, 1, 1)


def _events(spark, rows):
    full = [
        (eid, run, task, att, ep, b, split, loss, acc, T0 + dt.timedelta(minutes=eid))
        for eid, run, task, att, ep, b, split, loss, acc in rows
    ]
    return spark.createDataFrame(full, TRAINING_LOG_SCHEMA)


# Made-up log of two runs; run 1 restarts at epoch 1 and event 3 is delivered twice.
LOG = [
    (1, 1, "text", 1, 0, 0, "train", 1.0, 0.5),
    (2, 1, "text", 1, 0, 1, "train", 3.0, 0.7),
    (3, 1, "text", 1, 0, None, "val", 2.5, 0.6),
    (3, 1, "text", 1, 0, None, "val", 2.5, 0.6),
    (4, 1, "text", 1, 1, 0, "train", 9.0, 0.1),
    (5, 1, "text", 1, 1, None, "val", 9.5, 0.1),
    (6, 1, "text", 2, 1, 0, "train", 0.5, 0.9),
    (7, 1, "text", 2, 1, None, "val", 2.5, 0.8),
    (8, 2, "segmentation", 1, 0, 0, "train", 0.8, None),
    (9, 2, "segmentation", 1, 0, 1, "train", float("nan"), None),
    (10, 2, "segmentation", 1, 0, None, "val", 0.7, None),
    (11, 2, "segmentation", 1, 1, 0, "train", 0.4, None),
    (12, 2, "segmentation", 1, 1, 1, "train", 0.2, None),
    (13, 2, "segmentation", 1, 1, None, "val", 0.6, None),
]


def test_history_resolves_restarts_and_repeats(spark):
    hist = {(r["run_id"], r["epoch"], r["split"]): r for r in H.build_history(_events(spark, LOG)).collect()}
    assert len(hist) == 8
    r = hist[(1, 0, "train")]
    assert (r["attempt"], r["loss"], r["accuracy"], r["n_events"]) == (1, 2.0, pytest.approx(0.6), 2)
    assert hist[(1, 0, "val")]["n_events"] == 1
    r = hist[(1, 1, "train")]
    assert (r["attempt"], r["loss"], r["n_events"]) == (2, 0.5, 1)
    assert math.isnan(hist[(2, 0, "train")]["loss"])
    assert hist[(2, 1, "train")]["accuracy"] is None
    assert hist[(1, 1, "val")]["last_logged_at"] == T0 + dt.timedelta(minutes=7)


def test_history_ignores_arrival_order(spark):
    a = sorted(map(tuple, H.build_history(_events(spark, LOG)).collect()), key=repr)
    b = sorted(map(tuple, H.build_history(_events(spark, list(reversed(LOG))).repartition(5)).collect()), key=repr)
    assert repr(a) == repr(b)


def test_repeated_events(spark):
    r = H.repeated_events(_events(spark, LOG)).first()
    assert (r["repeated_ids"], r["surplus_rows"]) == (1, 1)


def test_curve_best_and_report(spark):
    hist = H.build_history(_events(spark, LOG))
    curve = {(r["run_id"], r["epoch"]): r for r in H.learning_curve(hist).collect()}
    assert curve[(1, 1)]["train_loss"] == 0.5 and curve[(1, 1)]["val_loss"] == 2.5
    best = {r["run_id"]: (r["best_epoch"], r["val_loss"]) for r in H.best_checkpoint(hist).collect()}
    assert best == {1: (0, 2.5), 2: (1, 0.6)}  # run 1 ties at 2.5: the earlier epoch wins
    report = H.epoch_loss_report(H.resolve_attempts(_events(spark, LOG)), every=2).collect()
    assert [(r["run_id"], r["epoch"], r["total_loss"], r["n_batches"], r["val_loss"]) for r in report] == [
        (2, 1, pytest.approx(0.6), 2, 0.6)
    ]


def test_merge_equals_full_rebuild(spark, scratch_dir):
    events = _events(spark, LOG)
    first = events.where(F.col("event_id") <= 6)
    later = events.where(F.col("event_id") >= 5)
    store = HistoryStore(spark, os.path.join(scratch_dir, "store"))
    store.merge(first)
    store.merge(later)
    merged = sorted(map(tuple, store.history().orderBy("run_id", "epoch", "split").collect()), key=repr)
    full = sorted(map(tuple, H.build_history(events).select(*H.HISTORY_COLUMNS).collect()), key=repr)
    assert repr(merged) == repr(full)
    monitor = {r["run_id"]: r for r in store.run_monitor().collect()}
    assert monitor[1]["best_epoch"] == 0 and monitor[2]["last_epoch"] == 1


def test_merge_again_after_a_stop_between_deleting_and_replacing(spark, scratch_dir):
    events = _events(spark, LOG)

    class Stopping(HistoryStore):
        def _write(self, df, path, mode):
            if mode == "overwrite":
                spark.createDataFrame([], f"{df.schema.simpleString()[7:-1]}, bucket int").write.mode("overwrite").parquet(path)
                raise RuntimeError("stopped")
            super()._write(df, path, mode)

    path = os.path.join(scratch_dir, "stopped")
    store, later = HistoryStore(spark, path, buckets=1), events.where(F.col("event_id") >= 5)
    store.merge(events.where(F.col("event_id") <= 6))
    with pytest.raises(RuntimeError, match="stopped"):
        Stopping(spark, path, buckets=1).merge(later)
    store.merge(later)
    merged = sorted(map(tuple, store.history().collect()), key=repr)
    full = sorted(map(tuple, H.build_history(events).select(*H.HISTORY_COLUMNS).collect()), key=repr)
    assert repr(merged) == repr(full)
    assert store.events().count() == 13
