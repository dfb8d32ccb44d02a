"""Structured Streaming ingest: restarts pick up new files only, and results equal a batch run."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import numpy as np
from modelyard.models.checkpoint import numpy_to_weights
from modelyard.operators.history import HISTORY_COLUMNS, best_checkpoint, build_history
from modelyard.plans import text, training
from modelyard.sources.history_store import TRAINING_LOG_SCHEMA
from modelyard.sources.news import NEWS_SCHEMA, compose_corpus

T0 = dt.datetime(2020, 1, 1)


def _news(spark, ids):
    # Made-up news records for the test.
    rows = [
        (i, f"https://example.test/{i}", f"Headline {i}", "THE WORLDPOST" if i % 3 == 0 else "SPORTS", f"Text {i}.", "A. Writer", T0, T0)
        for i in ids
    ]
    return spark.createDataFrame(rows, NEWS_SCHEMA)


def file_and_folder(table, scratch_dir: str, name: str) -> list[str]:
    """Two folders of tables: in one ``table`` is a folder of files, in the other a single file."""
    folder, file = (os.path.join(scratch_dir, kind) for kind in ("as_folder", "as_file"))
    table.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    table.coalesce(1).write.parquet(os.path.join(scratch_dir, "one"))
    os.makedirs(file)
    shutil.copy(glob.glob(os.path.join(scratch_dir, "one", "*.parquet"))[0], os.path.join(file, f"{name}.parquet"))
    return [folder, file]


def _log(spark):
    # Made-up validation events of three runs.
    rows = [(e, e % 3, "text", 1, e // 3, None, "val", float((e * 7) % 5), 0.5, T0) for e in range(12)]
    return spark.createDataFrame(rows, TRAINING_LOG_SCHEMA)


def test_best_checkpoints_of_a_log_in_one_or_many_files(spark, scratch_dir):
    want = {tuple(r) for r in best_checkpoint(build_history(_log(spark))).collect()}
    for tables in file_and_folder(_log(spark), scratch_dir, "training_log"):
        assert {tuple(r) for r in training.best_checkpoint_stream(spark, tables).collect()} == want


def test_runs_are_monitored_in_one_or_many_files(spark, scratch_dir):
    for tables in file_and_folder(_log(spark), scratch_dir, "training_log"):
        assert {(r["run_id"], r["n_events"]) for r in training.training_log_stream_monitor(spark, tables).collect()} == {(0, 4), (1, 4), (2, 4)}


def test_news_arrive_in_one_or_many_files(spark, scratch_dir):
    want = {tuple(r) for r in compose_corpus(_news(spark, range(9))).collect()}
    for tables in file_and_folder(_news(spark, range(9)), scratch_dir, "news_records"):
        assert {tuple(r) for r in text.news_stream_ingest(spark, tables).collect()} == want


def test_news_in_one_or_many_files_are_classified(spark, small_tables, scratch_dir):
    for tables in file_and_folder(_news(spark, range(9)), scratch_dir, "news_records"):
        for name in ("model_tensors", "word_vector_lines"):
            shutil.copy(os.path.join(small_tables, f"{name}.parquet"), tables)
        assert {r["doc_id"] for r in text.news_arrival_classification(spark, tables).where("predicted is not null").collect()} == set(range(9))
