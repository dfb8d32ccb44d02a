"""Training-log jobs: per-epoch history, learning curves, checkpoint choice and a live monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.common import table_path, table_pattern, work_path
from modelyard.operators import history as H
from modelyard.sources.history_store import TRAINING_LOG_SCHEMA, HistoryStore
from modelyard.streaming.best_epochs import best_epochs, follow_best_epochs
from modelyard.streaming.ingest import follow_training_log, read_training_log_stream


def training_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(TRAINING_LOG_SCHEMA).parquet(table_path(tables_dir, "training_log"))


def training_history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history table and the repeated-delivery report; return the history."""
    events = training_log(spark, tables_dir)
    out = work_path(spark, "training_history")
    H.repeated_events(events).write.parquet(f"{out}/repeated_events")
    H.build_history(events).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.learning_curve(H.build_history(training_log(spark, tables_dir)))


def best_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.best_checkpoint(H.build_history(training_log(spark, tables_dir)))


def best_checkpoint_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's best checkpoint, kept as stream state while the log arrives; the result once all of it has."""
    out = work_path(spark, "best_epochs")
    stream = read_training_log_stream(spark, table_pattern(tables_dir, "training_log"))
    follow_best_epochs(stream, f"{out}/runs", f"{out}/checkpoint").awaitTermination()
    return best_epochs(spark, f"{out}/runs")


def epoch_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segmentation runs, every second epoch."""
    return H.epoch_loss_report(H.resolve_attempts(training_log(spark, tables_dir)), every=2)


def training_log_stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the training log as a stream into a history store; report each run's state."""
    out = work_path(spark, "training_monitor")
    store = HistoryStore(spark, f"{out}/store")
    stream = read_training_log_stream(spark, table_pattern(tables_dir, "training_log"))
    follow_training_log(stream, store, f"{out}/checkpoint").awaitTermination()
    return store.run_monitor().select(
        "run_id", "task", "attempt", "last_epoch", "best_val_loss", "best_epoch", "n_events"
    )
