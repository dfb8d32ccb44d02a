"""A training-history store that new log events can be merged into, batch or streaming.

The store keeps two Parquet tables under one folder: the raw ``events``, read once each by
``event_id``, and the per-epoch ``history``.  A merge recomputes the history of the runs
that share a bucket with new events, from all their events, so the history always equals
a full rebuild.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.operators.history import HISTORY_COLUMNS, build_history, run_summary

TRAINING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("task", T.StringType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("epoch", T.IntegerType(), False),
        T.StructField("batch", T.IntegerType(), True),
        T.StructField("split", T.StringType(), False),
        T.StructField("loss", T.DoubleType(), False),
        T.StructField("accuracy", T.DoubleType(), True),
        T.StructField("logged_at", T.TimestampType(), False),
    ]
)

EVENT_COLUMNS = [f.name for f in TRAINING_LOG_SCHEMA.fields]


class HistoryStore:
    """Raw events and per-epoch history of training runs under ``path``.

    Both tables are partitioned by a hash of the run, so their folders don't grow in number
    with the runs.  Events are only ever added, and the history follows from them: a merge
    that stops anywhere loses nothing, and the same batch merged again sets it right.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark = spark
        self.events_path = os.path.join(path, "events")
        self.history_path = os.path.join(path, "history")
        self.bucket = F.pmod(F.xxhash64("run_id"), F.lit(buckets)).cast("int")

    def events(self, buckets: list[int] | None = None) -> DataFrame:
        """All events once each, or those of some buckets."""
        schema = T.StructType([*TRAINING_LOG_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
        stored = self.spark.read.schema(schema).parquet(self.events_path)
        if buckets is not None:
            stored = stored.where(F.col("bucket").isin(buckets))
        return stored.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self.history_path).select(*HISTORY_COLUMNS)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        # Spark splits a bucket with a very large run over several tasks.
        rows = df.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
        rows.write.mode(mode).option("partitionOverwriteMode", "dynamic" if mode == "overwrite" else "static").partitionBy("bucket").parquet(path)

    def merge(self, new_events: DataFrame) -> None:
        """Add a batch of raw events and recompute the history of the buckets it touches."""
        new = new_events.select(*EVENT_COLUMNS)
        touched = [r[0] for r in new.select(self.bucket).distinct().collect()]
        self._write(new, self.events_path, "append")
        self._write(build_history(self.events(touched)), self.history_path, "overwrite")

    def run_monitor(self) -> DataFrame:
        """Per run: task, latest attempt, last validated epoch, best validation loss and epoch, events."""
        counts = self.events().groupBy("run_id").agg(F.count("*").alias("n_events"))
        return run_summary(self.history()).join(counts, "run_id")
