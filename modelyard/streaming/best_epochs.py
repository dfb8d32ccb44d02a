"""Each run's best checkpoint, kept up to date while its training log arrives.

A run's validation losses are keyed state of the stream, so a batch costs as much as the runs
that it touches, however many events came before. Events may come in any order and repeatedly,
and a restarted run's later attempt replaces its earlier losses.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

# the process that starts a stateful operator doesn't see shipped packages
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BEST = "run_id long, best_epoch int, val_loss double"


class BestEpoch(StatefulProcessor):
    """One run's validation events by epoch: the latest attempt, its event ids and the sum of their losses."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.epochs = handle.getMapState("epochs", "epoch int", "attempt int, events array<long>, loss double")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timer_values: object) -> Iterator[pd.DataFrame]:
        for batch in rows:
            val = batch[batch["split"] == "val"]
            for event, epoch, attempt, loss in zip(val["event_id"], val["epoch"], val["attempt"], val["loss"]):
                held = self.epochs.getValue((int(epoch),)) if self.epochs.containsKey((int(epoch),)) else (0, [], 0.0)
                latest, events, total = held[0], list(held[1]), held[2]
                if attempt > latest:
                    latest, events, total = int(attempt), [], 0.0
                if attempt == latest and event not in events:
                    self.epochs.updateValue((int(epoch),), (latest, [*events, int(event)], float(total + loss)))
        losses = [(v[2] / len(v[1]), k[0]) for k, v in self.epochs.iterator()]
        loss, epoch = min(((x, k) for x, k in losses if not math.isnan(x)), default=(None, None))
        yield pd.DataFrame({"run_id": [key[0]], "best_epoch": pd.array([epoch], "Int32"), "val_loss": pd.array([loss], "Float64")})

    def close(self) -> None:
        pass


def follow_best_epochs(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep the best epoch of every run of a training-log ``stream`` up to date below ``out``; returns the started query.

    Each batch writes the runs that it touched to a folder of its own; one that is repeated
    after a failure writes the same folder again. :func:`best_epochs` reads the result.
    """
    spark = stream.sparkSession
    events = stream.select("run_id", "event_id", "epoch", "attempt", "split", "loss")
    best = events.groupBy("run_id").transformWithStateInPandas(BestEpoch(), BEST, "Update", "None")
    writer = best.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the only store with keyed maps
    try:
        return writer.foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{out}/batch={number}")).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def best_epochs(spark: SparkSession, out: str) -> DataFrame:
    """``run_id, best_epoch, val_loss`` as of the latest batch that touched each run."""
    written = spark.read.schema(f"{BEST}, batch long").parquet(out)
    latest = written.groupBy("run_id").agg(F.max_by(F.struct("best_epoch", "val_loss"), "batch").alias("latest"))
    return latest.select("run_id", "latest.*")
