"""Training-log events to per-epoch history, learning curves and checkpoint choice.

A training run logs one event per batch (``split='train'``) and one per epoch
(``split='val'``).  Logs arrive with repeated deliveries, out of order, and with
restarted runs that log the same epochs again under a higher ``attempt``.  The
history keeps, for every run, epoch and split, only the latest attempt.

All steps are keyed by ``(run_id, epoch, split)``: the raw events are shuffled
once on that key, and de-duplication and both aggregation levels reuse that
partitioning.  A single epoch of a single run is a bounded group, so no hot key
can form however large one run grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_KEY = ["run_id", "epoch", "split"]

HISTORY_COLUMNS = [
    "run_id",
    "epoch",
    "split",
    "task",
    "attempt",
    "loss",
    "accuracy",
    "n_events",
    "last_logged_at",
]


def resolve_attempts(events: DataFrame) -> DataFrame:
    """Per ``(run_id, epoch, split)``: the latest attempt's sums, counts and times.

    Repeated deliveries of an event are identical rows, so they are dropped by
    ``event_id`` within the key.  Columns: ``run_id, epoch, split, task, attempt,
    loss_sum, n_events, acc_sum, acc_n, last_logged_at``.  ``loss_sum`` is NaN when
    any used loss is NaN.
    """
    keyed = events.repartition(*HISTORY_KEY).dropDuplicates(HISTORY_KEY + ["event_id"])
    per_attempt = keyed.groupBy(*HISTORY_KEY, "attempt").agg(
        F.max("task").alias("task"),
        F.sum("loss").alias("loss_sum"),
        F.count("*").alias("n_events"),
        F.sum("accuracy").alias("acc_sum"),
        F.count("accuracy").alias("acc_n"),
        F.max("logged_at").alias("last_logged_at"),
    )
    latest = per_attempt.groupBy(*HISTORY_KEY).agg(
        F.max_by(
            F.struct("task", "attempt", "loss_sum", "n_events", "acc_sum", "acc_n", "last_logged_at"),
            F.col("attempt"),
        ).alias("r")
    )
    return latest.select(*HISTORY_KEY, "r.*").withColumn("attempt", F.col("attempt").cast("int"))


def history_from_resolved(resolved: DataFrame) -> DataFrame:
    """The history table from :func:`resolve_attempts`: mean loss and mean non-null accuracy."""
    return resolved.select(
        "run_id",
        F.col("epoch").cast("int"),
        "split",
        "task",
        "attempt",
        (F.col("loss_sum") / F.col("n_events")).alias("loss"),
        F.when(F.col("acc_n") > 0, F.col("acc_sum") / F.col("acc_n")).alias("accuracy"),
        "n_events",
        "last_logged_at",
    )


def build_history(events: DataFrame) -> DataFrame:
    """One row per ``(run_id, epoch, split)`` of a raw training log."""
    return history_from_resolved(resolve_attempts(events))


def repeated_events(events: DataFrame) -> DataFrame:
    """One row: how many event ids were delivered more than once, and the surplus rows."""
    per_id = events.groupBy("event_id").agg(F.count("*").alias("n"))
    return per_id.agg(
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def learning_curve(history: DataFrame) -> DataFrame:
    """Train and validation loss and accuracy side by side per run and epoch."""
    return (
        history.groupBy("run_id", "epoch")
        .pivot("split", ["train", "val"])
        .agg(F.first("loss").alias("loss"), F.first("accuracy").alias("accuracy"))
        .select(
            "run_id",
            "epoch",
            F.col("train_loss"),
            F.col("val_loss"),
            F.col("train_accuracy"),
            F.col("val_accuracy"),
        )
    )


def best_checkpoint(history: DataFrame) -> DataFrame:
    """Per run: the epoch of the lowest non-NaN validation loss, the earliest on ties.

    Every run of the history appears; a run with no usable validation loss gets
    nulls.
    """
    usable = F.when((F.col("split") == "val") & ~F.isnan("loss"), F.struct("loss", "epoch"))
    best = history.groupBy("run_id").agg(F.min(usable).alias("best"))
    return best.select(
        "run_id", F.col("best.epoch").cast("int").alias("best_epoch"), F.col("best.loss").alias("val_loss")
    )


def epoch_loss_report(resolved: DataFrame, every: int = 2, task: str | None = "segmentation") -> DataFrame:
    """For every ``every``-th epoch (counted from 1): summed batch losses beside the validation loss.

    ``resolved`` is the output of :func:`resolve_attempts`.  Only epochs with
    training batches are reported.
    """
    rows = resolved.where(((F.col("epoch") + 1) % every) == 0)
    if task is not None:
        rows = rows.where(F.col("task") == task)
    per_epoch = rows.groupBy("run_id", "epoch").agg(
        F.max(F.when(F.col("split") == "train", F.col("loss_sum"))).alias("total_loss"),
        F.max(F.when(F.col("split") == "train", F.col("n_events"))).alias("n_batches"),
        F.max(F.when(F.col("split") == "val", F.col("loss_sum") / F.col("n_events"))).alias("val_loss"),
    )
    return per_epoch.where(F.col("n_batches").isNotNull()).select(
        "run_id", F.col("epoch").cast("int"), "total_loss", "n_batches", "val_loss"
    )


def run_summary(history: DataFrame) -> DataFrame:
    """Per run: task, latest attempt, last validated epoch, best validation loss and its epoch."""
    best = best_checkpoint(history)
    per_run = history.groupBy("run_id").agg(
        F.max("task").alias("task"),
        F.max("attempt").alias("attempt"),
        F.max(F.when(F.col("split") == "val", F.col("epoch"))).cast("int").alias("last_epoch"),
    )
    return per_run.join(best, "run_id", "left").select(
        "run_id", "task", "attempt", "last_epoch", F.col("val_loss").alias("best_val_loss"), "best_epoch"
    )
