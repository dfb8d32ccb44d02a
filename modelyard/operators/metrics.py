"""Evaluation metrics of scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.scores import argmax_expr, clipped_cross_entropy


def classification_metrics(
    scored: DataFrame, probs: str = "probs", label: str = "label", by: str = "split", eps: float = 1e-7
) -> DataFrame:
    """Per ``by`` value: mean clipped cross-entropy, accuracy of the arg-max class, row count.

    A row without a label has no cross-entropy and is not accurate.
    """
    p_true = F.col(probs)[F.col(label)]
    rows = scored.select(
        by,
        F.when(p_true.isNotNull(), clipped_cross_entropy(p_true, eps)).alias("_loss"),
        F.coalesce(argmax_expr(probs) == F.col(label), F.lit(False)).cast("double").alias("_hit"),
    )
    return rows.groupBy(by).agg(
        F.avg("_loss").alias("loss"), F.avg("_hit").alias("accuracy"), F.count("*").alias("n")
    )
