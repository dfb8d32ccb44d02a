"""Context attention over ordered step vectors: per-step weights and the weighted pool.

A *steps* table has ``group_id, pos, vector, valid``: one row per step (a word of
a sentence, or a sentence of a document).  The parameters ``W [F, F]``, optional
``b [F]`` and ``u [F]`` ride along as one broadcast row, so the plan does not
inline a matrix of literals.  Groups are bounded (one sentence or one document),
so the group-wide sum is a partitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.common import array_sum

EPSILON = 1e-7


def _matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in rows])


def _vector_literal(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def attention_weights(
    steps: DataFrame,
    W: Sequence[Sequence[float]],
    u: Sequence[float],
    b: Sequence[float] | None = None,
) -> DataFrame:
    """Adds ``score`` ``s = u . tanh(W x + b)`` and ``weight`` to every step.

    ``weight = m e^s / (sum over the group of m e^s + 1e-7)``, with ``m`` 1 for valid
    steps.  Scores are shifted by ``c = max(0, max s)`` and the epsilon scaled by
    ``e^-c``: the same value, without overflow for large scores.
    """
    # The parameters are literals: Catalyst folds them into constants of the plan.
    W_lit = _matrix_literal(W)
    b_lit = _vector_literal(list(b) if b is not None else [0.0] * len(u))
    u_lit = _vector_literal(u)
    x = F.col("vector")
    hidden = F.transform(
        W_lit,
        lambda row, j: F.tanh(array_sum(F.zip_with(row, x, lambda a, v: a * v)) + b_lit[j]),
    )
    score = array_sum(F.zip_with(u_lit, hidden, lambda a, h: a * h))
    scored = steps.withColumn("score", score)
    group = Window.partitionBy("group_id")
    valid = F.coalesce(F.col("valid"), F.lit(True))
    shift = F.greatest(F.lit(0.0), F.coalesce(F.max(F.when(valid, F.col("score"))).over(group), F.lit(0.0)))
    scored = scored.withColumn("_c", shift)
    num = F.when(valid, F.exp(F.col("score") - F.col("_c"))).otherwise(F.lit(0.0))
    scored = scored.withColumn("_num", num)
    denom = F.sum("_num").over(group) + F.lit(EPSILON) * F.exp(-F.col("_c"))
    return scored.withColumn("weight", F.col("_num") / denom).drop("_c", "_num")


def attention_pool(weighted: DataFrame, dim: int) -> DataFrame:
    """``pooled = sum over the group of weight * x``, one ``dim``-long vector per group.

    Per-dimension sums aggregate partially inside each task before the shuffle.
    """
    scaled = weighted.select("group_id", F.transform("vector", lambda v: v * F.col("weight")).alias("wx"))
    sums = scaled.groupBy("group_id").agg(*[F.sum(F.col("wx")[i]).alias(f"p{i}") for i in range(dim)])
    return sums.select("group_id", F.array(*[F.coalesce(F.col(f"p{i}"), F.lit(0.0)) for i in range(dim)]).alias("pooled"))
