"""Model checkpoints as tables: named tensors in Parquet plus a JSON configuration.

``weights(name string, shape array<int>, data array<double>)`` holds one row per
tensor.  Loading can check the names and shapes against what a model expects,
failing on missing, extra or mis-shaped tensors before any scoring starts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHTS_SCHEMA = "name string, shape array<int>, data array<double>"


def save_model(weights: DataFrame, config: Mapping, path: str) -> None:
    """Write ``weights`` to ``path/weights`` and ``config`` to ``path/config`` (one JSON line)."""
    spark = weights.sparkSession
    weights.select("name", F.col("shape").cast("array<int>"), F.col("data").cast("array<double>")).write.mode(
        "overwrite"
    ).parquet(os.path.join(path, "weights"))
    spark.createDataFrame([(json.dumps(dict(config), sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(os.path.join(path, "config"))


def load_config(spark: SparkSession, path: str) -> dict:
    row = spark.read.text(os.path.join(path, "config")).first()
    return json.loads(row["value"]) if row else {}


def shape_problems(weights: DataFrame, expected: Sequence[tuple[str, Sequence[int]]]) -> DataFrame:
    """Names that are missing, extra or of another shape: ``name, expected, found, problem``."""
    spark = weights.sparkSession
    want = spark.createDataFrame([(n, [int(s) for s in shape]) for n, shape in expected], "name string, expected array<int>")
    joined = want.join(weights.select("name", F.col("shape").alias("found")), "name", "full_outer")
    problem = (
        F.when(F.col("found").isNull(), F.lit("missing"))
        .when(F.col("expected").isNull(), F.lit("unexpected"))
        .when(F.col("expected") != F.col("found"), F.lit("shape"))
    )
    return joined.withColumn("problem", problem).where(F.col("problem").isNotNull())


def require_tensors(weights: DataFrame, expected: Sequence[tuple[str, Sequence[int]]]) -> None:
    """Raise ``ValueError`` naming any missing, extra or mis-shaped tensor."""
    bad = shape_problems(weights, expected).limit(20).collect()
    if bad:
        raise ValueError("tensors do not match the network: " + ", ".join(f"{r['name']} ({r['problem']})" for r in bad))


def load_model(
    spark: SparkSession, path: str, expected: Sequence[tuple[str, Sequence[int]]] | None = None
) -> tuple[DataFrame, dict]:
    """Weights and configuration saved by :func:`save_model`.

    With ``expected`` (names and shapes), any missing, extra or mis-shaped tensor
    raises ``ValueError`` naming them.  Each tensor's data length is checked
    against its shape as well.
    """
    weights = spark.read.parquet(os.path.join(path, "weights"))
    if expected is not None:
        require_tensors(weights, expected)
    size = F.aggregate(F.col("shape"), F.lit(1).cast("long"), lambda acc, d: acc * d)
    wrong = weights.where(F.size("data") != size).select("name").limit(20).collect()
    if wrong:
        raise ValueError("tensor data does not fill its shape: " + ", ".join(r["name"] for r in wrong))
    return weights, load_config(spark, path)


def weights_to_numpy(weights: DataFrame) -> dict:
    """Collect a model's named tensors as NumPy arrays (model weights are small by design)."""
    import numpy as np

    held = weights.select("name", "shape", F.col("data").cast("array<double>")).toArrow()
    columns = zip(held["name"].to_pylist(), held["shape"].to_pylist(), held["data"])
    return {name: data.values.to_numpy(zero_copy_only=False).reshape(shape) for name, shape, data in columns}


def numpy_to_weights(spark: SparkSession, tensors: Mapping) -> DataFrame:
    import numpy as np

    rows = [(name, [int(s) for s in np.shape(arr)], [float(v) for v in np.ravel(arr)]) for name, arr in tensors.items()]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)
