"""Shared helpers: sessions, work folders, seeded draws, global ranks and tensors.

Every random choice in the library goes through :func:`unit_draw`, a hash of the
seed, a tag and key columns.  Unlike ``rand(seed)`` it gives the same value for a
row whatever the partitioning, so results are reproducible on any cluster size.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TENSOR = T.StructType(
    [
        T.StructField("shape", T.ArrayType(T.IntegerType(), False), False),
        T.StructField("data", T.ArrayType(T.DoubleType(), False), False),
    ]
)


def build_session(app: str = "modelyard", master: str | None = None, partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, skew joins, Arrow, UTC)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` or the context's folder when one is set.  Only a
    local-mode session without one gets a fresh private folder; a cluster session
    must name a shared folder, because executors cannot see a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelyard-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def table_pattern(tables_dir: str, name: str) -> str:
    """:func:`table_path` as a pattern, with which a stream reads a table that is one file as well as a folder of files."""
    return table_path(tables_dir, f"{name[:-1]}[{name[-1]}]")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def unit_draw(seed: int, tag: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) fixed by the seed, the tag and the key values."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def sample_without_replacement(n: Column, k: Column, seed: int, tag: str, *keys: Column) -> Column:
    """``k`` distinct integers drawn uniformly from ``[0, n)`` (Floyd's algorithm).

    Evaluated inside one row, so sampling a few members of a huge class never
    materialises the class.  The result is a uniform subset; its order is not
    random, so callers that need a random order sort it by a further draw.
    """
    n = n.cast("long")
    k = F.least(k.cast("long"), n)

    def step(acc: Column, j: Column) -> Column:
        t = F.floor(unit_draw(seed, tag, *keys, j) * (j + 1)).cast("long")
        return F.when(F.array_contains(acc, t), F.concat(acc, F.array(j))).otherwise(F.concat(acc, F.array(t)))

    empty = F.array().cast("array<long>")
    return F.when(k <= 0, empty).otherwise(F.aggregate(F.sequence(n - k, n - 1), empty, step))


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str = "rank",
    rows_per_partition: int = 2_000_000,
) -> DataFrame:
    """Add a 1-based rank in ``order`` (which must be a total order) without a single-task window.

    Rows are range-partitioned and sorted, and the result is checkpointed so the
    partition boundaries stay fixed.  Each row's rank is its position inside its
    partition plus the sizes of all earlier partitions; only one count per
    partition reaches the driver.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ensure_checkpoint_dir(df.sparkSession)
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    pid = F.spark_partition_id().cast("long")
    staged = (
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
        .checkpoint(eager=True)
    )
    sizes = dict(staged.groupBy("_part").agg(F.count("*").alias("n")).collect())
    offsets, total = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    offset_col = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]), F.col("_part") + 1)
    return staged.withColumn(rank_col, offset_col + F.col("_local") + 1).drop("_part", "_local")


def tensor(shape: Iterable[int] | Column, data: Column) -> Column:
    """A ``struct<shape, data>`` tensor column in row-major order."""
    shape_col = shape if isinstance(shape, Column) else F.array(*[F.lit(int(s)) for s in shape])
    return F.struct(shape_col.cast("array<int>").alias("shape"), data.cast("array<double>").alias("data"))


def array_sum(col: Column) -> Column:
    return F.aggregate(col, F.lit(0.0).cast("double"), lambda s, v: s + v)


def array_mean_aggs(col: str, dim: int) -> list[Column]:
    """One ``avg`` aggregate per position of a fixed-width array column."""
    return [F.avg(F.col(col)[i].cast("double")) for i in range(dim)]


def array_width(df: DataFrame, col: str) -> int:
    """The single width of an array column; an error if rows differ."""
    row = df.agg(F.min(F.size(col)).alias("lo"), F.max(F.size(col)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0
    if row["lo"] != row["hi"]:
        raise ValueError(f"column {col} holds arrays of widths {row['lo']} to {row['hi']}")
    return int(row["lo"])


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave the join to AQE."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs with Python tasks (decoding, resizing, scoring, fitting) call this first.
    The package is zipped on the driver and added with ``addPyFile``, which
    distributes it to every executor; where the package is already installed on
    the cluster this only adds an equal copy.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="modelyard-package-"), "modelyard.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def in_pieces(batches: Iterable, values: int, most: int = 1_000_000) -> Iterator:
    """Pandas ``batches`` cut so that a piece's results, of ``values`` numbers a row, hold at most ``most`` numbers.

    A batch is a frame, a column or a tuple of both. However many rows Spark hands over at once, a
    task then holds the results of few. One row is the least.
    """
    rows = max(1, most // max(1, values))
    for batch in batches:
        for start in range(0, len(batch[0] if isinstance(batch, tuple) else batch), rows):
            part = slice(start, start + rows)
            yield tuple(c.iloc[part] for c in batch) if isinstance(batch, tuple) else batch.iloc[part]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition only when ``df`` has fewer partitions than the session runs at once.

    A large input already arrives in many splits and is left as it is.  A small
    file read as one split (one Parquet row group) would otherwise put all of a
    job's per-row Python work (decoding, resizing, scoring) on one core.
    ``df`` should come straight from a scan: counting the partitions of a joined or
    grouped table runs its shuffles.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
