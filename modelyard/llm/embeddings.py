"""Near-duplicate embeddings by iterative quantisation.

A rotation learned on a sample turns vectors into balanced binary codes. Each code is cut
into blocks, one hash table for each: vectors that agree in a whole block are candidates, and
their cosine is computed from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, ship_package, spread, unit_draw
from modelyard.llm.components import connected_components, local_roots
from modelyard.llm.staging import stage_table
from modelyard.llm.tiles import tile_pairs


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """An orthogonal matrix that brings unit vectors near the corners of a cube (iterative quantisation)."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds if len(sample) else 0):
        left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
        turn = left @ right
    return turn


def table_count(bits: int, least_cosine: float, missed: float) -> int:
    """Tables of ``bits`` bits, of which all fail for a share ``missed`` of pairs with ``least_cosine``."""
    same = (1 - math.acos(least_cosine) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log(1 - same))


def near_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.9,
    missed: float = 0.02,
    sample_rows: int = 20_000,
    bucket_rows: int = 256,
    tile_rows: int = 1_024,
    seed: int = 42,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``id_col``, ``n_links`` (other vectors with a cosine of ``least_cosine`` or more) and ``component_id``.

    The rotations are fitted on about ``sample_rows`` vectors; all vectors are indexed. Blocks
    are as long as gives buckets of about ``bucket_rows`` rows, and there are as many tables as
    keep the expected share of lost links at or below ``missed``, at any table size. Equal
    vectors are compared once and counted as often as they occur. Vectors that are null, zero,
    or have null or non-finite components link with nothing, as do vectors of different widths.
    Repeated ids keep their rows. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col), F.col(vector_col).cast("array<double>").alias("_vector"))
    finite = F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("_vector", lambda x: x != 0), F.lit(False))
    marked = stage_table(rows.withColumn("_key", F.when(usable, F.xxhash64("_vector"))), "vectors")
    # classes of equal vectors, by the vector itself
    classes = marked.where("_key is not null").groupBy("_vector").agg(F.min(id_col).alias("_first"), F.count("*").alias("_copies"))
    classes = stage_table(classes.withColumn("_node", F.monotonically_increasing_id()), "classes")
    n = classes.count()
    widths = [r[0] for r in classes.select(F.size("_vector")).distinct().collect()]
    bits = max(8, math.ceil(math.log2(max(n, 1) / bucket_rows))) if n else 8
    tables = table_count(bits, least_cosine, missed)
    drawn = classes.where(unit_draw(seed, "rotation", "_node") < sample_rows / max(n, 1)).select("_vector").collect()
    turns = {}
    for width in widths:
        own = np.array([r[0] for r in drawn if len(r[0]) == width]).reshape(-1, width)
        own = own / np.linalg.norm(own, axis=1, keepdims=True)
        turns[width] = np.hstack([learn_rotation(own, seed + k) for k in range(math.ceil(bits * tables / width))])[:, : bits * tables]
    shared = spark.sparkContext.broadcast(turns)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            found = []
            for vector in batch.column("_vector").to_pylist():
                signs = (np.array(vector) @ shared.value[len(vector)] > 0).reshape(tables, bits)
                found.append(signs @ weights)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, "_blocks"])

    coded = spread(classes.select("_node", "_copies", "_vector")).mapInArrow(codes, "_node long, _copies long, _vector array<double>, _blocks array<long>")
    keyed = coded.select("*", F.size("_vector").alias("_width"), F.posexplode("_blocks").alias("_table", "_value"))
    tiles = tile_pairs(keyed, ["_width", "_table", "_value"], "_node", ["_node", "_copies", "_vector", "_blocks"], tile_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                table, one, other = (batch.column(c)[row].as_py() for c in ("_table", "tile", "other"))
                fields = batch.column("members")[row].values.flatten()
                tile, node, copies = (f.to_numpy(zero_copy_only=False) for f in fields[:3])
                unit, blocks = (f.flatten().to_numpy(zero_copy_only=False).reshape(len(node), -1) for f in fields[3:])
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                left, right = np.nonzero(tile == one)[0], np.nonzero(tile == other)[0]
                a, b = np.nonzero(unit[left] @ unit[right].T >= least_cosine)
                a, b = left[a], right[b]
                # each pair counts once: in its first common table, and on one side of a tile with itself
                first = (a < b if one == other else np.ones(len(a), bool)) & ~(blocks[a, :table] == blocks[b, :table]).any(axis=1)
                a, b = a[first], b[first]
                root = local_roots(len(node), a, b)
                links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                linked = np.nonzero(links)[0]
                yield pa.record_batch({"a": pa.array(node[linked]), "b": pa.array(node[root[linked]]), "links": pa.array(links[linked].astype(np.int64))})

    links = stage_table(tiles.select("_table", "tile", "other", "members").mapInArrow(compare, "a long, b long, links long"), "links")
    counts = links.groupBy(F.col("a").alias("_node")).agg(F.sum("links").alias("_links"))
    roots = connected_components(links)
    known = classes.select("_node", "_vector", "_first", "_copies").join(counts, "_node", "left").join(roots, F.col("_node") == F.col("node"), "left")
    known = stage_table(known.select("_vector", "_first", (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"), F.coalesce("component", "_node").alias("_root")), "known")
    first = known.groupBy("_root").agg(F.min("_first").alias("component_id"))
    # the hash only deals out the rows; equality is that of the vectors
    known = stage_table(known.join(first, "_root").withColumn("_key", F.xxhash64("_vector")).withColumnRenamed("_vector", "_same"), "known")
    return marked.join(known, (marked["_key"] == known["_key"]) & (F.col("_vector") == F.col("_same")), "left").select(
        id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", id_col).alias("component_id")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9; the smallest id of each is kept."""
    groups = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
