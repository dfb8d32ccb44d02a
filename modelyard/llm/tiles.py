"""Splitting large buckets so that all pairs of a bucket meet in groups of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tile_pairs(rows: DataFrame, bucket: list[str], spread_by: str, values: list[str], tile_rows: int) -> DataFrame:
    """``rows`` of each ``bucket`` as lists of at most about two tiles.

    A bucket of n rows is dealt over n / ``tile_rows`` tiles by the hash of ``spread_by``, and
    each two tiles, as well as each tile with itself, get one output row: ``tile`` and
    ``other`` are their numbers, and ``members`` has ``values`` with each member's own tile.
    A common bucket thus becomes many small tasks. Groups of a single member are left out.
    """
    large = rows.groupBy(*bucket).agg(F.count("*").alias("_n")).where(F.col("_n") > tile_rows)
    tiles = F.coalesce(F.ceil(F.col("_n") / tile_rows), F.lit(1)).cast("int")
    dealt = (
        rows.join(large, bucket, "left")
        .withColumn("_tiles", tiles)
        .withColumn("_tile", F.pmod(F.xxhash64(F.lit("tile"), F.col(spread_by)), F.col("_tiles")).cast("int"))
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    )
    pair = [F.least("_tile", "_with").alias("tile"), F.greatest("_tile", "_with").alias("other")]
    members = F.collect_list(F.struct(F.col("_tile").alias("tile"), *values)).alias("members")
    return dealt.groupBy(*bucket, *pair).agg(members).where(F.size("members") > 1)
