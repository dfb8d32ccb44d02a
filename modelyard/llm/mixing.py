"""Mixing sources to target weights with hash thresholds.

A document's hash is its place in a fixed random order of its source. Word totals by source
and hash bucket show in which bucket a source's budget ends; only that bucket is split
further. The result is one threshold per source, and a document is taken if its hash lies
below it, so nothing is sorted and a larger budget takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.common import broadcast_if_small, read_table
from modelyard.llm.staging import stage_table, unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Each of the histogram's levels splits a bucket into 2^DIGIT_BITS; together they tell 2^48 hashes apart.
DIGIT_BITS, LEVELS = 12, 4


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def share_by_weight(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt by ``weight``, at most ``most`` times a source's own.

    What a capped source can't take goes to the others by weight. That ends at one level for
    all uncapped sources, found by going through the sources by cap over weight.
    """
    everything = Window.partitionBy()
    up_to = Window.orderBy("_ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    from_here = Window.orderBy("_ratio", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(most))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_cap").over(up_to), F.lit(0.0))) / F.sum("weight").over(from_here)
    free = F.when(F.col("_level") < F.col("_ratio"), F.col("_level"))
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_ratio", cap / F.col("weight"))
        .withColumn("_level", level)
        .withColumn("target", F.least("_cap", F.coalesce(F.max(free).over(everything), F.lit(float("inf"))) * F.col("weight")))
        .drop("_cap", "_ratio", "_level")
    )


def budget_thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source`` and ``_below``: documents with a hash below it have about ``_budget`` words in total."""
    mask = (1 << DIGIT_BITS) - 1
    ends = budgets.select("source", F.lit(0).cast("long").alias("_prefix"), F.col("_budget").cast("double").alias("_left"))
    for level in range(LEVELS):
        rest = DIGIT_BITS * (LEVELS - 1 - level)
        ends = broadcast_if_small(ends, 10_000)
        inside = sized.alias("d").join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.shiftright("_hash", rest + DIGIT_BITS) == F.col("_prefix")))
        buckets = inside.groupBy(F.col("d.source").alias("source"), "_prefix", "_left", F.shiftright("_hash", rest).bitwiseAND(F.lit(mask)).alias("_digit")).agg(F.sum("size").alias("_words"))
        so_far = Window.partitionBy("source").orderBy("_digit")
        buckets = buckets.withColumn("_sum", F.sum("_words").over(so_far))
        # the first bucket whose total reaches the budget, or the last one
        reached = F.when(F.col("_sum") >= F.col("_left"), F.col("_digit"))
        end = F.coalesce(F.min(reached).over(Window.partitionBy("source")), F.max("_digit").over(Window.partitionBy("source")))
        last = buckets.withColumn("_end", end).where("_digit = _end")
        ends = last.select(
            "source",
            (F.shiftleft("_prefix", DIGIT_BITS) + F.col("_digit")).alias("_prefix"),
            (F.col("_left") - F.col("_sum") + F.col("_words")).alias("_left"),
            "_words",
        )
        ends = stage_table(ends, "thresholds")
    taken = (F.col("_left") * 2 >= F.col("_words")).cast("long")
    return ends.select("source", (F.col("_prefix") + taken).alias("_below"))


def hash_place(seed: int, key: Column) -> Column:
    """A document's place in the fixed random order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), key), 64 - DIGIT_BITS * LEVELS)


def mix_plan(sized: DataFrame, weights: DataFrame | None, cycle: tuple[float, ...], share: float, most: float) -> DataFrame:
    """For each source of ``sized`` (``source``, ``size``, ``_hash``) its size, target and threshold."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(cycle)
        sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), turn + 1))
    else:
        known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        sources = sources.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    sources = share_by_weight(sources, share, most).withColumn("_whole", whole)
    sources = stage_table(sources.withColumn("_budget", F.col("target") - F.col("_whole") * F.col("source_size")), "sources")
    thresholds = budget_thresholds(sized, sources.where("_budget > 0")).withColumnRenamed("source", "_source")
    joined = sources.join(thresholds, F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select(F.col("source").alias("_source"), "source_size", "target", "_whole", F.coalesce("_below", F.lit(0)).alias("_below"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    cycle: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
) -> DataFrame:
    """``id_col``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    ``size`` is a text's number of words. Sources get ``share`` times all words by weight, but
    no more than ``most`` times their own; a source whose target exceeds its size repeats whole
    and then takes some documents once more. ``weights`` has ``source`` and ``weight``; without
    it, sources in code-point order, null last, take the weights of ``cycle`` in turn. Null and
    empty texts have size 0. Rows with equal ids have equal hashes and go together, which is
    as close to the target as they allow. An empty table gives an empty result.
    """
    place = hash_place(seed, F.col(id_col)).alias("_hash")
    sized = stage_table(docs.select(F.col(id_col), F.col("source").cast("string"), word_count(F.col("text")).alias("size"), place), "sizes")
    plan = broadcast_if_small(mix_plan(sized, weights, cycle, share, most), 10_000)
    copies = F.col("_whole") + (F.col("_hash") < F.col("_below")).cast("long")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(id_col, "source", "size", "source_size", "target", copies.alias("copies"))


def take_mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    cycle: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix_sources` takes them, all columns as they are.

    Only the thresholds are joined to the texts, which stay where they are.
    """
    place = hash_place(seed, F.col("doc_id"))
    sized = stage_table(docs.select(F.col("source").cast("string"), word_count(F.col("text")).alias("size"), place.alias("_hash")), "sizes")
    source, whole, below, copy = (unused_name(docs, name) for name in ("_source", "_whole", "_below", "_copy"))
    plan = mix_plan(sized, weights, cycle, share, most).select(F.col("_source").alias(source), F.col("_whole").alias(whole), F.col("_below").alias(below))
    copies = (F.col(whole) + (place < F.col(below)).cast("long")).cast("int")
    joined = docs.join(broadcast_if_small(plan, 10_000), F.col("source").cast("string").eqNullSafe(F.col(source)))
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
