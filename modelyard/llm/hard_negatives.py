"""Hard negatives for contrastive training: rows of other labels that score a little below a positive.

A score is the integer inner product of two quantised vectors. The candidates lie in cover
trees of bounded size. One more coordinate gives all of a tree's vectors the same norm, so that
a node's covering radius bounds its rows' scores by angles. A search takes the nodes with the
highest bound first, skips those outside the wanted scores and computes a leaf's scores exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.common import ship_package
from modelyard.llm.staging import stage_table

NODE = np.dtype([("centre", "i4"), ("radius", "f8"), ("start", "i4"), ("end", "i4"), ("child", "i4"), ("children", "i4")])
TREE = "width int, shard int, ids binary, labels binary, points binary, nodes binary"


def cover(unit: np.ndarray, leaf_rows: int = 64, shrink: float = 0.75, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """An order of the unit vectors in which every node of their cover tree is a run of rows, and the nodes.

    A node's children lie around rows that are more than ``shrink`` times its radius apart,
    and reach that far. Rows with fewer than ``least`` others near them form one last child,
    a leaf. Radii are angles, and are those of the rows that a node really has.
    """
    order, nodes, loose_leaf, at = np.arange(len(unit)), np.zeros(1, NODE), set(), 0
    nodes[0]["end"] = len(unit)
    while at < len(nodes):
        start, end = int(nodes[at]["start"]), int(nodes[at]["end"])
        rows = order[start:end]
        own = unit[rows]
        radius = np.arccos(np.clip(own @ own[0], -1, 1)).max()
        nodes[at]["centre"], nodes[at]["radius"] = start, radius
        if len(rows) > leaf_rows and radius > 1e-7 and at not in loose_leaf:
            reach, free, groups, loose = math.cos(shrink * radius), np.ones(len(rows), bool), [], []
            for i in range(len(rows)):
                if free[i]:
                    near = free & (own @ own[i] >= reach)
                    near[i] = True
                    free &= ~near
                    (groups if near.sum() >= least else loose).append(np.flatnonzero(near))
            if groups:
                if loose:
                    groups.append(np.concatenate(loose))
                    loose_leaf.add(len(nodes) + len(groups) - 1)
                order[start:end] = rows[np.concatenate(groups)]
                ends = start + np.cumsum([len(g) for g in groups])
                children = np.zeros(len(groups), NODE)
                children["start"], children["end"] = [start, *ends[:-1]], ends
                nodes[at]["child"], nodes[at]["children"] = len(nodes), len(groups)
                nodes = np.concatenate([nodes, children])
        at += 1
    return order, nodes


def build_tree(rows: pa.Table) -> pa.Table:
    """The cover tree of one shard's vectors, as one row of arrays."""
    ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
    points = np.array(rows.column("vector").to_pylist(), np.int64).reshape(len(ids), -1)
    squares = (points.astype(np.float64) ** 2).sum(axis=1)
    norm = math.sqrt(max(squares.max(), 1.0))
    unit = np.column_stack([points, np.sqrt(np.maximum(norm**2 - squares, 0))]) / norm
    order, nodes = cover(unit)
    parts = [ids[order], labels[order], points[order], nodes]
    return pa.table([rows.column("width")[:1], rows.column("shard")[:1], *(pa.array([a.tobytes()], pa.binary()) for a in parts)], names=[f.split()[0] for f in TREE.split(", ")])


class CoverTree:
    def __init__(self, width: int, ids: bytes, labels: bytes, points: bytes, nodes: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.points = np.frombuffer(points, np.int64).reshape(len(self.ids), width)
        self.nodes = np.frombuffer(nodes, NODE)
        self.floats = self.points.astype(np.float64)
        self.norm = math.sqrt(max((self.floats**2).sum(axis=1).max(), 1.0))
        self.centres = self.floats[self.nodes["centre"]]

    def search(self, anchor: int, label: int, vector: np.ndarray, same_label: bool, windows: list[tuple[int, int]], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, its ``most`` first rows (highest score, then smallest id): ids and scores."""
        length = float(np.linalg.norm(vector.astype(np.float64))) * self.norm
        angle = np.arccos(np.clip(self.centres @ vector / max(length, 1.0), -1, 1))
        slack = 1 + 1e-9 * length  # for rounding
        highest = (length * np.cos(np.maximum(angle - self.nodes["radius"], 0)) + slack).tolist()
        lowest = (length * np.cos(np.minimum(angle + self.nodes["radius"], math.pi)) - slack).tolist()
        # sums of products below 2^53 are exact in floating point
        points, exact = (self.floats, vector.astype(np.float64)) if length < 2**52 else (self.points, vector)
        leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def leaf(node: int) -> tuple[np.ndarray, np.ndarray]:
            if node not in leaves:
                rows = slice(self.nodes["start"][node], self.nodes["end"][node])
                wanted = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor)
                leaves[node] = self.ids[rows][wanted], (points[rows] @ exact).astype(np.int64)[wanted]
            return leaves[node]

        for low, high in windows:
            ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
            heap = [(-min(highest[0], high), 0)]
            while heap and (len(ids) < most or -heap[0][0] >= scores[-1]):
                node = heappop(heap)[1]
                first, children = int(self.nodes["child"][node]), int(self.nodes["children"][node])
                for child in range(first, first + children):
                    if highest[child] >= low and lowest[child] <= high:
                        heappush(heap, (-min(highest[child], high), child))
                if not children:
                    more, got = leaf(node)
                    inside = (got >= max(low, scores[-1]) if len(ids) == most else got >= low) & (got <= high)
                    more, got = more[inside], got[inside]
                    if len(got) > most:
                        inside = got >= np.partition(got, -most)[-most]
                        more, got = more[inside], got[inside]
                    ids, scores = np.concatenate([ids, more]), np.concatenate([scores, got])
                    first_rows = np.lexsort((ids, -scores))[:most]
                    ids, scores = ids[first_rows], scores[first_rows]
            yield ids, scores


def best_matches(anchors: DataFrame, trees: DataFrame, shards: int, same_label: bool, most: int, anchor_rows: int) -> DataFrame:
    """``anchor_id, positive_id, id, score``: the first ``most`` rows of the whole table for each window of an anchor.

    ``anchors`` has ``id, width, label, vector`` and ``windows``, structs of ``positive_id, low, high``.
    Blocks of anchors meet every tree, and each tree sends its own first rows.
    """
    blocks = max(1, math.ceil(anchors.count() / anchor_rows))
    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.lit(blocks))
    # Spark takes the blocks for as small as they are before each is repeated for all trees, and would broadcast them
    packed = anchors.groupBy("width", block.alias("block")).agg(F.collect_list(F.struct("id", "label", "vector", "windows")).alias("anchors"))
    pairs = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(trees.hint("merge"), ["width", "shard"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, block_anchors, *parts = (batch.column(c)[row].as_py() for c in ("width", "anchors", "ids", "labels", "points", "nodes"))
                tree, out = CoverTree(width, *parts), []
                for a in block_anchors:
                    windows = [(w["low"], w["high"]) for w in a["windows"]]
                    found = tree.search(a["id"], a["label"], np.array(a["vector"], np.int64), same_label, windows, most)
                    out += [(a["id"], w["positive_id"], i, s) for w, (ids, scores) in zip(a["windows"], found) for i, s in zip(ids.tolist(), scores.tolist())]
                columns = zip(*out) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "id", "score"])

    # each pair of a block and a tree is much work for few bytes
    spread = pairs.select("width", "anchors", "ids", "labels", "points", "nodes").repartition(min(blocks * shards, 2_000))
    found = spread.mapInArrow(search, "anchor_id long, positive_id long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    tree_rows: int = 8_192,
    anchor_rows: int = 2_048,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component x counts as floor(``scale`` * x). An anchor's positives are its ``positives``
    best rows of the same label. The negatives of both are the first rows of other labels whose
    score lies between the two ``percent`` of the positive's score. Higher scores come first,
    then smaller ids. Anchors with a positive score of 0 or less have at most negatives that
    score 0.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no
    part. Of rows with the same id, the one with the smallest label hash and vector counts.
    Vectors of different widths are not compared. Scores must fit in 64 bits. An empty table
    gives an empty result. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    given = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = given.where("id is not null and label is not null").where(finite).select(
        "id", F.struct(F.xxhash64("label").alias("label"), F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"), "is_anchor").alias("row")
    )
    rows = stage_table(whole.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*", F.size("row.vector").alias("width")), "vectors")
    shards = max(1, math.ceil(rows.count() / tree_rows))
    sharded = rows.select("id", "label", "vector", "width", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    trees = stage_table(sharded.groupBy("width", "shard").applyInArrow(build_tree, TREE), "trees")

    anchors = rows.where("is_anchor").drop("is_anchor")
    any_score = F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high"))
    best = stage_table(best_matches(anchors.withColumn("windows", F.array(any_score)), trees, shards, True, positives, anchor_rows), "positives")

    low, high = (F.expr(f"(score * {p} - pmod(score * {p} + {up}, 100) + {up}) div 100") for p, up in zip(percent, (99, 0)))
    window = F.struct(F.col("id").alias("positive_id"), low.alias("low"), high.alias("high"))
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window).alias("windows"))
    found = best_matches(anchors.join(windows, "id"), trees, shards, False, negatives, anchor_rows)
    scores = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
