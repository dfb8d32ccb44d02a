"""SimHash near-duplicates by tiled exact comparison.

A fingerprint holds the majority of each bit over the hashes of a text's shingles. Two
fingerprints within ``radius`` bits agree in at least one of ``radius`` + 1 blocks, so only
those with a common block are compared: tile by tile, with numpy's exclusive-or and bit
counts, passing over parts of tiles whose numbers of set bits differ by more than the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, ship_package, spread
from modelyard.llm.components import connected_components, local_roots
from modelyard.llm.staging import by_bytes, stage_table
from modelyard.llm.tiles import tile_pairs

BITS = 64


def shingle_hashes(text: bytes, shingle: int) -> list[int]:
    """XXH64 of every run of ``shingle`` words, A-Z in lower case and single spaces between; a shorter text is one run."""
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return []
    joined = b" ".join(words)
    starts, at = [0], 0
    for word in words:
        at += len(word) + 1
        starts.append(at)
    digest, count = xxhash.xxh64_intdigest, max(1, len(words) - shingle + 1)
    return [digest(joined[i : j - 1], 42) for i, j in zip(starts[:count], starts[min(shingle, len(words)) :])]


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """For each list, the 64-bit number whose bits are set in over half of its hashes; 0 for an empty list."""
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    out = np.zeros(len(hashes), np.uint64)
    if sizes.sum():
        flat = np.fromiter((h for some in hashes for h in some), np.uint64, int(sizes.sum()))
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.cumsum(sizes) - sizes
        counts = np.add.reduceat(bits, starts[sizes > 0], axis=0, dtype=np.int64)
        out[sizes > 0] = np.packbits(2 * counts > sizes[sizes > 0, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint``, a signed 64-bit number; null and empty texts have 0."""
    ship_package(docs.sparkSession)
    docs = spread(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            found = [majority_bits([shingle_hashes(t, shingle) for t in some]) for some in by_bytes(texts, 1 << 20)]
            prints = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "fingerprint"])

    return docs.mapInArrow(sign, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint long")


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within ``radius`` bits, some ``rows`` of ``left`` at a time."""
    set_left, set_right = np.bitwise_count(left), np.bitwise_count(right)
    by_left, by_right = np.argsort(set_left, kind="stable"), np.argsort(set_right, kind="stable")
    ordered = set_right[by_right].astype(np.int64)
    for i in range(0, len(left), rows):
        some = by_left[i : i + rows]
        low, high = np.searchsorted(ordered, [int(set_left[some[0]]) - radius, int(set_left[some[-1]]) + radius + 1])
        near = by_right[low:high]
        a, b = np.nonzero(np.bitwise_count(left[some, None] ^ right[None, near]) <= radius)
        yield some[a], near[b]


def near_links(prints: DataFrame, radius: int = 4, tile_rows: int = 4_096) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Each tile pair sends a link from every member to its root there, not all its pairs, so a
    large group of near copies yields as many rows as it has members.
    """
    ship_package(prints.sparkSession)
    cuts = [i * BITS // (radius + 1) for i in range(radius + 2)]
    blocks = [F.shiftrightunsigned("fingerprint", i).bitwiseAND(F.lit((1 << (j - i)) - 1)) for i, j in zip(cuts, cuts[1:])]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*blocks)).alias("block", "value"))
    tiles = tile_pairs(keyed, ["block", "value"], "fingerprint", ["fingerprint"], tile_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            fields = members.flatten()
            tile, value = (fields.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            ends = np.cumsum([0, *(len(m) for m in members)])
            froms, tos = [], []
            for k, (one, other) in enumerate(zip(batch.column("tile").to_pylist(), batch.column("other").to_pylist())):
                own, at = value[ends[k] : ends[k + 1]], tile[ends[k] : ends[k + 1]]
                left, right = np.nonzero(at == one)[0], np.nonzero(at == other)[0]
                root = np.arange(len(own))
                for a, b in near_pairs(own[left].view(np.uint64), own[right].view(np.uint64), radius):
                    if len(a):
                        root = local_roots(len(own), np.r_[left[a], np.arange(len(own))], np.r_[right[b], root])
                linked = np.nonzero(root != np.arange(len(own)))[0]
                froms.append(own[linked])
                tos.append(own[root[linked]])
            none = np.zeros(0, np.int64)
            yield pa.record_batch({"a": pa.array(np.concatenate([none, *froms])), "b": pa.array(np.concatenate([none, *tos]))})

    return tiles.select("tile", "other", "members").mapInArrow(compare, "a long, b long")


def hex_fingerprint(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Texts link if their fingerprints differ in at most ``radius`` bits; all texts without words
    share the fingerprint 0. Repeated rows keep their rows. Null ids are never a component's id
    unless it has no other. Other columns are not read. An empty table gives an empty result.
    """
    signed = stage_table(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    prints = stage_table(signed.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "prints")
    roots = connected_components(near_links(prints, radius))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_root"))
    rooted = stage_table(rooted, "roots")
    first = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    groups = rooted.join(first, "_root").select("fingerprint", "component_id")
    return signed.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit SimHash fingerprints are within 4 bits of each other."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", hex_fingerprint(F.col("fingerprint")))
