"""Removing passages that an earlier document already has, word by word.

A first pass over the texts counts in how many documents each window of words may occur, in
count-min sketches that are merged into one. A sketch never counts too low, so only windows
that it counts at least twice can repeat. A second pass sends just these on, and they are
grouped exactly.

A sketch has one entry for several windows: each window is counted by the smallest hash of the
shorter runs of words in it, its anchor, which neighbouring windows mostly share. Equal windows
have equal anchors, so an anchor's count is never below that of its windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import broadcast_if_small, read_table, ship_package, spread

#: A sketch travels in blocks of this many counters.
BLOCK = 1 << 20

#: Odd multipliers, one for each row of a sketch and one for windows.
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)

#: The sketch's rows: a window's count is the smallest of its counters.
ROWS = 2


class WordHashes(dict):
    """64-bit hashes of words, kept for the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray, mixer: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(mixer)
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, width: int, mixer: int = MIXERS[2]) -> np.ndarray:
    """A hash of each ``width`` consecutive word hashes that depends on their order."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width if len(total) else 0):
        total = total * np.uint64(mixer) + words[k : k + len(total)]
    return total


def window_anchors(words: np.ndarray, width: int) -> np.ndarray:
    """For each window, the smallest hash of the runs of half its length in it."""
    part = (width + 1) // 2
    runs = mixed(run_hashes(words, part), MIXERS[0])
    count = max(0, len(words) - width + 1)
    least = runs[:count].copy()
    for k in range(1, width - part + 1 if count else 0):
        np.minimum(least, runs[k : k + count], out=least)
    return least


def counters(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mixed(anchors, MIXERS[row]) >> np.uint64(64 - bits)


def count_anchors(texts: DataFrame, width: int, bits: int, held: int = 2_000_000) -> list[np.ndarray]:
    """The merged sketch: for each of its rows, a bit for every counter that has reached two.

    A task sends its own sketch in compressed blocks of two bits for each counter.
    """
    schema = pa.schema([("row", pa.int32()), ("block", pa.int32()), ("flags", pa.binary())])

    def sketch(anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for row in range(ROWS):
            cells = np.sort(counters(anchors, row, bits)).astype(np.int64)
            edges = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, BLOCK))
            for block in np.flatnonzero(np.diff(edges)).tolist():
                own = cells[edges[block] : edges[block + 1]] - block * BLOCK
                flags = np.zeros((2, BLOCK), bool)
                flags[0, own] = True
                flags[1, own[1:][own[1:] == own[:-1]]] = True
                yield pa.record_batch([[row], [block], [pack.compress(np.packbits(flags).tobytes())]], schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, pending, size = WordHashes(), [], 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                pending.append(np.unique(window_anchors(hashes.of(text.split()), width)))
                size += len(pending[-1])
                if size >= held:
                    yield from sketch(np.concatenate(pending))
                    pending, size = [], 0
        if size:
            yield from sketch(np.concatenate(pending))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[tuple[int, int], list[np.ndarray]] = {}
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row, block, flags in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = np.frombuffer(unpack.decompress(flags), np.uint8).reshape(2, -1)
                before = merged.get((row, block), [np.uint8(0)] * 2)
                merged[row, block] = [before[0] | once, before[1] | twice | (before[0] & once)]
        for (row, block), (_, twice) in merged.items():
            yield pa.record_batch([[row], [block], [twice.tobytes()]], schema)

    kind = "row int, block int, flags binary"
    merged = texts.mapInArrow(partial, kind).repartition("row", "block").mapInArrow(merge, kind)
    flags = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(ROWS)]
    for r in merged.toLocalIterator():
        flags[r["row"]][r["block"] * BLOCK // 8 : (r["block"] + 1) * BLOCK // 8] = np.frombuffer(r["flags"], np.uint8)
    return flags


def suspect_windows(docs: DataFrame, width: int, bits: int) -> DataFrame:
    """``_id, window, check``: two hashes of each of a row's different windows whose anchor the sketch counts twice."""
    shared = docs.sparkSession.sparkContext.broadcast(count_anchors(docs.select("_text"), width, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text in batch.column("_text").cast(pa.binary()).to_pylist():
                words = hashes.of(text.split())
                anchors = window_anchors(words, width)
                often = np.ones(len(anchors), bool)
                for row, flags in enumerate(shared.value):
                    at = counters(anchors, row, bits)
                    often &= (flags[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128).astype(bool)
                windows, places = np.unique(run_hashes(words, width)[often], return_index=True)
                found.append((windows, run_hashes(words, width, MIXERS[1])[often][places]))
            rows = np.repeat(np.arange(len(found)), [len(w) for w, _ in found])
            windows, checks = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id").take(pa.array(rows)), pa.array(windows.view(np.int64)), pa.array((checks >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                names=["_id", "window", "check"],
            )

    return docs.mapInArrow(suspects, f"_id {docs.schema['_id'].dataType.simpleString()}, window long, check int")


def drop_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    most_bits: int = 29,
    most_copies: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, n_words, n_removed, kept_text`` of every row.

    Words are what ASCII white space separates. A word goes if it lies in a window of ``width``
    words that a row with a smaller id has too; all windows are judged on the texts as given.
    The words that stay are joined by one space.

    The sketch has about four counters for each anchor, and at most 2 ** ``most_bits`` in each of
    its two rows. Beyond that, more windows that occur once are grouped as well, which takes more
    work but changes no result. Later copies of a whole text need no windows of their own; up to
    ``most_copies`` of them are broadcast. Windows are told apart by 96 bits of hashes.

    A null text has no words. Rows without an id keep all words, and take none from others. Rows
    with the same id take none from each other. An empty table gives an empty result. Other
    columns are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    keyed = rows.withColumns({"_hash": F.xxhash64("_text"), "_check": F.xxhash64(F.lit(1), "_text")})
    firsts = keyed.where("_id is not null").groupBy("_hash", "_check").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
    copied = broadcast_if_small(firsts.where("_first < _last").drop("_last"), most_copies)
    marked = spread(keyed.join(copied, ["_hash", "_check"], "left").select("_id", "_text", F.coalesce(F.col("_id") > F.col("_first"), F.lit(False)).alias("_copy")))

    # English has about six bytes for a word, and an anchor serves about four windows
    length = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    bits = min(most_bits, max(20, math.ceil(math.log2(length / 6 + 1))))
    suspects = suspect_windows(marked.where("_id is not null and not _copy").select("_id", "_text"), width, bits)
    first = suspects.groupBy("window", "check").agg(F.min("_id").alias("_first"))
    later = suspects.join(first, ["window", "check"]).where("_id > _first")
    removed = later.groupBy("_id").agg(F.collect_list("window").alias("_windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, cuts, texts = [], [], []
            for text, copy, windows in zip(batch.column("_text").cast(pa.binary()).to_pylist(), batch.column("_copy").to_pylist(), batch.column("_windows")):
                words = text.split()
                keep = np.ones(len(words), bool)
                if copy:
                    keep[:] = len(words) < width
                elif windows.is_valid:
                    gone = np.isin(run_hashes(hashes.of(words), width).view(np.int64), windows.values.to_numpy())
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[:-width] += gone
                    edges[width:] -= gone
                    keep = np.cumsum(edges)[:-1] == 0
                counts.append(len(words))
                cuts.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(compress(words, keep)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(counts, pa.int64()), pa.array(cuts, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                names=[id_col, "n_words", "n_removed", "kept_text"],
            )

    kind = rows.schema["_id"].dataType.simpleString()
    return marked.join(removed, "_id", "left").select("_id", "_text", "_copy", "_windows").mapInArrow(cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept_text string")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of 13 words that an earlier one has are gone."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
