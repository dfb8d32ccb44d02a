"""Packing documents into training windows by minimum bin slack.

Documents are cut at every full window. The pieces that remain are packed shard by shard:
for each window, a subset-sum search over a bitset finds the multiset of remaining lengths
that fills it best, and backtracking through the search gives the count of each length.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, ship_package, spread
from modelyard.llm.chunk_tokens import ChunkEncoder, packed_ids, tokenizer_text
from modelyard.llm.staging import by_bytes, stage_table, worker_object


def fullest_multiset(lengths: list[int], counts: dict[int, int], room: int) -> Counter[int]:
    """Counts of ``lengths`` (ascending) whose sum comes closest to ``room`` without passing it.

    Bit s of ``reach`` says that sum s can be made. Copies of a length are added in groups of
    1, 2, 4, ..., so that any count can be put together.
    """
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        left, copies = min(counts[length], room // length), 1
        while left and not reach >> room:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << length * copies) & within
            left -= copies
            copies *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; each sequence starts with the longest piece left."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rows: dict[int, list[int]] = {}
    for row, length in enumerate(lengths.tolist()):
        rows.setdefault(length, []).append(row)
    counts, kinds, made = {k: len(v) for k, v in rows.items()}, [], 0
    for length in rows:
        insort(kinds, length)
    while kinds:
        longest = kinds[-1]
        counts[longest] -= 1
        chosen = fullest_multiset(kinds, counts, window - longest)
        counts[longest] += 1
        chosen[longest] += 1
        for _ in range(min(counts[k] // n for k, n in chosen.items())):  # equal lengths fill equal windows
            at = 0
            for length, n in chosen.items():
                for _ in range(n):
                    row = rows[length].pop()
                    sequence[row], offset[row] = made, at
                    at += length
                counts[length] -= n
            made += 1
        kinds = [k for k in kinds if counts[k]] if any(not counts[k] for k in chosen) else kinds
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_path: str | None, window: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's token ids, cut at full windows, as start, length and CRC-32 of the pieces."""
    spark = docs.sparkSession
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast(tokenizer_text(tokenizer_path)), uuid.uuid4().hex
    end, step = packed_ids([end_id]), 4 * window

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_object(key, lambda: ChunkEncoder(shared.value))
        for batch in batches:
            row, start, length, crc, total = [], [], [], [], []
            texts, at = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()], 0
            for some in by_bytes(texts):
                for parts in encoder.values(some):
                    parts.append(end)
                    ids = b"".join(parts)
                    for i in range(0, len(ids), step):
                        piece = ids[i : i + step]
                        row.append(at)
                        start.append(i // 4)
                        length.append(len(piece) // 4)
                        crc.append(zlib.crc32(piece))
                        total.append(len(ids) // 4)
                    at += 1
            names = [id_col, "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))], names=names)

    docs = spread(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text")))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(cut, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 2_048,
    end_id: int = 1,
    shard_pieces: int = 4_096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: what it holds, and its sequence and offset there.

    Shards of about ``shard_pieces`` pieces are packed apart from each other, each in bounded
    memory; only their last sequence can be far from full. Texts are tokenized once and never
    shuffled. A null or empty text is one piece, its end token. Repeated rows and null ids are
    packed like others, and other columns are not read. An empty table gives an empty result.
    """
    pieces = stage_table(token_pieces(docs, tokenizer_path, window, end_id, id_col, text_col), "pieces")
    shards = -(-pieces.count() // shard_pieces) or 1
    pieces = pieces.withColumn("_shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(shard["length"].to_numpy(), window)
        return shard.assign(sequence_id=shard["_shard"] * (1 << 32) + sequence, offset=offset).drop(columns="_shard")

    kind = pieces.schema[id_col].dataType.simpleString()
    return pieces.groupBy("_shard").applyInPandas(
        pack,
        f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
