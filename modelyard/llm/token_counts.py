"""Token counts of whole texts without shuffling a single word.

Two tiers answer for each white-space chunk of a text: a broadcast table of the corpus's
most frequent chunks, and each worker's cache of the others, which the tokenizer encodes
in batches. Both only save work; every count is the tokenizer's own.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, ship_package, spread
from modelyard.llm.chunk_tokens import ChunkEncoder, token_count, tokenizer_text
from modelyard.llm.staging import by_bytes, worker_object


def frequent_chunks(docs: DataFrame, text_col: str = "text", size: int = 32_768, per_task: int = 4_096) -> list[bytes]:
    """The corpus's most frequent chunks: each task sends the counts of its own top ``per_task``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for texts in by_bytes(t for t in batch.column(0).cast(pa.binary()).to_pylist() if t):
                for text in texts:
                    counts.update(text.split())
                if len(counts) > 1_000_000:  # rare chunks gain nothing from the table
                    counts = Counter(dict(counts.most_common(100_000)))
        top = [(c, n) for c, n in counts.most_common(per_task) if len(c) <= 64]
        yield pa.record_batch({"chunk": pa.array([c for c, _ in top], pa.binary()), "n": pa.array([n for _, n in top], pa.int64())})

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "chunk binary, n long")
    top = found.groupBy("chunk").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "chunk").limit(size)
    return [bytes(r["chunk"]) for r in top.collect()]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, without added special tokens.

    A null text counts as empty: 0 bytes and 0 tokens. Repeated rows and null ids keep their
    rows; other columns are not read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = spread(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text")))
    content = tokenizer_text(tokenizer_path)
    table = ChunkEncoder(content, token_count).encode(frequent_chunks(docs, "_text"))
    shared, key = spark.sparkContext.broadcast((content, table)), uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_object(key, lambda: ChunkEncoder(shared.value[0], token_count, shared.value[1]))
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            tokens = [sum(values) for some in by_bytes(texts) for values in encoder.values(some)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                names=[id_col, "n_bytes", "n_tokens"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2_048) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training window."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
