"""What the operators share: staged tables, texts in bounded lists, and objects kept by Python workers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from modelyard.common import ensure_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared checkpoint folder, with its file system."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later jobs neither repeat its work nor lose it with an executor."""
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def by_bytes(texts: Iterable[bytes], limit: int = 4 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``limit`` bytes; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


_KEPT: dict[str, object] = {}


def worker_object(key: str, make: Callable[[], object]) -> object:
    """This Python worker's object for ``key``. Spark reuses workers, so it outlives a task.

    Only the latest one is kept: a job's caches don't take memory from the jobs after it.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]
