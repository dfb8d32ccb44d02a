"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text, one from toxic and one from ordinary
documents. A window of text that the toxic dictionary shortens more than the ordinary one is
a sign of toxicity. How many such windows at which difference make a document toxic is
calibrated on labelled documents that the dictionaries haven't seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, ship_package, spread, unit_draw
from modelyard.llm.staging import by_bytes, stage_table, worker_object

#: zstd finds no match in the last bytes of a dictionary or an input and stores what it shortens
#: little as it is. What follows each window and each dictionary keeps short words clear of both.
PADDING, LAST = b"\n" * 24, bytes(range(1, 9)) * 2
#: A window counts at each of these differences, in bytes.
DIFFERENCES = np.arange(2, 8)
EDGES = b".,;:!?\"'()[]{}*#-_"


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]  # of each difference's count, then the intercept


def window_of(word: bytes) -> bytes:
    """A window is one word between blanks, in lower case (ASCII) and without punctuation around it."""
    return b" " + word.lower().strip(EDGES) + b" "


class WindowScorer:
    """Difference of a window's two compressed lengths, kept for words seen before."""

    def __init__(self, model: ToxicityModel, limit: int = 300_000):
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        settings = zstandard.ZstdCompressionParameters.from_level(3, format=zstandard.FORMAT_ZSTD1_MAGICLESS, **options)
        self.by_toxic, self.by_ordinary = (
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d + LAST, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)
            for d in (model.toxic, model.ordinary)
        )
        self.cache: dict[bytes, int] = {}
        self.limit = limit

    def difference(self, window: bytes) -> int:
        return len(self.by_ordinary.compress(window + PADDING)) - len(self.by_toxic.compress(window + PADDING))

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text, log(1 + windows at a difference or above) for each of ``DIFFERENCES``."""
        split = [t.split() for t in texts]
        if len(self.cache) > self.limit:
            self.cache.clear()
        for word in set(chain.from_iterable(split)).difference(self.cache):
            self.cache[word] = max(0, min(self.difference(window_of(word)), int(DIFFERENCES[-1])))
        found = [np.bincount(np.fromiter(map(self.cache.__getitem__, s), np.int64, len(s)), minlength=DIFFERENCES[-1] + 1) for s in split]
        counts = np.array(found).reshape(-1, DIFFERENCES[-1] + 1)
        return np.log1p(counts[:, ::-1].cumsum(axis=1)[:, ::-1][:, DIFFERENCES])


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, importance: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights and intercept of an L2-penalised logistic regression, by Newton steps."""
    x = np.c_[features, np.ones(len(features))]
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = probability(features, weights)
        slope = x.T @ (importance * (labels - p)) - ridge @ weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return weights


def _distinct_uses(sample: DataFrame) -> DataFrame:
    """``word`` and its number of different next words in toxic and ordinary texts; copies of a passage count once."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = [window_of(w)[1:-1] for w in (text or b"").split()]
                rows.update((label, a, b) for a, b in zip(words, [*words[1:], b""]) if 0 < len(a) <= 64)
            names = ["toxic", "word", "next"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], names=names)

    seen = sample.select("toxic", "text").mapInArrow(pairs, "toxic int, word binary, next binary").distinct()
    return seen.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 3_000,
    dictionary_bytes: int = 4_096,
    least_evidence: float = 20.0,
    seed: int = 42,
) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    Of each class, about ``per_class`` labelled documents are drawn by a hash of their id; this
    is the only text that fitting reads. Seven tenths make the dictionaries: the toxic one gets
    words whose uses in toxic text exceed what ordinary text leads to expect (log-likelihood
    ratio of at least ``least_evidence``), the other one the most used remaining words. The rest
    calibrates. Null labels and ids are left out. Without one of the classes every text scores
    the share of toxic labels.
    """
    ship_package(docs.sparkSession)
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(per_class / max(sizes.get(0, 0), 1))
    drawn = labels.where(unit_draw(seed, "labelled", "doc_id") < share)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id")
    sample = stage_table(sample.withColumn("part", unit_draw(seed, "part", "doc_id")), "labelled")
    uses = stage_table(_distinct_uses(sample.where("part < 0.7")), "uses")
    total = uses.agg(F.coalesce(F.sum("t"), F.lit(0)).alias("t"), F.coalesce(F.sum("o"), F.lit(0)).alias("o")).first()
    expected = (F.col("o") + 1) * F.lit(max(total["t"], 1) / max(total["o"], 1))
    evidence = F.col("t") * F.log(F.greatest(F.col("t"), F.lit(1)) / expected) - F.col("t") + expected
    telling = (F.col("t") > expected) & (evidence >= least_evidence)

    def dictionary(words: DataFrame, by: str) -> bytes:
        # the last words of a dictionary are the cheapest to refer to
        top = words.orderBy(F.desc(by), "word").limit(dictionary_bytes // 3).collect()
        return b"".join(b" " + bytes(r["word"]) + b" " for r in reversed(top))[-dictionary_bytes:]

    plain = ToxicityModel(dictionary(uses.where(telling), "t"), dictionary(uses.where(~telling), "o"), (0.0,) * (len(DIFFERENCES) + 1))
    rest = sample.where("part >= 0.7").select("toxic", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WindowScorer(plain)
        for batch in batches:
            found = scorer.features([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()])
            yield pa.record_batch({"toxic": batch.column(0), "features": pa.array(list(found), pa.list_(pa.float64()))})

    measured = rest.mapInArrow(measure, "toxic int, features array<double>").collect()
    y = np.array([r["toxic"] for r in measured], float)
    x = np.array([r["features"] for r in measured]).reshape(-1, len(DIFFERENCES))
    prior = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(plain.toxic, plain.ordinary, (*plain.weights[:-1], float(np.log(prior / (1 - prior)))))
    # classes weigh as they do among all labels, since the sample has more of the rarer one
    importance = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    return ToxicityModel(plain.toxic, plain.ordinary, tuple(map(float, fit_logistic(x, y, importance))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``score_col``, the probability that the whole text is toxic.

    Null and empty texts have no windows and score low but not null. Rows and columns stay as
    they are; an earlier column of the name ``score_col`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scorer = worker_object(key, lambda: WindowScorer(shared.value))
        weights, held = np.array(shared.value.weights), []
        for some in by_bytes(t or b"" for t in texts.cast(pa.binary()).to_pylist()):
            held.append(probability(scorer.features(some), weights))
        return pa.array(np.concatenate([np.zeros(0), *held]))

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all documents by a model fitted on three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(spread(docs.select("doc_id", "text")), model, score_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
