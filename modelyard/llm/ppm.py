"""Language-model scores by prediction by partial matching.

The model is a trie of byte contexts with counts from the whole training part of a corpus.
A byte is predicted by its longest known context. If that never saw the byte, the model
escapes to the next shorter context, where the bytes seen before are excluded. Each distinct
byte after a context gives half a count to the estimate of escapes.

Texts are scored as the words that a word model sees, so that both scores are of the same
thing: A-Z in lower case, a space after each word, and an end mark.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, ship_package, spread
from modelyard.llm.staging import by_bytes, stage_table, worker_object

END = b"\n"
#: Bytes that can follow a context, for the last escape; the end mark is one of them.
SYMBOLS = 256
#: Of each distinct byte's count after a context, the part that escapes get.
HELD_BACK = 0.5


def joined_words(words: list[bytes]) -> bytes:
    return b" ".join(words) + b" " + END if words else END


def context_keys(texts: list[bytes], order: int) -> np.ndarray:
    """For each byte of ``texts``, itself in the lowest 8 bits and the ``order`` bytes before it above; end marks precede a text."""
    data = np.frombuffer(b"".join(END * order + t for t in texts), np.uint8).astype(np.uint64)
    keys = data[order:].copy()
    for back in range(1, order + 1):
        keys |= data[order - back : -back] << np.uint64(8 * back)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + order) - sizes - order
    own = np.ones(len(keys), bool)
    for k in range(order):  # the marks before each further text
        own[starts[1:] - order + k] = False
    return keys[own]


class KeyTable:
    """Rows of sorted keys by a hash slot; keys whose slot is taken are found by bisection."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        self.keys = keys
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        self.slots = np.full(1 << (64 - int(self.shift)), len(keys), np.int32)
        by_weight = np.argsort(weights, kind="stable")  # the heaviest key of a slot stays
        self.slots[self._slot(keys[by_weight])] = by_weight
        self.padded = np.append(keys, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.lost = np.nonzero(self.slots[self._slot(keys)] != np.arange(len(keys)))[0]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or the number of rows where there is none."""
        rows = self.slots[self._slot(keys)]
        miss = np.nonzero(self.padded[rows] != keys)[0]
        if len(miss):
            rows[miss] = len(self.keys)
            if len(self.lost):
                lost = self.keys[self.lost]
                at = np.minimum(np.searchsorted(lost, keys[miss]), len(lost) - 1)
                hit = lost[at] == keys[miss]
                rows[miss[hit]] = self.lost[at[hit]]
        return rows


class ByteModel:
    """The trie as one table of contexts and one of context-byte pairs for each order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.order, self.levels = order, []
        below = None  # the next shorter order's pairs, by key
        for size in range(order + 1):
            keys, group = np.unique(grams & np.uint64((1 << 8 * (size + 1)) - 1), return_inverse=True)
            count = np.bincount(group, counts, len(keys))
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(of, count, len(contexts)), np.bincount(of, minlength=len(contexts)).astype(float)
            if below is None:
                left, fresh = np.zeros(1), np.full(1, SYMBOLS - len(keys), float)  # bytes never seen share the last escape
            else:
                # what the shorter context has left once this context's bytes are excluded
                shorter = np.searchsorted(below["contexts"], contexts & np.uint64((1 << 8 * (size - 1)) - 1))
                same = np.searchsorted(below["keys"], keys & np.uint64((1 << 8 * size) - 1))
                left = below["total"][shorter] - np.bincount(of, below["count"][same], len(contexts))
                fresh = below["kinds"][shorter] - kinds
            with np.errstate(divide="ignore", invalid="ignore"):
                level = {
                    "pairs": KeyTable(keys, count),
                    "log_count": np.log10(count - HELD_BACK),
                    "seen": np.log10(count - HELD_BACK) - np.log10(total)[of],
                    "known": KeyTable(contexts, total),
                    "escape": np.log10(HELD_BACK * kinds / total),
                    "rest": np.where(fresh > 0, np.log10(left), np.inf),
                    "rest_escape": np.where(fresh > 0, np.log10(HELD_BACK * fresh / left), 0.0),
                    "fresh": fresh,
                }
            self.levels.append(level)
            below = {"contexts": contexts, "keys": keys, "total": total, "count": count, "kinds": kinds}

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """log10 of each byte's probability after its context."""
        top = self.levels[self.order]
        found = top["pairs"].find(keys)
        out = np.append(top["seen"], 0.0)[found]
        at = np.nonzero(found == len(top["seen"]))[0]
        rest, escape = np.full(len(at), np.nan), np.zeros(len(at))  # NaN: no context has answered so far
        for size in range(self.order, -1, -1):
            level = self.levels[size]
            key = keys[at] & np.uint64((1 << 8 * (size + 1)) - 1)
            pair, context = level["pairs"].find(key), level["known"].find(key >> np.uint64(8))
            first, seen = np.isnan(rest), pair < len(level["log_count"])
            hit = np.nonzero(seen)[0]
            out[at[hit]] += np.where(first[hit], level["seen"][pair[hit]], level["log_count"][pair[hit]] - rest[hit])
            go = np.nonzero(~seen)[0]
            known = context[go] < len(level["escape"])
            c = np.where(known, context[go], 0)
            out[at[go]] += np.where(known, np.where(first[go], level["escape"][c], escape[go]), 0.0)
            rest, escape = np.where(known, level["rest"][c], np.nan), np.where(known, level["rest_escape"][c], 0.0)
            at = at[go]
        out[at] -= np.log10(max(self.levels[0]["fresh"][0], 1))
        return out


def most_frequent(counts: DataFrame, key: str, most: int) -> pa.Table:
    """The rows of ``counts`` with the largest ``n``, at most ``most``: all rows from some ``n`` on, found without sorting them."""
    least, rows = 1, 0
    for n, kinds in sorted(counts.groupBy("n").count().collect(), reverse=True):
        rows += kinds
        if rows > most:
            least = n + 1
            break
    return counts.where(F.col("n") >= least).select(key, "n").toArrow()


class FrequentGrams:
    """Scores of the most frequent grams; the others are not a number here."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        by_key = np.argsort(grams)
        self.table, self.scores = KeyTable(grams[by_key], scores[by_key]), np.append(scores[by_key], np.nan)

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        return self.scores[self.table.find(keys)]


def worker_models(shared, order: int, whole: bool) -> tuple[dict[bytes, float], ByteModel | FrequentGrams]:
    """Logarithms of word counts, and the byte model from all counts or else the scores of frequent grams."""
    words, logs, grams, values = shared.value
    return dict(zip(words.to_pylist(), logs.tolist())), ByteModel(grams, values, order) if whole else FrequentGrams(grams, values)


def _last(key: Column, size: int) -> Column:
    """The last ``size`` bytes of a key."""
    return key.bitwiseAND(F.lit((1 << 8 * size) - 1 if size < 8 else -1).cast("long"))


def trie_levels(grams: DataFrame, order: int) -> list[tuple[DataFrame, DataFrame]]:
    """The trie of :class:`ByteModel` as tables: for each order the pairs (``pair``, ``n``) and the contexts.

    A context has its ``total``, the ``kinds`` of bytes after it, and what the shorter context
    has ``left`` and ``fresh`` (total and kinds) without those bytes.
    """
    pairs = [grams.select(F.col("gram").alias("pair"), "n")]
    for size in range(order, 0, -1):
        pairs.insert(0, stage_table(pairs[0].groupBy(_last(F.col("pair"), size).alias("pair")).agg(F.sum("n").alias("n")), "pairs"))
    levels: list[tuple[DataFrame, DataFrame]] = []
    for size, own in enumerate(pairs):
        each = own.select(F.shiftrightunsigned("pair", 8).alias("context"), "n", _last(F.col("pair"), size).alias("_pair"))
        sums = [F.sum("n").alias("total"), F.count("*").alias("kinds")]
        if not levels:
            contexts = each.groupBy("context").agg(*sums).withColumns({"left": F.lit(1).cast("long"), "fresh": SYMBOLS - F.col("kinds")})
        else:
            shorter, above = (t.toDF(*(f"_{c}" for c in t.columns)) for t in levels[-1])
            contexts = each.join(shorter, "_pair").groupBy("context").agg(*sums, F.sum("_n").alias("_taken"))
            contexts = contexts.join(above, _last(F.col("context"), size - 1) == F.col("_context"))
            contexts = contexts.select("context", "total", "kinds", (F.col("_total") - F.col("_taken")).alias("left"), (F.col("_kinds") - F.col("kinds")).alias("fresh"))
        levels.append((own, stage_table(contexts, "contexts")))
    return levels


def gram_scores(asked: DataFrame, levels: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``gram`` and its ``_score``, the same as :meth:`ByteModel.log_probability`, by joins with all counts."""
    state = asked.select("gram", F.lit(0.0).alias("_score"), F.lit(None).cast("double").alias("_rest"), F.lit(0.0).alias("_escape"), F.lit(True).alias("_open"))
    for size in range(len(levels) - 1, -1, -1):
        pairs, contexts = levels[size]
        state = state.join(pairs, _last(F.col("gram"), size + 1) == F.col("pair"), "left")
        state = state.join(contexts, _last(F.shiftrightunsigned("gram", 8), size) == F.col("context"), "left")
        known, seen, some = F.col("total").isNotNull(), F.col("n").isNotNull(), F.col("fresh") > 0
        hit = F.log10(F.col("n") - HELD_BACK) - F.coalesce("_rest", F.log10("total"))
        miss = F.when(F.col("_rest").isNull(), F.log10(HELD_BACK * F.col("kinds") / F.col("total"))).otherwise(F.col("_escape"))
        if size == 0:  # bytes never seen share the last escape
            miss = miss - F.log10(F.greatest("fresh", F.lit(1)))
        state = state.select(
            "gram",
            (F.col("_score") + F.when(F.col("_open") & seen, hit).when(F.col("_open") & known, miss).otherwise(0.0)).alias("_score"),
            F.when(known, F.when(some, F.log10("left")).otherwise(0.0)).alias("_rest"),
            F.when(known & some, F.log10(HELD_BACK * F.col("fresh") / F.col("left"))).otherwise(0.0).alias("_escape"),
            (F.col("_open") & ~seen).alias("_open"),
        )
    return state.select("gram", "_score")


def corpus_counts(docs: DataFrame, order: int) -> DataFrame:
    """Counts ``n`` of every ``word`` (the end mark included) and of every ``gram`` of ``order`` + 1 bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, group = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return keys, np.bincount(group, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)

        def rows() -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"word": pa.array(list(words), pa.binary()), "gram": pa.nulls(len(words), pa.int64()), "n": pa.array(list(words.values()), pa.int64())})
            if held:
                keys, n = merged()
                yield pa.record_batch({"word": pa.nulls(len(keys), pa.binary()), "gram": pa.array(keys.view(np.int64)), "n": pa.array(n)})

        for batch in batches:
            for texts in by_bytes(t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()):
                split = [t.lower().split() for t in texts]
                for some in split:
                    words.update(some)
                words[END] += len(texts)
                held.append(np.unique(context_keys(list(map(joined_words, split)), order), return_counts=True))
                if len(held) > 8:
                    held[:] = [merged()]
                if len(words) > 1_000_000 or len(held[0][0]) > 8_000_000:
                    yield from rows()
                    words.clear()
                    held.clear()
        yield from rows()

    parts = docs.mapInArrow(count, "word binary, gram long, n long")
    return parts.groupBy("word", "gram").agg(F.sum("n").alias("n"))


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 5,
    most_grams: int = 1_000_000,
    most_words: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score all texts with models of the rows where ``training`` is true.

    Returns ``id_col``, ``n_tokens`` (words and the end mark), ``n_known`` (those in the
    training texts), ``train_tokens``, ``base_score`` (log10 probability by word counts plus
    one) and ``score`` (log10 probability by the byte model). The counts cover all training
    texts. Two tables of bounded size are broadcast: the ``most_grams`` most frequent contexts
    with their bytes, and the ``most_words`` most frequent words; all others are joined with
    their counts, so the bounds do not change the scores. Null texts are empty: only an end
    mark. Repeated rows and null ids keep their rows, other columns are not read, and without
    training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.col(text_col).cast("string").alias("_text")
    counts = stage_table(corpus_counts(spread(docs.where(training).select(text)), order), "counts")
    words, grams = counts.where("word is not null").select("word", "n"), counts.where("gram is not null").select("gram", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent, top = most_frequent(words, "word", most_words), most_frequent(grams, "gram", most_grams)
    whole = grams.count() == len(top)
    if not whole:
        levels = trie_levels(grams, order)
        totals = levels[order][1].select("context", "total")
        least = min(top["n"].to_pylist(), default=None)
        known = grams.where(F.col("n") >= F.lit(least)).join(totals, F.shiftrightunsigned("gram", 8) == F.col("context"))
        top = known.select("gram", (F.log10(F.col("n") - HELD_BACK) - F.log10("total")).alias("n")).toArrow()
    shared = spark.sparkContext.broadcast(
        (frequent["word"].combine_chunks(), np.log10(frequent["n"].to_numpy() + 1.0), top["gram"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(float))
    )
    key = uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, model = worker_object(key, lambda: worker_models(shared, order, whole))
        for batch in batches:
            size, known, base, likely, rare, missed = [], [], [], [], [], []
            for texts in by_bytes((t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()), 1 << 18):
                split = [t.lower().split() for t in texts]
                plain = list(map(joined_words, split))
                keys = context_keys(plain, order)
                each, starts = model.log_probability(keys), np.cumsum([0, *map(len, plain[:-1])])
                unknown = np.isnan(each)
                likely.append(np.add.reduceat(np.where(unknown, 0.0, each), starts))
                missed.append((keys[unknown], np.add.reduceat(unknown, starts, dtype=np.int64)))
                for some in split:
                    some.append(END)
                    found = [x for x in map(logs.get, some) if x is not None]
                    size.append(len(some))
                    known.append(len(found))
                    base.append(sum(found))
                    rare.append([xxhash.xxh64_intdigest(w, 42) for w in some if w not in logs] if len(found) < len(some) else [])
            flat = np.fromiter((h for some in rare for h in some), np.uint64).view(np.int64)
            offsets = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            grams_at = np.cumsum(np.concatenate([[0], *(n for _, n in missed)])).astype(np.int32)
            missing = np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in missed)]).view(np.int64)
            columns = [pa.array(size, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(np.concatenate([np.zeros(0), *likely]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, *(pa.ListArray.from_arrays(pa.array(at), pa.array(v)) for at, v in ((offsets, flat), (grams_at, missing)))],
                names=[id_col, "n_tokens", "_known", "_base", "score", "_rare", "_grams"],
            )

    docs = spread(docs.select(F.col(id_col), text))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.mapInArrow(score, f"`{id_col}` {kind}, n_tokens long, _known long, _base double, score double, _rare array<long>, _grams array<long>")
    scored = stage_table(scored.withColumn("_row", F.monotonically_increasing_id()), "scores")
    rest = scored.select("_row", F.explode("_rare").alias("_word")).join(words.select(F.xxhash64("word").alias("_word"), "n"), "_word")
    rest = rest.groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_rest"))
    if not whole:
        missing = scored.select("_row", F.explode("_grams").alias("gram"))
        answers = stage_table(gram_scores(missing.select("gram").distinct(), levels), "gram_scores")
        more = missing.join(answers, "gram").groupBy("_row").agg(F.sum("_score").alias("_score"))
        scored = scored.join(more, "_row", "left").withColumn("score", F.col("score") + F.coalesce("_score", F.lit(0.0)))
    each = float(np.log10(tokens + distinct + 1))
    return scored.join(rest, "_row", "left").select(
        id_col,
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_rest", F.lit(0.0)) - F.col("n_tokens") * F.lit(each)).alias("base_score"),
        "score",
    )


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with models of six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
