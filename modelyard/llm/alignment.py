"""Aligning the tokens of two tokenizers over the bytes that they share.

Both tokenizers start a new token at a blank that follows a visible character. Texts are cut
there into units, which repeat far more than texts do, so each worker aligns a unit once.

A text that is too long for one task is cut at any byte. Each of its parts then has an open
start and an open end, whose tokens aren't known yet, and closed groups between them. Joining
two neighbouring parts closes what lies between them, in any order of joining, so the parts of
a text are put together as a tree over many tasks.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, ship_package, spread
from modelyard.llm.staging import by_bytes, stage_table, worker_object

#: Blanks where both tokenizers start a token: after ASCII signs and after letters of two bytes,
#: none of which are white space.
CUT = re.compile(rb" (?:(?<=[!-~] )|(?<=[\xc3-\xdf][\x80-\xbf] ))")
ENDS_VISIBLY = re.compile(rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf])\Z")


#: Aligned texts: tokens of A and B, groups, and whether a tokenizer changed the text; the
#: groups, each with a sign after it; and how often each pair of ids is linked in the text.
ALIGNED = "numbers array<long>, groups binary, pairs array<long>, pair_links array<long>"
PART = f"row long, part int, open_start binary, open_end binary, {ALIGNED}"


def byte_level_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte, as letter to byte.

    Visible Latin-1 signs stand for themselves; the other bytes follow from letter 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Links:
    """How often each pair of linked ids is linked in the whole corpus: sorted pairs, counts, and whether a pair is its B id's best."""

    pairs: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray, counts: np.ndarray) -> Links:
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
        _, b = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
        most = np.zeros(b.max(initial=-1) + 1, np.int64)
        np.maximum.at(most, b, counts)
        return cls(pairs, counts, counts == most[b])

    def scores(self, pairs: np.ndarray, times: np.ndarray) -> tuple[int, int]:
        """Of a text's links: how many are their B id's best, and the sum of their counts."""
        at = np.searchsorted(self.pairs, pairs)
        return int(times[self.best[at]].sum()), int((times * self.counts[at]).sum())


class Aligner:
    """Aligned units and their totals, each kept under a number until ``make_room``."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes, limit: int = 60_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = byte_level_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the piece model has pieces that go on after a blank, so texts can't be cut at blanks")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        # each id with the sign after it: within its group, and as its group's last of that tokenizer
        self.signed = [b"%d%s" % (i, sign) for size, last in ((len(self.a_bytes), b"|"), (len(pieces), b";")) for i in range(size) for sign in (b",", last)]
        self.limit = limit
        self.number: dict[bytes, int] = {}
        self.uses = np.zeros(0, np.int64)
        self.totals = np.zeros((0, 4), np.int64)  # tokens of A and B, groups, and whether the unit's bytes changed
        self.groups: list[bytes] = []
        self.links: list[bytes] = []  # each unit's linked pairs

    def make_room(self) -> None:
        """Forget units that occurred only once, if there are too many; ``units`` then gives new numbers."""
        if len(self.number) > self.limit:
            often = self.uses > 1
            kept = np.flatnonzero(often).tolist() if often.sum() < self.limit / 2 else []
            units = list(self.number)
            self.number = {units[k]: new for new, k in enumerate(kept)}
            self.groups, self.links = [self.groups[k] for k in kept], [self.links[k] for k in kept]
            self.totals, self.uses = self.totals[kept], np.zeros(len(kept), np.int64)

    def units(self, units: list[bytes]) -> np.ndarray:
        """The units' numbers; new ones are aligned many at a time."""
        fresh = set(units).difference(self.number)
        joined = list(filter(ENDS_VISIBLY.search, fresh))
        totals = [self.align([u]) for u in fresh.difference(joined)]
        totals += [self.align(joined[i : i + 1_024]) for i in range(0, len(joined), 1_024)]
        if totals:
            self.totals = np.concatenate([self.totals, *totals])
        numbers = np.fromiter(map(self.number.__getitem__, units), np.int64, len(units))
        self.uses = np.pad(self.uses, (0, len(self.number) - len(self.uses))) + np.bincount(numbers, minlength=len(self.number))
        return numbers

    def align(self, units: list[bytes]) -> np.ndarray:
        """Align new units that follow each other, and return their totals."""
        # a word before them, since the piece model wouldn't give a blank alone as one token
        text = b" a " + b" ".join(units)
        a = self.a.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:].decode())
        same = b"".join(map(self.a_bytes.__getitem__, a)) == text == b"".join(map(self.b_bytes.__getitem__, b))
        if not same and len(units) > 1:
            return np.concatenate([self.align([u]) for u in units])
        first = len(self.number)
        self.number.update((u, first + k) for k, u in enumerate(units))
        if not same:
            self.groups.append(b"")
            self.links.append(b"")
            return np.array([[0, 0, 0, 1]])
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]) - 2, np.cumsum(self.b_lengths[b]) - 2
        a, a_ends, b, b_ends = a[a_ends > 0], a_ends[a_ends > 0], b[b_ends > 0], b_ends[b_ends > 0]
        ends = np.zeros((2, len(text) - 1), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        a_closes, b_closes = ends[1, a_ends], ends[0, b_ends]
        shared = a_ends[a_closes]
        # a group's tokens of A stand before those of B, and these before the next group
        a_upto, b_upto = (np.concatenate([[0], np.flatnonzero(c) + 1]) for c in (a_closes, b_closes))
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + b_upto[np.cumsum(a_closes) - a_closes]] = 2 * a + a_closes
        written[np.arange(len(b)) + a_upto[np.cumsum(b_closes) - b_closes + 1]] = 2 * (b + len(self.a_bytes)) + b_closes
        written = list(map(self.signed.__getitem__, written.tolist()))
        # all of these are counted up to each unit's end
        upto = np.cumsum([len(u) + 1 for u in units])
        counts = np.array([np.searchsorted(e, upto, "right") for e in (a_ends, b_ends, shared)])
        starts = [0, *(counts[0] + counts[1]).tolist()]
        self.groups += [b"".join(written[s:e]) for s, e in zip(starts, starts[1:])]
        pairs = ((a[a_closes] << 32) | b[b_closes]).tobytes()
        starts = [0, *(8 * counts[2]).tolist()]
        self.links += [pairs[s:e] for s, e in zip(starts, starts[1:])]
        return np.column_stack([np.diff(counts, prepend=0).T, np.zeros(len(units), np.int64)])

    def written(self, numbers: np.ndarray) -> bytes:
        """The groups of the units with these numbers, each with a sign after it."""
        return b"".join(map(self.groups.__getitem__, numbers.tolist()))

    def pair_counts(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of these units, and how often each is linked."""
        return np.unique(np.frombuffer(b"".join(map(self.links.__getitem__, numbers.tolist())), np.int64), return_counts=True)


def summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(pairs, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


@dataclass
class Part:
    """A part of a text: units cut off at its start and end, and the totals of those between.

    A part without a cut has only ``start``; ``end`` is then None.
    """

    start: bytes
    end: bytes | None = None
    numbers: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    groups: bytes = b""
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    pair_links: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @classmethod
    def of(cls, text: bytes, aligner: Aligner) -> Part:
        first, *rest = CUT.split(text)
        return cls(first, rest[-1]).close(rest[:-1], aligner) if rest else cls(first)

    def add(self, closed: Part, end: bytes | None) -> Part:
        """This part with the closed groups of another after its own, and a new ``end``."""
        pairs = summed(np.concatenate([self.pairs, closed.pairs]), np.concatenate([self.pair_links, closed.pair_links]))
        return Part(self.start, end, self.numbers + closed.numbers, self.groups + closed.groups, *pairs)

    def close(self, units: list[bytes], aligner: Aligner) -> Part:
        """This part with ``units`` after its closed groups; its ``end`` stays."""
        if not units:
            return self
        aligner.make_room()
        rows = aligner.units(units)
        links = aligner.pair_counts(rows)
        return self.add(Part(b"", b"", aligner.totals[rows].sum(axis=0), aligner.written(rows), *links), self.end)

    def join(self, other: Part, aligner: Aligner) -> Part:
        """The part that covers this one and the next one. Associative."""
        between = CUT.split((self.start if self.end is None else self.end) + other.start)
        left = self
        if self.end is None:
            left, between = Part(between[0], None if other.end is None and len(between) == 1 else b""), between[1:]
        if other.end is not None:
            return left.close(between, aligner).add(other, other.end)
        if between:
            left = left.close(between[:-1], aligner)
            left.end = between[-1]
        return left

    def whole(self, aligner: Aligner) -> Part:
        """The part as a whole text, which has no open ends."""
        first = Part(b"", b"").close([self.start], aligner).add(self, b"")
        return first if self.end is None else first.close([self.end], aligner)


def part_rows(keys: list[tuple[int, int]], parts: list[Part]) -> pa.RecordBatch:
    columns = [[k[0] for k in keys], [k[1] for k in keys]]
    columns += [[getattr(p, name) for p in parts] for name in ("start", "end", "numbers", "groups", "pairs", "pair_links")]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in PART.split(", ")])


def read_part(row: dict) -> Part:
    arrays = {name: np.array(row[name], np.int64) for name in ("numbers", "pairs", "pair_links")}
    return Part(row["open_start"], row["open_end"], groups=row["groups"], **arrays)


def align_long_texts(texts: DataFrame, aligner, part_bytes: int, fan: int = 8) -> DataFrame:
    """``row`` and the totals of each of the ``texts`` (``row, text``), whose parts are aligned by different tasks."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield part_rows([(row["row"], row["part"])], [Part.of(row["text"], aligner())])

    def join(rows: pa.Table) -> pa.Table:
        first, *others = sorted(rows.to_pylist(), key=lambda r: r["part"])
        joined = read_part(first)
        for other in others:
            joined = joined.join(read_part(other), aligner())
        return pa.Table.from_batches([part_rows([(first["row"], first["part"] // fan)], [joined])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield part_rows([(row["row"], 0)], [read_part(row).whole(aligner())])

    longest = texts.agg(F.max(F.octet_length("text"))).first()[0] or 0
    last = F.floor((F.octet_length("text") - 1) / part_bytes).cast("int")
    cut = texts.select("row", "text", F.explode(F.sequence(F.lit(0), last)).alias("part"))
    cut = cut.select("row", "part", F.substring("text", F.col("part") * part_bytes + 1, F.lit(part_bytes)).alias("text"))
    parts, count = cut.repartition("row", "part").mapInArrow(align, PART), -(-longest // part_bytes)
    while count > 1:
        parts, count = parts.groupBy("row", F.floor(F.col("part") / fan)).applyInArrow(join, PART), -(-count // fan)
    return parts.mapInArrow(finish, PART)


def align_tokenizers(
    docs: DataFrame,
    byte_tokenizer: str | None = None,
    piece_model: str | None = None,
    part_bytes: int = 1 << 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of every row.

    A is a byte-level tokenizer (``tokenizers`` JSON), B a piece model (``sentencepiece``); both
    arguments are files, by default in the folder that ``TOKENIZER_DIR`` names. Both read the text
    with a blank before it. Places where tokens of both end cut the text into ``groups``,
    written as ``a1,a2|b1;a3|b2,b3``, and link the two tokens that end there. ``count_sum``
    adds up how often each link's ids are linked in the whole table; ``n_best`` counts the links
    whose ids are linked as often as B's id is with any.

    Linked tokens end alike, so there are no more pairs than the vocabularies have bytes,
    and their counts can be broadcast. Texts of more than ``part_bytes`` are aligned in parts by
    different tasks. A text that is null or empty, or that a tokenizer changes, has no tokens,
    zeros and an empty ``groups``. Repeated rows and null ids keep their rows. An empty table
    gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        models = [f.read()]
    with open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        models.append(f.read())
    shared, key = spark.sparkContext.broadcast(models), uuid.uuid4().hex

    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("text"))
    is_long = F.octet_length("text") > part_bytes
    long = stage_table(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    parts = align_long_texts(long.select("row", "text"), lambda: worker_object(key, lambda: Aligner(*shared.value)), part_bytes)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_object(key, lambda: Aligner(*shared.value))
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            at = 0
            for texts in by_bytes(batch.column("text").to_pylist(), 1 << 20):
                aligner.make_room()
                split = [CUT.split(t) for t in texts]
                numbers = aligner.units([u for units in split for u in units])
                starts = np.cumsum([0, *map(len, split)])
                totals = np.add.reduceat(aligner.totals[numbers], starts[:-1])
                totals[[not t for t in texts]] = [0, 0, 0, 1]
                links = [aligner.pair_counts(numbers[s:e]) for s, e in zip(starts, starts[1:])]
                columns = [totals.tolist(), [aligner.written(numbers[s:e]) for s, e in zip(starts, starts[1:])], *zip(*links)]
                kinds = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([batch.column("_id").slice(at, len(texts)), *map(pa.array, columns, kinds)], names=["_id", *(f.split()[0] for f in ALIGNED.split(", "))])
                at += len(texts)

    short_rows = spread(rows.where(~is_long)).mapInArrow(align, f"_id {rows.schema['_id'].dataType.simpleString()}, {ALIGNED}")
    long_rows = parts.join(long.select("row", "_id"), "row").select(*short_rows.columns)
    # written once, as the tokenizers take most of the time; ids repeat as words do, so this is smaller than the texts
    aligned = stage_table(short_rows.unionByName(long_rows), "aligned", compression="zstd")

    has_tokens = F.col("numbers")[3] == 0
    linked = aligned.where(has_tokens).select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pair_links").alias("n"))))
    found = linked.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    links = spark.sparkContext.broadcast(Links.of(*(found.column(c).to_numpy() for c in ("pair", "n"))))

    @F.pandas_udf("n_best long, count_sum long")
    def score(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        # kept in the aligner's place, whose memory is free then; row by row, so that nothing is copied
        table = worker_object(f"{key}-links", lambda: links.value)
        return pd.DataFrame([table.scores(*row) for row in zip(pairs, times)], columns=["n_best", "count_sum"], dtype=np.int64)

    nothing = F.array().cast("array<long>")
    scored = aligned.withColumn("has_tokens", has_tokens).withColumn("scores", score(*(F.when(F.col("has_tokens"), F.col(c)).otherwise(nothing) for c in ("pairs", "pair_links"))))
    counts = [F.when(F.col("has_tokens"), F.col("numbers")[i]).otherwise(0).alias(name) for i, name in enumerate(("n_a", "n_b", "n_groups"))]
    groups = F.when(F.col("has_tokens"), F.substring(F.col("groups").cast("string"), F.lit(1), F.octet_length("groups") - 1)).otherwise("")
    return scored.select(F.col("_id").alias(id_col), *counts, counts[2].alias("n_links"), "scores.n_best", "scores.count_sum", groups.alias("groups"))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a byte-level and a piece tokenizer's tokens match in every document."""
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"))
    return aligned.select("*", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")).drop("groups")
