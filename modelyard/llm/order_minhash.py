"""Document fingerprints that are sensitive to edit distance (Order MinHash).

A text's k-mers are runs of k words, numbered by occurrence so that repeats count. Hashing deals
them into bins. Of each bin the few with the smallest hashes are kept in text order and
hashed together, so a fingerprint changes with what a text says and with its order.

All of it is built from DataFrame functions, with one pass over each array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import global_rank, read_table
from modelyard.llm.staging import stage_table

GAPS = r"[ \t\n\x0B\f\r]+"
#: A k-mer is packed into one number to sort fast: hash above, place in the text below. Places
#: beyond 2^24 words start again at 0.
PLACE_BITS, BIN_BITS = 24, 6
PLACES = (1 << PLACE_BITS) - 1
HASH_BITS = 64 - BIN_BITS - PLACE_BITS


def _high(number: Column, bits: int) -> Column:
    return F.shiftrightunsigned(number, 64 - bits)


def _at_place(number: Column, place: Column) -> Column:
    """``number`` with its lowest bits replaced by a place in the text."""
    mask = F.lit(PLACES).cast("long")
    return number.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(place.cast("long").bitwiseAND(mask))


def _runs(array: str, bits: int) -> Column:
    """Where each run of elements with equal upper ``bits`` starts in a sorted array."""

    def starts(i: Column) -> Column:
        return (i == 0) | (_high(F.get(array, i), bits) != _high(F.get(array, i - 1), bits))

    places = F.sequence(F.lit(0), F.size(array) - 1)
    return F.when(F.size(array) > 0, F.filter(places, starts)).otherwise(F.array().cast("array<int>"))


def _run(array: str, starts: str, start: Column, number: Column) -> Column:
    end = F.coalesce(F.get(starts, number + 1), F.size(array))
    return F.slice(array, start + 1, end - start)


def add_fingerprint(df: DataFrame, text_col: str, out_col: str, k: int = 3, tuple_size: int = 2) -> DataFrame:
    """``df`` with ``out_col``: one int for each bin that has k-mers, at most 64.

    Texts with fewer than ``k`` words have one shorter k-mer; null and empty texts have none and
    an empty fingerprint.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), GAPS), lambda w: w != "")
    count = F.greatest(F.size("_h") - (k - 1), F.least(F.size("_h"), F.lit(1)))

    def kmer(first: Column, i: Column) -> Column:
        return _at_place(F.xxhash64(first, *(F.get("_h", i + j) for j in range(1, k))), i)

    def occurrences(start: Column, number: Column) -> Column:
        # equal k-mers are next to each other in text order, so their index in the run is the occurrence
        same = _run("_k", "_s", start, number)
        return F.transform(same, lambda x, j: _at_place(F.xxhash64(F.shiftrightunsigned(x, PLACE_BITS), j), x))

    def among_least(x: Column, i: Column) -> Column:
        return (i < tuple_size) | (_high(F.get("_o", i - tuple_size), BIN_BITS) != _high(x, BIN_BITS))

    def by_place(x: Column) -> Column:
        bin_part = F.shiftleft(_high(x, BIN_BITS), 64 - BIN_BITS)
        place = F.shiftleft(x.bitwiseAND(F.lit(PLACES).cast("long")), HASH_BITS)
        return bin_part.bitwiseOR(place).bitwiseOR(_high(F.shiftleft(x, BIN_BITS), HASH_BITS))

    def bin_hash(start: Column, number: Column) -> Column:
        tuple_hashes = F.transform(_run("_t", "_s", start, number), lambda x: x.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))
        bin_part = F.shiftleft(_high(F.get("_t", start), BIN_BITS), 32 - BIN_BITS)
        return (bin_part.bitwiseOR(_high(F.xxhash64(tuple_hashes), 32 - BIN_BITS)) - F.lit(1 << 31)).cast("int")

    df = df.withColumn("_h", F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn("_k", F.sort_array(F.transform(F.slice("_h", F.lit(1), count), kmer))).drop("_h")
    df = df.withColumn("_s", _runs("_k", 64 - PLACE_BITS))
    df = df.withColumn("_o", F.sort_array(F.flatten(F.transform("_s", occurrences)))).drop("_k", "_s")
    df = df.withColumn("_t", F.sort_array(F.transform(F.filter("_o", among_least), by_place))).drop("_o")
    df = df.withColumn("_s", _runs("_t", BIN_BITS))
    return df.withColumn(out_col, F.transform("_s", bin_hash)).drop("_t", "_s")


def likeness(a: str | Column, b: str | Column, tuple_size: int = 2) -> Column:
    """Estimated part of two texts that is the same and in the same order, from 0 to 1.

    A bin agrees only if all of its k-mers do, so the share of k-mers that two texts have of
    all theirs is the root of the share of agreeing bins. Two empty fingerprints are alike.
    """
    most = F.greatest(F.size(a), F.size(b))
    shared = F.pow(F.size(F.array_intersect(a, b)) / F.greatest(most, F.lit(1)), F.lit(1.0 / tuple_size))
    return F.when(most == 0, 1.0).otherwise(2 * shared / (1 + shared))


def hex_text(fingerprint: str) -> Column:
    """A fingerprint as text, 8 hexadecimal digits for each bin that has k-mers."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.cast("long") + F.lit(1 << 31)), 8, "0")), ""))


def next_documents(docs: DataFrame) -> DataFrame:
    """For each distinct ``doc_id``, the next one in descending order as ``next_id``; the last is followed by the first."""
    ids = global_rank(docs.groupBy("doc_id").agg(F.max("n_chars").alias("n_chars")), [F.desc("doc_id")])
    n = ids.count()
    before = F.when(F.col("rank") == 1, n).otherwise(F.col("rank") - 1)
    return ids.select("doc_id", "n_chars", "rank").join(ids.select(F.col("doc_id").alias("next_id"), before.alias("rank")), "rank").drop("rank")


def half_replaced(docs: DataFrame, following: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``own``) with the next document's ``own`` as ``next`` and ``edited``.

    ``edited`` is the text with its last half replaced by the start of the next document's. Both
    joins read the same shuffle of the texts, and only the starts are moved once more.
    """
    heads = following.select(F.col("doc_id").alias("_id"), F.col("next_id"), F.floor(F.col("n_chars") / 2).cast("int").alias("_half"))
    start = F.struct(F.substring("text", F.lit(1), F.col("_half")).alias("start"), F.col("own").alias("own"))
    starts = docs.join(heads, F.col("doc_id") == F.col("next_id")).select("_id", start.alias("_next")).groupBy("_id").agg(F.max("_next").alias("_next"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("_next.start", F.lit(1), half))
    return docs.join(starts, F.col("doc_id") == F.col("_id")).select("doc_id", n.cast("long").alias("n_chars"), "own", F.col("_next.own").alias("next"), edited.alias("edited"))


def document_edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell a half-replaced text from the next document's."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    following = next_documents(docs.select("doc_id", F.length("text").alias("n_chars")))
    both = half_replaced(add_fingerprint(docs, "text", "own"), stage_table(following, "following"))
    return add_fingerprint(both, "edited", "other").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        hex_text("own").alias("fingerprint"),
        hex_text("other").alias("edited_fingerprint"),
        likeness("own", "other").alias("near_edited"),
        likeness("own", "next").alias("near_next"),
    )
