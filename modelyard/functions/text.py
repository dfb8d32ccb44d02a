"""Text cleaning, sentence splitting and word tokenisation as native column expressions.

All three run inside the JVM (no Python UDF), so they stay in whole-stage code
generation and scale with the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters deleted by cleaning: backslash, ASCII single quote, ASCII double quote.
DELETED_CHARS = "\\'\""

# Unicode White_Space characters, stripped from both ends of a cleaned text.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A sentence ends after '.', '!' or '?' followed by white space; the white space is dropped.
SENTENCE_BOUNDARY = r"(?U)(?<=[.!?])\s+"

# A word is a maximal run of characters other than space, tab, newline and the
# ASCII punctuation !"#$%&()*+,-./:;<=>?@[\]^_`{|}~ (the apostrophe is kept).
WORD_PATTERN = r"[^!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n ]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text_expr(text: Column | str) -> Column:
    """Delete backslashes and straight quotes, strip white space at both ends, lower-case."""
    deleted = F.translate(_col(text), DELETED_CHARS, "")
    return F.lower(F.btrim(deleted, F.lit(WHITE_SPACE)))


def clean_text(docs: DataFrame, text_col: str = "text", out: str = "clean") -> DataFrame:
    return docs.withColumn(out, clean_text_expr(text_col))


def sentence_pieces_expr(clean: Column | str, boundary: str = SENTENCE_BOUNDARY) -> Column:
    """All pieces of a cleaned text between sentence boundaries, empty ones included."""
    return F.split(_col(clean), boundary, -1)


def split_sentences(
    docs: DataFrame, clean_col: str = "clean", keys: tuple[str, ...] = ("doc_id",), boundary: str = SENTENCE_BOUNDARY
) -> DataFrame:
    """One row per non-empty sentence between matches of ``boundary``: ``sent_pos`` counts every piece, so it may skip."""
    exploded = docs.where(F.col(clean_col).isNotNull()).select(
        *keys, F.posexplode(sentence_pieces_expr(clean_col, boundary)).alias("sent_pos", "sentence")
    )
    return exploded.where(F.col("sentence") != "").withColumn("sent_pos", F.col("sent_pos").cast("int"))


def words_expr(sentence: Column | str) -> Column:
    return F.regexp_extract_all(_col(sentence), F.lit(WORD_PATTERN), 0)


def tokenize_words(sentences: DataFrame, keys: tuple[str, ...] = ("doc_id", "sent_pos")) -> DataFrame:
    """One row per word with its 0-based ``tok_pos`` in the sentence."""
    return sentences.select(*keys, F.posexplode(words_expr("sentence")).alias("tok_pos", "word")).withColumn(
        "tok_pos", F.col("tok_pos").cast("int")
    )


def sentence_word_counts_expr(sentence: Column | str) -> Column:
    return F.size(words_expr(sentence))


def kept_sentence_count_expr(clean: Column | str) -> Column:
    """Number of non-empty sentences of a cleaned text, computed inside the row."""
    return F.size(F.filter(sentence_pieces_expr(clean), lambda s: s != ""))
