"""Sentence boundaries that know the corpus's own abbreviations.

An abbreviation stands before a full stop nearly every time, while other words do so only at the
end of a sentence. Both counts of every word come from the corpus itself, so no list of
abbreviations is needed for any language. All of it is native Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.common import broadcast_if_small
from modelyard.functions.text import SENTENCE_BOUNDARY

#: How often an abbreviation is expected to have its full stop.
DOTTED_SHARE = 0.99


def dotted_word_counts(cleaned: DataFrame, clean_col: str = "clean") -> DataFrame:
    """``word, dotted, plain``: how often each run of letters has a full stop right after it, and how often not."""
    found = cleaned.select(F.explode(F.regexp_extract_all(F.col(clean_col), F.lit(r"\p{L}+\.?"), 0)).alias("found"))
    is_dotted = F.endswith("found", F.lit("."))
    return found.groupBy(F.rtrim("found", F.lit(".")).alias("word")).agg(F.count_if(is_dotted).alias("dotted"), F.count_if(~is_dotted).alias("plain"))


def learn_abbreviations(counts: DataFrame, least_score: float = 0.3) -> DataFrame:
    """``word, dotted, plain, score`` of the words that behave like abbreviations.

    ``counts`` is a written table of :func:`dotted_word_counts`. The score is the log-likelihood
    ratio between a word that has a full stop :data:`DOTTED_SHARE` of the time and one that has
    it as often as all words do. It falls with a word's length and with each occurrence without
    a full stop, as abbreviations are short and rarely go without.
    """
    total = counts.agg(F.sum("dotted").alias("dotted"), F.sum("plain").alias("plain")).first()
    if not total["dotted"] or not total["plain"]:
        return counts.withColumn("score", F.lit(0.0)).limit(0)
    share = total["dotted"] / (total["dotted"] + total["plain"])
    ratio = 2 * (F.col("dotted") * F.log(F.lit(DOTTED_SHARE / share)) + F.col("plain") * F.log(F.lit((1 - DOTTED_SHARE) / (1 - share))))
    length = F.length("word")
    scored = counts.withColumn("score", ratio * F.exp(-length) * F.pow(length, -F.col("plain")))
    return scored.where(F.col("score") >= least_score)


def split_known_sentences(
    docs: DataFrame,
    abbreviations: DataFrame,
    clean_col: str = "clean",
    keys: tuple[str, ...] = ("doc_id",),
    boundary: str = SENTENCE_BOUNDARY,
) -> DataFrame:
    """One row per sentence, ``*keys, sent_pos, sentence``, with no boundary after an abbreviation's full stop.

    ``abbreviations`` has a ``word`` column. White space within a sentence stays as it is.
    Null and empty texts give no rows.
    """
    pieces = F.arrays_zip(
        F.split(clean_col, boundary, -1).alias("piece"), F.regexp_extract_all(F.col(clean_col), F.lit(boundary), 0).alias("gap")
    )
    # documents are told apart by row, so repeated or null keys don't mix their texts
    cut = docs.withColumn("_row", F.monotonically_increasing_id()).select("_row", *keys, F.posexplode(pieces).alias("_at", "_p"))
    last_word = F.nullif(F.regexp_extract("_p.piece", r"(\p{L}+)\.\z", 1), F.lit(""))
    known = broadcast_if_small(abbreviations.select(F.col("word").alias("_word"), F.lit(True).alias("_goes_on")), 500_000)
    marked = cut.withColumn("_last", last_word).join(known, F.col("_last") == F.col("_word"), "left")
    goes_on = F.coalesce("_goes_on", F.lit(False))
    in_order = Window.partitionBy("_row").orderBy("_at")
    numbered = marked.withColumn("_starts", (~F.lag(goes_on, 1, False).over(in_order)).cast("int")).withColumn("sent_pos", (F.sum("_starts").over(in_order) - 1).cast("int"))
    text = F.concat("_p.piece", F.when(goes_on, F.coalesce("_p.gap", F.lit(""))).otherwise(""))
    parts = F.sort_array(F.collect_list(F.struct("_at", text.alias("text"))))
    joined = numbered.groupBy("_row", "sent_pos").agg(*(F.first(k).alias(k) for k in keys), F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("sentence"))
    return joined.where("sentence != ''").select(*keys, "sent_pos", "sentence")
