"""News records: declared schema, corpus composition, label aliases and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.common import broadcast_if_small, work_path

NEWS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("link", T.StringType(), True),
        T.StructField("headline", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("short_description", T.StringType(), True),
        T.StructField("authors", T.StringType(), True),
        T.StructField("date", T.TimestampType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

# Label aliases merged into one canonical class.
CATEGORY_ALIASES = {"THE WORLDPOST": "WORLDPOST"}

# Number of classes the news corpus declares.
DECLARED_CLASSES = 30

CORPUS_SCHEMA = "doc_id bigint, text string, label string"


def read_news_records(spark: SparkSession, path: str) -> DataFrame:
    """News records stored as Parquet, read with the declared schema."""
    return spark.read.schema(NEWS_SCHEMA).parquet(path)


def read_news_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """News records stored as JSON lines, read with the declared schema (no inference)."""
    return spark.read.schema(NEWS_SCHEMA).option("mode", "PERMISSIVE").json(path)


def remap_expr(label: Column, mapping: dict[str, str]) -> Column:
    """The mapped value when ``label`` equals a key exactly, else ``label`` (null stays null)."""
    out = label
    for src, dst in mapping.items():
        out = F.when(label == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def remap_labels(df: DataFrame, mapping: dict[str, str], col: str = "label", out: str | None = None) -> DataFrame:
    return df.withColumn(out or col, remap_expr(F.col(col), mapping))


def compose_text_expr(first: Column, second: Column, sep: str = ". ") -> Column:
    """``first + sep + second``; null when either part is null (unlike ``concat_ws``)."""
    return F.concat(first, F.lit(sep), second)


def compose_corpus(records: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, text, label`` for every record, with no row dropped."""
    mapping = CATEGORY_ALIASES if aliases is None else aliases
    return records.select(
        F.col("record_id").alias("doc_id"),
        compose_text_expr(F.col("headline"), F.col("short_description")).alias("text"),
        remap_expr(F.col("category"), mapping).alias("label"),
    )


def validate_corpus(corpus: DataFrame, num_categories: int = DECLARED_CLASSES) -> DataFrame:
    """Three checks in one pass: class count, rows without text, rows without label."""
    stats = corpus.agg(
        F.count_distinct("label").alias("classes"),
        F.count_if(F.col("text").isNull()).alias("null_text"),
        F.count_if(F.col("label").isNull()).alias("null_label"),
    )
    checks = F.array(
        F.struct(F.lit("class_count").alias("check"), F.lit(num_categories).cast("long").alias("expected"), F.col("classes").cast("long").alias("actual")),
        F.struct(F.lit("null_text").alias("check"), F.lit(0).cast("long").alias("expected"), F.col("null_text").cast("long").alias("actual")),
        F.struct(F.lit("null_label").alias("check"), F.lit(0).cast("long").alias("expected"), F.col("null_label").cast("long").alias("actual")),
    )
    return stats.select(F.inline(checks)).withColumn("ok", F.col("actual") == F.col("expected"))


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Write the corpus table; overwriting makes a rerun or restart give the same table."""
    corpus.write.mode("overwrite").parquet(path)


def read_jsonl_lines(spark: SparkSession, path: str, schema: T.StructType = NEWS_SCHEMA) -> DataFrame:
    """Every line that isn't blank: the columns of ``schema``, ``line_no`` from 0 over all lines of all files, and ``broken``.

    ``broken`` is the text of a line that isn't a JSON record of the schema, else null. No line
    is moved: the lines of each split are counted, and their running sum numbers the rest.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_at")
    )
    out = work_path(spark, "line_counts")
    lines.groupBy("_file", "_block").agg(F.count("*").alias("_n"), F.min("_at").alias("_first")).write.parquet(out)
    # one row for each split, however many lines it has
    earlier = F.sum("_n").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1))
    starts = spark.read.parquet(out).select("_file", "_block", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = lines.join(broadcast_if_small(starts, 1_000_000), ["_file", "_block"]).where(F.trim("value") != "")
    fields = T.StructType([*(T.StructField(f.name, f.dataType) for f in schema.fields), T.StructField("broken", T.StringType())])
    record = F.from_json("value", fields, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    return numbered.select((F.col("_at") + F.col("_shift")).alias("line_no"), record.alias("record")).select("record.*", "line_no")


def read_jsonl_corpus(spark: SparkSession, path: str, schema: T.StructType = NEWS_SCHEMA, id_col: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """JSON-lines records with the declared schema and a row id, and the broken lines (``line_no, line``).

    Stored ids stay as they are. A record without one gets its line number, counted on from
    the largest stored id if there is any.
    """
    lines = read_jsonl_lines(spark, path, schema)
    good = lines.where("broken is null")
    largest = good.agg(F.max(id_col)).first()[0]
    own_id = F.coalesce(id_col, F.col("line_no") + (0 if largest is None else largest + 1)).cast("long")
    return good.withColumn(id_col, own_id).select(*schema.fieldNames()), lines.where("broken is not null").select("line_no", F.col("broken").alias("line"))


def ingest_jsonl(spark: SparkSession, path: str, aliases: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The labelled corpus of JSON-lines files and the quarantined lines, both written as tables."""
    out = work_path(spark, "jsonl_corpus")
    records, bad = read_jsonl_corpus(spark, path)
    compose_corpus(records, aliases).write.parquet(f"{out}/corpus")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/corpus"), spark.read.parquet(f"{out}/quarantine")


def compose_text(records: DataFrame, first: str = "headline", second: str = "short_description", out: str = "text", sep: str = ". ") -> DataFrame:
    """Adds ``out = first + sep + second`` (null when either part is null)."""
    return records.withColumn(out, compose_text_expr(F.col(first), F.col(second), sep))
