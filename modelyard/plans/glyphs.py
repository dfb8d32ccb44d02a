"""Character-image jobs: decode the image tree, augment with rotations, inspect and normalise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.common import array_mean_aggs, array_width, broadcast_if_small, read_table, work_path
from modelyard.models.scoring import embed_images
from modelyard.operators import images as I
from modelyard.sources import glyphs as G
from modelyard.sources.networks import stored_network


def decoded_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable glyph images ``image_id, path, root, label, image`` (28x28x3, B, G, R)."""
    good, _ = G.split_decoded(G.decode_glyphs(read_table(spark, tables_dir, "glyph_files")))
    return good


def ingest_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode once, write the image table partitioned by root and the quarantine; read back."""
    out = work_path(spark, "glyph_images")
    decoded = G.decode_glyphs(read_table(spark, tables_dir, "glyph_files"))
    decoded.write.parquet(f"{out}/decoded")
    staged = spark.read.parquet(f"{out}/decoded")
    good, bad = G.split_decoded(staged)
    bad.write.parquet(f"{out}/quarantine")
    good.write.partitionBy("root").parquet(f"{out}/images")
    return spark.read.parquet(f"{out}/images")


def glyph_image_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_images(spark, tables_dir).select("image_id", "path", "root", "label", "image")


def rotation_augment(spark: SparkSession, tables_dir: str) -> DataFrame:
    rotated = I.augment_rotations(decoded_images(spark, tables_dir))
    return rotated.select("image_id", F.col("angle").cast("int"), "root", "label", "image")


def glyph_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.class_counts(decoded_images(spark, tables_dir)).select("root", "label", "n_images")


def image_axis_permute(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = decoded_images(spark, tables_dir)
    return images.select("image_id", I.permute_axes(F.col("image"), (2, 0, 1)).alias("image"))


def channel_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "decoded_images")
    decoded_images(spark, tables_dir).select("image_id", "image").write.parquet(out)
    return I.standardize_channels(spark.read.parquet(out))


# --- scoring with the stored encoder ----------------------------------------------------


def glyph_embeddings(spark: SparkSession, tables_dir: str, weights: DataFrame) -> DataFrame:
    """Every decodable glyph image embedded by the encoder ``weights``: ``image_id, root, label, embedding``.

    Images are 28x28 with three channels, used unscaled, as the encoder sees them in training.
    """
    return embed_images(decoded_images(spark, tables_dir), weights, keys=("image_id", "root", "label"))


def glyph_embedding_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return glyph_embeddings(spark, tables_dir, stored_network(spark, tables_dir, "glyph"))


def fewshot_image_evaluation(
    spark: SparkSession,
    tables_dir: str,
    root: str = "strokes_eval",
    n_episodes: int = 2000,
    n_way: int = 60,
    n_support: int = 5,
    n_query: int = 15,
    seed: int = 42,
) -> DataFrame:
    """Few-shot evaluation of the stored encoder on one image root: rotate, embed once, then run all episodes.

    Every image of ``root`` gets its four rotations (each a class of its own), each
    rotated image is embedded exactly once and the embeddings are written, and the
    episodes then run as one plan over that table (see
    :func:`modelyard.operators.episodes.evaluate_few_shot`).  Returns
    ``episode_id, n_queries, loss, accuracy``; fewer than ``n_way`` classes is an error.
    """
    from modelyard.operators.episodes import evaluate_few_shot

    images, _ = G.split_decoded(G.decode_glyphs(G.below_root(read_table(spark, tables_dir, "glyph_files"), root)))
    rotated = I.augment_rotations(images).withColumn(
        "item_id", F.col("image_id") * 4 + (F.col("angle") / 90).cast("long")
    )
    embedded = embed_images(rotated, stored_network(spark, tables_dir, "glyph"), keys=("item_id", "label"))
    out = work_path(spark, "image_episode_embeddings")
    embedded.write.parquet(out)
    items = spark.read.parquet(out).select("item_id", "label", F.col("embedding").alias("vector"))
    return evaluate_few_shot(items, n_episodes, n_way, n_support, n_query, seed)


def glyph_recognition(spark: SparkSession, tables_dir: str, root: str = "strokes_eval", examples: int = 5) -> DataFrame:
    """Name each drawing of ``root`` by the nearest character, known from its first ``examples`` drawings.

    The first drawings of a label (by ``image_id``) make its prototype, the mean of their
    embeddings; all others are queries, compared with every label of the root.
    """
    from modelyard.models.scoring import nearest_class

    out = work_path(spark, "recognition_embeddings")
    files = G.below_root(read_table(spark, tables_dir, "glyph_files"), root)
    good, _ = G.split_decoded(G.decode_glyphs(files))
    embed_images(good, stored_network(spark, tables_dir, "glyph"), keys=("image_id", "label")).write.parquet(out)
    drawings = spark.read.parquet(out).select("image_id", "label", F.col("embedding").alias("vector"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("image_id"))
    # ids alone are ranked; Spark keeps the first few of a label in each task before the shuffle
    first = drawings.select("image_id", "label").withColumn("_place", place).where(F.col("_place") <= examples).select("image_id")
    first = broadcast_if_small(first, 1_000_000)
    width = array_width(drawings, "vector")
    mean = F.array(*array_mean_aggs("vector", width)) if width else F.array().cast("array<double>")
    prototypes = drawings.join(first, "image_id", "left_semi").groupBy("label").agg(mean.alias("vector"))
    queries = drawings.join(first, "image_id", "left_anti")
    return nearest_class(queries, prototypes, ("image_id", "label")).select("image_id", "label", "predicted", "distance")


def glyph_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of the image tree that are not decodable images, with the reason each was refused."""
    _, bad = G.split_decoded(G.decode_glyphs(read_table(spark, tables_dir, "glyph_files")))
    return bad.select("image_id", "path", "reason")
