"""Segmentation jobs over scan volumes: slice preparation, holdout, masks and pixel tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import read_table, table_path, work_path
from modelyard.operators import slices as S
from modelyard.sources.networks import stored_network


def scan_slices(spark: SparkSession, tables_dir: str, indexes: Sequence[int] | None = None) -> DataFrame:
    return S.read_scan_slices(spark, table_path(tables_dir, "scan_slices"), indexes)


def scan_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subject of every stored slice: no image is read."""
    return read_table(spark, tables_dir, "scan_slices").select("subject_id")


def mask_binarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    mask = S.binarize_expr("fluid_mask")
    return scan_slices(spark, tables_dir).select(
        "scan_id", mask.alias("mask"), S.count_ones_expr(mask).cast("long").alias("fluid_pixels")
    )


def slice_resize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slice: image scaled and resized to 284x284, binary mask resized to 196x196."""
    resized = S.resize_slices(scan_slices(spark, tables_dir))
    return resized.select("scan_id", F.col("image_r").alias("image"), F.col("mask_r").alias("mask"))


def subject_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.subject_holdout(scan_slices(spark, tables_dir), 1)


def prepared_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared slice table partitioned by split and read it back."""
    out = work_path(spark, "scan_slices_prepared")
    prepared = S.prepare_slices(scan_slices(spark, tables_dir, S.ANNOTATED_SLICES), scan_subjects(spark, tables_dir))
    prepared.write.partitionBy("split").parquet(out)
    return spark.read.parquet(out)


def scan_slice_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_slices(spark, tables_dir).select("subject_id", "slice_idx", "split", "image", "mask")


def crop_and_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared mask stacked with the centre crop of its input image."""
    prepared = prepared_slices(spark, tables_dir)
    return prepared.select(
        "subject_id", "slice_idx", S.crop_and_concat(F.col("mask"), F.col("image")).alias("stacked")
    )


def pixel_classifier_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a per-pixel softmax layer on frozen pixel features; report cross-entropy per split.

    Features are each pixel's scaled intensity and its 3x3 neighbourhood mean at
    native size; the label is the binary mask.  The layer is fitted on the
    training subjects with MLlib and its weights are written as named tensors.
    ``baseline`` is the cross-entropy of predicting the training class frequencies
    for every pixel, so a useful layer has ``loss`` below it on ``'val'``.
    """
    from modelyard.models.fitting import fit_and_evaluate_softmax

    slices = scan_slices(spark, tables_dir, S.ANNOTATED_SLICES)
    pixels = S.pixel_features(slices, scan_subjects(spark, tables_dir)).select("split", "label", "vector")
    out = work_path(spark, "pixel_classifier")
    report = fit_and_evaluate_softmax(pixels, out, l2=0.0, max_iter=100)
    return report.select("split", "loss", "baseline", F.col("n").alias("n_pixels"))


def segmentation_scores(spark: SparkSession, tables_dir: str, weights: DataFrame, carried: Sequence[str] = ("split",)) -> DataFrame:
    """Per-pixel class scores of every prepared slice from the U-Net ``weights``.

    The slices are those of :func:`scan_slice_prepare` (284x284 inputs); the scores
    cover the 196x196 central output, ``[C_out, 196, 196]`` per slice, beside the
    ``carried`` columns of the slice, such as its 196x196 ``mask``.
    """
    from modelyard.models.scoring import segment_slices

    prepared = prepared_slices(spark, tables_dir)
    return segment_slices(prepared, weights, keys=("subject_id", "slice_idx", *carried))


def segmentation_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-channel scores of every prepared slice from the stored scan network."""
    scores = segmentation_scores(spark, tables_dir, stored_network(spark, tables_dir, "scan"))
    return scores.select("subject_id", "slice_idx", "split", "scores")


def segmentation_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: mean pixel cross-entropy and pixel accuracy of the stored scan network against the masks.

    Each slice's ``[C, 196, 196]`` scores are aligned with its 196x196 prepared mask
    (truncated to an integer label), and every pixel counts equally, with no class weights.
    """
    scored = segmentation_scores(spark, tables_dir, stored_network(spark, tables_dir, "scan"), ("split", "mask"))
    pixels = S.align_labelled_pixels(
        scored.select(
            (F.col("subject_id") * 100 + F.col("slice_idx")).alias("scan_id"),
            "split",
            "scores",
            F.transform("mask.data", lambda v: v.cast("int")).alias("label_map"),
        )
    )
    hit = (F.array_position("logits", F.array_max("logits")) - 1 == F.col("label")).cast("double")
    return pixels.groupBy("split").agg(
        F.avg(S.pixel_loss_expr("logits", "label")).alias("loss"),
        F.avg(hit).alias("accuracy"),
        F.count("*").alias("n_pixels"),
    )


def fluid_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split, how precision and recall of the stored scan network's fluid change with the decision threshold."""
    return S.threshold_curve(segmentation_scores(spark, tables_dir, stored_network(spark, tables_dir, "scan"), ("split", "mask")))


def scan_contact_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview picture of every scan volume, for checking volumes by eye."""
    return S.contact_sheets(scan_slices(spark, tables_dir).select("subject_id", "slice_idx", "height", "width", "image"))


def scan_annotation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volumes whose manual fluid masks are missing or doubtful, before a network trains on them."""
    return S.audit_annotations(scan_slices(spark, tables_dir).select("subject_id", "slice_idx", "fluid_mask"))


def scan_fluid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much fluid the stored scan network finds in every slice, annotated or not, and in each subject's slices on average.

    Masks are not read, and only a slice's share leaves the task that scores it.
    """
    from modelyard.models.scoring import segmented_share

    slices = scan_slices(spark, tables_dir).select("subject_id", "slice_idx", "height", "width", "image")
    # a slice is seconds of work for few bytes
    slices = slices.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    images = S.resize_images_to_input(slices).select("subject_id", "slice_idx", "image")
    shares = segmented_share(images, stored_network(spark, tables_dir, "scan"))
    # written first, so that the network doesn't run again for the subjects' means
    out = work_path(spark, "fluid_shares")
    shares.write.parquet(out)
    staged = spark.read.parquet(out)
    means = staged.groupBy("subject_id").agg(F.avg("share").alias("subject_share"))
    return staged.join(means, "subject_id").select("subject_id", "slice_idx", F.col("share").alias("fluid_share"), "subject_share")
