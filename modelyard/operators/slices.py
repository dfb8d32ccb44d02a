"""Scan volumes to segmentation slices, masks and per-pixel tables.

Element-wise work (scaling, binarising, cropping, arg-max, losses) stays in
native array expressions.  Bilinear resizing gathers four neighbours per output
pixel, which native lambdas evaluate one element at a time, so it runs as an
Arrow-batched NumPy UDF instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.common import TENSOR, array_sum, broadcast_if_small, in_pieces, ship_package, spread, tensor, unit_draw
from modelyard.functions.images import resize_bilinear, shrink_smoothly
from modelyard.operators.splits import holdout_by_group

# Depth slices of each volume that carry manual fluid annotations.
ANNOTATED_SLICES = (10, 15, 20, 25, 28, 30, 32, 35, 40, 45, 50)

# Network input and output sides.
INPUT_SIDE = 284
OUTPUT_SIDE = 196

# A resized mask value is fluid when it is at least this close to 1.
MASK_THRESHOLD = 1.0 - 1e-9

SCAN_SCHEMA = T.StructType(
    [
        T.StructField("scan_id", T.LongType(), False),
        T.StructField("subject_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("slice_idx", T.IntegerType(), False),
        T.StructField("height", T.IntegerType(), False),
        T.StructField("width", T.IntegerType(), False),
        T.StructField("image", T.ArrayType(T.ShortType()), False),
        T.StructField("fluid_mask", T.ArrayType(T.FloatType()), False),
        T.StructField("exported_at", T.TimestampType(), False),
    ]
)


def read_scan_slices(spark: SparkSession, path: str, indexes: Sequence[int] | None = None) -> DataFrame:
    """Scan slices with repeated exports dropped (rows with one ``scan_id`` are identical).

    With ``indexes`` only those slices: they are chosen in the scan, before repeats are looked for.
    Repeats are found by id and place in the files alone, so no pixels are shuffled for them.
    """
    slices = spark.read.schema(SCAN_SCHEMA).parquet(path)
    if indexes is not None:
        slices = select_slices(slices, indexes)
    placed = slices.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    copy = F.row_number().over(Window.partitionBy("scan_id").orderBy("_file", "_row"))
    repeats = placed.select("scan_id", "_file", "_row").withColumn("_copy", copy).where("_copy > 1").select("_file", "_row")
    return spread(placed).join(broadcast_if_small(repeats, 1_000_000), ["_file", "_row"], "left_anti").select(*slices.columns)


def scale_expr(values: Column | str, divisor: float = 255.0) -> Column:
    v = F.col(values) if isinstance(values, str) else values
    return F.transform(v, lambda x: x.cast("double") / F.lit(divisor))


def binarize_expr(values: Column | str) -> Column:
    """0 stays 0; every other value, NaN and negatives included, becomes 1."""
    v = F.col(values) if isinstance(values, str) else values
    return F.transform(v, lambda x: F.when(x.cast("double") == 0.0, F.lit(0.0)).otherwise(F.lit(1.0)))


def count_ones_expr(values: Column | str) -> Column:
    v = F.col(values) if isinstance(values, str) else values
    return F.size(F.filter(v, lambda x: x == 1))


def select_slices(slices: DataFrame, indexes: Sequence[int] = ANNOTATED_SLICES) -> DataFrame:
    return slices.where(F.col("slice_idx").isin(list(indexes)))


def resize_udf(out_h: int, out_w: int, threshold: float | None = None, anti_alias: bool = False):
    """A vectorised UDF ``(data, height, width) -> data`` resizing row-major planes.

    With ``threshold`` the result is 1 where the resized value reaches it, else 0. With
    ``anti_alias`` planes are smoothed first where they shrink.
    """
    resized = shrink_smoothly if anti_alias else resize_bilinear

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def resize(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for data, height, width in in_pieces(batches, out_h * out_w):
            out = []
            for values, h, w in zip(data, height, width):
                plane = np.asarray(values, dtype=np.float64).reshape(int(h), int(w))
                res = resized(plane, out_h, out_w)
                if threshold is not None:
                    res = (res >= threshold).astype(np.float64)
                out.append(res.reshape(-1))
            yield pd.Series(out)

    return resize


def resize_slices(
    slices: DataFrame,
    image_hw: tuple[int, int] = (INPUT_SIDE, INPUT_SIDE),
    mask_hw: tuple[int, int] = (OUTPUT_SIDE, OUTPUT_SIDE),
    anti_alias: bool = False,
) -> DataFrame:
    """Scaled images and binary masks resized to the network's input and output sizes.

    Adds ``image_r`` (intensities / 255, resized) and ``mask_r`` (binarised, resized,
    then 1 where at least :data:`MASK_THRESHOLD`). ``anti_alias`` smooths images that shrink,
    never masks.
    """
    ship_package(slices.sparkSession)
    img = resize_udf(*image_hw, anti_alias=anti_alias)(scale_expr("image"), F.col("height"), F.col("width"))
    msk = resize_udf(*mask_hw, threshold=MASK_THRESHOLD)(binarize_expr("fluid_mask"), F.col("height"), F.col("width"))
    return slices.withColumn("image_r", img).withColumn("mask_r", msk)


def resize_images_to_input(slices: DataFrame, side: int = INPUT_SIDE) -> DataFrame:
    """``slices`` with ``image`` as the network takes it: scaled to [0, 1] and resized to ``[1, side, side]``."""
    ship_package(slices.sparkSession)
    resized = resize_udf(side, side)(scale_expr("image"), F.col("height"), F.col("width"))
    return slices.withColumn("image", tensor([1, side, side], resized))


def contact_sheets(slices: DataFrame, tile: int = 32, across: int = 8) -> DataFrame:
    """``subject_id, n_slices, sheet``: each subject's slices as ``tile`` x ``tile`` pictures, ``across`` in a row.

    Slices follow ``slice_idx``; places left over are 0. They are shrunk smoothly in the tasks that
    read them, and only the small pictures of a subject are brought together.
    """
    ship_package(slices.sparkSession)
    small = resize_udf(tile, tile, anti_alias=True)(F.transform("image", lambda v: v.cast("double")), F.col("height"), F.col("width"))
    schema = T.StructType([slices.schema["subject_id"], T.StructField("n_slices", T.IntegerType()), T.StructField("sheet", TENSOR)])

    def lay_out(rows: pd.DataFrame) -> pd.DataFrame:
        rows, down = rows.sort_values("slice_idx"), -(-len(rows) // across)
        tiles = np.zeros((down * across, tile, tile))
        tiles[: len(rows)] = np.stack(rows["small"]).reshape(-1, tile, tile)
        sheet = tiles.reshape(down, across, tile, tile).swapaxes(1, 2)
        return pd.DataFrame({"subject_id": rows["subject_id"][:1], "n_slices": len(rows), "sheet": [{"shape": [down * tile, across * tile], "data": sheet.reshape(-1)}]})

    return slices.select("subject_id", "slice_idx", small.alias("small")).groupBy("subject_id").applyInPandas(lay_out, schema)


def audit_annotations(slices: DataFrame, positions: Sequence[int] = ANNOTATED_SLICES) -> DataFrame:
    """Per subject: how much of its manual fluid annotation is there, and how much of it is doubtful.

    ``n_slices``; ``n_annotated`` slices with any mask value that isn't NaN; ``n_fluid`` slices
    with a value above 0; ``n_missing`` training ``positions`` without an annotated slice; and
    ``doubtful_share``, the NaN or negative part of the values at these positions that
    :func:`binarize_masks` turns into fluid (null if there are none). A null counts as NaN.
    """
    def known(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x)

    at_position = F.col("slice_idx").isin(list(positions))
    fluid = F.filter("fluid_mask", lambda x: ~known(x) | (x != 0))
    per_slice = slices.select(
        "subject_id",
        F.exists("fluid_mask", known).alias("annotated"),
        F.exists("fluid_mask", lambda x: known(x) & (x > 0)).alias("fluid"),
        F.when(at_position, F.col("slice_idx")).alias("position"),
        F.when(at_position, F.size(fluid)).alias("marked"),
        F.when(at_position, F.size(F.filter(fluid, lambda x: ~known(x) | (x < 0)))).alias("doubtful"),
    )
    return per_slice.groupBy("subject_id").agg(
        F.count("*").alias("n_slices"),
        F.count_if("annotated").alias("n_annotated"),
        F.count_if("fluid").alias("n_fluid"),
        (len(set(positions)) - F.count_distinct(F.when(F.col("annotated"), F.col("position")))).alias("n_missing"),
        F.try_divide(F.sum("doubtful"), F.sum("marked")).alias("doubtful_share"),
    )


def subject_holdout(slices: DataFrame, n: int = 1) -> DataFrame:
    """Per subject: ``'val'`` for the ``n`` highest ``subject_id``, else ``'train'``; slice count."""
    subjects = slices.groupBy("subject_id").agg(F.count_distinct("slice_idx").alias("n_slices"))
    return holdout_by_group(subjects, "subject_id", n).select("subject_id", "split", "n_slices")


def prepare_slices(slices: DataFrame, subjects: DataFrame, holdout: int = 1) -> DataFrame:
    """The segmentation training set: ``subject_id, slice_idx, split, image, mask`` tensors of all ``slices``.

    The ``holdout`` highest ids of ``subjects`` are ``'val'``.
    """
    return resize_slices(holdout_by_group(slices, "subject_id", holdout, groups=subjects)).select(
        "subject_id",
        "slice_idx",
        "split",
        tensor([1, INPUT_SIDE, INPUT_SIDE], F.col("image_r")).alias("image"),
        tensor([1, OUTPUT_SIDE, OUTPUT_SIDE], F.col("mask_r")).alias("mask"),
    )


def volume_to_slices(volumes: DataFrame) -> DataFrame:
    """``[H, W, n]`` volume tensors (``subject_id, volume``) to ``n`` rows of ``[1, H, W]``.

    All slices are gathered inside the row before exploding, so each output row
    holds only its own slice, never a copy of the whole volume.
    """
    shape = F.col("volume.shape")
    h, w, n = shape[0], shape[1], shape[2]
    planes = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda k: F.transform(F.sequence(F.lit(0), h * w - 1), lambda i: F.col("volume.data")[i * n + k]),
    )
    exploded = volumes.select("subject_id", h.alias("h"), w.alias("w"), F.posexplode(planes).alias("k", "plane"))
    return exploded.select(
        "subject_id",
        F.col("k").cast("int").alias("slice_idx"),
        tensor(F.array(F.lit(1), "h", "w"), F.col("plane")).alias("image"),
    )


def align_pixels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per pixel: ``scan_id, y, x, logits`` (one per channel) and its true ``label``.

    ``scores`` has ``scan_id`` and channel-first ``scores`` tensors ``[C, H, W]``;
    ``labels`` has ``scan_id`` and a row-major integer ``label_map`` of ``H * W``;
    its other columns (such as ``split``) are carried to every pixel.
    Pixel structs are built inside the row and then exploded, so no pixel row
    carries the whole score map.
    """
    return align_labelled_pixels(scores.join(labels, "scan_id"))


def align_labelled_pixels(scored: DataFrame) -> DataFrame:
    """:func:`align_pixels` for rows that hold both ``scores`` and ``label_map``, so nothing is joined."""
    c, h, w = F.col("scores.shape")[0], F.col("scores.shape")[1], F.col("scores.shape")[2]
    hw = h * w

    def pixel(i: Column) -> Column:
        logits = F.transform(F.sequence(F.lit(0), c - 1), lambda k: F.col("scores.data")[k * hw + i])
        return F.struct(
            (i / w).cast("int").alias("y"),
            (i % w).cast("int").alias("x"),
            logits.alias("logits"),
            F.col("label_map")[i].cast("int").alias("label"),
        )

    pixels = F.transform(F.sequence(F.lit(0), hw - 1), pixel)
    carried = [c for c in scored.columns if c not in ("scan_id", "scores", "label_map")]
    return scored.select("scan_id", *carried, F.inline(pixels))


def predict_masks(scores: DataFrame) -> DataFrame:
    """Per scan: the row-major map of the highest-scoring channel (first on ties) and its ones."""
    c, h, w = F.col("scores.shape")[0], F.col("scores.shape")[1], F.col("scores.shape")[2]
    hw = h * w

    def best(i: Column) -> Column:
        per_channel = F.transform(F.sequence(F.lit(0), c - 1), lambda k: F.col("scores.data")[k * hw + i])
        return (F.array_position(per_channel, F.array_max(per_channel)) - 1).cast("int")

    predicted = F.transform(F.sequence(F.lit(0), hw - 1), best)
    return scores.select("scan_id", predicted.alias("predicted")).withColumn(
        "fluid_pixels", count_ones_expr("predicted").cast("long")
    )


def pixel_loss_expr(logits: Column | str, label: Column | str) -> Column:
    """``logsumexp(logits) - logits[label]``, shifted by the largest logit for stability."""
    z = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    m = F.array_max(z)
    lse = m + F.log(array_sum(F.transform(z, lambda v: F.exp(v - m))))
    return lse - z[y]


def pixel_cross_entropy(pixels: DataFrame, by: str = "split") -> DataFrame:
    """Mean per-pixel cross-entropy and pixel count per ``by`` value; no class weights."""
    return pixels.groupBy(by).agg(
        F.avg(pixel_loss_expr("logits", "label")).alias("loss"), F.count("*").alias("n_pixels")
    )


def crop_and_concat(left: Column, right: Column) -> Column:
    """Centre-crop ``right`` to ``left``'s side and stack channels, ``left`` first.

    Both are ``[C, H, W]`` tensors.  The crop removes ``(H_right - H_left) div 2``
    rows and columns on each side; sides that still differ raise an error.
    """
    cl, hl, wl = left["shape"][0], left["shape"][1], left["shape"][2]
    cr, hr, wr = right["shape"][0], right["shape"][1], right["shape"][2]
    oy = F.floor((hr - hl) / 2).cast("int")
    ox = F.floor((wr - wl) / 2).cast("int")
    ok = (hr - 2 * oy == hl) & (wr - 2 * ox == wl)
    cropped = F.transform(
        F.sequence(F.lit(0), cr * hl * wl - 1),
        lambda j: right["data"][
            (j / (hl * wl)).cast("int") * hr * wr
            + ((j % (hl * wl)) / wl).cast("int") * wr + oy * wr
            + (j % wl) + ox
        ],
    )
    data = F.when(ok, F.concat(left["data"], cropped)).otherwise(
        F.raise_error(F.lit("crop_and_concat: feature maps differ in size after cropping"))
    )
    return tensor(F.array(cl + cr, hl, wl), data)


def sample_examples(ids: DataFrame, n: int, seed: int, id_col: str = "scan_id") -> DataFrame:
    """``n`` independent uniform draws of an id, with replacement: ``draw, <id_col>``.

    Ids are ranked once; each draw picks a rank, so no draw scans all rows twice.
    """
    from modelyard.common import global_rank

    ranked = global_rank(ids.select(id_col).distinct(), [id_col], "_rank")
    total = ranked.count()
    if total == 0:
        return ids.sparkSession.createDataFrame([], f"draw int, {id_col} bigint")
    draws = ids.sparkSession.range(n).select(
        F.col("id").cast("int").alias("draw"),
        (F.floor(unit_draw(seed, "example", F.col("id")) * total) + 1).cast("long").alias("_rank"),
    )
    return draws.join(ranked, "_rank").select("draw", id_col)


def threshold_counts_udf(thresholds: Sequence[float]):
    """A vectorised UDF ``(scores, mask) -> array<long>``: fluid pixels of the mask, then marked and hit pixels by threshold.

    ``scores`` are two row-major channels, the second fluid. A pixel is marked if its softmax
    probability of fluid is at least the threshold, and hit if the mask has fluid there too.
    """
    steps = np.array(thresholds)

    @F.pandas_udf("array<long>")
    def count(scores: pd.Series, mask: pd.Series) -> pd.Series:
        out = []
        for values, fluid in zip(scores, mask):
            other, own = np.asarray(values, np.float64).reshape(2, -1)
            reached = np.searchsorted(steps, 1 / (1 + np.exp(np.clip(other - own, -700, 700))), side="right")
            fluid = np.asarray(fluid) == 1
            marked, hit = (np.bincount(r, minlength=len(steps) + 1)[::-1].cumsum()[::-1][1:] for r in (reached, reached[fluid]))
            out.append(np.concatenate([[fluid.sum()], marked, hit]))
        return pd.Series(out)

    return count


def threshold_curve(scored: DataFrame, percents: Sequence[int] = tuple(range(5, 100, 5)), by: str = "split") -> DataFrame:
    """Precision, recall and dice of the fluid masks per ``by`` value and decision threshold.

    ``scored`` has ``scores`` and ``mask`` tensors of the same height and width. Each slice is
    counted once for all thresholds, and only its counts are summed over the table.
    """
    ship_package(scored.sparkSession)
    n = len(percents)
    counts = threshold_counts_udf([p / 100 for p in percents])(F.col("scores.data"), F.col("mask.data"))
    rows = [F.struct(F.lit(p).alias("threshold_pct"), F.col("c")[0].alias("n_fluid"), F.col("c")[k + 1].alias("n_marked"), F.col("c")[k + 1 + n].alias("n_hit")) for k, p in enumerate(percents)]
    each = scored.select(by, counts.alias("c")).select(by, F.inline(F.array(*rows)))
    total = each.groupBy(by, "threshold_pct").agg(*(F.sum(c).alias(c) for c in ("n_fluid", "n_marked", "n_hit")))
    return total.withColumns({
        "precision": F.try_divide("n_hit", "n_marked"),
        "recall": F.try_divide("n_hit", "n_fluid"),
        "dice": F.try_divide(2 * F.col("n_hit"), F.col("n_fluid") + F.col("n_marked")),
    })


def neighbourhood_mean_expr(values: Column | str, height: Column | str, width: Column | str) -> Column:
    """Mean of each pixel's 3x3 neighbourhood in a row-major plane, edges clamped.

    Evaluated inside the row with array lookups, so it stays in generated code.
    """
    v = F.col(values) if isinstance(values, str) else values
    h = F.col(height) if isinstance(height, str) else height
    w = F.col(width) if isinstance(width, str) else width

    def mean_at(i: Column) -> Column:
        y, x = (i / w).cast("int"), (i % w).cast("int")
        taps = [
            v[F.least(F.greatest(y + dy, F.lit(0)), h - 1) * w + F.least(F.greatest(x + dx, F.lit(0)), w - 1)]
            for dy in (-1, 0, 1)
            for dx in (-1, 0, 1)
        ]
        total = taps[0]
        for t in taps[1:]:
            total = total + t
        return total / F.lit(9.0)

    return F.transform(F.sequence(F.lit(0), h * w - 1), mean_at)


def pixel_features(
    slices: DataFrame, subjects: DataFrame | None = None, holdout: int = 1, indexes: Sequence[int] = ANNOTATED_SLICES
) -> DataFrame:
    """One row per pixel of the slices at ``indexes`` at native size, with its subject's split.

    The ``holdout`` highest ids of ``subjects`` (of ``slices`` by default) are ``'val'``.

    Columns: ``scan_id, subject_id, slice_idx, split, y, x, vector, label`` where
    ``vector`` is ``[intensity / 255, 3x3 mean of that]`` and ``label`` the binary
    mask value (0 only where the raw mask is exactly 0).  Features are built inside
    each slice row and exploded once, so pixels are never shuffled to be built.
    """
    kept = holdout_by_group(select_slices(slices, indexes), "subject_id", holdout, groups=slices if subjects is None else subjects).select(
        "scan_id", "subject_id", "slice_idx", "split", "height", "width",
        scale_expr("image").alias("_img"), binarize_expr("fluid_mask").alias("_mask"),
    )
    with_mean = kept.withColumn("_mean", neighbourhood_mean_expr("_img", "height", "width"))
    pixels = F.arrays_zip(
        F.col("_img").alias("intensity"), F.col("_mean").alias("local_mean"), F.col("_mask").alias("label")
    )
    exploded = with_mean.select(
        "scan_id", "subject_id", "slice_idx", "split", "width", F.posexplode(pixels).alias("i", "p")
    )
    return exploded.select(
        "scan_id",
        "subject_id",
        "slice_idx",
        "split",
        (F.col("i") / F.col("width")).cast("int").alias("y"),
        (F.col("i") % F.col("width")).cast("int").alias("x"),
        F.array(F.col("p.intensity"), F.col("p.local_mean")).alias("vector"),
        F.col("p.label").cast("int").alias("label"),
    )


def scale_intensity(slices: DataFrame, col: str = "image", divisor: float = 255.0, out: str | None = None) -> DataFrame:
    """Intensities divided by ``divisor`` (to [0, 1] for 8-bit scans)."""
    return slices.withColumn(out or col, scale_expr(col, divisor))


def binarize_masks(slices: DataFrame, col: str = "fluid_mask", out: str = "mask") -> DataFrame:
    """Adds the binary mask: 0 where the raw label is exactly 0, else 1 (NaN and negatives included)."""
    return slices.withColumn(out, binarize_expr(col))
