"""Images, volumes and masks: decoding, resizing, rotation, axes, channels, crops and losses."""

from __future__ import annotations

import math
import os
import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from modelyard.functions import images as IM
from modelyard.operators import slices as S


def _filtered(lines: np.ndarray, bpp: int, kind: int) -> bytes:
    """Scanlines with one filter type in front of each, by the PNG specification's definitions."""
    out, above = [], [0] * lines.shape[1]
    for line in lines.tolist():
        row = [kind]
        for x, value in enumerate(line):
            left, up, corner = (line[x - bpp], above[x], above[x - bpp]) if x >= bpp else (0, above[x], 0)
            guess = left + up - corner
            paeth = sorted((left, up, corner), key=lambda v: abs(guess - v))[0]
            row.append((value - [0, left, up, (left + up) // 2, paeth][kind]) % 256)
        out.append(bytes(row))
        above = line
    return b"".join(out)


def _png(pixels: np.ndarray, depth: int = 8, kind: int = 0, interlaced: bool = False, palette: np.ndarray | None = None) -> bytes:
    """A PNG file of a grey or palette [H, W] or an RGB [H, W, 3] array of ``depth``-bit samples."""
    h, w = pixels.shape[:2]
    colour = 2 if pixels.ndim == 3 else 0 if palette is None else 3
    channels = 3 if colour == 2 else 1

    def part(some: np.ndarray) -> bytes:
        flat = some.reshape(some.shape[0], -1)
        if depth == 16:
            lines = flat.astype(">u2").view(np.uint8).reshape(some.shape[0], -1)
        else:
            bits = (flat[..., None].astype(np.uint8) >> np.arange(depth - 1, -1, -1, dtype=np.uint8)) & 1
            lines = np.packbits(bits.reshape(some.shape[0], -1), axis=1)
        return _filtered(lines, max(1, channels * depth // 8), kind)

    steps = IM.PNG_PASSES if interlaced else ((0, 0, 1, 1),)
    raw = b"".join(part(pixels[y::dy, x::dx]) for x, y, dx, dy in steps if pixels[y::dy, x::dx].size)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, int(interlaced))
    colours = b"" if palette is None else chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    return IM.PNG_SIGNATURE + chunk(b"IHDR", header) + colours + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("kind", range(5))
def test_png_of_every_depth_filter_and_order(kind, interlaced):
    rng = np.random.default_rng(kind)
    for size in ((9, 13), (1, 1), (3, 2)):
        for depth in (1, 2, 4, 8, 16):
            grey = rng.integers(0, 1 << min(depth, 8), size)
            stored = grey * 257 if depth == 16 else grey
            decoded = IM.decode_png(_png(stored, depth, kind, interlaced))
            assert np.array_equal(decoded[..., 0], grey * (255 // ((1 << min(depth, 8)) - 1)))
        rgb = rng.integers(0, 256, (*size, 3))
        for depth, factor in ((8, 1), (16, 257)):
            assert np.array_equal(IM.decode_png(_png(rgb * factor, depth, kind, interlaced)), rgb[..., ::-1])
        colours, index = rng.integers(0, 256, (4, 3)), rng.integers(0, 4, size)
        assert np.array_equal(IM.decode_png(_png(index, 2, kind, interlaced, colours)), colours[index][..., ::-1])


def test_png_round_trip_grey_and_rgb():
    grey = (np.arange(35).reshape(5, 7) * 7) % 256
    assert np.array_equal(IM.decode_png(_png(grey))[..., 0], grey)
    rgb = np.stack([grey, 255 - grey, grey // 2], axis=2)
    decoded = IM.decode_png(_png(rgb))
    assert np.array_equal(decoded, rgb[..., ::-1])  # channels come back as B, G, R
    with pytest.raises(IM.DecodeError):
        IM.decode_png(_png(grey)[:40])
    with pytest.raises(IM.DecodeError):
        IM.decode_png(b"just some notes")


def test_rotation_examples():
    img = np.array([[1.0, 2.0], [3.0, 4.0]])[..., None]
    expect = {90: [[0, 0], [2, 4]], 180: [[0, 0], [0, 4]], 270: [[0, 3], [0, 4]]}
    for angle, want in expect.items():
        assert IM.rotate(img, angle)[..., 0].tolist() == want
    assert IM.rotate(img, 90, center=(0.5, 0.5))[..., 0].tolist() == [[2, 4], [1, 3]]


def test_resize_examples():
    assert IM.resize_bilinear(np.array([[0.0, 100.0]]), 1, 4).tolist() == [[0.0, 25.0, 75.0, 100.0]]
    mask = IM.resize_bilinear(np.array([[0.0, 1.0]]), 1, 4)
    assert (mask >= 1.0 - 1e-9).astype(int).tolist() == [[0, 0, 0, 1]]
    assert (mask >= 0.5).astype(int).tolist() == [[0, 0, 1, 1]]
    assert IM.to_byte_range(np.array([0.5, 254.5, 300.0, -3.0])).tolist() == [1.0, 255.0, 255.0, 0.0]


def test_binarize_masks(spark):
    df = spark.createDataFrame([([0.0, 3.0, -1.0, float("nan")],)], "m array<double>")
    assert df.select(S.binarize_expr("m").alias("b")).first()["b"] == [0.0, 1.0, 1.0, 1.0]


def test_volume_to_slices(spark):
    vol = np.arange(2 * 3 * 4, dtype=float).reshape(2, 3, 4)
    df = spark.createDataFrame([(1, [2, 3, 4], vol.reshape(-1).tolist())], "subject_id int, shape array<int>, data array<double>")
    df = df.select("subject_id", F.struct("shape", "data").alias("volume"))
    got = {r["slice_idx"]: r["image"] for r in S.volume_to_slices(df).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    for k in range(4):
        assert got[k]["shape"] == [1, 2, 3] and got[k]["data"] == vol[:, :, k].reshape(-1).tolist()


def _scores(spark, rows):
    df = spark.createDataFrame(rows, "scan_id bigint, shape array<int>, data array<double>, label_map array<int>")
    return df.select("scan_id", F.struct("shape", "data").alias("scores"), "label_map")


def test_pixel_loss_worked_example(spark):
    # Two 1x1 pixels in one 2-channel, 1x2 score map: logits [0, 0] label 1, [2, 0] label 0.
    df = _scores(spark, [(1, [2, 1, 2], [0.0, 2.0, 0.0, 0.0], [1, 0])])
    pixels = S.align_pixels(df.select("scan_id", "scores"), df.select("scan_id", "label_map")).withColumn("split", F.lit("val"))
    r = S.pixel_cross_entropy(pixels).first()
    assert round(r["loss"], 6) == 0.410038 and r["n_pixels"] == 2
    want = (math.log(2) + (math.log(math.exp(2) + 1) - 2)) / 2
    assert r["loss"] == pytest.approx(want)


def test_predict_masks_first_channel_wins_ties(spark):
    df = _scores(spark, [(1, [2, 1, 3], [1.0, 0.0, 5.0, 1.0, 2.0, 5.0], [0, 0, 0])])
    r = S.predict_masks(df.select("scan_id", "scores")).first()
    assert r["predicted"] == [0, 1, 0] and r["fluid_pixels"] == 1


def test_crop_and_concat(spark):
    left = np.arange(4, dtype=float).reshape(1, 2, 2)
    right = np.arange(2 * 6 * 6, dtype=float).reshape(2, 6, 6)
    odd = np.zeros((2, 5, 5))
    df = spark.createDataFrame(
        [([1, 2, 2], left.reshape(-1).tolist(), [2, 6, 6], right.reshape(-1).tolist(), [2, 5, 5], odd.reshape(-1).tolist())],
        "ls array<int>, ld array<double>, rs array<int>, rd array<double>, os array<int>, od array<double>",
    )
    df = df.select(
        F.struct(F.col("ls").alias("shape"), F.col("ld").alias("data")).alias("l"),
        F.struct(F.col("rs").alias("shape"), F.col("rd").alias("data")).alias("r"),
        F.struct(F.col("os").alias("shape"), F.col("od").alias("data")).alias("o"),
    )
    out = df.select(S.crop_and_concat(F.col("l"), F.col("r")).alias("t")).first()["t"]
    want = np.concatenate([left, right[:, 2:4, 2:4]], axis=0)
    assert out["shape"] == [3, 2, 2] and out["data"] == want.reshape(-1).tolist()
    # An odd size difference cannot be centre-cropped evenly, so it is an error.
    bad = df.select(S.crop_and_concat(F.col("l"), F.col("o")).alias("t"))
    with pytest.raises(Exception):
        bad.collect()


def test_subject_holdout_last_subject(spark):
    df = spark.createDataFrame([(s, k) for s in (3, 1, 2) for k in (10, 15)] + [(2, 10)], "subject_id bigint, slice_idx int")
    got = {r["subject_id"]: (r["split"], r["n_slices"]) for r in S.subject_holdout(df).collect()}
    assert got == {1: ("train", 2), 2: ("train", 2), 3: ("val", 2)}


def test_example_draws_with_replacement(spark):
    ids = spark.range(5).withColumnRenamed("id", "scan_id")
    a = S.sample_examples(ids, 12, 4).orderBy("draw").collect()
    b = S.sample_examples(ids.repartition(3), 12, 4).orderBy("draw").collect()
    assert [r["scan_id"] for r in a] == [r["scan_id"] for r in b]
    assert len(a) == 12 and len({r["scan_id"] for r in a}) < 12


def test_pixel_features_match_numpy(spark):
    rng = np.random.default_rng(4)
    rows = []
    for subject in (1, 2):
        img = rng.integers(0, 256, (3, 4))
        mask = rng.choice([0.0, 1.0, 2.0, float("nan"), -1.0], (3, 4))
        rows.append((subject * 100 + 10, subject, 10, 3, 4, img.reshape(-1).tolist(), mask.reshape(-1).tolist()))
    rows.append((199, 1, 11, 3, 4, [0] * 12, [float("nan")] * 12))  # an unannotated slice is left out
    df = spark.createDataFrame(rows, "scan_id bigint, subject_id bigint, slice_idx int, height int, width int, image array<smallint>, fluid_mask array<float>")
    got = {(r["scan_id"], r["y"], r["x"]): r for r in S.pixel_features(df).collect()}
    assert len(got) == 24
    for scan_id, subject, _, h, w, img, mask in rows[:2]:
        plane = np.array(img, dtype=float).reshape(h, w) / 255
        padded = np.pad(plane, 1, mode="edge")
        for y in range(h):
            for x in range(w):
                r = got[(scan_id, y, x)]
                assert r["vector"][0] == pytest.approx(plane[y, x])
                assert r["vector"][1] == pytest.approx(padded[y : y + 3, x : x + 3].mean())
                assert r["label"] == (0 if mask[y * w + x] == 0 else 1)
                assert r["split"] == ("val" if subject == 2 else "train")


def _resized(plane: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resizing, one output pixel at a time."""
    out = np.zeros((height, width))
    for r in range(height):
        for c in range(width):
            y = min(max((r + 0.5) * plane.shape[0] / height - 0.5, 0), plane.shape[0] - 1)
            x = min(max((c + 0.5) * plane.shape[1] / width - 0.5, 0), plane.shape[1] - 1)
            y0, x0 = int(y), int(x)
            y1, x1 = min(y0 + 1, plane.shape[0] - 1), min(x0 + 1, plane.shape[1] - 1)
            top = plane[y0, x0] * (1 - x + x0) + plane[y0, x1] * (x - x0)
            out[r, c] = top * (1 - y + y0) + (plane[y1, x0] * (1 - x + x0) + plane[y1, x1] * (x - x0)) * (y - y0)
    return out


@pytest.fixture
def scan_file(spark, scratch_dir):
    """Made-up scan slices with repeated exports; some lie in other files than their first copy."""
    draw = np.random.default_rng(8)
    rows = []
    for subject in (1, 2):
        for k in (9, 10, 15):
            image, mask = draw.integers(0, 256, 48).tolist(), draw.choice([0.0, 0.0, 0.0, 1.0, -1.0, np.nan], 48).tolist()
            rows.append((subject * 100 + k, subject, "f", k, 6, 8, image, mask))
    schema = "scan_id long, subject_id long, source_file string, slice_idx int, height int, width int, image array<smallint>, fluid_mask array<float>"
    path = os.path.join(scratch_dir, "scan_slices.parquet")
    frame = spark.createDataFrame([*rows, rows[1], rows[1], rows[4]], schema).withColumn("exported_at", F.lit("2020-01-01").cast("timestamp"))
    frame.repartition(3).write.mode("overwrite").parquet(path)
    return path, rows


def test_prepared_slices_match_plain_loops(spark, scan_file):
    path, rows = scan_file
    slices = S.read_scan_slices(spark, path, S.ANNOTATED_SLICES)
    got = {(r["subject_id"], r["slice_idx"]): r for r in S.prepare_slices(slices, slices).collect()}
    assert S.prepare_slices(slices, slices).count() == len(got) == 4
    for _, subject, _, k, h, w, image, mask in rows:
        if k != 9:
            r = got[subject, k]
            assert r["split"] == ("val" if subject == 2 else "train")
            plane = np.array(image).reshape(h, w) / 255
            assert np.allclose(np.reshape(r["image"]["data"], (284, 284)), _resized(plane, 284, 284))
            fluid = (np.array(mask) != 0).astype(float).reshape(h, w)
            assert np.array_equal(np.reshape(r["mask"]["data"], (196, 196)), _resized(fluid, 196, 196) >= 1 - 1e-9)


def test_repeated_exports_go_without_a_shuffle_of_pixels(spark, scan_file, capsys):
    path, rows = scan_file
    slices = S.read_scan_slices(spark, path)
    assert sorted(r["scan_id"] for r in slices.collect()) == [r[0] for r in rows]
    slices.explain()
    plan = capsys.readouterr().out
    below_hash_exchanges = [part.split("FileScan")[1] for part in plan.split("Exchange hashpartitioning")[1:]]
    assert below_hash_exchanges and not any("image" in scan.split("ReadSchema")[1].split("\n")[0] for scan in below_hash_exchanges)


def test_smooth_shrinking_matches_plain_loops(spark):
    draw = np.random.default_rng(2)
    image, (height, width) = draw.integers(0, 256, (96, 20)).astype(float), (32, 32)
    sigma = (96 / height - 1) / 2  # the width grows, so it isn't smoothed
    weights = np.array([math.exp(-0.5 * (d / sigma) ** 2) for d in range(-20, 21)])
    smooth = np.array([sum(w * image[min(max(y + d, 0), 95)] for w, d in zip(weights / weights.sum(), range(-20, 21))) for y in range(96)])
    assert np.abs(IM.shrink_smoothly(image, height, width) - _resized(smooth, height, width)).max() < 0.05

    slices = [(7, k, 96, 20, np.roll(image, k).reshape(-1).astype(int).tolist()) for k in range(10)]
    frame = spark.createDataFrame(slices, "subject_id long, slice_idx int, height int, width int, image array<int>")
    sheet = S.contact_sheets(frame).first()
    assert sheet["n_slices"] == 10 and sheet["sheet"]["shape"] == [64, 256]
    pixels = np.reshape(sheet["sheet"]["data"], (64, 256))
    assert np.allclose(pixels[32:, 32:64], IM.shrink_smoothly(np.roll(image, 9), 32, 32)) and not pixels[32:, 64:].any()


def test_threshold_curve_counts_pixels(spark):
    # made-up scores of 2x2 pixels: fluid probabilities 0.5, 0.9, 0.1 and 0.7
    margin = [math.log(p / (1 - p)) for p in (0.5001, 0.9, 0.1, 0.7)]
    rows = [("val", ([2, 2, 2], [0.0] * 4 + margin), ([1, 2, 2], [1.0, 1.0, 1.0, 0.0])), ("train", ([2, 2, 2], [0.0] * 8), ([1, 2, 2], [0.0] * 4))]
    tensor_type = "struct<shape:array<int>,data:array<double>>"
    frame = spark.createDataFrame(rows, f"split string, scores {tensor_type}, mask {tensor_type}")
    got = {(r["split"], r["threshold_pct"]): tuple(r)[2:] for r in S.threshold_curve(frame, (5, 50, 80)).collect()}
    assert got["val", 5] == (3, 4, 3, 0.75, 1.0, 6 / 7)
    assert got["val", 50] == (3, 3, 2, 2 / 3, 2 / 3, 2 / 3)
    assert got["val", 80] == (3, 1, 1, 1.0, 1 / 3, 0.5)
    assert got["train", 80] == (0, 0, 0, None, None, None) and got["train", 5] == (0, 4, 0, 0.0, None, 0.0)


def test_slices_are_resized_a_few_at_a_time():
    rows = 60
    batch = pd.Series([np.arange(12.0)] * rows), pd.Series([3] * rows), pd.Series([4] * rows)
    sizes = [len(part) for part in S.resize_udf(284, 284).func(iter([batch]))]
    assert sum(sizes) == rows and max(sizes) * 284 * 284 <= 1_000_000
