"""Scan volumes stored one file per subject, read as slice rows.

Each file holds two ``[H, W, n]`` arrays, the intensities and the manual fluid
labels.  Files are listed and read by Spark's ``binaryFile`` source; each task
decodes its own files and emits one row per requested slice, so a whole volume is
never shuffled or held by the driver.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import ship_package

SLICE_SCHEMA = (
    "scan_id bigint, subject_id bigint, source_file string, slice_idx int, height int, width int, "
    "image array<smallint>, fluid_mask array<float>"
)

# Subject number: the last run of digits in the file name (``Subject_07.npz`` is 7).
SUBJECT_PATTERN = r"(\d+)[^/\d]*$"


def load_npz(data: bytes, image_key: str, mask_key: str) -> tuple[np.ndarray, np.ndarray]:
    """The two arrays of a NumPy ``.npz`` archive; other formats pass their own decoder."""
    with np.load(io.BytesIO(data)) as archive:
        return archive[image_key], archive[mask_key]


def read_volumes(
    spark: SparkSession,
    path: str,
    image_key: str = "images",
    mask_key: str = "manualFluid1",
    decoder: Callable[[bytes, str, str], tuple[np.ndarray, np.ndarray]] = load_npz,
    slice_indexes: Sequence[int] | None = None,
    file_glob: str = "*.npz",
    wide: bool = False,
) -> DataFrame:
    """One row per slice of every volume file below ``path``, in the scan-slice layout.

    ``scan_id`` is ``subject_id * 100 + slice_idx``.  With ``slice_indexes`` only
    those slices are emitted.  A file whose two arrays differ in shape is an error.
    ``wide`` gives 32-bit intensities and 64-bit labels, for scans of more than 15 bits.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            F.regexp_extract(F.element_at(F.split("path", "/"), -1), SUBJECT_PATTERN, 1).cast("long").alias("subject_id"),
            F.element_at(F.split("path", "/"), -1).alias("source_file"),
            "content",
        )
    )
    image_type, mask_type = (np.int32, np.float64) if wide else (np.int16, np.float32)
    schema = SLICE_SCHEMA.replace("smallint", "int").replace("float", "double") if wide else SLICE_SCHEMA
    wanted = None if slice_indexes is None else sorted(set(int(i) for i in slice_indexes))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subject, name, content in zip(*(c.to_pylist() for c in batch.columns)):
                images, masks = decoder(content, image_key, mask_key)
                if images.shape != masks.shape or images.ndim != 3:
                    raise ValueError(f"{name}: image {images.shape} and mask {masks.shape} differ or are not [H, W, n]")
                h, w, n = images.shape
                for k in range(n) if wanted is None else [k for k in wanted if k < n]:
                    values = (images[:, :, k].astype(image_type).reshape(-1), masks[:, :, k].astype(mask_type).reshape(-1))
                    # through Arrow, since pandas would turn NaN into null
                    row = [subject * 100 + k, subject, name, k, h, w, *values]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), *(pa.list_(pa.from_numpy_dtype(t)) for t in (image_type, mask_type))]
    names = [field.split()[0] for field in schema.split(", ")]
    return files.mapInArrow(explode, schema)
