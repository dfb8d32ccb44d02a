"""DuckDB statements over the raw ``scan_slices`` view that state what the segmentation jobs return.

Score maps in these statements are the intensity-derived stand-ins
``[(128 - v) / 64, (v - 128) / 64]``; labels are the binarised fluid masks.
"""

# Slices once per scan_id.
_SLICES = "SELECT DISTINCT ON (scan_id) * FROM scan_slices"

# Annotated slices once per scan_id.
_KEPT = _SLICES + " WHERE slice_idx IN (10, 15, 20, 25, 28, 30, 32, 35, 40, 45, 50)"

MASK_BINARIZE_SQL = f"""
SELECT scan_id,
       list_transform(fluid_mask, lambda v: CASE WHEN CAST(v AS DOUBLE) = 0 THEN 0.0 ELSE 1.0 END) AS mask,
       CAST(len(list_filter(fluid_mask, lambda v: NOT (CAST(v AS DOUBLE) = 0))) AS BIGINT) AS fluid_pixels
FROM ({_SLICES})
"""

SUBJECT_HOLDOUT_SQL = """
SELECT subject_id,
       CASE WHEN subject_id = (SELECT max(subject_id) FROM scan_slices) THEN 'val' ELSE 'train' END AS split,
       count(DISTINCT slice_idx) AS n_slices
FROM scan_slices GROUP BY subject_id
"""

VOLUME_TO_SLICES_SQL = f"""
SELECT subject_id, slice_idx,
       {{'shape': [1, height, width], 'data': CAST(image AS DOUBLE[])}} AS image
FROM ({_SLICES})
"""

PIXEL_ALIGNMENT_SQL = f"""
WITH p AS (SELECT scan_id, width, image, fluid_mask, unnest(range(height * width)) AS i FROM ({_KEPT}))
SELECT scan_id, CAST(i // width AS INTEGER) AS y, CAST(i % width AS INTEGER) AS x,
       [(128.0 - image[i + 1]) / 64, (image[i + 1] - 128.0) / 64] AS logits,
       CASE WHEN CAST(fluid_mask[i + 1] AS DOUBLE) = 0 THEN 0 ELSE 1 END AS label
FROM p
"""

MASK_PREDICTION_SQL = f"""
WITH m AS (
  SELECT scan_id, list_transform(image, lambda v: CASE WHEN (v - 128.0) / 64 > (128.0 - v) / 64 THEN 1 ELSE 0 END) AS predicted
  FROM ({_KEPT})
)
SELECT scan_id, predicted, CAST(list_sum(predicted) AS BIGINT) AS fluid_pixels FROM m
"""

PIXEL_CROSS_ENTROPY_SQL = f"""
WITH p AS ({PIXEL_ALIGNMENT_SQL}),
s AS (SELECT DISTINCT scan_id, subject_id FROM scan_slices),
top AS (SELECT max(subject_id) AS m FROM scan_slices)
SELECT CASE WHEN s.subject_id = top.m THEN 'val' ELSE 'train' END AS split,
       avg(ln(exp(p.logits[1]) + exp(p.logits[2])) - p.logits[p.label + 1]) AS loss,
       count(*) AS n_pixels
FROM p JOIN s USING (scan_id), top
GROUP BY 1
"""

SCAN_ANNOTATION_AUDIT_SQL = """
WITH slices AS (SELECT DISTINCT ON (scan_id) * FROM scan_slices),
vals AS (
  SELECT subject_id, scan_id, slice_idx, coalesce(v, 'nan'::FLOAT) AS v,
         slice_idx IN (10, 15, 20, 25, 28, 30, 32, 35, 40, 45, 50) AS trains
  FROM (SELECT subject_id, scan_id, slice_idx, unnest(fluid_mask) AS v FROM slices)
), per_slice AS (
  SELECT subject_id, scan_id, slice_idx, trains, bool_or(NOT isnan(v)) AS annotated, bool_or(NOT isnan(v) AND v > 0) AS fluid,
         count(*) FILTER (WHERE v <> 0 OR isnan(v)) AS marked, count(*) FILTER (WHERE isnan(v) OR v < 0) AS doubtful
  FROM vals GROUP BY ALL
)
SELECT subject_id, count(*) AS n_slices, count(*) FILTER (WHERE annotated) AS n_annotated, count(*) FILTER (WHERE fluid) AS n_fluid,
       11 - count(DISTINCT slice_idx) FILTER (WHERE trains AND annotated) AS n_missing,
       sum(doubtful) FILTER (WHERE trains) / nullif(sum(marked) FILTER (WHERE trains), 0) AS doubtful_share
FROM per_slice GROUP BY subject_id
"""
