"""Spark jobs for preparing, scoring and evaluating text, few-shot image and segmentation data.

Subpackages: ``sources`` (readers and writers), ``functions`` (column expressions and
per-item kernels), ``operators`` (DataFrame operators), ``models`` (checkpoints,
network forward passes, batch scoring, fitting), ``plans`` (whole jobs over a folder of
tables) and ``streaming`` (incremental ingest).
"""
