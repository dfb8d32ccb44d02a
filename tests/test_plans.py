"""Plan checks: native jobs run without Python nodes and without single-partition windows."""

from __future__ import annotations

import pytest

from modelyard.plans import segmentation, text, training

NATIVE_JOBS = [
    ("text_clean", text.text_clean),
    ("word_frequencies", text.word_frequencies),
    ("document_encode", text.document_encode),
    ("training_history_ingest", training.training_history_ingest),
    ("learning_curve", training.learning_curve),
    ("mask_binarize", segmentation.mask_binarize),
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", NATIVE_JOBS, ids=[n for n, _ in NATIVE_JOBS])
def test_native_jobs_have_no_python_nodes(spark, small_tables, name, job):
    plan = _plan(job(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name,job", NATIVE_JOBS, ids=[n for n, _ in NATIVE_JOBS])
def test_no_window_runs_in_one_partition(spark, small_tables, name, job):
    df = job(spark, small_tables)
    windows = [line for line in _plan(df).splitlines() if "Window [" in line]
    # A window without a partition key shows an empty partition list: "], [], [".
    assert not any("], [], [" in w for w in windows), windows


def test_text_scan_reads_only_needed_columns(spark, small_tables):
    scans = [line for line in _plan(text.text_clean(spark, small_tables)).splitlines() if "FileScan" in line]
    assert scans
    for line in scans:
        assert "headline" in line and "short_description" in line
        assert not any(col in line for col in ("authors", "fetched_at", "link", "date"))
