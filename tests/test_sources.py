"""File sources (volumes, JSON lines, vector files) and small DataFrame operators."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from modelyard.operators import episodes as E
from modelyard.sources import news as N
from modelyard.sources.volumes import read_volumes


def test_read_volumes_round_trip(spark, scratch_dir):
    rng = np.random.default_rng(0)
    folder = os.path.join(scratch_dir, "volumes")
    os.makedirs(folder)
    vols = {}
    for subject in (1, 12):
        images = rng.integers(0, 256, (4, 5, 3)).astype(np.uint8)
        masks = rng.choice([0.0, 1.0, np.nan], (4, 5, 3))
        np.savez(os.path.join(folder, f"Subject_{subject:02d}.npz"), images=images, manualFluid1=masks)
        vols[subject] = (images, masks)
    got = {(r["subject_id"], r["slice_idx"]): r for r in read_volumes(spark, folder).collect()}
    assert len(got) == 6
    for (subject, k), r in got.items():
        images, masks = vols[subject]
        assert r["scan_id"] == subject * 100 + k and (r["height"], r["width"]) == (4, 5)
        assert r["image"] == images[:, :, k].reshape(-1).tolist()
        assert np.allclose(np.array(r["fluid_mask"], dtype=float), masks[:, :, k].reshape(-1), equal_nan=True)
    some = read_volumes(spark, folder, slice_indexes=[2, 9]).collect()
    assert sorted((r["subject_id"], r["slice_idx"]) for r in some) == [(1, 2), (12, 2)]


def test_read_volumes_refuses_mismatched_arrays(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad")
    os.makedirs(folder)
    np.savez(os.path.join(folder, "Subject_03.npz"), images=np.zeros((2, 2, 2)), manualFluid1=np.zeros((2, 3, 2)))
    with pytest.raises(Exception, match="differ"):
        read_volumes(spark, folder).collect()


def test_read_jsonl_corpus_numbers_lines_and_sets_broken_ones_aside(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "news_jsonl")
    os.makedirs(folder)
    # Made-up news records; one has a field the schema does not declare, and some lines are broken on purpose.
    lines = [json.dumps({"headline": f"h{i}", "short_description": None if i % 7 == 0 else "text", "extra": i}) for i in range(3_000)]
    lines[5], lines[2_000] = "{broken", '{"headline": "cut of'
    for name, part in (("a.jsonl", lines[:1_200]), ("b.jsonl", lines[1_200:])):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(part) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several splits for each file
    try:
        records, bad = N.read_jsonl_corpus(spark, folder)
        got = {r["record_id"]: r["headline"] for r in records.collect()}
        quarantined = {r["line_no"]: r["line"] for r in bad.collect()}
        assert records.rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert quarantined == {5: lines[5], 2_000: lines[2_000]}
    assert got == {i: f"h{i}" for i in range(3_000) if i not in quarantined}


def test_stored_ids_stay_and_new_ones_follow_the_largest(spark, scratch_dir):
    path = os.path.join(scratch_dir, "news.jsonl")
    # Made-up news records.
    records = [{"record_id": 7, "headline": "A", "short_description": "one"}, {"headline": "B", "short_description": "two"}, {"headline": "C"}]
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records) + "\n")
    got = N.compose_text(N.read_jsonl_corpus(spark, path)[0])
    assert {r["record_id"]: r["text"] for r in got.collect()} == {7: "A. one", 9: "B. two", 10: None}
    corpus, bad = N.ingest_jsonl(spark, path)
    assert corpus.count() == 3 and bad.count() == 0


def test_one_hot_and_class_members(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, None)], "item_id bigint, label string")
    classes = E.distinct_classes(df)
    got = {r["item_id"]: (r["label_idx"], r["one_hot"]) for r in E.one_hot_labels(df, classes).collect()}
    assert got == {1: (1, [0, 1, 0]), 2: (0, [1, 0, 0]), 3: (2, [0, 0, 1]), 4: (None, None)}
    chosen = spark.createDataFrame([("a",), ("c",), ("c",)], "label string")
    assert sorted(r["item_id"] for r in E.class_members(df, chosen).collect()) == [2, 3]


def test_prototype_distances_worked_example(spark):
    queries = spark.createDataFrame([(0, 7, "a", [1.0, 1.0])], "episode_id bigint, item_id bigint, label string, vector array<double>")
    protos = spark.createDataFrame([(0, "a", [1.0, 1.0]), (0, "b", [4.0, 5.0])], "episode_id bigint, label string, prototype array<double>")
    got = {r["candidate"]: r["distance"] for r in E.prototype_distances(queries, protos).collect()}
    assert got == {"a": 0.0, "b": 5.0}
    sq = {r["candidate"]: r["distance"] for r in E.prototype_distances(queries, protos, squared=True).collect()}
    assert sq == {"a": 0.0, "b": 25.0}
