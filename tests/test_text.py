"""Corpus preparation: composing, cleaning, tokenising, vocabulary, grids, splits and vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from modelyard.functions import text as T
from modelyard.operators import abbreviations as A
from modelyard.plans import text as plans
from modelyard.plans.text import build_text_dataset
from modelyard.sources import news as N

RECORDS = [
    (0, 'It\'s "Big" News', "Big cats run. Cats nap!", "THE WORLDPOST"),
    (1, "Dogs run", "Big dogs, big fun", "SPORTS"),
    (2, "Cats", "", "WORLDPOST"),
]


def _records(spark, rows=RECORDS):
    return spark.createDataFrame(rows, "record_id bigint, headline string, short_description string, category string")


def test_compose_and_remap(spark):
    docs = N.compose_corpus(_records(spark)).orderBy("doc_id").collect()
    assert [r["label"] for r in docs] == ["WORLDPOST", "SPORTS", "WORLDPOST"]
    assert docs[2]["text"] == "Cats. "
    # A null part makes the text null; it is not skipped as concat_ws would.
    nulls = _records(spark, [(5, None, "x", "A"), (6, "y", None, None)])
    out = {r["doc_id"]: r for r in N.compose_corpus(nulls).collect()}
    assert out[5]["text"] is None and out[6]["text"] is None and out[6]["label"] is None


def test_remap_only_exact_matches(spark):
    df = spark.createDataFrame([("THE WORLDPOST",), ("the worldpost",), (" THE WORLDPOST",), (None,)], "label string")
    got = [r["label"] for r in N.remap_labels(df, {"THE WORLDPOST": "WORLDPOST"}).collect()]
    assert got == ["WORLDPOST", "the worldpost", " THE WORLDPOST", None]


def test_clean_split_tokenize(spark):
    df = spark.createDataFrame(
        [(1, '  He said "Hi!"\tThen left.\\n  '), (2, "?!..."), (3, None), (4, "Ünïcode wörds. Ça va?")],
        "doc_id bigint, text string",
    )
    cleaned = {r["doc_id"]: r["clean"] for r in T.clean_text(df).collect()}
    assert cleaned[1] == "he said hi!\tthen left.n"
    assert cleaned[3] is None
    sentences = T.split_sentences(T.clean_text(df)).orderBy("doc_id", "sent_pos").collect()
    assert [(r["doc_id"], r["sentence"]) for r in sentences if r["doc_id"] == 1] == [(1, "he said hi!"), (1, "then left.n")]
    tokens = T.tokenize_words(T.split_sentences(T.clean_text(df))).orderBy("doc_id", "sent_pos", "tok_pos").collect()
    words = {}
    for r in tokens:
        words.setdefault(r["doc_id"], []).append(r["word"])
    assert words[1] == ["he", "said", "hi", "then", "left", "n"]
    assert 2 not in words  # punctuation only
    assert words[4] == ["ünïcode", "wörds", "ça", "va"]


def test_apostrophe_kept_inside_words(spark):
    df = spark.createDataFrame([(1, "rock’n’roll isn't")], "doc_id bigint, sentence string")
    got = [r["word"] for r in T.tokenize_words(df.withColumn("sent_pos", F.lit(0)), ("doc_id", "sent_pos")).collect()]
    # The straight quote is deleted by cleaning, not here; the curly one is a letter to the tokenizer.
    assert got == ["rock’n’roll", "isn't"]


def test_dataset_split_sizes_are_exact_and_stable(spark):
    rows = [(i, f"word{i % 7} other{i % 3}. next sentence {i}", f"C{i % 4}") for i in range(103)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    a, _, classes = build_text_dataset(docs, 50, 2, 5, 0.2, 7)
    b, _, _ = build_text_dataset(docs.repartition(5), 50, 2, 5, 0.2, 7)
    split_a = {r["doc_id"]: r["split"] for r in a.collect()}
    split_b = {r["doc_id"]: r["split"] for r in b.collect()}
    assert split_a == split_b
    assert sum(1 for s in split_a.values() if s == "val") == 20
    assert [r["label"] for r in classes.orderBy("idx").collect()] == ["C0", "C1", "C2", "C3"]


def test_validate_corpus_flags(spark):
    df = spark.createDataFrame([(1, "t", "A"), (2, None, "B"), (3, "u", None)], "doc_id bigint, text string, label string")
    got = {r["check"]: (r["actual"], r["ok"]) for r in N.validate_corpus(df, 2).collect()}
    assert got == {"class_count": (2, True), "null_text": (1, False), "null_label": (1, False)}


def test_a_task_puts_few_documents_together(spark):
    docs = plans.by_document(spark.range(240_000).withColumnRenamed("id", "doc_id"))
    assert max(r["count"] for r in docs.groupBy(F.spark_partition_id()).count().collect()) < 30_000


def test_a_task_holds_a_bounded_number_of_documents(spark, monkeypatch):
    monkeypatch.setattr(plans, "DOCS_PER_TASK", 100)
    docs = spark.range(1_000).toDF("doc_id")
    sizes = plans.by_document(docs).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 150 and sum(r["count"] for r in sizes) == 1_000
    assert plans.by_document(docs.limit(0)).count() == 0


def test_the_training_set_is_the_same_in_any_number_of_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"big cats run. w{i % 7} nap!", "AB"[i % 2]) for i in range(30)], "doc_id long, text string, label string")

    def built():
        return sorted(build_text_dataset(docs, max_sentences=2, max_words=3)[0].collect())

    few = built()
    monkeypatch.setattr(plans, "DOCS_PER_TASK", 3)
    assert len(few) == 30 and built() == few


def test_abbreviations_are_learned_and_end_no_sentence(spark):
    # made-up texts: "dr" and "mt" always have a full stop, other words only at the end of a sentence
    texts = [(i, f"today we met dr. smith{i % 9} at mt.  hood today. the road was long! we saw dr. jones{i % 7}") for i in range(40)]
    texts += [(40, None), (41, ""), (42, "a dr."), (None, "one. two"), (None, "three dr. four")]
    docs = spark.createDataFrame(texts, "doc_id long, clean string")
    learned = A.learn_abbreviations(A.dotted_word_counts(docs))
    assert {r["word"] for r in learned.collect()} == {"dr", "mt"}
    rows = A.split_known_sentences(docs, learned).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["sent_pos"]):
        got.setdefault(r["doc_id"], []).append(r["sentence"])
    assert got[10] == ["today we met dr. smith1 at mt.  hood today.", "the road was long!", "we saw dr. jones3"]
    assert got[42] == ["a dr."] and sorted(got[None]) == ["one.", "three dr. four", "two"] and 40 not in got and 41 not in got
    assert A.learn_abbreviations(A.dotted_word_counts(docs.limit(0))).count() == 0
