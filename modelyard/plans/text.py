"""Text-corpus jobs: news records to the encoded, split dataset a document classifier trains on.

Each job takes the session and the folder holding the tables and returns a
DataFrame.  Jobs that own a table (corpus, vocabulary, encoded set, vectors)
write it under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import broadcast_if_small, read_table, spread, table_path, table_pattern, work_path
from modelyard.functions import text as T
from modelyard.functions.scores import clipped_cross_entropy
from modelyard.operators import abbreviations as A
from modelyard.operators import embeddings as EM
from modelyard.operators import splits as SP
from modelyard.operators import vocabulary as V
from modelyard.operators.corpus import class_counts_by_split, length_quantiles, length_quantiles_approx
from modelyard.operators.episodes import distinct_classes
from modelyard.sources import news as N
from modelyard.sources import vectors as WV
from modelyard.sources.networks import stored_network

SEED = 42
MAX_FEATURES = 200_000
MAX_SENTENCES = 4
MAX_WORDS = 150
VAL_FRACTION = 0.2
VECTOR_DIM = 100
BATCH_SIZE = 16
#: A task puts at most about so many documents together, so its memory doesn't grow with the corpus.
DOCS_PER_TASK = 25_000


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled corpus ``doc_id, text, label``, straight from the scan."""
    return N.compose_corpus(N.read_news_records(spark, table_path(tables_dir, "news_records")))


def labelled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows with both text and label, as the classifier uses them."""
    return corpus(spark, tables_dir).where(F.col("text").isNotNull() & F.col("label").isNotNull())


def by_document(docs: DataFrame) -> DataFrame:
    """``docs`` hash-partitioned by ``doc_id``, for jobs that put documents together again.

    On the narrow text this is one cheap shuffle, and every later per-document step
    (window, grouping, grid assembly) runs without another. A large corpus gets more
    partitions than the session's number, one for each ``DOCS_PER_TASK`` documents.
    """
    tasks = -(-docs.count() // DOCS_PER_TASK)
    if tasks <= int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return docs.repartition("doc_id")
    return docs.repartition(tasks, "doc_id")


def tokens_of(docs: DataFrame) -> DataFrame:
    sentences = T.split_sentences(T.clean_text(docs))
    return T.tokenize_words(sentences)


# --- corpus -----------------------------------------------------------------


def news_corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compose and write the corpus table, with its validation report beside it."""
    out = work_path(spark, "news_corpus")
    docs = corpus(spark, tables_dir)
    N.write_corpus(docs, f"{out}/corpus")
    written = spark.read.parquet(f"{out}/corpus")
    N.validate_corpus(written).write.mode("overwrite").parquet(f"{out}/validation")
    return written


def category_remap(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = N.read_news_records(spark, table_path(tables_dir, "news_records"))
    return records.select("record_id", N.remap_expr(F.col("category"), N.CATEGORY_ALIASES).alias("label"))


def corpus_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.validate_corpus(corpus(spark, tables_dir), N.DECLARED_CLASSES)


def class_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels with their 0-based index and one-hot row."""
    classes = distinct_classes(corpus(spark, tables_dir))
    k = classes.count()
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(max(k, 1) - 1)), lambda i: (i == F.col("idx")).cast("int"))
    return classes.select("label", "idx", one_hot.alias("one_hot"))


# --- cleaning and tokens ------------------------------------------------------


def text_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus(spark, tables_dir).select("doc_id", T.clean_text_expr("text").alias("clean"))


def sentence_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.split_sentences(T.clean_text(corpus(spark, tables_dir)))


def sentences_with_learned_abbreviations(cleaned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id, sent_pos, sentence`` of ``cleaned`` (``doc_id, clean``), with no boundary after an abbreviation.

    The abbreviations are learned from the same texts and written as a table, the second result.
    """
    out = work_path(cleaned.sparkSession, "abbreviations")
    A.dotted_word_counts(cleaned).write.parquet(f"{out}/counts")
    A.learn_abbreviations(cleaned.sparkSession.read.parquet(f"{out}/counts")).write.parquet(f"{out}/learned")
    learned = cleaned.sparkSession.read.parquet(f"{out}/learned")
    return A.split_known_sentences(cleaned, learned), learned


def word_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens_of(corpus(spark, tables_dir))


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.word_counts(tokens_of(spread(corpus(spark, tables_dir))))


def vocabulary_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = V.word_counts(tokens_of(spread(corpus(spark, tables_dir))))
    return V.build_vocabulary(counts, MAX_FEATURES)


def document_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id grid of every labelled document, from the capped vocabulary of all texts."""
    docs = by_document(corpus(spark, tables_dir))
    tokens = tokens_of(docs)
    vocab = V.build_vocabulary(V.word_counts(tokens), MAX_FEATURES)
    labelled = docs.where(F.col("text").isNotNull() & F.col("label").isNotNull())
    kept = V.truncate_tokens(V.lookup_token_ids(tokens, vocab, MAX_FEATURES), MAX_SENTENCES, MAX_WORDS)
    return V.encode_documents(labelled, kept, MAX_SENTENCES, MAX_WORDS)


def length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_quantiles(T.clean_text(spread(corpus(spark, tables_dir))), 0.95)


def length_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_quantiles_approx(T.clean_text(spread(corpus(spark, tables_dir))), 0.95)


# --- the training set ---------------------------------------------------------


def build_text_dataset(
    docs: DataFrame,
    max_features: int = MAX_FEATURES,
    max_sentences: int = MAX_SENTENCES,
    max_words: int = MAX_WORDS,
    fraction: float = VAL_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Encoded, indexed and split documents, with the vocabulary and class index used.

    Returns ``(dataset, vocab, classes)``; ``dataset`` has ``doc_id, label,
    label_idx, split, ids``.  Ids alone decide the split, so no grid is sorted for it.
    """
    docs = by_document(docs)
    tokens = tokens_of(docs)
    vocab = V.build_vocabulary(V.word_counts(tokens), max_features)
    kept = V.truncate_tokens(V.lookup_token_ids(tokens, vocab, max_features), max_sentences, max_words)
    encoded = V.encode_documents(docs, kept, max_sentences, max_words)
    classes = distinct_classes(docs)
    split = SP.train_val_split(docs.select("doc_id", "label"), fraction, seed, "doc_id")
    labelled = split.join(encoded, "doc_id").join(
        broadcast_if_small(classes.select("label", F.col("idx").alias("label_idx")), 1_000_000), "label"
    )
    return labelled.select("doc_id", "label", "label_idx", "split", "ids"), vocab, classes


def document_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, label, split`` of the training set, without encoding any text."""
    docs = labelled_corpus(spark, tables_dir).select("doc_id", "label")
    return SP.train_val_split(docs, VAL_FRACTION, SEED, "doc_id")


def _dataset_tables(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    out = work_path(spark, "text_dataset")
    dataset, vocab, _ = build_text_dataset(labelled_corpus(spark, tables_dir))
    vocab.write.mode("overwrite").parquet(f"{out}/vocabulary")
    dataset.write.mode("overwrite").partitionBy("split").parquet(f"{out}/encoded")
    written = spark.read.parquet(f"{out}/encoded")
    class_counts_by_split(written).write.mode("overwrite").parquet(f"{out}/class_counts")
    return out, written


def text_dataset_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write vocabulary, encoded set (partitioned by split) and class counts; return the set."""
    _, written = _dataset_tables(spark, tables_dir)
    return written.select("doc_id", "label", F.col("label_idx").cast("int"), "split", "ids")


def class_counts_by_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_counts_by_split(document_splits(spark, tables_dir))


def batch_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training documents in ``doc_id`` order cut into batches of 16."""
    train = document_splits(spark, tables_dir).where(F.col("split") == "train").select("doc_id")
    return SP.assign_batches(train, ["doc_id"], BATCH_SIZE).select("doc_id", "batch", "pos")


# --- word vectors and embeddings ------------------------------------------------


def word_vectors_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the vector lines; write the vector table and the quarantined bad lines."""
    out = work_path(spark, "word_vectors")
    vectors, bad = WV.load_word_vectors(read_table(spark, tables_dir, "word_vector_lines"), VECTOR_DIM)
    bad.write.mode("overwrite").parquet(f"{out}/bad_lines")
    vectors.write.mode("overwrite").parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors, _ = WV.load_word_vectors(read_table(spark, tables_dir, "word_vector_lines"), VECTOR_DIM)
    return vectors


def full_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped vocabulary of the labelled corpus: every distinct word with its id from 2."""
    return V.build_vocabulary(V.word_counts(tokens_of(spread(labelled_corpus(spark, tables_dir)))))


def embedding_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = full_vocabulary(spark, tables_dir)
    return EM.build_embedding_table(vocab, _vectors(spark, tables_dir), VECTOR_DIM, SEED)


def embedding_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage report; the absent words are written as a side table.

    Coverage needs only the distinct words of the labelled corpus, not their ids,
    so the word counts are used directly and no global ranking is run.
    """
    words = V.word_counts(tokens_of(spread(labelled_corpus(spark, tables_dir)))).select("word")
    report, absent = EM.embedding_coverage(words, _vectors(spark, tables_dir))
    out = work_path(spark, "embedding_coverage")
    absent.write.mode("overwrite").parquet(f"{out}/absent_words")
    return report


def token_embedding_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept token of the encoded set with its frozen vector."""
    out, dataset = _dataset_tables(spark, tables_dir)
    vocab = spark.read.parquet(f"{out}/vocabulary")
    # Grid ids are all below the cap, and capped ids equal the uncapped ones, so the
    # capped vocabulary yields the same table rows for every id that can occur.
    table = EM.build_embedding_table(vocab, _vectors(spark, tables_dir), VECTOR_DIM, SEED)
    tokens = EM.grid_tokens(dataset)
    return EM.embed_tokens(tokens, table).select("doc_id", "sent_pos", "word_slot", "token_id", "vector")


# --- streaming ingest -------------------------------------------------------------


def news_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the news records as a stream into a corpus table; return the table once caught up."""
    from modelyard.streaming.ingest import ingest_news_stream, read_news_stream

    out = work_path(spark, "news_stream")
    stream = read_news_stream(spark, table_pattern(tables_dir, "news_records"))
    ingest_news_stream(stream, f"{out}/corpus", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/corpus")


def word_vector_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the vector file that the loader refuses: wrong width or a non-numeric value."""
    _, bad = WV.load_word_vectors(read_table(spark, tables_dir, "word_vector_lines"), VECTOR_DIM)
    return bad.select("line_no", "line", "reason")


# --- scoring with the stored document classifier ------------------------------------------


def document_network(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, list[float]], list[str]]:
    """The stored attention classifier: its layers, its two word vectors of its own by name, and its classes."""
    network = stored_network(spark, tables_dir, "document")
    classes = list(network.where("name = 'preds.kernel'").first()["classes"])
    own = {r["name"]: r["data"] for r in network.where(F.col("name").startswith("embedding.")).collect()}
    return network.where(~F.col("name").startswith("embedding.")), own, classes


def document_scores(spark: SparkSession, tables_dir: str, gate: str = "sigmoid") -> tuple[DataFrame, list[str]]:
    """Score the documents of :func:`text_dataset_build` with the stored attention classifier; also its classes.

    The network comes with two vectors of its own, for padding and for words without a
    pretrained vector, so padding is read like any word and nothing is masked.
    Returns ``doc_id, label, split, probs, predicted, sentence_attention,
    word_attention``; ``probs`` follows the network's classes.
    """
    from modelyard.models.scoring import score_documents

    out, written = _dataset_tables(spark, tables_dir)
    layers, own, classes = document_network(spark, tables_dir)
    table = EM.supplied_embedding_table(
        spark.read.parquet(f"{out}/vocabulary"), _vectors(spark, tables_dir), own["embedding.padding"], own["embedding.absent"]
    )
    return score_documents(written, layers, table, classes, "lstm", gate, keys=("doc_id", "label", "split"), masked=False), classes


def document_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities, predicted label and attention weights of every encoded document."""
    return document_scores(spark, tables_dir)[0]


def document_classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: documents, mean clipped negative log-likelihood and accuracy of the stored classifier.

    A label that the network has no class for, exactly as written, has no loss and accuracy 0.
    """
    scored, classes = document_scores(spark, tables_dir)
    index = F.array_position(F.lit(classes), F.col("label")).cast("int")
    p = F.when(index > 0, F.get("probs", index - 1))
    loss = F.when(p.isNotNull(), clipped_cross_entropy(p))
    return scored.groupBy("label").agg(
        F.count("*").alias("n"), F.avg(loss).alias("loss"), F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy")
    )


def news_arrival_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the category of every news record as it arrives, with the stored classifier; return the table once caught up."""
    from modelyard.streaming.classify import classify_news_stream
    from modelyard.streaming.ingest import read_news_stream

    out = work_path(spark, "news_categories")
    layers, own, classes = document_network(spark, tables_dir)
    stream = read_news_stream(spark, table_pattern(tables_dir, "news_records"))
    query = classify_news_stream(
        stream, layers, _vectors(spark, tables_dir), own["embedding.padding"], own["embedding.absent"], classes,
        f"{out}/categories", f"{out}/checkpoint", MAX_SENTENCES, MAX_WORDS,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/categories")


def news_category_baseline_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A softmax layer on mean pretrained word vectors: how separable are the news categories?

    Each encoded document becomes the mean of its kept tokens' frozen vectors
    (pretrained where the word has one, the seeded draw otherwise).  MLlib fits a
    multinomial layer on the training split; the report gives per split the
    clipped cross-entropy, accuracy, document count and the cross-entropy of
    predicting the training class frequencies.  Weights are written as named
    tensors beside the report.
    """
    from modelyard.models.fitting import fit_and_evaluate_softmax
    from modelyard.models.scoring import mean_pool_documents

    out, written = _dataset_tables(spark, tables_dir)
    vocab = spark.read.parquet(f"{out}/vocabulary")
    table = EM.build_embedding_table(vocab, _vectors(spark, tables_dir), VECTOR_DIM, SEED)
    pooled = mean_pool_documents(written, table, keys=("doc_id", "label_idx", "split"))
    # Fitting, scoring and the baseline each read the document vectors: write them once.
    pooled.write.mode("overwrite").parquet(f"{out}/document_vectors")
    vectors = spark.read.parquet(f"{out}/document_vectors")
    rows = vectors.select("split", F.col("label_idx").alias("label"), "vector")
    report = fit_and_evaluate_softmax(rows, f"{out}/category_baseline", l2=1e-4, max_iter=100)
    return report.select("split", "loss", "accuracy", "n", "baseline")
