"""Few-shot episodes as key columns: every episode of a run lives in one plan.

An *items* table has ``item_id``, ``label`` and ``vector`` (array<double>).  Sampling
never joins episodes to whole classes: each class gets a contiguous block of global
ranks, and an episode draws member offsets inside that block, so a class holding a
third of all rows costs no more than a small one.  Whole episodes are scored one
group each (their size is fixed by the episode parameters), so query/prototype
pairs are never materialised as rows or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.common import (
    array_width,
    broadcast_if_small,
    global_rank,
    sample_without_replacement,
    ship_package,
    unit_draw,
)
from modelyard.functions.scores import log_softmax_expr

# Small tables (class lists, per-episode matrices) are broadcast only below this many rows.
BROADCAST_ROWS = 200_000

# Picked members (ids and roles, no vectors) are broadcast only below this many rows.
BROADCAST_PICKS = 1_000_000


def distinct_classes(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Distinct non-null labels with a 0-based ``idx`` in ascending order."""
    labels = df.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    ranked = global_rank(labels, ["label"], "rank")
    return ranked.select("label", (F.col("rank") - 1).cast("int").alias("idx"))


def rank_members(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give every item a global rank in (label, item_id) order; only these two columns are sorted and kept.

    Items without a label or without a vector cannot take part in an episode and
    are left out.

    Returns the ranked items and a class table ``(label, idx, start, size)`` in which
    the members of a class hold ranks ``start + 1 .. start + size``.
    """
    usable = items.where(F.col("label").isNotNull() & F.col("vector").isNotNull())
    ranked = global_rank(usable.select("label", "item_id"), ["label", "item_id"], "member_rank")
    classes = ranked.groupBy("label").agg(
        (F.min("member_rank") - 1).alias("start"), F.count("*").alias("size")
    )
    indexed = global_rank(classes, ["label"], "rank").withColumn("idx", (F.col("rank") - 1).cast("int")).drop("rank")
    return ranked, indexed


def sample_episode_classes(classes: DataFrame, n_episodes: int, n_way: int, seed: int) -> DataFrame:
    """``n_way`` distinct classes per episode, uniformly; ``classes`` needs ``label`` and ``idx``.

    Fewer classes than ``n_way`` is an error.  Extra class columns are carried along.
    """
    n_classes = classes.count()
    if n_classes < n_way:
        raise ValueError(f"{n_classes} classes cannot fill a {n_way}-way episode")
    spark = classes.sparkSession
    picks = spark.range(n_episodes).select(
        F.col("id").alias("episode_id"),
        F.explode(sample_without_replacement(F.lit(n_classes), F.lit(n_way), seed, "class", F.col("id"))).alias("idx"),
    )
    small = broadcast_if_small(classes, BROADCAST_ROWS)
    return picks.join(small, picks.idx == small.idx.cast("long")).drop(small.idx).drop("idx")


def sample_support_query(
    episode_classes: DataFrame, ranked: DataFrame, n_support: int, n_query: int, seed: int, most_classes: int | None = None
) -> DataFrame:
    """Disjoint support and query members per episode and class.

    ``episode_classes`` carries ``episode_id, label, start, size`` (see
    :func:`rank_members`).  A seeded shuffle of the class gives the first
    ``n_support`` members as support and up to ``n_query`` more as queries; a class
    with at most ``n_support`` members yields support rows only.

    With ``most_classes``, a bound on the rows of ``episode_classes``, picks that are few enough
    are broadcast without being counted.
    """
    keys = [F.col("episode_id"), F.col("label")]
    chosen = sample_without_replacement(F.col("size"), F.lit(n_support + n_query), seed, "member", *keys)
    shuffled = F.array_sort(
        F.transform(chosen, lambda i: F.struct(unit_draw(seed, "order", *keys, i).alias("d"), i.alias("i")))
    )
    picks = episode_classes.select(
        "episode_id", "label", "start", F.posexplode(shuffled).alias("pos", "pick")
    ).select(
        "episode_id",
        "label",
        F.when(F.col("pos") < n_support, F.lit("support")).otherwise(F.lit("query")).alias("role"),
        (F.col("start") + F.col("pick.i") + 1).alias("member_rank"),
    )
    few = most_classes is not None and most_classes * (n_support + n_query) <= BROADCAST_PICKS
    return ranked.drop("label").join(F.broadcast(picks) if few else picks, "member_rank").drop("member_rank")


def class_prototypes(support: DataFrame, compat: bool = False, n_way: int | None = None) -> DataFrame:
    """Mean support vector per ``(episode_id, label)``, as ``prototype`` with ``n_support``.

    With ``compat`` the sum is divided by ``n_way`` instead of the member count.
    """
    dim = array_width(support, "vector")
    aggs = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(dim)]
    sums = support.groupBy("episode_id", "label").agg(F.count("*").alias("n_support"), *aggs)
    divisor = F.lit(float(n_way)) if compat else F.col("n_support").cast("double")
    proto = F.array(*[F.col(f"s{i}") / divisor for i in range(dim)])
    return sums.select("episode_id", "label", "n_support", proto.alias("prototype"))


def episode_label_codes(queries: DataFrame) -> DataFrame:
    """Code 0..k-1 of each query label within its episode, ascending by label; a missing label has none."""
    labels = queries.where("label is not null").select("episode_id", "label").distinct()
    return labels.select(
        "episode_id",
        "label",
        (F.dense_rank().over(_by_episode().orderBy("label")) - 1).cast("int").alias("code"),
    )


def _by_episode():
    from pyspark.sql import Window

    return Window.partitionBy("episode_id")


def prototype_matrix(prototypes: DataFrame, queries: DataFrame | None = None) -> DataFrame:
    """One row per episode: ascending ``labels`` and the prototypes stacked in that order.

    When ``queries`` is given, only labels with a query in the episode are stacked,
    so ``matrix[code]`` matches :func:`episode_label_codes`.
    """
    if queries is not None:
        prototypes = prototypes.join(queries.select("episode_id", "label").distinct(), ["episode_id", "label"], "left_semi")
    stacked = prototypes.groupBy("episode_id").agg(
        F.array_sort(F.collect_list(F.struct("label", "prototype"))).alias("rows")
    )
    return stacked.select(
        "episode_id",
        F.transform("rows", lambda r: r["label"]).alias("labels"),
        F.transform("rows", lambda r: r["prototype"]).alias("matrix"),
    )


def _squared_distance(q: Column, p: Column, compat: bool) -> Column:
    if compat:
        diff = F.zip_with(p, q, lambda a, b: (a - b + F.lit(1e-6)) * (a - b + F.lit(1e-6)))
    else:
        diff = F.zip_with(q, p, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diff, F.lit(0.0).cast("double"), lambda s, v: s + v)


def score_queries(queries: DataFrame, matrices: DataFrame, squared: bool = False, compat: bool = False) -> DataFrame:
    """Per query: distances to its episode's prototypes, log-probabilities and prediction.

    ``squared_distances`` holds the sums of squares and ``distances`` their roots (or
    the sums themselves with ``squared``).  Log-probabilities are the log-softmax of
    minus the distance; ``compat`` keeps the distance un-negated, as the original
    training code did.  ``predicted`` is the nearest prototype, the lowest label on
    ties (the farthest under ``compat``).
    """
    # Matrices grow with n_way * dim, so the join is left to AQE, which broadcasts
    # them only when their measured size is below its threshold.
    joined = queries.join(matrices, "episode_id")
    sq = F.transform("matrix", lambda p: _squared_distance(F.col("vector"), p, compat))
    scored = joined.select("episode_id", "item_id", "label", "labels", sq.alias("squared_distances"))
    dist = F.col("squared_distances") if squared else F.transform("squared_distances", lambda v: F.sqrt(v))
    scored = scored.withColumn("distances", dist)
    logits = F.col("distances") if compat else F.transform("distances", lambda d: -d)
    pick = F.array_max("distances") if compat else F.array_min("distances")
    nearest = F.col("labels")[F.array_position("distances", pick) - 1]
    return scored.withColumn("log_probs", log_softmax_expr(logits)).withColumn("predicted", nearest)


def distance_rows(scored: DataFrame) -> DataFrame:
    """One row per query and compared prototype: ``distance`` and ``squared_distance``."""
    z = F.arrays_zip(
        F.col("labels").alias("candidate"),
        F.col("distances").alias("distance"),
        F.col("squared_distances").alias("squared_distance"),
    )
    return scored.select("episode_id", "item_id", F.inline(z))


def query_scores_long(scored: DataFrame) -> DataFrame:
    """One row per query and candidate class, from :func:`score_queries`."""
    z = F.arrays_zip(F.col("labels").alias("candidate"), F.col("distances").alias("distance"), F.col("log_probs").alias("log_prob"))
    return scored.select("episode_id", "item_id", "label", "predicted", F.inline(z)).select(
        "episode_id", "item_id", "label", "candidate", "distance", "log_prob", "predicted"
    )


def nearest_prototype(scored: DataFrame) -> DataFrame:
    """Per query: prediction, log-probability of the true label (null if not a candidate), correctness."""
    pos = F.array_position("labels", F.col("label"))
    log_prob_true = F.when(pos > 0, F.element_at("log_probs", pos.cast("int")))
    return scored.select(
        "episode_id",
        "item_id",
        "label",
        "predicted",
        log_prob_true.alias("log_prob_true"),
        (F.col("predicted") == F.col("label")).alias("correct"),
    )


def episode_metrics(nearest: DataFrame) -> DataFrame:
    """Per episode: query count, mean negative log-likelihood and accuracy. A query without a label is not correct."""
    return nearest.groupBy("episode_id").agg(
        F.count("*").alias("n_queries"),
        F.avg(-F.col("log_prob_true")).alias("loss"),
        F.avg(F.coalesce(F.col("correct"), F.lit(False)).cast("double")).alias("accuracy"),
    )


def frame_metrics(metrics: DataFrame, frame_size: int) -> DataFrame:
    """Mean loss and percent accuracy per block of ``frame_size`` episodes, frames from 1.

    An incomplete last block is dropped, as a training loop that reports every
    ``frame_size`` episodes never prints it.
    """
    framed = metrics.groupBy((F.floor(F.col("episode_id") / frame_size) + 1).cast("long").alias("frame")).agg(
        F.count("*").alias("n"), F.avg("loss").alias("loss"), (100.0 * F.avg("accuracy")).alias("accuracy_pct")
    )
    return framed.where(F.col("n") == frame_size).select("frame", "loss", "accuracy_pct")


def sample_episodes(
    items: DataFrame, n_episodes: int, n_way: int, n_support: int, n_query: int, seed: int
) -> DataFrame:
    """Members of every episode with their role and vector: ``episode_id, label, role, item_id, vector``.

    ``item_id`` must be unique.  Vectors are read last, and only those of the picks leave
    the scan: where the picks are few enough they are broadcast to it.
    """
    ranked, classes = rank_members(items.select("item_id", "label", "vector"))
    chosen = sample_episode_classes(classes, n_episodes, n_way, seed)
    picks = sample_support_query(chosen, ranked, n_support, n_query, seed, n_episodes * n_way)
    few = n_episodes * n_way * (n_support + n_query) <= BROADCAST_PICKS
    joined = items.select("item_id", "vector").join(F.broadcast(picks) if few else picks, "item_id")
    return joined.select("episode_id", "label", "role", "item_id", "vector")


def _episode_scorer(squared: bool, compat: bool, n_way: int | None):
    """A group function scoring one whole episode with NumPy (see :func:`score_episodes`)."""
    import numpy as np
    import pandas as pd

    columns = ["episode_id", "item_id", "label", "labels", "squared_distances", "distances", "log_probs", "predicted"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sup = pdf[pdf["role"] == "support"]
        qry = pdf[pdf["role"] == "query"]
        if qry.empty:
            return pd.DataFrame(columns=columns)
        labels = sorted(qry["label"].unique().tolist())
        protos = []
        for lab in labels:
            vecs = np.stack(sup.loc[sup["label"] == lab, "vector"].to_numpy())
            protos.append(vecs.sum(axis=0) / (float(n_way) if compat else len(vecs)))
        P = np.stack(protos)
        Q = np.stack(qry["vector"].to_numpy())
        diff = (P[None, :, :] - Q[:, None, :] + 1e-6) if compat else (Q[:, None, :] - P[None, :, :])
        sq = (diff * diff).sum(axis=2)
        dist = sq if squared else np.sqrt(sq)
        logits = dist if compat else -dist
        m = logits.max(axis=1, keepdims=True)
        log_probs = logits - m - np.log(np.exp(logits - m).sum(axis=1, keepdims=True))
        pick = dist.argmax(axis=1) if compat else dist.argmin(axis=1)
        n = len(qry)
        return pd.DataFrame(
            {
                "episode_id": qry["episode_id"].to_numpy(),
                "item_id": qry["item_id"].to_numpy(),
                "label": qry["label"].to_numpy(),
                "labels": [labels] * n,
                "squared_distances": list(sq),
                "distances": list(dist),
                "log_probs": list(log_probs),
                "predicted": [labels[k] for k in pick],
            }
        )

    return run


def score_episodes(members: DataFrame, squared: bool = False, compat: bool = False, n_way: int | None = None) -> DataFrame:
    """Prototypes from the support rows, then every query scored against its episode.

    The same result as :func:`class_prototypes`, :func:`prototype_matrix` and
    :func:`score_queries` in sequence, computed one episode per group with NumPy:
    an episode holds at most ``n_way * (n_support + n_query)`` members, so a group
    is small whatever the table size, and the query-by-prototype distances are
    one vectorised array operation instead of per-element SQL lambdas.
    """
    ship_package(members.sparkSession)
    label_type = members.schema["label"].dataType.simpleString()
    schema = (
        f"episode_id bigint, item_id bigint, label {label_type}, labels array<{label_type}>, "
        "squared_distances array<double>, distances array<double>, log_probs array<double>, "
        f"predicted {label_type}"
    )
    cols = members.select(
        F.col("episode_id").cast("long"), F.col("item_id").cast("long"), "label", "role", "vector"
    )
    return cols.groupBy("episode_id").applyInPandas(_episode_scorer(squared, compat, n_way), schema)


def evaluate_few_shot(
    items: DataFrame,
    n_episodes: int,
    n_way: int,
    n_support: int,
    n_query: int,
    seed: int,
    compat: bool = False,
) -> DataFrame:
    """Per-episode ``n_queries, loss, accuracy`` of nearest-prototype classification."""
    members = sample_episodes(items, n_episodes, n_way, n_support, n_query, seed)
    scored = score_episodes(members, compat=compat, n_way=n_way)
    return episode_metrics(nearest_prototype(scored))


def summarize_episodes(metrics: DataFrame) -> DataFrame:
    """Unweighted mean episode loss and percent accuracy over all episodes."""
    return metrics.agg(
        F.count("*").alias("n_episodes"),
        F.avg("loss").alias("loss"),
        (100.0 * F.avg("accuracy")).alias("accuracy_pct"),
    )


def one_hot_labels(df: DataFrame, classes: DataFrame, label_col: str = "label") -> DataFrame:
    """Adds ``label_idx`` and ``one_hot`` (one 0/1 per class, in the sorted order of ``classes``).

    ``classes`` is :func:`distinct_classes` output; it is broadcast when small.
    Labels absent from it get nulls.
    """
    k = classes.count()
    index = broadcast_if_small(classes.select(F.col("label").alias(label_col), F.col("idx").alias("label_idx")), BROADCAST_ROWS)
    joined = df.join(index, label_col, "left")
    one_hot = F.when(
        F.col("label_idx").isNotNull(),
        F.transform(F.sequence(F.lit(0), F.lit(max(k - 1, 0))), lambda i: (i == F.col("label_idx")).cast("int")),
    )
    if k == 0:
        one_hot = F.lit(None).cast("array<int>")
    return joined.withColumn("one_hot", one_hot)


def class_members(items: DataFrame, chosen: DataFrame) -> DataFrame:
    """Items whose label is chosen, each once.

    The members of many episodes come from :func:`sample_episodes`, which never joins
    whole classes.
    """
    return items.join(chosen.select("label").distinct(), "label", "left_semi")


def prototype_distances(queries: DataFrame, prototypes: DataFrame, squared: bool = False) -> DataFrame:
    """Distance from every query to every prototype of its episode: ``episode_id, item_id, candidate, distance``.

    ``queries`` has ``episode_id, item_id, label, vector``; ``prototypes`` has
    ``episode_id, label, prototype``.  Each query is compared inside its own row
    with its episode's stacked prototypes.
    """
    matrices = prototype_matrix(prototypes)
    scored = score_queries(queries, matrices, squared=squared)
    return distance_rows(scored).select("episode_id", "item_id", "candidate", "distance")
