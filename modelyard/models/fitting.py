"""Fitting final layers on frozen features.

* :func:`fit_softmax_layer` fits a multinomial logistic layer with MLlib (a
  distributed L-BFGS solver); only the fitted ``[K, F]`` weights reach the driver.
* :func:`fit_episodic_projection` fits a linear map of embeddings by episodic SGD
  with momentum.  Spark samples all episodes over the whole table; the
  sequential steps run in chunks, one executor task per chunk of bounded
  episodes, and only the small matrix, its velocity and the step history pass
  through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.common import array_sum, array_width, broadcast_if_small, ship_package, work_path
from modelyard.models.checkpoint import numpy_to_weights
from modelyard.operators import episodes as E


def fit_softmax_layer(
    train: DataFrame, features: str = "vector", label: str = "label", l2: float = 1e-13, max_iter: int = 100
):
    """A multinomial logistic layer on ``features`` (array<double>) predicting ``label`` (0..K-1)."""
    data = train.select(array_to_vector(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"))
    lr = LogisticRegression(
        family="multinomial", regParam=l2, elasticNetParam=0.0, maxIter=max_iter, standardization=False
    )
    return lr.fit(data)


def softmax_layer_weights(spark: SparkSession, model, prefix: str = "softmax") -> DataFrame:
    """The fitted layer as named tensors: ``<prefix>.kernel [F, K]`` and ``<prefix>.bias [K]``."""
    kernel = model.coefficientMatrix.toArray().T
    bias = model.interceptVector.toArray()
    return numpy_to_weights(spark, {f"{prefix}.kernel": kernel, f"{prefix}.bias": bias})


def predict_probs(model, df: DataFrame, features: str = "vector") -> DataFrame:
    """Adds ``probs`` (array<double>) from a fitted layer."""
    withvec = df.withColumn("features", array_to_vector(F.col(features)))
    scored = model.transform(withvec)
    return scored.withColumn("probs", vector_to_array("probability")).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def frequency_baseline(train: DataFrame, scored: DataFrame, label: str = "label", by: str = "split", eps: float = 1e-7) -> DataFrame:
    """Per ``by`` value: cross-entropy of predicting the training class frequencies for every row."""
    counts = train.groupBy(label).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    freq = counts.select(label, (F.col("_n") / F.lit(max(total, 1))).alias("_p"))
    joined = scored.join(broadcast_if_small(freq, 1_000_000), label, "left")
    p = F.coalesce(F.col("_p"), F.lit(0.0))
    loss = -F.log(F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))
    return joined.groupBy(by).agg(F.avg(loss).alias("baseline"))


# --- episodic projection ---------------------------------------------------------


def episode_gradient(support: np.ndarray, support_y: np.ndarray, query: np.ndarray, query_y: np.ndarray, P: np.ndarray):
    """Loss, accuracy and ``dLoss/dP`` of one episode under ``z = P x``.

    Prototypes are class means of the support vectors (in input space, then
    projected: the map is linear).  Distances are unsquared Euclidean; the loss is
    the mean negative log-softmax of minus the distance at the true class.
    """
    classes = np.unique(support_y[np.isin(support_y, query_y)])
    protos = np.stack([support[support_y == c].mean(axis=0) for c in classes])
    diff = query[:, None, :] - protos[None, :, :]  # [Q, K, F]
    proj = diff @ P.T  # [Q, K, D]
    dist = np.sqrt((proj**2).sum(axis=2))  # [Q, K]
    logits = -dist
    m = logits.max(axis=1, keepdims=True)
    logp = logits - m - np.log(np.exp(logits - m).sum(axis=1, keepdims=True))
    target = (query_y[:, None] == classes[None, :]).astype(np.float64)
    n = len(query_y)
    loss = float(-(logp * target).sum() / n)
    pred = classes[np.argmin(dist, axis=1)]
    accuracy = float((pred == query_y).mean())
    # d loss_q / d dist_qk = target - p;  d dist / d P = (P v) v^T / dist.
    coef = (target - np.exp(logp)) / np.maximum(dist, 1e-12) / n  # [Q, K]
    weighted = (coef[:, :, None] * proj).reshape(-1, proj.shape[2])  # [Q*K, D]
    grad = weighted.T @ diff.reshape(-1, diff.shape[2])  # one matrix product: [D, F]
    return loss, accuracy, grad


def _sgd_task(P0: np.ndarray, velocity0: np.ndarray, lr: float, momentum: float):
    """A group function running episodic SGD with momentum over the steps it is given.

    The group holds one packed row per step (its episode), sorted here by step,
    and starts from ``P0`` and ``velocity0``.  It yields one history row per step
    and a last row (step -1) carrying the matrix and the velocity it ends with.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("step")
        P, velocity = P0.copy(), velocity0.copy()
        steps, losses, accs = [], [], []
        for step, members in zip(pdf["step"], pdf["members"]):
            roles = np.array([m["role"] for m in members])
            labels = np.array([m["label"] for m in members])
            vectors = np.stack([np.asarray(m["vector"], dtype=np.float64) for m in members])
            sup, qry = roles == "support", roles == "query"
            loss, acc, grad = episode_gradient(vectors[sup], labels[sup], vectors[qry], labels[qry], P)
            velocity = momentum * velocity + grad
            P = P - lr * velocity
            steps.append(int(step))
            losses.append(loss)
            accs.append(acc)
        return pd.DataFrame(
            {
                "step": steps + [-1],
                "loss": losses + [None],
                "accuracy": accs + [None],
                "weights": [None] * len(steps) + [P.ravel().tolist()],
                "velocity": [None] * len(steps) + [velocity.ravel().tolist()],
            }
        )

    return run


def project_expr(vector: Column | str, matrix: Column) -> Column:
    """``P x`` with ``P`` an ``array<array<double>>`` column (one row per output)."""
    x = F.col(vector) if isinstance(vector, str) else vector
    return F.transform(matrix, lambda row: array_sum(F.zip_with(row, x, lambda a, b: a * b)))


def project_items(items: DataFrame, P: np.ndarray) -> DataFrame:
    """Items with ``vector`` replaced by ``P x``; the matrix is a constant of the plan."""
    matrix = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in P])
    return items.withColumn("vector", project_expr("vector", matrix))


def fit_episodic_projection(
    items: DataFrame,
    out_dim: int,
    steps: int,
    lr: float,
    momentum: float,
    n_way: int,
    n_support: int,
    n_query: int,
    seed: int,
    solvers: int = 8,
    round_steps: int = 25,
) -> tuple[np.ndarray, pd.DataFrame]:
    """Parallel episodic SGD with momentum; returns ``P`` and the step history (means over the solvers).

    Each of ``solvers`` groups fits on episodes of its own, one for each step. After every
    ``round_steps`` steps their matrices and velocities are averaged, and all go on from there
    (local SGD), so the fit spreads over executors and needs few jobs. One solver gives plain SGD.

    Spark draws all episodes in one job over the whole item table (class ranks, seeded picks,
    joins to the vectors), packs each into one row and writes them by round. A group holds at
    most ``round_steps * n_way * (n_support + n_query)`` vectors, whatever the size of ``items``,
    and only the solvers' ``[out_dim, dim]`` matrices pass through the driver.
    """
    spark = items.sparkSession
    ship_package(spark)
    dim = array_width(items, "vector")
    members = E.sample_episodes(items, steps * solvers, n_way, n_support, n_query, seed)
    label_type = members.schema["label"].dataType.simpleString()
    packed = members.groupBy("episode_id").agg(
        F.collect_list(F.struct("role", F.col("label").cast(label_type).alias("label"), "vector")).alias("members")
    )
    step = F.floor(F.col("episode_id") / solvers)
    path = work_path(spark, "episodes")
    packed.select(
        step.alias("step"), (F.col("episode_id") % solvers).alias("solver"), "members", F.floor(step / round_steps).alias("round")
    ).write.partitionBy("round").parquet(path)
    episodes = spark.read.parquet(path)
    P, velocity = np.eye(out_dim, dim), np.zeros((out_dim, dim))
    history = []
    schema = "step long, loss double, accuracy double, weights array<double>, velocity array<double>"
    for k in range(-(-steps // round_steps)):
        own = episodes.where(F.col("round") == k).drop("round").repartition(solvers, "solver")
        result = own.groupBy("solver").applyInPandas(_sgd_task(P, velocity, lr, momentum), schema).toPandas()
        ends = result[result["step"] < 0]
        P, velocity = (np.stack(ends[c]).mean(axis=0).reshape(out_dim, dim) for c in ("weights", "velocity"))
        history.append(result[result["step"] >= 0].groupby("step")[["loss", "accuracy"]].mean().reset_index())
    return P, pd.concat(history, ignore_index=True)


def projection_weights(spark: SparkSession, P: np.ndarray, name: str = "projection.weight") -> DataFrame:
    return numpy_to_weights(spark, {name: P})


def held_out_accuracy(
    items: DataFrame, P: np.ndarray | None, n_episodes: int, n_way: int, n_support: int, n_query: int, seed: int
) -> float:
    """Mean accuracy of fresh episodes on ``items`` projected by ``P`` (identity when ``None``)."""
    projected = items if P is None else project_items(items, P)
    metrics = E.evaluate_few_shot(projected, n_episodes, n_way, n_support, n_query, seed)
    return float(metrics.agg(F.avg("accuracy")).first()[0])


def fit_and_evaluate_softmax(
    rows: DataFrame, out: str, features: str = "vector", label: str = "label", l2: float = 1e-13, max_iter: int = 100
) -> DataFrame:
    """Fit on the ``split = 'train'`` rows; per split loss, accuracy and ``n``; weights to ``out``.

    Loss and accuracy are those of :func:`modelyard.operators.metrics.classification_metrics`
    (clipped cross-entropy, arg-max accuracy).  A ``baseline`` column gives the
    cross-entropy of predicting the training class frequencies.
    """
    from modelyard.models.checkpoint import save_model
    from modelyard.operators.metrics import classification_metrics

    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train")
    model = fit_softmax_layer(train, features, label, l2, max_iter)
    save_model(softmax_layer_weights(spark, model), {"l2": l2, "max_iter": max_iter, "classes": model.numClasses}, out)
    scored = predict_probs(model, rows.select("split", label, features), features)
    metrics = classification_metrics(scored, "probs", label, "split")
    baseline = frequency_baseline(train.select(label), rows.select("split", label), label, "split")
    return metrics.join(baseline, "split")
