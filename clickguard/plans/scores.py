"""A score for every IP, from a logistic model fitted to the analyst reviews.

The inputs of an IP are 1 and ln(1 + v) for the greatest event count, click-to-view ratio
and category count of its windows. Fixed limits split IPs in two; the score ranks them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT
from clickguard.operators.metrics import classify
from clickguard.operators.tables import current_table, replace_table
from clickguard.plans import archive, raw
from clickguard.plans.reviews import FEATURES, held_out, ip_features
from clickguard.session import materialize, read_table, work_root

INPUTS = ("one", *FEATURES)
PENALTY = 0.005


def ip_inputs(events: DataFrame) -> DataFrame:
    """The model's inputs for each IP, whether its reviews are held out, and whether a window of it is a bot."""
    logs = [F.log1p(F.coalesce(F.col(name), F.lit(0.0))).alias(name) for name in FEATURES]
    # A rule fires in some window exactly when it fires for the peak of its metric.
    peaks = ip_features(events).withColumns({"amount": F.col(FEATURES[0]), "rate": F.col(FEATURES[1]), "categories": F.col(FEATURES[2])})
    judged = classify(peaks, DEFAULT.limits, with_flags=False)
    return judged.select(
        "ip", F.lit(1.0).alias("one"), *logs, held_out(F.col("ip")).alias("held_out"), F.col("is_bot").alias("flagged")
    )


def score(weights: np.ndarray) -> Column:
    """The probability that an IP with these inputs is a bot."""
    return 1 / (1 + F.exp(-_sum(weights)))


def _sum(weights: np.ndarray) -> Column:
    return sum(F.col(name) * F.lit(float(w)) for name, w in zip(INPUTS, weights))


def fit(examples: DataFrame) -> np.ndarray:
    """Weights that minimise the mean log loss plus ``PENALTY`` times their squares.

    ``examples`` hold the inputs, ``bot`` (0 or 1) and ``copies``. The loss is strictly convex, so
    Newton steps, halved where they overshoot, reach its only minimum. Each takes one aggregate of
    fifteen sums. Without examples all weights are 0.
    """
    pairs = [(i, j) for i in range(len(INPUTS)) for j in range(i, len(INPUTS))]

    def measure(weights: np.ndarray):
        s, p, n = _sum(weights), score(weights), F.col("copies")
        loss = F.log1p(F.exp(-F.abs(s))) + F.greatest(s, F.lit(0.0)) - F.col("bot") * s
        row = examples.agg(
            F.sum(n), F.sum(n * loss),
            *[F.sum(n * (p - F.col("bot")) * F.col(name)) for name in INPUTS],
            *[F.sum(n * p * (1 - p) * F.col(INPUTS[i]) * F.col(INPUTS[j])) for i, j in pairs],
        ).first()
        if not row[0]:
            return None
        means = np.array(row[1:], dtype=float) / row[0]
        curve = np.zeros((len(INPUTS), len(INPUTS)))
        for (i, j), value in zip(pairs, means[1 + len(INPUTS):]):
            curve[i, j] = curve[j, i] = value
        slope = means[1:1 + len(INPUTS)] + 2 * PENALTY * weights
        return means[0] + PENALTY * weights @ weights, slope, curve + 2 * PENALTY * np.eye(len(INPUTS))

    weights = np.zeros(len(INPUTS))
    here = measure(weights)
    while here is not None:
        loss, slope, curve = here
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-10:
            break
        there = measure(weights - step)
        while there[0] > loss + 1e-14 and np.abs(step).max() >= 1e-10:
            step = step / 2
            there = measure(weights - step)
        weights, here = weights - step, there
    return weights


def review_examples(inputs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Decisive reviews, repeats included, with the inputs of their IPs; equal ones are counted."""
    verdict = F.lower(F.trim("verdict"))
    decisive = reviews.where(verdict.isin("bot", "human")).select("ip", (verdict == "bot").cast("int").alias("bot"))
    return decisive.join(inputs, "ip").groupBy(*INPUTS, "bot", "held_out").agg(F.count(F.lit(1)).alias("copies"))


def model_folder(spark: SparkSession) -> str:
    """Where the weights are kept, as a versioned table: the newest complete version is the model in use."""
    return f"{work_root(spark)}/ip-model"


def train(spark: SparkSession, data_dir: str, inputs: DataFrame, folder: str) -> None:
    """Fit the weights to the reviewed IPs among ``inputs`` and store them as the model in ``folder``.

    The count of held-out reviews that a score above 0.5 gets right is stored with them.
    """
    examples = materialize(review_examples(inputs, read_table(spark, data_dir, "ip_reviews")), "ip-examples")
    weights = fit(examples.where("not held_out"))
    right = (score(weights) > 0.5) == (F.col("bot") == 1)
    check = examples.where("held_out").agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("held_out_reviews"),
        F.coalesce(F.sum(F.when(right, F.col("copies")).otherwise(0)), F.lit(0)).alias("right"),
    )
    rows = spark.createDataFrame([(name, float(weight)) for name, weight in zip(INPUTS, weights)], "input string, weight double")
    replace_table(rows.crossJoin(check), folder)


def stored_weights(spark: SparkSession, folder: str) -> np.ndarray:
    """The weights of the model in ``folder``, in the order of ``INPUTS``."""
    found = {row.input: row.weight for row in current_table(spark, folder).collect()}
    return np.array([found[name] for name in INPUTS])


def score_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IP of the archive with its score, by a model fitted to the reviews that aren't held out."""
    inputs = materialize(ip_inputs(archive.archive_events(spark, data_dir)), "ip-inputs")
    train(spark, data_dir, inputs, model_folder(spark))
    return inputs.select("ip", score(stored_weights(spark, model_folder(spark))).alias("score"), "held_out")


def score_traffic(events: DataFrame, folder: str) -> DataFrame:
    """The IPs of ``events`` scored by the stored model alone, without archive or reviews."""
    weights = stored_weights(events.sparkSession, folder)
    return ip_inputs(events).select("ip", score(weights).alias("score"), "flagged")


def score_new_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IP of the raw feed scored by the model that is learned from the archive."""
    train(spark, data_dir, ip_inputs(archive.archive_events(spark, data_dir)), model_folder(spark))
    return score_traffic(raw.raw_events(spark, data_dir), model_folder(spark))
