"""The IP model against a plain gradient descent, and its use on the archive."""

import numpy as np
from pyspark.sql import functions as F

from clickguard.plans import raw, scores


def test_fit_finds_the_minimum(spark):
    rng = np.random.default_rng(5)
    x = np.hstack([np.ones((200, 1)), rng.uniform(0, 4, (200, 3))])
    y = (x @ [-3, 1, 0.5, 0.2] + rng.normal(0, 1, 200) > 0).astype(int)
    rows = [(*map(float, r), int(b), 1) for r, b in zip(x, y)]
    types = ", ".join(f"{name} double" for name in scores.INPUTS)
    got = scores.fit(spark.createDataFrame(rows, f"{types}, bot int, copies long"))
    w = np.zeros(4)
    for _ in range(60_000):
        w -= 0.1 * (x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + 2 * scores.PENALTY * w)
    assert np.allclose(got, w, atol=1e-6)


def test_without_examples_nothing_is_known(spark):
    types = ", ".join(f"{name} double" for name in scores.INPUTS)
    assert not scores.fit(spark.createDataFrame([], f"{types}, bot int, copies long")).any()


def test_every_ip_has_a_score(spark, odd_dir):
    out = scores.score_ips(spark, odd_dir)
    assert out.where("score is null or score < 0 or score > 1 or held_out is null").count() == 0
    assert out.count() == out.select("ip").distinct().count() > 0


def test_new_traffic_is_scored_by_the_stored_model(spark, odd_dir):
    out = {row.ip: row for row in scores.score_new_traffic(spark, odd_dir).collect()}
    windows = raw.raw_window_verdicts(spark, odd_dir).groupBy("ip").agg(
        *[F.max(name).alias(name) for name in ("amount", "rate", "categories")], F.bool_or("is_bot").alias("flagged")
    ).collect()
    assert len(windows) == len(out) > 0
    weights = scores.stored_weights(spark, scores.model_folder(spark))
    for row in windows:
        inputs = [1.0, *[np.log1p(row[name] or 0) for name in ("amount", "rate", "categories")]]
        assert np.isclose(out[row.ip].score, 1 / (1 + np.exp(-np.dot(weights, inputs)))) and out[row.ip].flagged == row.flagged
