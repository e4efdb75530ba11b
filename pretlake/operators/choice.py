"""Which of several offers a client picks: a conditional logit model, fitted in Spark.

The chance that an offer is picked is exp(score) over the sum of exp(score) of all
offers to the same application, its score being a weighted sum of features. Only
differences between an application's offers matter, never what they share.

Each Newton step is one grouped aggregation: sums per application, then over all
applications. The rows stay partitioned by application between steps, and only the
totals (one number per pair of features) reach Spark's driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative weight of the penalty that keeps a feature without any variation at 0.
PENALTY = 1e-6


def _with_odds(offers: DataFrame, features: list[str], weights: list[float]) -> DataFrame:
    """Adds ``_score`` and ``_odds``, the exponential of its distance to the application's best score (so none overflows)."""
    score = F.lit(0.0)
    for feature, weight in zip(features, weights, strict=True):
        score = score + F.col(feature) * float(weight)
    return offers.withColumn("_score", score).withColumn("_odds", F.exp(F.col("_score") - F.max("_score").over(Window.partitionBy("opportunity_id"))))


def fit_choice(offers: DataFrame, features: list[str], steps: int = 20) -> list[float]:
    """Weights of ``features`` under which the picked offers are most likely.

    ``offers`` holds ``opportunity_id``, ``picked`` (one true per application) and
    the features as doubles without nulls. All weights are 0 without any offer.
    """
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
    rows = offers.select("opportunity_id", "picked", *features).repartition("opportunity_id").persist()
    weights = np.zeros(len(features))
    try:
        for _ in range(steps):
            sums = _with_odds(rows, features, weights.tolist()).groupBy("opportunity_id").agg(
                F.sum("_odds").alias("all"),
                *[F.sum(F.when(F.col("picked"), F.col(f))).alias(f"picked{i}") for i, f in enumerate(features)],
                *[F.sum(F.col("_odds") * F.col(f)).alias(f"mean{i}") for i, f in enumerate(features)],
                *[F.sum(F.col("_odds") * F.col(features[i]) * F.col(features[j])).alias(f"square{i}_{j}") for i, j in pairs],
            )
            mean = [F.col(f"mean{i}") / F.col("all") for i in range(len(features))]
            total = sums.agg(
                F.count(F.lit(1)),
                *[F.sum(F.col(f"picked{i}") - mean[i]) for i in range(len(features))],
                *[F.sum(F.col(f"square{i}_{j}") / F.col("all") - mean[i] * mean[j]) for i, j in pairs],
            ).first()
            if not total[0]:
                break
            penalty = PENALTY * total[0]
            slope = np.array(total[1 : 1 + len(features)]) - penalty * weights
            curve = np.zeros((len(features), len(features)))
            for (i, j), value in zip(pairs, total[1 + len(features) :], strict=True):
                curve[i, j] = curve[j, i] = value
            step = np.linalg.solve(curve + penalty * np.eye(len(features)), slope)
            weights = weights + step
            if np.abs(step).max() < 1e-6:
                break
    finally:
        rows.unpersist()
    return weights.tolist()


def choice_chances(offers: DataFrame, features: list[str], weights: list[float]) -> DataFrame:
    """Each offer's chance to be picked (``probabilite``) and its place among those to the same application (``rang``)."""
    application = Window.partitionBy("opportunity_id")
    return _with_odds(offers, features, weights).select(
        *offers.columns,
        (F.col("_odds") / F.sum("_odds").over(application)).alias("probabilite"),
        F.row_number().over(application.orderBy(F.desc("_score"), "proposition_id")).alias("rang"),
    )
