"""Exact quantiles of counted values equal numpy's linear interpolation, including a
group holding most rows, repeated values and a single-row group."""

from __future__ import annotations

import numpy as np
import pytest

from pretlake.operators.analytics import quantile_of_counts, ranked_counts


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [("hot", float(v)) for v in rng.exponential(40.0, 3000).round(3)]
    rows += [("ties", 2.0)] * 7 + [("ties", 5.5)] * 3
    rows += [("one", -3.25), (None, 1.0), (None, 9.0), ("nulls", None), ("nulls", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    fractions = [0.25, 0.5, 0.75]
    quantiles = [quantile_of_counts("v", fraction).alias(f"q{i}") for i, fraction in enumerate(fractions, 1)]
    got = {r.g: r for r in ranked_counts(df, ["g"], "v").groupBy("g").agg(*quantiles).collect()}
    for group in ["hot", "ties", "one", None, "nulls"]:
        values = np.array([v for g, v in rows if g == group and v is not None])
        expected = np.quantile(values, fractions)
        assert [got[group].q1, got[group].q2, got[group].q3] == pytest.approx(list(expected), rel=1e-12)
