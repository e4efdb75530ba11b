"""Bursts of offers, changes of price level and the conversion cube against loops over the same rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from comparison import assert_rows_equal, sf_dir

from pretlake import jobs
from pretlake.operators import analytics, bank_series

OFFERS = "partenaire_id string, date_creation timestamp_ntz, taux_hors_assurance double"


def runs(rows, pause):
    found = []
    for bank, at in sorted((b, t) for b, t, *_ in rows if b and t):
        if found and found[-1][0] == bank and at - found[-1][2] <= dt.timedelta(seconds=pause):
            found[-1][2:] = [at, found[-1][3] + 1]
        else:
            found.append([bank, at, at, 1])
    return [tuple(r) for r in found]


def test_runs_of_offers_equal_a_loop(spark):
    rng = random.Random(4)
    # Times before 1970, in a night when clocks change, repeated, and with pauses of exactly the limit.
    rows = [("edge", dt.datetime(2024, 3, 10, 1, 30) + dt.timedelta(seconds=600 * i), None) for i in range(5)]
    rows += [("edge", dt.datetime(2024, 3, 10, 2, 20, 0, 1), None), ("old", dt.datetime(1969, 12, 31, 23, 55), None), ("old", dt.datetime(1970, 1, 1, 0, 4), None)]
    rows += [(rng.choice(["a", "a", "b", None]), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randint(0, 200_000)), None) for _ in range(600)]
    rows += [("a", None, None), rows[0]]
    found = bank_series.quoting_sessions(spark.createDataFrame(rows, OFFERS), 600).collect()
    assert_rows_equal([tuple(r) for r in found], runs(rows, 600))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_of_whole_extracts(spark, folder):
    offers = jobs.current_layers(spark, sf_dir(folder)).bronze_offers.select("partenaire_id", "date_creation").collect()
    found = jobs.quoting_sessions(spark, sf_dir(folder)).collect()
    assert_rows_equal([tuple(r) for r in found], runs(offers, jobs.QUOTING_PAUSE_SECONDS))


def test_new_price_levels_are_found_and_steady_banks_left_alone(spark):
    rng = np.random.default_rng(8)
    # Made-up banks in a rising market: two change their level, one of them twice.
    steps = {"up": [(12, 0.2)], "twice": [(8, -0.25), (20, 0.3)]}
    rows = []
    for bank in [*steps, *[f"steady{i}" for i in range(20)]]:
        level = rng.normal(0, 0.2)
        for month in range(30):
            level += dict(steps.get(bank, [])).get(month, 0.0)
            day = dt.datetime(2022 + month // 12, month % 12 + 1, 15)
            rows += [(bank, day, float(r)) for r in rng.normal(2 + 0.05 * month + level, 0.2, 40)]
    rows += [("new", dt.datetime(2022, 1, 1), 3.0), ("none", dt.datetime(2022, 1, 1), None), (None, dt.datetime(2022, 1, 1), 3.0)]
    found = sorted(bank_series.rate_change_points(spark.createDataFrame(rows, OFFERS)).collect())
    assert [(r.partenaire_id, r.mois_offre) for r in found] == [
        ("twice", dt.datetime(2022, 9, 1)), ("twice", dt.datetime(2023, 9, 1)), ("up", dt.datetime(2023, 1, 1))]
    assert [r.ecart_apres - r.ecart_avant for r in found] == pytest.approx([-0.25, 0.3, 0.2], abs=0.06)


def test_level_starts_equal_a_search_over_all_splits():
    rng = np.random.default_rng(2)
    for _ in range(20):
        values, weights = rng.normal(0, 1, 8) + np.repeat([0, 3], 4), rng.uniform(0.5, 2, 8)

        def cost(cuts):
            edges = [0, *cuts, len(values)]
            parts = [(values[a:b], weights[a:b]) for a, b in zip(edges, edges[1:])]
            return sum((w * (v - np.average(v, weights=w)) ** 2).sum() for v, w in parts) + 2.0 * len(cuts)

        best = min((c for n in range(8) for c in combinations(range(1, 8), n)), key=cost)
        assert bank_series.level_starts(values, weights, 2.0) == list(best)


def test_each_level_of_the_cube_equals_its_own_grouping(spark):
    rows = [("a", "x", 1), ("a", None, 0), ("b", "x", 0), (None, None, 1), (None, "x", 0), ("a", "x", 0)]
    apps = spark.createDataFrame(rows, "age string, usage string, is_converted int")
    found = [tuple(r) for r in analytics.conversion_cube(apps, ["age", "usage"]).collect()]
    expected = []
    for chosen in [(), (0,), (1,), (0, 1)]:
        groups = {}
        for r in rows:
            groups.setdefault(tuple(r[i] if i in chosen else None for i in (0, 1)), []).append(r[2])
        expected += [(",".join(["age", "usage"][i] for i in chosen), *g, len(w), sum(w), 100.0 * sum(w) / len(w)) for g, w in groups.items()]
    assert_rows_equal(found, expected)
    assert analytics.conversion_cube(apps.limit(0), ["age", "usage"]).count() == 0
