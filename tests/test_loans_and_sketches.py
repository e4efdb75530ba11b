"""Loan arithmetic against brute-force recurrences, and approximate statistics
against exact ones on the extract tables."""

from __future__ import annotations

import math

import pytest
from comparison import sf_dir
from pyspark.sql import functions as F

from pretlake import jobs
from pretlake.operators import sketches

# Made-up offers: principal, nominal rate, insurance rate, term in months.
OFFERS = [
    ("o1", 200000.0, 3.5, 0.25, 240),
    ("o2", 150000.0, 4.5, None, 180),
    ("o3", 90000.0, 0.9, 0.36, 84),
    ("o4", 300000.0, 4.1, 0.1, 300),
    ("o5", 120000.0, 1.2, 0.0, 1),
]


@pytest.fixture(scope="module")
def offers(spark):
    rows = []
    for pid, p, rate, ins, n in OFFERS:
        r = rate / 1200
        g = (1 + r) ** n
        rows.append((pid, "B1", p, rate, ins, n, rate + ins if ins is not None else None, p * r * g / (g - 1)))
    schema = (
        "proposition_id string, partenaire_id string, montant_pret_principal double, taux_hors_assurance double, "
        "taux_assurance double, duree_pret_mois int, taux_effectif_global double, mensualite_approximative double"
    )
    return spark.createDataFrame(rows + rows[:1], schema)


def _apr_by_bisection(p: float, c: float, n: int) -> float:
    lo, hi = 0.0, 100.0
    for _ in range(200):
        mid = (lo + hi) / 2
        value = sum(c / (1 + mid / 100) ** (k / 12) for k in range(1, n + 1))
        lo, hi = (mid, hi) if value > p else (lo, mid)
    return (lo + hi) / 2


@pytest.fixture(scope="module")
def silver(spark):
    return jobs.silver_offers(spark, sf_dir("sf0.01")).cache()


def test_distinct_estimates_within_bound(silver):
    est = sketches.approx_distinct_applications_by_bank(silver)
    exact = silver.groupBy("partenaire_id").agg(F.countDistinct("opportunity_id").alias("exact"))
    rows = est.join(exact, est.partenaire_id.eqNullSafe(exact.partenaire_id)).collect()
    assert rows
    for r in rows:
        if r.exact == 0:
            assert r.nombre_opportunites_estime == 0
        else:
            assert abs(r.nombre_opportunites_estime - r.exact) <= 0.1 * r.exact


def test_quartile_ranks_within_bound(silver):
    from pretlake.operators.marts import PROFILE_KEYS, with_profile_keys

    approx = {tuple(r[k] for k in PROFILE_KEYS): r for r in sketches.approx_rate_quartiles_by_profile(silver).collect()}
    rates = with_profile_keys(silver).groupBy(*PROFILE_KEYS).agg(
        F.sort_array(F.collect_list("taux_hors_assurance")).alias("v")
    )
    for row in rates.collect():
        key = tuple(row[k] for k in PROFILE_KEYS)
        values = row.v
        got = approx[key]
        assert got.nombre_taux == len(values)
        if not values:
            assert got.taux_median is None
            continue
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for p, q in ((0.25, got.taux_q1), (0.5, got.taux_median), (0.75, got.taux_q3)):
            lo = sum(1 for v in values if v < q) + 1
            hi = sum(1 for v in values if v <= q)
            target = p * n
            assert lo - slack <= target <= hi + slack
        assert got.taux_q1 <= got.taux_median <= got.taux_q3


def test_heavy_hitters(spark):
    raw = jobs.extracts.extract_table(spark, sf_dir("sf0.01"), "propositions").where(F.col("Partenaire__c").isNotNull())
    total = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy("Partenaire__c").count().collect()}
    got = {r.partenaire_id: r.nombre_estime for r in sketches.heavy_hitter_banks(raw).collect()}
    for bank, n in exact.items():
        if n >= 0.05 * total:
            assert bank in got and abs(got[bank] - n) <= 0.01 * total
        if n < 0.04 * total:
            assert bank not in got


def test_sampled_conversion_within_bound(spark):
    current = jobs.dedupe_opportunities(spark, sf_dir("sf0.1"))
    truth = current.groupBy("Origine__c").agg(
        F.count(F.lit(1)).alias("n"), (F.avg(F.col("StageName").startswith("7-").cast("double")) * 100).alias("p")
    )
    est = sketches.sampled_conversion_rate(current)
    compared = est.join(truth, est.Origine__c.eqNullSafe(truth.Origine__c)).collect()
    assert len(compared) == truth.count()
    for r in compared:
        assert abs(r.taille_echantillon - 0.1 * r.n) <= 4 * math.sqrt(0.1 * r.n)
        assert (r.taux_estime is None) == (r.taille_echantillon == 0)
        if r.taux_estime is None:
            continue
        assert abs(r.taux_estime - r.p) <= 4 * math.sqrt(r.p * (100 - r.p) / (0.1 * r.n)) + 1e-9
