"""The choice model on choices with known causes; rate sketches against exact ranks."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from comparison import sf_dir

from pretlake import jobs, models
from pretlake.operators import choice, sketches

CHOICES = "opportunity_id string, proposition_id string, picked boolean, rate double, waiting double, constant double"


def choices(applications, pick, seed=5):
    """Made-up offers; ``pick`` tells how much a client likes each."""
    rng = random.Random(seed)
    rows = []
    for a in range(applications):
        offers = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(rng.randint(1, 6))]
        liked = [pick(*o, rng) for o in offers]
        rows += [(f"a{a}", f"a{a}-{i}", liked[i] == max(liked), *o, 1.0) for i, o in enumerate(offers)]
    return rows


def test_the_causes_of_choices_are_found(spark):
    def pick(rate, waiting, rng):
        return -1.5 * rate + 0.7 * waiting - math.log(-math.log(rng.random()))

    features = ["rate", "waiting", "constant"]
    weights = choice.fit_choice(spark.createDataFrame(choices(6000, pick), CHOICES), features)
    assert weights == pytest.approx([-1.5, 0.7, 0.0], abs=0.12)

    later = spark.createDataFrame(choices(1500, pick, seed=6), CHOICES)
    scored = choice.choice_chances(later, features, weights).toPandas()
    several = scored[scored.groupby("opportunity_id").rate.transform("size") > 1]
    cheapest = several.loc[several.groupby("opportunity_id").rate.idxmin()].picked.mean()
    assert several[several.rang == 1].picked.mean() > cheapest + 0.03
    assert scored.groupby("opportunity_id").probabilite.sum().to_numpy() == pytest.approx(1.0)
    # Chances are right on average, not only in order.
    assert several[several.probabilite > 0.6].picked.mean() == pytest.approx(several[several.probabilite > 0.6].probabilite.mean(), abs=0.05)


def test_choices_without_doubt_or_without_rows(spark):
    always_cheapest = spark.createDataFrame(choices(200, lambda rate, waiting, rng: -rate), CHOICES)
    weights = choice.fit_choice(always_cheapest, ["rate", "waiting"])
    assert all(map(math.isfinite, weights)) and weights[0] < -5
    assert choice.fit_choice(always_cheapest.limit(0), ["rate", "waiting"]) == [0.0, 0.0]


def test_every_undecided_or_held_out_offer_gets_a_chance(spark):
    scored = models.offer_choice_model(spark, sf_dir("sf0.001")).toPandas()
    assert len(scored) == scored.proposition_id.nunique() > 0
    groups = scored.groupby("opportunity_id")
    assert groups.probabilite.sum().to_numpy() == pytest.approx(1.0)
    assert set(groups.choisie.sum(min_count=1).dropna()) == {1.0} and scored.choisie.isna().any()


@pytest.mark.parametrize("by", [["partenaire_id"], []])
def test_quartiles_of_a_year_from_monthly_sketches(spark, by):
    offers = jobs.current_layers(spark, sf_dir("sf0.1")).bronze_offers
    found = sketches.rate_quartiles_of_period(sketches.monthly_rate_sketches(offers), "2024-01-01", "2024-12-01", by).collect()
    rates = defaultdict(list)
    for o in offers.where("year(date_creation) = 2024 AND taux_hors_assurance IS NOT NULL").select("partenaire_id", "taux_hors_assurance").collect():
        rates[o.partenaire_id if by else "all"].append(o.taux_hors_assurance)
    assert len(found) == len(rates)
    for r in found:
        exact = sorted(rates[r.partenaire_id if by else "all"])
        assert r.nombre_offres == len(exact)
        for value, share in [(r.taux_q1, 0.25), (r.taux_median, 0.5), (r.taux_q3, 0.75)]:
            low, high = bisect_left(exact, value) / len(exact), bisect_right(exact, value) / len(exact)
            assert low - 0.01 <= share <= high + 0.01


def test_stored_sketches_answer_for_the_months_asked(spark):
    year = jobs.rate_quartiles_from_sketches(spark, sf_dir("sf0.001")).toPandas()
    months = [jobs.rate_quartiles_from_sketches(spark, sf_dir("sf0.001"), m, m).toPandas() for m in ("2024-05-01", "2024-06-01")]
    both = jobs.rate_quartiles_from_sketches(spark, sf_dir("sf0.001"), "2024-05-01", "2024-06-01").toPandas()
    assert 0 < both.nombre_offres.sum() == sum(m.nombre_offres.sum() for m in months) < year.nombre_offres.sum()
