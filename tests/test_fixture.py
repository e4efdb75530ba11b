"""Hand-worked results on the small fixture: every rule boundary, the join
fan-out of the channel funnel, quartiles and the dashboard roll-ups."""

from __future__ import annotations

import datetime as dt

import pytest
from fixture import raw_applications, raw_offers

from pretlake import jobs
from pretlake.operators import audit, marts, quality, reports, sketches
from pretlake.plans.layers import Layers


@pytest.fixture(scope="module")
def lay(spark):
    return Layers(raw_applications(spark), raw_offers(spark), "2025-01-01 00:00:00")


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_silver_applications(lay):
    rows = by_key(lay.silver_applications, "opportunity_id")
    expect = {
        "app1": ("Gagnée", 220000.0, "Jeune", "Revenus modestes", "Stable", 1, 1),
        "app2": ("Perdue", 100000.0, "Milieu de vie", "Non défini", "Temporaire", 0, 1),
        "app3": ("Proposition", 150000.0, "Milieu de vie", "Revenus moyens", "Stable", 0, 0),
        "app4": ("Autre", 0.0, "Senior", "Revenus élevés", "Indépendant", 0, 0),
        "app5": ("Autre", 0.0, "Non défini", "Non défini", "Autre", 0, 0),
    }
    cols = ["phase_commerciale", "montant_total_pret", "segment_age", "segment_revenus", "segment_emploi",
            "is_converted", "has_propositions"]
    for app, values in expect.items():
        assert tuple(rows[app][c] for c in cols) == values, app
    assert rows["app1"]["type_projet"] == "Acquisition + travaux"
    assert rows["app2"]["age_emprunteur"] == 30
    assert rows["app4"]["age_emprunteur"] == 46
    assert rows["app2"]["mois_creation"] == dt.datetime(2024, 1, 1)
    assert rows["app3"]["mois_creation"] == dt.datetime(2024, 2, 1)
    assert rows["app1"]["date_creation"] == dt.datetime(2024, 1, 10, 9)
    assert rows["app4"]["montant_pret_principal"] is None


def test_silver_offers(lay):
    rows = by_key(lay.silver_offers, "proposition_id")
    teg = {"off1": 3.75, "off2": 4.25, "off3": None, "off4": 5.0, "off5": 0.25, "off6": None}
    payment = {"off1": 1159.92, "off2": 1055.67, "off3": 1167.23, "off4": 1147.49, "off5": None, "off6": None}
    band = {"off1": "Bas", "off2": "Moyen", "off3": "Élevé", "off4": "Moyen", "off5": "Bas", "off6": "Non défini"}
    source = {"off1": "SICM", "off2": "BPI", "off3": "Autre", "off4": "Autre", "off5": "Autre", "off6": "Autre"}
    elig = {"off1": "Éligible", "off2": "Non éligible", "off3": "Indéterminé", "off4": "Éligible",
            "off5": "Indéterminé", "off6": "Indéterminé"}
    for off, row in rows.items():
        assert row["taux_effectif_global"] == pytest.approx(teg[off]) if teg[off] is not None else row[
            "taux_effectif_global"] is None
        if payment[off] is None:
            assert row["mensualite_approximative"] is None
        else:
            assert round(row["mensualite_approximative"], 2) == payment[off]
        assert (row["categorie_taux"], row["source_proposition"], row["eligibilite"]) == (band[off], source[off], elig[off])
    assert rows["off6"]["type_projet"] is None and rows["off3"]["duree_pret_mois"] == 301


def test_bank_metrics(lay):
    rows = by_key(marts.bank_metrics(lay.silver_offers), "partenaire_id")
    b1, b2, none = rows["B1"], rows["B2"], rows[None]
    assert (b1["nombre_propositions"], b1["nombre_opportunites"]) == (3, 2)
    assert b1["taux_moyen_hors_assurance"] == pytest.approx(13 / 3)
    assert b1["taux_moyen_assurance"] == pytest.approx(0.375)
    assert b1["taux_moyen_effectif_global"] == pytest.approx(4.375)
    buckets = ["count_duree_15ans_ou_moins", "count_duree_15_20ans", "count_duree_20_25ans", "count_duree_plus_25ans"]
    assert [b1[c] for c in buckets] == [1, 1, 0, 1]
    assert [b2[c] for c in buckets] == [0, 1, 1, 0]
    assert [none[c] for c in buckets] == [0, 0, 0, 0]
    assert b1["montant_moyen"] == pytest.approx(550000 / 3)
    assert b1["pourcentage_eligibilite"] == pytest.approx(200 / 3)
    assert b2["taux_moyen_hors_assurance"] == pytest.approx(2.0)
    assert b2["montant_moyen"] == pytest.approx(175000)
    assert b2["pourcentage_eligibilite"] == 0
    assert none["nombre_propositions"] == 1 and none["taux_moyen_hors_assurance"] is None
    assert b1["taux_moyen_fonctionnaire"] == pytest.approx(4.5)
    assert b1["taux_moyen_residence_principale"] == pytest.approx(4.25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The extracts of the fixture as jobs read them."""
    root = str(tmp_path_factory.mktemp("extracts"))
    raw_applications(spark).write.parquet(f"{root}/opportunites.parquet")
    raw_offers(spark).write.parquet(f"{root}/propositions.parquet")
    return root


LOADED = "2025-01-01 00:00:00"
MEASURES = {
    "bank_amount_stats": ("B1", (150000.0, 200000.0, 550000 / 3)),
    "bank_activity_span": ("B1", (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 4))),
    "bank_volumes": ("B2", (2, 2)),
    "bank_eligibility_share": ("B1", (200 / 3,)),
    "segment_conversion": ("Temporaire", (1, 0, 0.0)),
    "segment_offer_coverage": ("Temporaire", (1, 100.0)),
    "segment_value": ("Temporaire", (None, 100000.0, 400.0, None)),
    "segment_freshness": ("Temporaire", (LOADED,)),
}


@pytest.mark.parametrize("name", MEASURES)
def test_measure_groups(spark, folder, name):
    key, expected = MEASURES[name]
    row = next(tuple(r) for r in getattr(jobs, name)(spark, folder).collect() if key in tuple(r))
    found = row[-len(jobs.MEASURE_GROUPS[name][2]) :][: len(expected)]
    for value, want in zip(found, expected, strict=True):
        assert value == (pytest.approx(want) if isinstance(want, float) else want)


def test_conversion_by_segment(spark):
    """Two groups of made-up applications: one with nulls in every measure, one without a win."""
    keys = (dt.datetime(2024, 5, 1), 2024, "Web", "Jeune", "Revenus moyens", "Stable", "Acquisition", "Résidence principale")
    other = (None, None, None, "Senior", "Non défini", "Autre", None, None)
    rows = [(*keys, 1, 1, 100000.0, 500.0, LOADED), (*keys, 1, 0, None, None, LOADED), (*keys, 0, 1, 300000.0, 200.0, "2025-01-03 00:00:00")]
    rows += [(*other, 0, 0, 80000.0, None, LOADED), (*other, 0, 0, None, None, LOADED)]
    kinds = "mois_creation timestamp_ntz, annee_creation int, origine string, segment_age string, segment_revenus string, segment_emploi string, type_projet string, usage_bien string"
    kinds += ", is_converted int, has_propositions int, montant_total_pret double, esperance_gain_plateforme double, _loaded_at string"
    found = {r.segment_age: tuple(r)[8:] for r in marts.conversion_by_segment(spark.createDataFrame(rows, kinds)).collect()}
    assert found["Jeune"] == (3, 2, pytest.approx(200 / 3), 2, pytest.approx(200 / 3), 100000.0, 200000.0, 700.0, 500.0, "2025-01-03 00:00:00")
    assert found["Senior"] == (2, 0, 0.0, 0, 0.0, None, 80000.0, None, None, LOADED)
    assert len(found) == 2


def test_source_performance_keeps_offer_weighting(lay):
    rows = {(r.origine, r.mois_acquisition): r for r in marts.source_performance(
        lay.silver_applications, lay.silver_offers).collect()}
    web = rows[("Web", dt.datetime(2024, 1, 1))]
    assert (web.nombre_opportunites, web.nombre_converties, web.taux_conversion) == (2, 3, 150.0)
    assert web.opportunites_avec_propositions == 1 and web.ratio_propositions_par_opportunite == 1.5
    assert (web.montant_moyen_pret, web.esperance_gain_total, web.gain_realise) == (190000.0, 3400.0, 3000.0)
    assert web.esperance_gain_moyen_par_opportunite == 1700.0
    agence = rows[("Agence", dt.datetime(2024, 2, 1))]
    assert (agence.nombre_opportunites, agence.nombre_converties, agence.ratio_propositions_par_opportunite) == (2, 0, 1.0)
    assert (agence.montant_moyen_pret, agence.esperance_gain_total) == (100000.0, 1200.0)
    empty = rows[(None, None)]
    assert (empty.nombre_opportunites, empty.esperance_gain_total, empty.gain_realise) == (1, None, 0.0)


def test_source_performance_per_application(lay):
    rows = {(r.origine, r.mois_acquisition): r for r in marts.source_performance_per_application(
        lay.silver_applications, lay.silver_offers).collect()}
    web = rows[("Web", dt.datetime(2024, 1, 1))]
    assert (web.nombre_converties, web.taux_conversion, web.ratio_propositions_par_opportunite) == (1, 50.0, 1.5)
    assert (web.montant_moyen_pret, web.esperance_gain_total, web.gain_realise) == (160000.0, 1400.0, 1000.0)


def test_rates_by_profile_quartiles(lay):
    rows = marts.rates_by_profile(lay.silver_offers).collect()
    app1 = [r for r in rows if r.segment_endettement == "Faible endettement"][0]
    assert (app1.taux_q1, app1.taux_median, app1.taux_q3) == (3.75, 4.0, 4.5)
    assert (app1.nombre_propositions, app1.nombre_opportunites, app1.nombre_banques) == (3, 1, 2)
    app3 = [r for r in rows if r.segment_endettement == "Endettement moyen"][0]
    assert (app3.taux_q1, app3.taux_median, app3.taux_q3) == (1.125, 2.25, 3.375)
    orphan = [r for r in rows if r.categorie_professionnelle is None][0]
    assert orphan.taux_median is None and orphan.nombre_banques == 0 and orphan.segment_age == "Non défini"
    assert sum(r.nombre_propositions for r in rows) == 6


def test_reports(lay):
    banks = marts.bank_metrics(lay.silver_offers)
    kpi = reports.headline_kpis(banks).first()
    assert (kpi.nombre_banques, kpi.nombre_propositions) == (2, 6)
    assert kpi.montant_moyen == pytest.approx(179166.6667)
    assert kpi.taux_moyen_hors_assurance == pytest.approx(19 / 6)
    weighted = reports.headline_kpis_weighted(lay.silver_offers).first()
    assert weighted.taux_moyen_hors_assurance == pytest.approx(3.4)
    funnel = marts.source_performance(lay.silver_applications, lay.silver_offers)
    totals = reports.funnel_totals(reports.trailing_period(funnel, "2024-02-20", None)).first()
    assert (totals.total_opportunites, totals.total_converties) == (3, 3)
    kept = reports.trailing_period(funnel, "2024-02-20", 30).collect()
    assert [r.mois_acquisition for r in kept] == [dt.datetime(2024, 2, 1)]
    terms = {r["Durée"]: r["Nombre"] for r in reports.term_distribution(banks).collect()}
    assert terms == {"15ans ≤ 15 ans": 1, "15 20ans": 2, "20 25ans": 1, "> 25 ans": 1}
    profiles = marts.rates_by_profile(lay.silver_offers)
    ranked = [(r.segment_age, r.total_propositions, r.rang) for r in reports.offers_by_age_ranked(profiles).collect()]
    assert ranked == [("Jeune", 3, 1), ("Milieu de vie", 2, 2), ("Non défini", 1, 3)]
    top = [(r.categorie_professionnelle, r.nombre_propositions) for r in reports.top_occupations(profiles).collect()]
    assert top == [("Salarié du privé", 3), ("Fonctionnaire", 2)]
    shares = {(r.dimension, r.segment): r.pourcentage for r in reports.segment_shares(
        reports.age_rollup(profiles), reports.income_rollup(profiles)).collect()}
    assert shares[("segment_age", "Jeune")] == pytest.approx(50.0)
    filtered = reports.segment_filter(profiles, segment_age="Jeune")
    assert filtered.count() == 1
    assert reports.segment_filter(profiles).count() == profiles.count()


def test_empty_scorecard_reports(spark, lay):
    empty = marts.bank_metrics(lay.silver_offers).limit(0)
    kpi = reports.headline_kpis(empty).first()
    assert (kpi.nombre_banques, kpi.nombre_propositions, kpi.montant_moyen, kpi.taux_moyen_hors_assurance) == (
        0, 0, None, 0.0)
    assert reports.term_distribution(empty).count() == 0


def test_headline_rate_without_rated_banks(lay):
    banks = marts.bank_metrics(lay.silver_offers).where("partenaire_id IS NULL")
    assert tuple(reports.headline_kpis(banks).first()) == (0, 1, None, None)


def test_profile_of_an_empty_extract(spark):
    profile = audit.column_profile(raw_applications(spark).limit(0)).collect()
    assert len(profile) == len(raw_applications(spark).columns)
    assert {tuple(r)[1:] for r in profile} == {(0, 0, 0, 0, 0, None)}


def test_sampled_rate_keeps_channels_without_sampled_rows(spark):
    rows = [("Web", "7-Gagnée")] * 2000 + [("Web", "6-Perdue")] * 2000 + [(f"rare {n}", "7-Gagnée") for n in range(30)]
    found = {r.Origine__c: r for r in sketches.sampled_conversion_rate(spark.createDataFrame(rows, "Origine__c string, StageName string")).collect()}
    assert len(found) == 31
    assert abs(found["Web"].taux_estime - 50) < 10 and abs(found["Web"].taille_echantillon - 400) < 80
    assert {r.taux_estime for name, r in found.items() if name != "Web"} <= {None, 100.0}


def test_declared_checks_pass_and_catch_damage(lay):
    banks = marts.bank_metrics(lay.silver_offers)
    results = quality.quality_checks(lay.silver_applications, banks).collect()
    assert len(results) == 8 and all(r.passed for r in results)
    from pyspark.sql import functions as F

    damaged = lay.silver_applications.withColumn(
        "segment_age", F.when(F.col("opportunity_id") == "app1", F.lit("Inconnu")).otherwise(F.col("segment_age"))
    ).withColumn("is_converted", F.when(F.col("opportunity_id") == "app2", F.lit(2)).otherwise(F.col("is_converted")))
    doubled = banks.unionByName(banks.where(F.col("partenaire_id") == "B1"))
    found = {(r.column_name, r.check_name): r.violations for r in quality.quality_checks(damaged, doubled).collect()}
    assert found[("segment_age", "accepted_values")] == 1
    assert found[("is_converted", "accepted_values")] == 1
    assert found[("partenaire_id", "unique")] == 1
    assert found[("montant_total_pret", "not_null")] == 0
