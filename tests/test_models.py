"""Held-out quality of the learned scores."""

from __future__ import annotations

from comparison import sf_dir
from pyspark.sql import functions as F

from pretlake import jobs, models


def test_rates_of_later_offers_are_predicted(spark):
    folder = sf_dir("sf0.01")
    predicted = models.offer_rate_model(spark, folder)
    value = next(c for c, kind in predicted.dtypes if kind == "double")
    quoted = jobs.layers(spark, folder).silver_offers.select("proposition_id", "taux_hors_assurance").distinct()
    error = F.avg(F.abs(F.col(value) - F.col("quoted"))).alias("error")
    found = predicted.select("proposition_id", value).join(quoted.withColumnRenamed("taux_hors_assurance", "quoted"), "proposition_id").agg(error, F.count("*").alias("n")).first()
    assert found.n > 100 and found.error <= 0.25


def test_each_bank_has_one_cluster(spark):
    banks = [r.partenaire_id for r in models.bank_rate_clusters(spark, sf_dir("sf0.01")).collect()]
    assert banks and len(banks) == len(set(banks))


def test_won_applications_score_higher(spark):
    """Chance that a won application scores above a lost one, over the held-out months."""
    folder = sf_dir("sf0.01")
    current = jobs.dedupe_opportunities(spark, folder, ["Id", "StageName"])
    stages = current.select(F.col("Id").alias("opportunity_id"), F.col("StageName").startswith("7-").alias("won"))
    scored = models.conversion_propensity(spark, folder).join(stages, "opportunity_id").toPandas()
    ranks, wins = scored.probabilite.rank(), scored.won.sum()
    losses = len(scored) - wins
    assert wins > 30 and losses > 30 and scored.probabilite.between(0, 1).all()
    assert (ranks[scored.won].sum() - wins * (wins + 1) / 2) / (wins * losses) >= 0.62


def test_rates_are_joined_to_applications_once(spark):
    """What is learned and returned starts from stored rows, not from the extracts again."""
    for model in (models.bank_rate_clusters, models.offer_rate_model):
        read = model(spark, sf_dir("sf0.001")).inputFiles()
        assert read and not [f for f in read if "propositions.parquet" in f], model.__name__
