"""Approximate and sampled statistics with bounded error.

* Distinct applications per bank use HyperLogLog++ (``approx_count_distinct``):
  a fixed-size, mergeable register array per group instead of a distinct set.
* Rate quartiles use Greenwald-Khanna summaries (``percentile_approx``), whose
  rank error is at most n / accuracy; 1,000 keeps it within 0.1% of the rows.
* Rates per bank and month are kept as KLL sketches, which merge: the quartiles of any
  period come from a few small rows, without reading an offer again.
* Heavy hitters use exact per-bank counts: with map-side partial aggregation
  the memory is one counter per bank in each task, less than any sketch.
* The conversion estimate runs on a Bernoulli sample (``sample``), which is
  decided row by row in every task without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretlake.functions import rules
from pretlake.operators.marts import PROFILE_KEYS, with_profile_keys

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 1000
# Rank error of about 0.3%, also after merging; a sketch takes some 10 kB at most.
SKETCH_SIZE = 1000
HEAVY_SHARE = 0.05
SAMPLE_FRACTION = 0.1


def approx_distinct_applications_by_bank(silver_offers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return silver_offers.groupBy("partenaire_id").agg(
        F.count(F.lit(1)).alias("nombre_propositions"),
        F.approx_count_distinct("opportunity_id", rsd).cast("double").alias("nombre_opportunites_estime"),
    )


def approx_rate_quartiles_by_profile(silver_offers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rate = F.col("taux_hors_assurance")
    agg = with_profile_keys(silver_offers).groupBy(*PROFILE_KEYS).agg(
        F.count(rate).alias("nombre_taux"),
        F.percentile_approx(rate, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        *PROFILE_KEYS,
        "nombre_taux",
        F.col("_q")[0].alias("taux_q1"),
        F.col("_q")[1].alias("taux_median"),
        F.col("_q")[2].alias("taux_q3"),
    )


def heavy_hitter_banks(raw_offers: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Banks holding at least ``share`` of the offers naming a bank."""
    offers = raw_offers.where(F.col("Partenaire__c").isNotNull())
    counts = offers.groupBy(F.col("Partenaire__c").alias("partenaire_id")).agg(F.count(F.lit(1)).alias("_n"))
    # The total is a scalar subquery: computed once, then used as a value.
    total = offers.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= total * share).select(
        "partenaire_id", F.col("_n").cast("double").alias("nombre_estime")
    )


def sampled_conversion_rate(current_raw_apps: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Conversion rate of each channel over a random share of its applications; null for a channel without sampled ones."""
    sampled = F.rand(seed) < fraction
    agg = current_raw_apps.withColumn("_sampled", sampled).groupBy("Origine__c").agg(
        F.count_if("_sampled").alias("taille_echantillon"),
        F.count_if(F.col("_sampled") & F.col("StageName").startswith(rules.WON_PREFIX)).alias("_won"),
    )
    return agg.select(
        "Origine__c", "taille_echantillon", rules.percent(F.col("_won"), F.col("taille_echantillon")).alias("taux_estime")
    )


def monthly_rate_sketches(offers: DataFrame) -> DataFrame:
    """One mergeable sketch of the nominal rates of each bank and month of offer.

    Offers without a rate or a date count for no month. Every task sketches its own
    offers first, so a bank with very many costs no single task more.
    """
    return (
        offers.where("taux_hors_assurance IS NOT NULL AND date_creation IS NOT NULL")
        .groupBy("partenaire_id", rules.month_start(F.col("date_creation")).alias("mois_offre"))
        .agg(F.count(F.lit(1)).alias("nombre_offres"), F.kll_sketch_agg_double("taux_hors_assurance", SKETCH_SIZE).alias("taux"))
    )


def rate_quartiles_of_period(sketches: DataFrame, first_month: str, last_month: str, by: list[str]) -> DataFrame:
    """Rate quartiles per ``by`` over the months from ``first_month`` to ``last_month`` (first days, both included)."""
    months = F.col("mois_offre").between(F.lit(first_month).cast("timestamp_ntz"), F.lit(last_month).cast("timestamp_ntz"))
    merged = sketches.where(months).groupBy(*by).agg(F.sum("nombre_offres").alias("nombre_offres"), F.kll_merge_agg_double("taux").alias("_taux"))
    quartiles = {"taux_q1": 0.25, "taux_median": 0.5, "taux_q3": 0.75}
    return merged.select(*by, "nombre_offres", *[F.kll_sketch_get_quantile_double("_taux", F.lit(q)).alias(n) for n, q in quartiles.items()])
