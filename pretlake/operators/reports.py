"""Dashboard figures computed from the marts, as Spark queries.

The marts are small (one row per bank, per channel-month or per profile), so
these roll-ups are cheap; they still run as ordinary aggregations so that
nothing is pulled to the driver before the caller asks for it. Means of means
are unweighted on purpose: each mart row weighs the same, as the dashboard
shows them. ``headline_kpis_weighted`` gives the per-offer alternative.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pretlake.functions import rules

ALL = "Tous"


def headline_kpis(bank_metrics: DataFrame) -> DataFrame:
    """One row: banks, offers, unweighted mean amount and mean rate over banks.

    The mean rate is 0 for an empty scorecard and null if no bank has a rate.
    """
    no_banks = F.count(F.lit(1)) == 0
    return bank_metrics.agg(
        F.countDistinct("partenaire_id").alias("nombre_banques"),
        F.coalesce(F.sum("nombre_propositions"), F.lit(0)).cast("long").alias("nombre_propositions"),
        F.avg("montant_moyen").alias("montant_moyen"),
        F.when(no_banks, F.lit(0.0)).otherwise(F.avg("taux_moyen_hors_assurance")).alias("taux_moyen_hors_assurance"),
    )


def headline_kpis_weighted(silver_offers: DataFrame) -> DataFrame:
    """One row: the headline figures computed over offers rather than banks."""
    return silver_offers.agg(
        F.countDistinct("partenaire_id").alias("nombre_banques"),
        F.count(F.lit(1)).alias("nombre_propositions"),
        F.avg("montant_pret_principal").alias("montant_moyen"),
        F.avg("taux_hors_assurance").alias("taux_moyen_hors_assurance"),
    )


def trailing_period(
    funnel: DataFrame, as_of: dt.date | str, days: int | None = 365, date_column: str = "mois_acquisition"
) -> DataFrame:
    """Rows whose month start is on or after midnight of ``as_of`` minus ``days``.

    The comparison is on the month start, so a month only partly inside the
    period is dropped. ``days=None`` keeps every row, null months included.
    """
    if days is None:
        return funnel
    cutoff = F.date_sub(F.lit(str(as_of)).cast("date"), days).cast("timestamp_ntz")
    return funnel.where(F.col(date_column) >= cutoff)


def funnel_totals(funnel: DataFrame) -> DataFrame:
    """One row: number of channel-month rows kept and their total conversions."""
    return funnel.agg(
        F.count(F.lit(1)).alias("total_opportunites"),
        F.coalesce(F.sum("nombre_converties"), F.lit(0)).cast("long").alias("total_converties"),
    )


def segment_filter(profiles: DataFrame, segment_age: str = ALL, segment_revenus: str = ALL, usage_bien: str = ALL) -> DataFrame:
    """Profile rows matching each chosen value; ``'Tous'`` or a missing column
    imposes no condition. A null value never equals a choice."""
    out = profiles
    for column, choice in (("segment_age", segment_age), ("segment_revenus", segment_revenus), ("usage_bien", usage_bien)):
        if choice != ALL and column in profiles.columns:
            out = out.where(F.col(column) == choice)
    return out


def _rollup(profiles: DataFrame, keys: list[str]) -> DataFrame:
    return (
        profiles.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        .groupBy(*keys)
        .agg(
            F.sum("nombre_propositions").cast("long").alias("nombre_propositions"),
            F.avg("taux_moyen_hors_assurance").alias("taux_moyen_hors_assurance"),
        )
    )


def age_rollup(profiles: DataFrame) -> DataFrame:
    return _rollup(profiles, ["segment_age"])


def income_rollup(profiles: DataFrame) -> DataFrame:
    return _rollup(profiles, ["segment_revenus"])


def project_usage_rollup(profiles: DataFrame) -> DataFrame:
    return _rollup(profiles, ["type_projet", "usage_bien"])


def segment_shares(age: DataFrame, income: DataFrame) -> DataFrame:
    """Each age and income segment's percentage of offers within its dimension.

    The window runs over at most a handful of rollup rows per dimension.
    """
    stacked = age.select(
        F.lit("segment_age").alias("dimension"), F.col("segment_age").alias("segment"), "nombre_propositions"
    ).unionByName(
        income.select(
            F.lit("segment_revenus").alias("dimension"), F.col("segment_revenus").alias("segment"), "nombre_propositions"
        )
    )
    total = F.sum("nombre_propositions").over(Window.partitionBy("dimension"))
    return stacked.withColumn("pourcentage", rules.percent(F.col("nombre_propositions"), total))


def offers_by_age_ranked(profiles: DataFrame) -> DataFrame:
    """Age segments by number of offers, largest first, ties by segment name."""
    totals = (
        profiles.where(F.col("segment_age").isNotNull())
        .groupBy("segment_age")
        .agg(F.sum("nombre_propositions").cast("long").alias("total_propositions"))
    )
    order = Window.orderBy(F.desc("total_propositions"), F.asc("segment_age"))
    return totals.withColumn("rang", F.row_number().over(order)).orderBy("rang")


def top_occupations(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` occupations with most offers, in that order (ties by name)."""
    return (
        _rollup(profiles, ["categorie_professionnelle"])
        .orderBy(F.desc("nombre_propositions"), F.asc("categorie_professionnelle"))
        .limit(k)
    )


def bank_preview(bank_metrics: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` banks by id, the null bank last."""
    return bank_metrics.orderBy(F.asc_nulls_last("partenaire_id")).limit(n)


def term_distribution(bank_metrics: DataFrame) -> DataFrame:
    """Offers per loan-term bucket over all banks, one row per bucket.

    Labels are derived from the bucket column names as the dashboard shows
    them: prefix removed, underscores as spaces, then two rewrites. An empty
    scorecard gives no rows.
    """
    buckets = ["count_duree_15ans_ou_moins", "count_duree_15_20ans", "count_duree_20_25ans", "count_duree_plus_25ans"]
    sums = (
        bank_metrics.agg(F.count(F.lit(1)).alias("_banks"), *[F.sum(c).cast("long").alias(c) for c in buckets])
        .where(F.col("_banks") > 0)
        .drop("_banks")
    )
    long = sums.unpivot([], buckets, "_bucket", "Nombre")
    label = F.replace(F.col("_bucket"), F.lit("count_duree_"), F.lit(""))
    label = F.replace(label, F.lit("_"), F.lit(" "))
    label = F.replace(label, F.lit("ou moins"), F.lit("≤ 15 ans"))
    label = F.replace(label, F.lit("plus 25ans"), F.lit("> 25 ans"))
    return long.select(label.alias("Durée"), "Nombre")


# Independent statements (DuckDB dialect) over the mart names, for tests.
HEADLINE_KPIS_SQL = """
SELECT CAST(count(DISTINCT partenaire_id) AS BIGINT) AS nombre_banques,
  CAST(coalesce(sum(nombre_propositions), 0) AS BIGINT) AS nombre_propositions,
  avg(montant_moyen) AS montant_moyen,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(taux_moyen_hors_assurance) END AS taux_moyen_hors_assurance
FROM bank_metrics
"""

HEADLINE_KPIS_WEIGHTED_SQL = """
SELECT CAST(count(DISTINCT partenaire_id) AS BIGINT) AS nombre_banques,
  CAST(count(*) AS BIGINT) AS nombre_propositions,
  avg(montant_pret_principal) AS montant_moyen,
  avg(taux_hors_assurance) AS taux_moyen_hors_assurance
FROM silver_offers
"""

ROLLUP_SQL = """
SELECT {keys}, CAST(sum(nombre_propositions) AS BIGINT) AS nombre_propositions,
  avg(taux_moyen_hors_assurance) AS taux_moyen_hors_assurance
FROM rates_by_profile WHERE {not_null} GROUP BY {keys}
"""

OFFERS_BY_AGE_RANKED_SQL = """
SELECT segment_age, CAST(sum(nombre_propositions) AS BIGINT) AS total_propositions,
  CAST(row_number() OVER (ORDER BY sum(nombre_propositions) DESC, segment_age) AS INTEGER) AS rang
FROM rates_by_profile WHERE segment_age IS NOT NULL GROUP BY segment_age ORDER BY rang
"""

TOP_OCCUPATIONS_SQL = """
SELECT categorie_professionnelle, CAST(sum(nombre_propositions) AS BIGINT) AS nombre_propositions,
  avg(taux_moyen_hors_assurance) AS taux_moyen_hors_assurance
FROM rates_by_profile WHERE categorie_professionnelle IS NOT NULL GROUP BY 1
ORDER BY nombre_propositions DESC, categorie_professionnelle LIMIT 10
"""

SEGMENT_SHARES_SQL = """
WITH stacked AS (
  SELECT 'segment_age' AS dimension, segment_age AS segment, sum(nombre_propositions) AS n
  FROM rates_by_profile WHERE segment_age IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'segment_revenus', segment_revenus, sum(nombre_propositions)
  FROM rates_by_profile WHERE segment_revenus IS NOT NULL GROUP BY 2
)
SELECT dimension, segment, CAST(n AS BIGINT) AS nombre_propositions,
  100.0 * n / nullif(sum(n) OVER (PARTITION BY dimension), 0) AS pourcentage
FROM stacked
"""

BANK_PREVIEW_SQL = "SELECT * FROM bank_metrics ORDER BY partenaire_id ASC NULLS LAST LIMIT 10"

FUNNEL_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_opportunites,
  CAST(coalesce(sum(nombre_converties), 0) AS BIGINT) AS total_converties
FROM source_performance WHERE mois_acquisition >= CAST(DATE '{as_of}' - INTERVAL {days} DAY AS TIMESTAMP)
"""

TRAILING_PERIOD_SQL = """
SELECT * FROM source_performance
WHERE mois_acquisition >= CAST(DATE '{as_of}' - INTERVAL {days} DAY AS TIMESTAMP)
"""

SEGMENT_FILTER_SQL = """
SELECT * FROM rates_by_profile WHERE {conditions}
"""
