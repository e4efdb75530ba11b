"""Analyses over the enriched tables: per-application, per-bank and per-month views.

Patterns used throughout, chosen so that a hot key (one bank or referrer with a
large share of rows) never lands whole in one task:

* aggregates run as hash aggregations with map-side partial aggregation;
* shares within a group divide by a window total computed over the already
  aggregated rows (a handful per group), never over raw rows;
* exact quantiles rank the distinct values of a group with their counts, in a
  window that streams over sorted rows, so no task keeps a group in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pretlake.functions import parsing, rules
from pretlake.functions.parsing import TOKEN_LIST


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600.0 + F.minute(ts) * 60.0 + F.date_part(F.lit("SECOND"), ts).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a fraction, for wall-clock timestamps.

    Whole days come from the calendar dates and the rest from the time of day,
    so no time zone (and no daylight-saving shift) plays any part.
    """
    days = F.datediff(end.cast("date"), start.cast("date"))
    return (days * 86400.0 + _second_of_day(end) - _second_of_day(start)) / 3600.0


def share_within(counts: DataFrame, group: list[str], count_column: str, name: str) -> DataFrame:
    """Adds 100 * count / total of the group, over aggregated rows."""
    total = F.sum(count_column).over(Window.partitionBy(*group))
    return counts.withColumn(name, rules.percent(F.col(count_column), total))


def exact_median(value: Column) -> Column:
    """Exact median by linear interpolation between order statistics.

    ``percentile`` keeps one value-to-count buffer per group, partially
    aggregated in each task, so memory follows the distinct values of a group.
    """
    return F.percentile(value, 0.5)


def ranked_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """The distinct values of each group with their row count (``_n``), the number of
    rows up to and including them (``_end``) and the rows of the group (``_all``).
    Null values are left out."""
    per_group = Window.partitionBy(*groups)
    so_far = per_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.withColumns({"_end": F.sum("_n").over(so_far), "_all": F.sum("_n").over(per_group)})


def quantile_of_counts(value: str, fraction: float) -> Column:
    """Aggregate over ``ranked_counts``: the exact quantile, interpolated linearly at
    position fraction * (rows - 1)."""
    position = (F.col("_all") - 1) * fraction

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col(value)))

    low, high = at(F.floor(position)), at(F.ceil(position))
    return low + F.max(position - F.floor(position)) * (high - low)


def application_offer_summary(silver_offers: DataFrame) -> DataFrame:
    """Number of offers and banks, range of rates and first and last offer per application.

    The sets of an application's offers and banks are small. Distinct counts
    would copy every row and shuffle the copies.
    """
    rate = F.col("taux_hors_assurance")
    return (
        silver_offers.where(F.col("opportunity_id").isNotNull())
        .groupBy("opportunity_id")
        .agg(
            F.size(F.collect_set("proposition_id")).cast("long").alias("nombre_offres"),
            F.size(F.collect_set("partenaire_id")).cast("long").alias("nombre_banques"),
            F.min(rate).alias("taux_min"),
            F.max(rate).alias("taux_max"),
            F.min("date_creation").alias("premiere_offre"),
            F.max("date_creation").alias("derniere_offre"),
        )
    )


def offers_per_application(raw_offers: DataFrame) -> DataFrame:
    """Distinct raw offer ids per application id named by the offer."""
    return (
        raw_offers.where(F.col("Opportunity__c").isNotNull())
        .groupBy(F.col("Opportunity__c").alias("_offer_app_id"))
        .agg(F.countDistinct("Id").alias("_n_offers"))
    )


def win_rate_by_offer_count(current_apps: DataFrame, raw_offers: DataFrame) -> DataFrame:
    """Conversion of current applications by number of offers received.

    ``current_apps`` is one enriched row per application id.
    """
    per_app = offers_per_application(raw_offers)
    joined = current_apps.join(per_app, current_apps["opportunity_id"] == per_app["_offer_app_id"], "left")
    grouped = joined.groupBy(F.coalesce(F.col("_n_offers"), F.lit(0)).cast("long").alias("nombre_offres")).agg(
        F.count(F.lit(1)).alias("nombre_opportunites"),
        F.count_if(F.col("is_converted") == 1).alias("nombre_converties"),
    )
    return grouped.withColumn(
        "taux_conversion", rules.percent(F.col("nombre_converties"), F.col("nombre_opportunites"))
    )


def bank_rate_by_age_segment(silver_offers: DataFrame) -> DataFrame:
    return (
        silver_offers.where(F.col("partenaire_id").isNotNull())
        .groupBy("partenaire_id", rules.age_segment(F.col("age_emprunteur")).alias("segment_age"))
        .agg(
            F.count(F.lit(1)).alias("nombre_propositions"),
            F.avg("taux_hors_assurance").alias("taux_moyen_hors_assurance"),
        )
    )


def cohort_outcomes(current_apps: DataFrame) -> DataFrame:
    phase = F.col("phase_commerciale")
    agg = current_apps.groupBy("mois_creation").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(phase == "Gagnée").alias("gagnees"),
        F.count_if(phase == "Perdue").alias("perdues"),
        F.count_if(phase.isin(rules.OPEN_PHASES)).alias("ouvertes"),
        F.count_if(phase == rules.PHASE_OTHER).alias("autres"),
    )
    closed = F.col("gagnees") + F.col("perdues") + F.col("autres")
    return agg.withColumn("taux_gain_clos", rules.percent(F.col("gagnees"), closed))


def conversion_cube(current_apps: DataFrame, segments: list[str]) -> DataFrame:
    """Conversion for every combination of ``segments``, subtotals and the grand total included.

    ``segments_choisis`` names the segments that a row tells apart, so that a missing
    value differs from a subtotal. Applications are counted once per full combination;
    the subtotals add up those counts.
    """
    counts = current_apps.groupBy(*segments).agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("is_converted") == 1).alias("_won"))
    chosen = F.array_compact(F.array(*[F.when(F.grouping(s) == 0, F.lit(s)) for s in segments]))
    cube = counts.cube(*segments).agg(
        F.array_join(chosen, ",").alias("segments_choisis"), F.sum("_all").alias("nombre_opportunites"), F.sum("_won").alias("nombre_converties")
    )
    return cube.where("nombre_opportunites > 0").select(
        "segments_choisis", *segments, "nombre_opportunites", "nombre_converties",
        rules.percent(F.col("nombre_converties"), F.col("nombre_opportunites")).alias("taux_conversion"),
    )


def bank_eligibility_mix(silver_offers: DataFrame) -> DataFrame:
    counts = silver_offers.groupBy("partenaire_id", "source_proposition", "eligibilite").agg(
        F.count(F.lit(1)).alias("nombre")
    )
    return share_within(counts, ["partenaire_id"], "nombre", "part")


def application_first_dates(bronze_apps: DataFrame) -> DataFrame:
    """Earliest non-null creation time per application id."""
    return (
        bronze_apps.where(F.col("opportunity_id").isNotNull() & F.col("date_creation").isNotNull())
        .groupBy(F.col("opportunity_id").alias("_app_id"))
        .agg(F.min("date_creation").alias("_app_date"))
    )


def bank_response_time(bronze_offers: DataFrame, bronze_apps: DataFrame) -> DataFrame:
    offers = bronze_offers.where(
        F.col("partenaire_id").isNotNull() & F.col("opportunity_id").isNotNull() & F.col("date_creation").isNotNull()
    ).distinct()
    dates = application_first_dates(bronze_apps)
    joined = offers.join(dates, offers["opportunity_id"] == dates["_app_id"], "inner").select(
        "partenaire_id", hours_between(F.col("_app_date"), F.col("date_creation")).alias("_delay")
    )
    # Delays are whole seconds, so a bank's distinct delays stay few however many offers it makes.
    return ranked_counts(joined, ["partenaire_id"], "_delay").groupBy("partenaire_id").agg(
        F.sum("_n").alias("nombre_propositions"),
        (F.sum(F.col("_delay") * F.col("_n")) / F.sum("_n")).alias("delai_moyen_heures"),
        quantile_of_counts("_delay", 0.5).alias("delai_median_heures"),
    )


def orphan_offers(bronze_offers: DataFrame, bronze_apps: DataFrame) -> DataFrame:
    ids = bronze_apps.where(F.col("opportunity_id").isNotNull()).select(F.col("opportunity_id").alias("_app_id"))
    offers = bronze_offers.where(F.col("opportunity_id").isNotNull())
    return offers.join(ids, offers["opportunity_id"] == ids["_app_id"], "left_anti").select(
        "proposition_id", "opportunity_id", "partenaire_id", "date_creation"
    )


def offer_counter_mismatch(current_raw_apps: DataFrame, raw_offers: DataFrame) -> DataFrame:
    """Applications whose own offer counter disagrees with their real offers."""
    name = "TotalProposition__c"
    counter = F.col(name)
    usable = counter.isNull() | parsing.is_null_token(name) | parsing.is_valid_number(name)
    apps = current_raw_apps.where(usable).select(
        F.col("Id").alias("opportunity_id"),
        F.when(~parsing.is_null_token(name), parsing.to_double(name)).alias("compteur"),
    )
    per_app = offers_per_application(raw_offers)
    joined = apps.join(per_app, apps["opportunity_id"] == per_app["_offer_app_id"], "left").select(
        "opportunity_id", "compteur", F.coalesce(F.col("_n_offers"), F.lit(0)).cast("long").alias("propositions_reelles")
    )
    real = F.col("propositions_reelles")
    return joined.where(
        (F.col("compteur").isNull() & (real > 0)) | (F.col("compteur") != real.cast("double"))
    )


def best_offer_per_application(silver_offers: DataFrame) -> DataFrame:
    rows = silver_offers.where(F.col("opportunity_id").isNotNull())
    teg = F.col("taux_effectif_global")
    ordering = F.when(teg.isNotNull(), F.struct(teg, F.col("proposition_id")))
    best = rows.groupBy("opportunity_id").agg(
        F.min_by(F.struct("proposition_id", "partenaire_id", "taux_effectif_global"), ordering).alias("_best"),
        F.countDistinct("proposition_id").alias("nombre_offres"),
    )
    return best.where(F.col("_best").isNotNull()).select(
        "opportunity_id",
        "_best.proposition_id",
        "_best.partenaire_id",
        "_best.taux_effectif_global",
        "nombre_offres",
    )


def offer_rate_spread(silver_offers: DataFrame) -> DataFrame:
    """Distance of each offer's rate to the best of its application, and its rank there."""
    rate = F.col("taux_hors_assurance")
    rows = silver_offers.where(F.col("opportunity_id").isNotNull() & rate.isNotNull()).distinct()
    cheapest_first = Window.partitionBy("opportunity_id").orderBy(rate)
    return rows.select(
        "proposition_id",
        "opportunity_id",
        "partenaire_id",
        "taux_hors_assurance",
        (rate - F.min(rate).over(cheapest_first)).alias("ecart"),
        F.rank().over(cheapest_first).cast("int").alias("rang"),
    )


def bank_monthly_scorecard(silver_offers: DataFrame) -> DataFrame:
    rate = F.col("taux_hors_assurance")
    return silver_offers.groupBy("partenaire_id", "mois_creation").agg(
        F.count(F.lit(1)).alias("nombre_propositions"),
        F.countDistinct("opportunity_id").alias("nombre_opportunites"),
        F.avg(rate).alias("taux_moyen_hors_assurance"),
        exact_median(rate).alias("taux_median"),
        rules.percent(F.count_if(F.col("eligibilite") == "Éligible"), F.count(F.lit(1))).alias(
            "pourcentage_eligibilite"
        ),
    )


def bank_market_share_monthly(silver_offers: DataFrame) -> DataFrame:
    counts = (
        silver_offers.where(F.col("mois_creation").isNotNull())
        .groupBy("mois_creation", "partenaire_id")
        .agg(F.count(F.lit(1)).alias("nombre_propositions"))
    )
    return share_within(counts, ["mois_creation"], "nombre_propositions", "part_de_marche")


def bank_rank_by_month(silver_offers: DataFrame) -> DataFrame:
    per_bank = (
        silver_offers.where(
            F.col("partenaire_id").isNotNull() & F.col("mois_creation").isNotNull() & F.col("taux_hors_assurance").isNotNull()
        )
        .groupBy("mois_creation", "partenaire_id")
        .agg(
            F.avg("taux_hors_assurance").alias("taux_moyen_hors_assurance"),
            F.count(F.lit(1)).alias("nombre_propositions"),
        )
    )
    # One row per bank and month here, so the window sorts at most the banks of a
    # month. Means are compared at 9 decimals so that summation-order noise in
    # the last bits does not split banks with equal means.
    rank = F.rank().over(Window.partitionBy("mois_creation").orderBy(F.round("taux_moyen_hors_assurance", 9)))
    return per_bank.select(
        "mois_creation", "partenaire_id", "taux_moyen_hors_assurance", "nombre_propositions", rank.cast("int").alias("rang")
    )


def monthly_rate_trend(silver_offers: DataFrame) -> DataFrame:
    rate = F.col("taux_hors_assurance")
    per_month = (
        silver_offers.where(F.col("mois_creation").isNotNull() & rate.isNotNull())
        .groupBy("mois_creation")
        .agg(
            F.count(F.lit(1)).alias("nombre_propositions"),
            F.avg(rate).alias("taux_moyen"),
            exact_median(rate).alias("taux_median"),
        )
    )
    # One row per calendar month: the ordered window covers a few hundred rows at most.
    previous = F.lag("taux_moyen").over(Window.orderBy("mois_creation"))
    return per_month.withColumn("variation", F.col("taux_moyen") - previous)


def time_to_first_offer(bronze_apps: DataFrame, bronze_offers: DataFrame) -> DataFrame:
    dates = application_first_dates(bronze_apps)
    first_offer = (
        bronze_offers.where(F.col("opportunity_id").isNotNull() & F.col("date_creation").isNotNull())
        .groupBy("opportunity_id")
        .agg(F.min("date_creation").alias("premiere_proposition"))
    )
    joined = first_offer.join(dates, first_offer["opportunity_id"] == dates["_app_id"], "inner")
    return joined.select(
        "opportunity_id",
        F.col("_app_date").alias("date_creation"),
        "premiere_proposition",
        hours_between(F.col("_app_date"), F.col("premiere_proposition")).alias("delai_heures"),
    )


def stage_funnel_by_origin(silver_apps: DataFrame) -> DataFrame:
    counts = silver_apps.groupBy("origine", "phase_commerciale").agg(F.count(F.lit(1)).alias("nombre"))
    return share_within(counts, ["origine"], "nombre", "part")


def web_referrer_performance(bronze_apps: DataFrame) -> DataFrame:
    """Per referrer: distinct applications, won applications, expected revenue.

    A first aggregation per (referrer, application) collapses repeated rows, so
    the frequent referrer reaches the second aggregation pre-reduced.
    """
    gain = F.col("esperance_gain_plateforme")
    per_app = (
        bronze_apps.where(F.col("web_provider_id").isNotNull())
        .groupBy("web_provider_id", "opportunity_id")
        .agg(
            F.max(F.col("etape").startswith(rules.WON_PREFIX)).alias("_won"),
            F.sum_distinct(gain).alias("_gain"),
        )
    )
    agg = per_app.groupBy("web_provider_id").agg(
        F.count("opportunity_id").alias("nombre_opportunites"),
        F.count_if(F.col("opportunity_id").isNotNull() & F.coalesce(F.col("_won"), F.lit(False))).alias(
            "nombre_converties"
        ),
        F.sum("_gain").alias("esperance_gain_total"),
    )
    return agg.select(
        "web_provider_id",
        "nombre_opportunites",
        "nombre_converties",
        rules.percent(F.col("nombre_converties"), F.col("nombre_opportunites")).alias("taux_conversion"),
        "esperance_gain_total",
    )


def web_referrer_monthly(bronze_apps: DataFrame) -> DataFrame:
    """Distinct applications and won applications per referrer and month of creation."""
    app_id = F.col("opportunity_id")
    return (
        bronze_apps.where(F.col("web_provider_id").isNotNull())
        .groupBy("web_provider_id", rules.month_start(F.col("date_creation")).alias("mois_creation"))
        .agg(
            F.countDistinct(app_id).alias("nombre_opportunites"),
            F.countDistinct(F.when(F.col("etape").startswith(rules.WON_PREFIX), app_id)).alias("nombre_converties"),
        )
    )


def final_offer_share_by_bank(current_offers: DataFrame, current_apps: DataFrame) -> DataFrame:
    """Share of each bank's offers that a won application names as its final offer.

    Both are current versions as raw text with null tokens turned into nulls.
    """
    won = F.col("StageName").startswith(rules.WON_PREFIX) & F.col("PropFinal__c").isNotNull()
    chosen = current_apps.where(won).select(F.col("PropFinal__c").alias("_chosen")).distinct()
    counts = (
        current_offers.join(chosen, F.col("Id") == F.col("_chosen"), "left")
        .groupBy(F.col("Partenaire__c").alias("partenaire_id"))
        .agg(F.count(F.lit(1)).alias("nombre_propositions"), F.count("_chosen").alias("nombre_retenues"))
    )
    return counts.withColumn("part_retenue", rules.percent(F.col("nombre_retenues"), F.col("nombre_propositions")))


def bank_head_to_head(bronze_offers: DataFrame) -> DataFrame:
    """For every two banks that quoted the same applications, how often each was cheaper.

    An application's quotes are one per bank, so its array holds as many entries
    as there are banks at most, and pairing them needs no join.
    """
    quotes = (
        bronze_offers.dropna(subset=["opportunity_id", "partenaire_id", "taux_hors_assurance"])
        .groupBy("opportunity_id", "partenaire_id")
        .agg(F.min("taux_hors_assurance").alias("rate"))
        .groupBy("opportunity_id")
        .agg(F.collect_list(F.struct("partenaire_id", "rate")).alias("quotes"))
    )
    later = F.filter("quotes", lambda other: other["partenaire_id"] > F.col("a.partenaire_id"))
    pairs = quotes.select("quotes", F.explode("quotes").alias("a")).select("a", F.explode(later).alias("b"))
    a, b = F.col("a.rate"), F.col("b.rate")
    return pairs.groupBy(F.col("a.partenaire_id").alias("banque_a"), F.col("b.partenaire_id").alias("banque_b")).agg(
        F.count(F.lit(1)).alias("nombre_communes"),
        F.count_if(a < b).alias("victoires_a"),
        F.count_if(b < a).alias("victoires_b"),
        F.count_if(a == b).alias("egalites"),
        F.avg(a - b).alias("ecart_moyen"),
    )


def offers_before_application(bronze_offers: DataFrame, bronze_apps: DataFrame) -> DataFrame:
    dates = application_first_dates(bronze_apps)
    offers = bronze_offers.where(F.col("opportunity_id").isNotNull() & F.col("date_creation").isNotNull())
    joined = offers.join(dates, offers["opportunity_id"] == dates["_app_id"], "inner")
    return joined.where(F.col("_app_date") > F.col("date_creation")).select(
        "proposition_id",
        "opportunity_id",
        F.col("date_creation").alias("date_offre"),
        F.col("_app_date").alias("date_opportunite"),
        hours_between(F.col("date_creation"), F.col("_app_date")).alias("avance_heures"),
    )


# Independent statements (DuckDB dialect) over the layer names, for tests.
_HOURS = "(epoch_us({end}) - epoch_us({start})) / 3.6e9"

APPLICATION_OFFER_SUMMARY_SQL = """
SELECT opportunity_id, CAST(count(DISTINCT proposition_id) AS BIGINT) AS nombre_offres,
  CAST(count(DISTINCT partenaire_id) AS BIGINT) AS nombre_banques,
  min(taux_hors_assurance) AS taux_min, max(taux_hors_assurance) AS taux_max,
  min(date_creation) AS premiere_offre, max(date_creation) AS derniere_offre
FROM silver_offers WHERE opportunity_id IS NOT NULL GROUP BY 1
"""

WIN_RATE_BY_OFFER_COUNT_SQL = """
WITH n AS (SELECT "Opportunity__c" AS id, count(DISTINCT "Id") AS k FROM propositions
           WHERE "Opportunity__c" IS NOT NULL GROUP BY 1),
a AS (SELECT CAST(coalesce(n.k, 0) AS BIGINT) AS nombre_offres, s.is_converted
      FROM silver_opportunities s LEFT JOIN n ON s.opportunity_id = n.id)
SELECT nombre_offres, CAST(count(*) AS BIGINT) AS nombre_opportunites,
  CAST(count_if(is_converted = 1) AS BIGINT) AS nombre_converties,
  100.0 * count_if(is_converted = 1) / count(*) AS taux_conversion
FROM a GROUP BY 1
"""

BANK_RATE_BY_AGE_SEGMENT_SQL = """
SELECT partenaire_id, coalesce(a.segment_age, 'Non défini') AS segment_age,
  CAST(count(*) AS BIGINT) AS nombre_propositions, avg(taux_hors_assurance) AS taux_moyen_hors_assurance
FROM silver_offers o
LEFT JOIN (SELECT DISTINCT age_emprunteur, segment_age FROM silver_opportunities) a USING (age_emprunteur)
WHERE partenaire_id IS NOT NULL GROUP BY ALL
"""

COHORT_OUTCOMES_SQL = """
WITH g AS (
  SELECT mois_creation, count(*) AS total, count_if(phase_commerciale = 'Gagnée') AS gagnees,
    count_if(phase_commerciale = 'Perdue') AS perdues,
    count_if(phase_commerciale IN ('Découverte', 'Qualification', 'Proposition', 'Négociation', 'Contractualisation')) AS ouvertes,
    count_if(phase_commerciale = 'Autre') AS autres
  FROM silver_opportunities GROUP BY 1
)
SELECT mois_creation, CAST(total AS BIGINT) AS total, CAST(gagnees AS BIGINT) AS gagnees,
  CAST(perdues AS BIGINT) AS perdues, CAST(ouvertes AS BIGINT) AS ouvertes, CAST(autres AS BIGINT) AS autres,
  100.0 * gagnees / nullif(gagnees + perdues + autres, 0) AS taux_gain_clos
FROM g
"""

BANK_ELIGIBILITY_MIX_SQL = """
SELECT partenaire_id, source_proposition, eligibilite, CAST(count(*) AS BIGINT) AS nombre,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY partenaire_id) AS part
FROM silver_offers GROUP BY 1, 2, 3
"""

BANK_RESPONSE_TIME_SQL = """
WITH o AS (SELECT DISTINCT * FROM bronze_offers
           WHERE partenaire_id IS NOT NULL AND opportunity_id IS NOT NULL AND date_creation IS NOT NULL),
d AS (SELECT opportunity_id, min(date_creation) AS app_date FROM bronze_opportunities
      WHERE date_creation IS NOT NULL AND opportunity_id IS NOT NULL GROUP BY 1),
j AS (SELECT o.partenaire_id, {hours} AS delai FROM o JOIN d ON o.opportunity_id = d.opportunity_id)
SELECT partenaire_id, CAST(count(*) AS BIGINT) AS nombre_propositions, avg(delai) AS delai_moyen_heures,
  quantile_cont(delai, 0.5) AS delai_median_heures
FROM j GROUP BY 1
""".replace("{hours}", _HOURS.format(start="d.app_date", end="o.date_creation"))

ORPHAN_OFFERS_SQL = """
SELECT proposition_id, opportunity_id, partenaire_id, date_creation FROM bronze_offers p
WHERE opportunity_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bronze_opportunities o WHERE o.opportunity_id = p.opportunity_id)
"""

BEST_OFFER_PER_APPLICATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM silver_offers WHERE opportunity_id IS NOT NULL),
n AS (SELECT opportunity_id, count(DISTINCT proposition_id) AS k FROM r GROUP BY 1),
b AS (SELECT opportunity_id, proposition_id, partenaire_id, taux_effectif_global,
        row_number() OVER (PARTITION BY opportunity_id ORDER BY taux_effectif_global, proposition_id) AS rn
      FROM r WHERE taux_effectif_global IS NOT NULL)
SELECT b.opportunity_id, b.proposition_id, b.partenaire_id, b.taux_effectif_global,
  CAST(n.k AS BIGINT) AS nombre_offres
FROM b JOIN n ON b.opportunity_id = n.opportunity_id WHERE rn = 1
"""

OFFER_RATE_SPREAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM silver_offers
           WHERE opportunity_id IS NOT NULL AND taux_hors_assurance IS NOT NULL)
SELECT proposition_id, opportunity_id, partenaire_id, taux_hors_assurance,
  taux_hors_assurance - min(taux_hors_assurance) OVER (PARTITION BY opportunity_id) AS ecart,
  CAST(rank() OVER (PARTITION BY opportunity_id ORDER BY taux_hors_assurance) AS INTEGER) AS rang
FROM r
"""

BANK_MONTHLY_SCORECARD_SQL = """
SELECT partenaire_id, mois_creation, CAST(count(*) AS BIGINT) AS nombre_propositions,
  CAST(count(DISTINCT opportunity_id) AS BIGINT) AS nombre_opportunites,
  avg(taux_hors_assurance) AS taux_moyen_hors_assurance,
  quantile_cont(taux_hors_assurance, 0.5) AS taux_median,
  100.0 * count_if(eligibilite = 'Éligible') / count(*) AS pourcentage_eligibilite
FROM silver_offers GROUP BY 1, 2
"""

BANK_MARKET_SHARE_MONTHLY_SQL = """
SELECT mois_creation, partenaire_id, CAST(count(*) AS BIGINT) AS nombre_propositions,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY mois_creation) AS part_de_marche
FROM silver_offers WHERE mois_creation IS NOT NULL GROUP BY 1, 2
"""

BANK_RANK_BY_MONTH_SQL = """
WITH g AS (SELECT mois_creation, partenaire_id, avg(taux_hors_assurance) AS t, count(*) AS n FROM silver_offers
           WHERE partenaire_id IS NOT NULL AND mois_creation IS NOT NULL AND taux_hors_assurance IS NOT NULL
           GROUP BY 1, 2)
SELECT mois_creation, partenaire_id, t AS taux_moyen_hors_assurance, CAST(n AS BIGINT) AS nombre_propositions,
  CAST(rank() OVER (PARTITION BY mois_creation ORDER BY round(t, 9)) AS INTEGER) AS rang
FROM g
"""

MONTHLY_RATE_TREND_SQL = """
WITH g AS (SELECT mois_creation, count(*) AS n, avg(taux_hors_assurance) AS t,
             quantile_cont(taux_hors_assurance, 0.5) AS m
           FROM silver_offers WHERE mois_creation IS NOT NULL AND taux_hors_assurance IS NOT NULL GROUP BY 1)
SELECT mois_creation, CAST(n AS BIGINT) AS nombre_propositions, t AS taux_moyen, m AS taux_median,
  t - lag(t) OVER (ORDER BY mois_creation) AS variation
FROM g
"""

TIME_TO_FIRST_OFFER_SQL = """
WITH d AS (SELECT opportunity_id, min(date_creation) AS app_date FROM bronze_opportunities
           WHERE date_creation IS NOT NULL AND opportunity_id IS NOT NULL GROUP BY 1),
f AS (SELECT opportunity_id, min(date_creation) AS first_offer FROM bronze_offers
      WHERE opportunity_id IS NOT NULL AND date_creation IS NOT NULL GROUP BY 1)
SELECT f.opportunity_id, d.app_date AS date_creation, f.first_offer AS premiere_proposition,
  {hours} AS delai_heures
FROM f JOIN d ON f.opportunity_id = d.opportunity_id
""".replace("{hours}", _HOURS.format(start="d.app_date", end="f.first_offer"))

STAGE_FUNNEL_BY_ORIGIN_SQL = """
SELECT origine, phase_commerciale, CAST(count(*) AS BIGINT) AS nombre,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY origine) AS part
FROM silver_opportunities GROUP BY 1, 2
"""

WEB_REFERRER_PERFORMANCE_SQL = """
WITH b AS (SELECT * FROM bronze_opportunities WHERE web_provider_id IS NOT NULL),
g AS (SELECT web_provider_id, count(DISTINCT opportunity_id) AS n,
        count(DISTINCT CASE WHEN etape LIKE '7-%' THEN opportunity_id END) AS w FROM b GROUP BY 1),
p AS (SELECT web_provider_id, sum(esperance_gain_plateforme) AS gain FROM
        (SELECT DISTINCT web_provider_id, opportunity_id, esperance_gain_plateforme FROM b) GROUP BY 1)
SELECT g.web_provider_id, CAST(n AS BIGINT) AS nombre_opportunites, CAST(w AS BIGINT) AS nombre_converties,
  100.0 * w / nullif(n, 0) AS taux_conversion, p.gain AS esperance_gain_total
FROM g JOIN p ON g.web_provider_id = p.web_provider_id
"""

OFFERS_BEFORE_APPLICATION_SQL = """
WITH d AS (SELECT opportunity_id, min(date_creation) AS app_date FROM bronze_opportunities
           WHERE date_creation IS NOT NULL AND opportunity_id IS NOT NULL GROUP BY 1)
SELECT p.proposition_id, p.opportunity_id, p.date_creation AS date_offre, d.app_date AS date_opportunite,
  {hours} AS avance_heures
FROM bronze_offers p JOIN d ON p.opportunity_id = d.opportunity_id
WHERE p.date_creation IS NOT NULL AND d.app_date > p.date_creation
""".replace("{hours}", _HOURS.format(start="p.date_creation", end="d.app_date"))

OFFER_COUNTER_MISMATCH_SQL = """
WITH a AS (
  SELECT "Id" AS opportunity_id,
    CASE WHEN "TotalProposition__c" IN ({tokens}) THEN NULL ELSE CAST("TotalProposition__c" AS DOUBLE) END AS compteur
  FROM current_opportunites
  WHERE "TotalProposition__c" IS NULL OR "TotalProposition__c" IN ({tokens})
     OR regexp_full_match("TotalProposition__c", '[+-]?[0-9]+(\\.[0-9]+)?')
), n AS (SELECT "Opportunity__c" AS id, count(DISTINCT "Id") AS k FROM propositions
         WHERE "Opportunity__c" IS NOT NULL GROUP BY 1),
j AS (SELECT a.opportunity_id, a.compteur, CAST(coalesce(n.k, 0) AS BIGINT) AS propositions_reelles
      FROM a LEFT JOIN n ON a.opportunity_id = n.id)
SELECT * FROM j WHERE (compteur IS NULL AND propositions_reelles > 0) OR compteur <> propositions_reelles
""".replace("{tokens}", TOKEN_LIST)

WEB_REFERRER_MONTHLY_SQL = """
SELECT web_provider_id, CAST(date_trunc('month', date_creation) AS TIMESTAMP) AS mois_creation,
  count(DISTINCT opportunity_id) AS nombre_opportunites,
  count(DISTINCT opportunity_id) FILTER (etape LIKE '7-%') AS nombre_converties
FROM bronze_opportunities WHERE web_provider_id IS NOT NULL GROUP BY ALL
"""

FINAL_OFFER_SHARE_BY_BANK_SQL = """
SELECT CASE WHEN "Partenaire__c" NOT IN ({tokens}) THEN "Partenaire__c" END AS partenaire_id,
  count(*) AS nombre_propositions,
  count(*) FILTER (retenue) AS nombre_retenues, 100.0 * count(*) FILTER (retenue) / count(*) AS part_retenue
FROM (SELECT *, "Id" IN (SELECT "PropFinal__c" FROM current_opportunites
                         WHERE "StageName" LIKE '7-%' AND "PropFinal__c" IS NOT NULL) AS retenue
      FROM current_propositions)
GROUP BY 1
""".replace("{tokens}", TOKEN_LIST)

BANK_HEAD_TO_HEAD_SQL = """
WITH q AS (SELECT opportunity_id AS o, partenaire_id AS p, min(taux_hors_assurance) AS t FROM bronze_offers
           WHERE opportunity_id IS NOT NULL AND partenaire_id IS NOT NULL AND taux_hors_assurance IS NOT NULL
           GROUP BY 1, 2)
SELECT a.p AS banque_a, b.p AS banque_b, count(*) AS nombre_communes, count(*) FILTER (a.t < b.t) AS victoires_a,
  count(*) FILTER (b.t < a.t) AS victoires_b, count(*) FILTER (a.t = b.t) AS egalites, avg(a.t - b.t) AS ecart_moyen
FROM q a JOIN q b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2
"""
