"""Gold layer: the four marts over the silver tables.

All are plain hash aggregations with map-side partial aggregation, so a hot
group key (one bank holding a large share of offers) is pre-aggregated in
every task before the shuffle. Null group keys form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pretlake import schemas
from pretlake.functions import rules


def _avg_where(cond: Column, value: Column) -> Column:
    return F.avg(F.when(cond, value))


def bank_metrics(silver_offers: DataFrame) -> DataFrame:
    """Scorecard per lending bank."""
    rate = F.col("taux_hors_assurance")
    term = F.col("duree_pret_mois")
    amount = F.col("montant_pret_principal")
    occupation = F.col("categorie_professionnelle")
    return silver_offers.groupBy("partenaire_id").agg(
        F.count(F.lit(1)).alias("nombre_propositions"),
        F.countDistinct("opportunity_id").alias("nombre_opportunites"),
        F.avg(rate).alias("taux_moyen_hors_assurance"),
        F.avg("taux_assurance").alias("taux_moyen_assurance"),
        F.avg("taux_effectif_global").alias("taux_moyen_effectif_global"),
        _avg_where(F.col("usage_bien") == "Résidence principale", rate).alias("taux_moyen_residence_principale"),
        _avg_where(F.col("usage_bien") == "Investissement locatif", rate).alias(
            "taux_moyen_investissement_locatif"
        ),
        _avg_where(occupation == "Salarié du privé", rate).alias("taux_moyen_salarie_prive"),
        _avg_where(occupation.contains("onctionnaire"), rate).alias("taux_moyen_fonctionnaire"),
        F.count_if(term <= 180).alias("count_duree_15ans_ou_moins"),
        F.count_if(term.between(181, 240)).alias("count_duree_15_20ans"),
        F.count_if(term.between(241, 300)).alias("count_duree_20_25ans"),
        F.count_if(term > 300).alias("count_duree_plus_25ans"),
        F.min(amount).alias("montant_min"),
        F.max(amount).alias("montant_max"),
        F.avg(amount).alias("montant_moyen"),
        rules.percent(F.count_if(F.col("eligibilite") == "Éligible"), F.count(F.lit(1))).alias(
            "pourcentage_eligibilite"
        ),
        F.min("date_creation").alias("premiere_proposition"),
        F.max("date_creation").alias("derniere_proposition"),
        rules.latest_load_time(F.col(schemas.LOADED_AT)).alias("derniere_mise_a_jour"),
    )


def applications_with_offers(silver_apps: DataFrame, silver_offers: DataFrame) -> DataFrame:
    """Left join of applications to their offers: an application appears once
    per matching offer, and at least once."""
    offers = silver_offers.select(F.col("opportunity_id").alias("_offer_app_id"), "proposition_id")
    return silver_apps.join(offers, silver_apps["opportunity_id"] == offers["_offer_app_id"], "left")


def _funnel(joined: DataFrame) -> DataFrame:
    """Funnel per channel and month over applications joined to their offers
    (``proposition_id``, null without one). Measures of applications weigh once per row."""
    n = F.col("nombre_opportunites")
    app_id = F.col("opportunity_id")
    gain = F.col("esperance_gain_plateforme")
    grouped = joined.groupBy("origine", F.col("mois_creation").alias("mois_acquisition")).agg(
        F.countDistinct(app_id).alias("nombre_opportunites"),
        F.sum("is_converted").cast("long").alias("nombre_converties"),
        F.countDistinct(F.when(F.col("proposition_id").isNotNull(), app_id)).alias("opportunites_avec_propositions"),
        F.countDistinct("proposition_id").alias("_offers"),
        F.avg("montant_total_pret").alias("montant_moyen_pret"),
        F.sum(gain).alias("esperance_gain_total"),
        F.sum(F.when(F.col("is_converted") == 1, F.coalesce(gain, F.lit(0.0))).otherwise(F.lit(0.0))).alias("gain_realise"),
        rules.latest_load_time(F.col(schemas.LOADED_AT)).alias("derniere_mise_a_jour"),
    )
    return grouped.select(
        "origine",
        "mois_acquisition",
        "nombre_opportunites",
        "nombre_converties",
        rules.percent(F.col("nombre_converties"), n).alias("taux_conversion"),
        "opportunites_avec_propositions",
        rules.percent(F.col("opportunites_avec_propositions"), n).alias("taux_generation_propositions"),
        F.try_divide(F.col("_offers").cast("double"), n.cast("double")).alias("ratio_propositions_par_opportunite"),
        "montant_moyen_pret",
        "esperance_gain_total",
        F.try_divide(F.col("esperance_gain_total"), n.cast("double")).alias("esperance_gain_moyen_par_opportunite"),
        "gain_realise",
        "derniere_mise_a_jour",
    )


def source_performance(silver_apps: DataFrame, silver_offers: DataFrame) -> DataFrame:
    """Funnel per channel and application month over applications joined to
    their offers; won applications weigh once per offer, as the funnel is
    reported (see ``source_performance_per_application`` for one weight per
    application)."""
    return _funnel(applications_with_offers(silver_apps, silver_offers))


def source_performance_per_application(silver_apps: DataFrame, silver_offers: DataFrame) -> DataFrame:
    """The same funnel with each application row counted once.

    The applications are taken twice: as they are, without offers, and as bare
    ids with their distinct offers, which add to the distinct counts alone.
    """
    measures = ["is_converted", "montant_total_pret", "esperance_gain_plateforme"]
    offers = silver_offers.where(F.col("opportunity_id").isNotNull()).select("opportunity_id", "proposition_id").distinct()
    ids = silver_apps.select("origine", "mois_creation", "opportunity_id").distinct()
    with_offers = ids.join(offers, "opportunity_id").select(*ids.columns, "proposition_id")
    return _funnel(silver_apps.select(*ids.columns, *measures, schemas.LOADED_AT).unionByName(with_offers, allowMissingColumns=True))


CONVERSION_KEYS = [
    "mois_creation", "annee_creation", "origine", "segment_age", "segment_revenus", "segment_emploi",
    "type_projet", "usage_bien",
]


def conversion_by_segment(silver_apps: DataFrame) -> DataFrame:
    won = F.col("is_converted") == 1
    rows = F.count(F.lit(1))
    agg = silver_apps.groupBy(*CONVERSION_KEYS).agg(
        rows.alias("total_opportunites"),
        F.sum("is_converted").cast("long").alias("nombre_converties"),
        F.sum("has_propositions").cast("long").alias("nombre_avec_propositions"),
        _avg_where(won, F.col("montant_total_pret")).alias("montant_moyen_converties"),
        F.avg("montant_total_pret").alias("montant_moyen_global"),
        F.sum("esperance_gain_plateforme").alias("esperance_gain_total"),
        _avg_where(won, F.col("esperance_gain_plateforme")).alias("esperance_gain_moyen_opportunites_converties"),
        rules.latest_load_time(F.col(schemas.LOADED_AT)).alias("derniere_mise_a_jour"),
    )
    return agg.select(
        *CONVERSION_KEYS,
        "total_opportunites",
        "nombre_converties",
        rules.percent(F.col("nombre_converties"), F.col("total_opportunites")).alias("taux_conversion"),
        "nombre_avec_propositions",
        rules.percent(F.col("nombre_avec_propositions"), F.col("total_opportunites")).alias(
            "taux_generation_propositions"
        ),
        "montant_moyen_converties",
        "montant_moyen_global",
        "esperance_gain_total",
        "esperance_gain_moyen_opportunites_converties",
        "derniere_mise_a_jour",
    )


PROFILE_KEYS = [
    "categorie_professionnelle", "contrat_travail", "segment_age", "segment_revenus", "segment_endettement",
    "type_projet", "usage_bien",
]


def with_profile_keys(silver_offers: DataFrame) -> DataFrame:
    """Adds the borrower-profile segments computed from each offer's application columns."""
    return silver_offers.withColumns(
        {
            "segment_age": rules.age_segment(F.col("age_emprunteur")),
            "segment_revenus": rules.income_segment(F.col("total_revenus")),
            "segment_endettement": rules.debt_segment(F.col("taux_endettement")),
        }
    )


def rates_by_profile(silver_offers: DataFrame) -> DataFrame:
    """Nominal-rate distribution per borrower profile.

    Offers are first counted per profile and rate, and applications and banks
    listed once per profile, by one aggregation over plain numbers. The exact
    quartiles then come from the counted rates: beside a distinct count they
    would be built for every application and merged.
    """
    part = F.col("_part")
    quoted = part == "rate"
    insurance = F.when(quoted, F.col("taux_assurance"))
    counted = (
        with_profile_keys(silver_offers)
        .withColumn("_part", F.explode(F.array(F.lit("rate"), F.lit("application"), F.lit("bank"))))
        .groupBy(
            *PROFILE_KEYS,
            F.when(quoted, F.col("taux_hors_assurance")).alias("_rate"),
            F.when(part == "application", F.col("opportunity_id")).alias("_application"),
            F.when(part == "bank", F.col("partenaire_id")).alias("_bank"),
        )
        .agg(
            F.count_if(quoted).alias("_offers"),
            F.sum(insurance).alias("_insurance_sum"),
            F.count(insurance).alias("_insured"),
            F.max("date_creation").alias("_last"),
            F.max(rules.load_time_key(F.col(schemas.LOADED_AT))).alias("_loaded"),
        )
    )
    rate, offers = F.col("_rate"), F.col("_offers")
    agg = counted.groupBy(*PROFILE_KEYS).agg(
        F.try_divide(F.sum(rate * offers), F.sum(F.when(rate.isNotNull(), offers))).alias("taux_moyen_hors_assurance"),
        F.min(rate).alias("taux_min_hors_assurance"),
        F.max(rate).alias("taux_max_hors_assurance"),
        F.percentile(rate, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), offers).alias("_q"),
        F.try_divide(F.sum("_insurance_sum"), F.sum("_insured")).alias("taux_moyen_assurance"),
        F.sum(offers).alias("nombre_propositions"),
        F.count("_application").alias("nombre_opportunites"),
        F.count("_bank").alias("nombre_banques"),
        F.max("_last").alias("derniere_date_proposition"),
        rules.load_time_text(F.max("_loaded")).alias("derniere_mise_a_jour"),
    )
    return agg.select(
        *PROFILE_KEYS,
        "taux_moyen_hors_assurance",
        "taux_min_hors_assurance",
        "taux_max_hors_assurance",
        F.col("_q")[0].alias("taux_q1"),
        F.col("_q")[1].alias("taux_median"),
        F.col("_q")[2].alias("taux_q3"),
        "taux_moyen_assurance",
        "nombre_propositions",
        "nombre_opportunites",
        "nombre_banques",
        "derniere_date_proposition",
        "derniere_mise_a_jour",
    )
