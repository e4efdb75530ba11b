"""Silver layer: row-level enrichment of applications and offers.

``silver_opportunities`` is a single projection (no shuffle). ``silver_offers``
is a many-to-one left join of offers to applications; both sides grow with the
data, so the join strategy is left to Catalyst and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pretlake import schemas
from pretlake.functions import parsing, rules


def silver_opportunities(bronze: DataFrame) -> DataFrame:
    etape = F.col("etape")
    return bronze.select(
        *schemas.SILVER_APPLICATION_KEPT,
        rules.sales_phase(etape).alias("phase_commerciale"),
        rules.total_loan(
            F.col("montant_pret_principal"),
            F.col("montant_ptz"),
            F.col("montant_pel"),
            F.col("montant_cel"),
            F.col("montant_pret_relais"),
        ).alias("montant_total_pret"),
        rules.age_segment(F.col("age_emprunteur")).alias("segment_age"),
        rules.income_segment(F.col("total_revenus")).alias("segment_revenus"),
        rules.employment_segment(F.col("contrat_travail"), F.col("categorie_professionnelle")).alias(
            "segment_emploi"
        ),
        rules.converted_flag(etape).alias("is_converted"),
        rules.has_offers_flag(F.col("total_propositions")).alias("has_propositions"),
        rules.month_start(F.col("date_creation")).alias("mois_creation"),
        rules.calendar_year(F.col("date_creation")).alias("annee_creation"),
        schemas.LOADED_AT,
    )


#: Raw fields behind the outcome of an application.
OUTCOME_FIELDS = ["Id", "StageName", *schemas.kinds(schemas.APPLICATION_COLUMNS)]


def application_outcomes(accepted: DataFrame) -> DataFrame:
    """Id, phase, won flag and month of accepted raw applications, without their other columns."""
    return accepted.select(
        F.col("Id").alias("opportunity_id"),
        rules.sales_phase(F.col("StageName")).alias("phase_commerciale"),
        rules.converted_flag(F.col("StageName")).alias("is_converted"),
        rules.month_start(parsing.to_wallclock("CreatedDate")).alias("mois_creation"),
    )


def _attributes(applications: DataFrame, key: Column) -> DataFrame:
    return applications.select(key.alias("_app_key"), *[F.col(src).alias(f"_app_{dst}") for src, dst in schemas.OFFER_APPLICATION_ATTRIBUTES])


#: Offers that one task joins at most, on average: it sorts them and their applications in memory.
OFFERS_PER_TASK = 250_000


def join_tasks(offers: int, least: int) -> int | None:
    """How many tasks share the join of so many offers, or None where the session's ``least`` shuffle partitions do."""
    needed = -(-offers // OFFERS_PER_TASK)
    return needed if needed > least else None


def _left_join(offers: DataFrame, applications: DataFrame, key: str, tasks: int | None) -> DataFrame:
    if tasks is not None:
        offers, applications = offers.repartition(tasks, key), applications.repartition(tasks, "_app_key")
    return offers.join(applications, F.col(key) == F.col("_app_key"), "left").drop("_app_key")


def _join_key(id_column: str, spread: Column) -> Column:
    return F.struct(F.col(id_column).alias("id"), F.when(F.col(id_column).isNull(), spread).otherwise(0).alias("spread"))


def offers_with_application(offers: DataFrame, applications: DataFrame, tasks: int | None = None) -> DataFrame:
    """Left equi-join bringing the application attributes onto each offer.

    Orphan offers and offers without an application id keep null attributes;
    a repeated application id multiplies its offers. Offers without an id
    match nothing, so the second part of the join key spreads them over all
    tasks instead of sending them to one. ``tasks`` is for tables that would
    outgrow the session's shuffle partitions (see :func:`join_tasks`).
    """
    keyed = offers.withColumn("_key", _join_key("opportunity_id", F.pmod(F.xxhash64("proposition_id"), F.lit(100_000)).cast("int")))
    attributes = _attributes(applications, _join_key("opportunity_id", F.lit(-1)))
    return _left_join(keyed, attributes, "_key", tasks).drop("_key")


def named_offers_with_application(offers: DataFrame, applications: DataFrame, tasks: int | None = None) -> DataFrame:
    """The same join for offers that name an application only.

    It leaves the offers partitioned by application id, so what is computed per
    application afterwards needs no further shuffle.
    """
    attributes = _attributes(applications, F.col("opportunity_id"))
    return _left_join(offers.where("opportunity_id IS NOT NULL"), attributes, "opportunity_id", tasks)


def silver_offers(offers: DataFrame, applications: DataFrame, tasks: int | None = None) -> DataFrame:
    return _enriched(offers_with_application(offers, applications, tasks))


def silver_offers_of_applications(offers: DataFrame, applications: DataFrame, tasks: int | None = None) -> DataFrame:
    """Enriched offers without those that name no application, for queries per application."""
    return _enriched(named_offers_with_application(offers, applications, tasks))


def _enriched(joined: DataFrame) -> DataFrame:
    nominal = F.col("taux_hors_assurance")
    status = F.col("etape_source")
    return joined.select(
        "proposition_id",
        "opportunity_id",
        "partenaire_id",
        *[F.col(f"_app_{dst}").alias(dst) for _, dst in schemas.OFFER_APPLICATION_ATTRIBUTES],
        "taux_hors_assurance",
        "taux_assurance",
        "duree_pret_mois",
        "etape_source",
        rules.all_in_rate(nominal, F.col("taux_assurance")).alias("taux_effectif_global"),
        rules.monthly_payment(F.col("_app_montant_pret_principal"), nominal, F.col("duree_pret_mois")).alias(
            "mensualite_approximative"
        ),
        rules.rate_band(nominal).alias("categorie_taux"),
        rules.offer_source(status).alias("source_proposition"),
        rules.offer_eligibility(status).alias("eligibilite"),
        "date_creation",
        rules.month_start(F.col("date_creation")).alias("mois_creation"),
        schemas.LOADED_AT,
    )
