"""Ready-to-run jobs: each takes a Spark session and the folder holding the
extract tables (``opportunites``, ``propositions``, ``opportunites_maj`` as
Parquet) and returns the result as a lazy DataFrame.

Every job reads the whole extracts and lets Spark derive everything else from
them. Jobs that store tables write them under the session's checkpoint
directory (or the SQL warehouse directory when none is set).

Each ``*_STATEMENT`` constant states the same result as one SQL statement
(DuckDB dialect) over the extracts, the layers and the marts, each under the
name of its job; used by the tests.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretlake import schemas
from pretlake.functions import parsing
from pretlake.functions.rules import PROPERTY_USES
from pretlake.operators import (
    advice,
    analytics,
    audit,
    bank_series,
    lifecycles,
    loans,
    marts,
    publication,
    quality,
    reports,
    silver,
    sketches,
    validate,
    versions,
)
from pretlake.plans import dashboard, refresh
from pretlake.plans.layers import DEFAULT_LOAD_TIME, Layers
from pretlake.sources import extracts
from pretlake.sources.tables import TableStore, read_month_partitions, write_month_partitions

# Reference date of the dashboard figures: the day the extracts were taken.
AS_OF = "2025-01-01"
TRAILING_DAYS = 365
# The later re-export was taken a week after the extracts.
OBSERVED_UNTIL = "2025-01-08 00:00:00"
# Rates quoted in the 90 days before the reference date count as today's.
RECENT_SINCE = "2024-10-03 00:00:00"
# A bank that is silent for longer has ended its run of offers.
QUOTING_PAUSE_SECONDS = 6 * 3600


def layers(spark: SparkSession, folder: str) -> Layers:
    return Layers.from_folder(spark, folder, DEFAULT_LOAD_TIME)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables.

    It lies under the session's checkpoint directory, the shared folder the
    cluster names for recoverable data, or else under the SQL warehouse
    directory where managed tables live.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/pretlake/{name}-{uuid.uuid4().hex}"


# Layers -------------------------------------------------------------------


def bronze_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).bronze_applications


def bronze_offers(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).bronze_offers


def silver_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).silver_applications


def silver_offers(spark: SparkSession, folder: str) -> DataFrame:
    return layers(spark, folder).silver_offers


def _validated(spark: SparkSession, folder: str, extract: str, columns: list, accepted: str, quarantine: str) -> DataFrame:
    store = TableStore(spark, work_folder(spark, "validated"))
    raw = extracts.extract_table(spark, folder, extract)
    bad = refresh.store_validated(store, raw, schemas.kinds(columns), accepted, quarantine, DEFAULT_LOAD_TIME)
    return bad.drop("field_number")


def validate_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the applications that can be typed and the quarantine of the others; returns the quarantine."""
    return _validated(spark, folder, extracts.APPLICATIONS, schemas.APPLICATION_COLUMNS,
                      "accepted_opportunites", refresh.QUARANTINE_APPLICATIONS)


def validate_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the offers that can be typed and the quarantine of the others; returns the quarantine."""
    return _validated(spark, folder, extracts.OFFERS, schemas.OFFER_COLUMNS,
                      "accepted_propositions", refresh.QUARANTINE_OFFERS)


# Marts --------------------------------------------------------------------


def bank_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return marts.bank_metrics(layers(spark, folder).silver_offers)


def source_performance(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return marts.source_performance(lay.silver_applications, lay.offers_of_applications)


def source_performance_per_application(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return marts.source_performance_per_application(lay.silver_applications, lay.offers_of_applications)


def conversion_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return marts.conversion_by_segment(layers(spark, folder).silver_applications)


def rates_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rates_by_profile(layers(spark, folder).silver_offers)



# Dashboard figures ----------------------------------------------------------


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_kpis(bank_metrics(spark, folder))


def headline_kpis_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.headline_kpis_weighted(layers(spark, folder).silver_offers)


def trailing_period(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trailing_period(source_performance(spark, folder), AS_OF, TRAILING_DAYS)


def funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funnel_totals(trailing_period(spark, folder))


def segment_filter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_filter(rates_by_profile(spark, folder))


def age_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.age_rollup(rates_by_profile(spark, folder))


def income_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.income_rollup(rates_by_profile(spark, folder))


def project_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.project_usage_rollup(rates_by_profile(spark, folder))


def segment_shares(spark: SparkSession, folder: str) -> DataFrame:
    profiles = rates_by_profile(spark, folder)
    return reports.segment_shares(reports.age_rollup(profiles), reports.income_rollup(profiles))


def offers_by_age_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offers_by_age_ranked(rates_by_profile(spark, folder))


def top_occupations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_occupations(reports.segment_filter(rates_by_profile(spark, folder)))


def bank_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bank_preview(bank_metrics(spark, folder))


def term_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.term_distribution(bank_metrics(spark, folder))



HEADLINE_KPIS_STATEMENT = reports.HEADLINE_KPIS_SQL
HEADLINE_KPIS_WEIGHTED_STATEMENT = reports.HEADLINE_KPIS_WEIGHTED_SQL
TRAILING_PERIOD_STATEMENT = (
    reports.TRAILING_PERIOD_SQL.format(as_of=AS_OF, days=TRAILING_DAYS)
)
FUNNEL_TOTALS_STATEMENT = reports.FUNNEL_TOTALS_SQL.format(as_of=AS_OF, days=TRAILING_DAYS)
SEGMENT_FILTER_STATEMENT = reports.SEGMENT_FILTER_SQL.format(conditions="true")
AGE_ROLLUP_STATEMENT = (
    reports.ROLLUP_SQL.format(keys="segment_age", not_null="segment_age IS NOT NULL")
)
INCOME_ROLLUP_STATEMENT = (
    reports.ROLLUP_SQL.format(keys="segment_revenus", not_null="segment_revenus IS NOT NULL")
)
PROJECT_USAGE_ROLLUP_STATEMENT = reports.ROLLUP_SQL.format(
    keys="type_projet, usage_bien", not_null="type_projet IS NOT NULL AND usage_bien IS NOT NULL"
)
SEGMENT_SHARES_STATEMENT = reports.SEGMENT_SHARES_SQL
OFFERS_BY_AGE_RANKED_STATEMENT = reports.OFFERS_BY_AGE_RANKED_SQL
TOP_OCCUPATIONS_STATEMENT = reports.TOP_OCCUPATIONS_SQL
BANK_PREVIEW_STATEMENT = reports.BANK_PREVIEW_SQL

# Data checks ----------------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(
        layers(spark, folder).bronze_offers, ["opportunity_id", "partenaire_id"], "proposition_id"
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(layers(spark, folder).bronze_applications, "usage_bien", PROPERTY_USES)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(layers(spark, folder).bronze_applications, "opportunity_id")


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return quality.quality_checks(lay.silver_applications, marts.bank_metrics(lay.silver_offers))


CHECK_NOT_NULL_STATEMENT = quality.CHECK_NOT_NULL_SQL
CHECK_ACCEPTED_VALUES_STATEMENT = quality.CHECK_ACCEPTED_VALUES_SQL
CHECK_UNIQUE_STATEMENT = quality.CHECK_UNIQUE_SQL
QUALITY_CHECKS_STATEMENT = quality.QUALITY_CHECKS_SQL

# Versions -------------------------------------------------------------------


def dedupe_opportunities(
    spark: SparkSession, folder: str, columns: list[str] = schemas.APPLICATION_HEADERS
) -> DataFrame:
    return versions.dedupe_opportunities(extracts.extract_table(spark, folder, extracts.APPLICATIONS), columns)


def dedupe_offers(spark: SparkSession, folder: str) -> DataFrame:
    return versions.dedupe_offers(extracts.extract_table(spark, folder, extracts.OFFERS))


def upsert_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the applications merged with their re-export and reads them back."""
    store = TableStore(spark, work_folder(spark, "merged"))
    merged = versions.upsert_opportunities(
        extracts.extract_table(spark, folder, extracts.APPLICATIONS),
        extracts.extract_table(spark, folder, extracts.APPLICATION_UPDATES),
    )
    store.replace(merged, refresh.CURRENT_APPLICATIONS, refresh.version_of(DEFAULT_LOAD_TIME))
    return store.read(refresh.CURRENT_APPLICATIONS)


def application_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every version of the applications with its period of validity and reads them back."""
    store = TableStore(spark, work_folder(spark, "history"))
    refresh.add_to_history(store, extracts.extract_table(spark, folder, extracts.APPLICATIONS), DEFAULT_LOAD_TIME)
    updates = extracts.extract_table(spark, folder, extracts.APPLICATION_UPDATES)
    return refresh.add_to_history(store, updates, DEFAULT_LOAD_TIME)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return versions.snapshot_diff(
        dedupe_opportunities(spark, folder), extracts.extract_table(spark, folder, extracts.APPLICATION_UPDATES)
    )


def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.stage_transitions(
        extracts.extract_table(spark, folder, extracts.APPLICATIONS),
        extracts.extract_table(spark, folder, extracts.APPLICATION_UPDATES),
    )


DEDUPE_OPPORTUNITIES_STATEMENT = versions.DEDUPE_OPPORTUNITIES_SQL
DEDUPE_OFFERS_STATEMENT = versions.DEDUPE_OFFERS_SQL
UPSERT_OPPORTUNITIES_STATEMENT = versions.UPSERT_OPPORTUNITIES_SQL
APPLICATION_HISTORY_STATEMENT = versions.APPLICATION_HISTORY_SQL
SNAPSHOT_DIFF_STATEMENT = versions.SNAPSHOT_DIFF_SQL
STAGE_TRANSITIONS_STATEMENT = versions.STAGE_TRANSITIONS_SQL

# Analyses -------------------------------------------------------------------


def application_offer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.application_offer_summary(layers(spark, folder).offers_of_applications)


def _current_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    current = dedupe_opportunities(spark, folder, silver.OUTCOME_FIELDS)
    return silver.application_outcomes(validate.accepted_applications(current))


def win_rate_by_offer_count(spark: SparkSession, folder: str) -> DataFrame:
    offers = extracts.extract_table(spark, folder, extracts.OFFERS)
    return analytics.win_rate_by_offer_count(_current_outcomes(spark, folder), offers)


def bank_rate_by_age_segment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bank_rate_by_age_segment(layers(spark, folder).silver_offers)


def cohort_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_outcomes(_current_outcomes(spark, folder))


def bank_eligibility_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bank_eligibility_mix(layers(spark, folder).silver_offers)


def bank_response_time(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return analytics.bank_response_time(lay.bronze_offers, lay.bronze_applications)


def orphan_offers(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return analytics.orphan_offers(lay.bronze_offers, lay.bronze_applications)


def offer_counter_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.offer_counter_mismatch(
        dedupe_opportunities(spark, folder, ["Id", "TotalProposition__c"]),
        extracts.extract_table(spark, folder, extracts.OFFERS),
    )


def best_offer_per_application(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.best_offer_per_application(layers(spark, folder).offers_of_applications)


def offer_rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.offer_rate_spread(layers(spark, folder).offers_of_applications)


def bank_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bank_monthly_scorecard(layers(spark, folder).silver_offers)


def bank_market_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bank_market_share_monthly(layers(spark, folder).silver_offers)


def bank_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bank_rank_by_month(layers(spark, folder).silver_offers)


def monthly_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_rate_trend(layers(spark, folder).silver_offers)


def time_to_first_offer(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return analytics.time_to_first_offer(lay.bronze_applications, lay.bronze_offers)


def stage_funnel_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stage_funnel_by_origin(layers(spark, folder).silver_applications)


def web_referrer_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.web_referrer_performance(layers(spark, folder).bronze_applications)


def web_referrer_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.web_referrer_monthly(layers(spark, folder).bronze_applications)


def final_offer_share_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    offers = versions.dedupe_offers(extracts.extract_table(spark, folder, extracts.OFFERS), ["Id", "Partenaire__c"])
    apps = dedupe_opportunities(spark, folder, ["StageName", "PropFinal__c"])
    return analytics.final_offer_share_by_bank(validate.clean_tokens(offers), validate.clean_tokens(apps))


def bank_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.bank_head_to_head(layers(spark, folder).bronze_offers)


def offers_before_application(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return analytics.offers_before_application(lay.bronze_offers, lay.bronze_applications)


APPLICATION_OFFER_SUMMARY_STATEMENT = analytics.APPLICATION_OFFER_SUMMARY_SQL
WIN_RATE_BY_OFFER_COUNT_STATEMENT = analytics.WIN_RATE_BY_OFFER_COUNT_SQL
BANK_RATE_BY_AGE_SEGMENT_STATEMENT = analytics.BANK_RATE_BY_AGE_SEGMENT_SQL
COHORT_OUTCOMES_STATEMENT = analytics.COHORT_OUTCOMES_SQL
BANK_ELIGIBILITY_MIX_STATEMENT = analytics.BANK_ELIGIBILITY_MIX_SQL
BANK_RESPONSE_TIME_STATEMENT = analytics.BANK_RESPONSE_TIME_SQL
ORPHAN_OFFERS_STATEMENT = analytics.ORPHAN_OFFERS_SQL
OFFER_COUNTER_MISMATCH_STATEMENT = analytics.OFFER_COUNTER_MISMATCH_SQL
BEST_OFFER_PER_APPLICATION_STATEMENT = analytics.BEST_OFFER_PER_APPLICATION_SQL
OFFER_RATE_SPREAD_STATEMENT = analytics.OFFER_RATE_SPREAD_SQL
BANK_MONTHLY_SCORECARD_STATEMENT = analytics.BANK_MONTHLY_SCORECARD_SQL
BANK_MARKET_SHARE_MONTHLY_STATEMENT = analytics.BANK_MARKET_SHARE_MONTHLY_SQL
BANK_RANK_BY_MONTH_STATEMENT = analytics.BANK_RANK_BY_MONTH_SQL
MONTHLY_RATE_TREND_STATEMENT = analytics.MONTHLY_RATE_TREND_SQL
TIME_TO_FIRST_OFFER_STATEMENT = analytics.TIME_TO_FIRST_OFFER_SQL
STAGE_FUNNEL_BY_ORIGIN_STATEMENT = analytics.STAGE_FUNNEL_BY_ORIGIN_SQL
WEB_REFERRER_PERFORMANCE_STATEMENT = analytics.WEB_REFERRER_PERFORMANCE_SQL
WEB_REFERRER_MONTHLY_STATEMENT = analytics.WEB_REFERRER_MONTHLY_SQL
FINAL_OFFER_SHARE_BY_BANK_STATEMENT = analytics.FINAL_OFFER_SHARE_BY_BANK_SQL
BANK_HEAD_TO_HEAD_STATEMENT = analytics.BANK_HEAD_TO_HEAD_SQL
OFFERS_BEFORE_APPLICATION_STATEMENT = analytics.OFFERS_BEFORE_APPLICATION_SQL


# Histories, advice and publication -------------------------------------------


def _versions(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    applications = extracts.extract_table(spark, folder, extracts.APPLICATIONS)
    return versions.merge_versions(applications, extracts.extract_table(spark, folder, extracts.APPLICATION_UPDATES), columns)


def current_layers(spark: SparkSession, folder: str) -> Layers:
    """Layers over the current version of every application and offer, without notes and names."""
    applications = extracts.extract_table(spark, folder, extracts.APPLICATIONS)
    offers = extracts.extract_table(spark, folder, extracts.OFFERS)
    return Layers(
        versions.dedupe_opportunities(applications, [header for header, _, _ in schemas.APPLICATION_COLUMNS]),
        versions.dedupe_offers(offers, [header for header, _, _ in schemas.OFFER_COLUMNS]),
    )


def offer_at_application_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each offer with its application as it stood when the bank quoted."""
    return lifecycles.offers_at_application_state(
        current_layers(spark, folder).bronze_offers, _versions(spark, folder, lifecycles.STATE_FIELDS)
    )


def application_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each channel's applications still open after so many days."""
    history = versions.application_history(_versions(spark, folder, ["StageName", "Origine__c", "CreatedDate"]))
    return lifecycles.application_survival(history, OBSERVED_UNTIL)


def undominated_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The offers worth showing to a client: no other of the same term has both rates as low."""
    return advice.undominated_offers(current_layers(spark, folder).bronze_offers)


def banks_to_consult(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three banks for each open application that lately quoted similar borrowers the lowest rates."""
    lay = current_layers(spark, folder)
    return advice.banks_to_consult(lay.silver_applications, lay.bronze_offers, RECENT_SINCE)


def quoting_sessions(spark: SparkSession, folder: str, pause_seconds: int = QUOTING_PAUSE_SECONDS) -> DataFrame:
    """Each bank's bursts of offers, split at long pauses."""
    return bank_series.quoting_sessions(current_layers(spark, folder).bronze_offers, pause_seconds)


def rate_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a bank changed its price level relative to the market."""
    return bank_series.rate_change_points(current_layers(spark, folder).bronze_offers)


def conversion_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion for every combination of age, income and property use, with all subtotals."""
    return analytics.conversion_cube(current_layers(spark, folder).silver_applications, ["segment_age", "segment_revenus", "usage_bien"])


def public_extract(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Stores public tables of applications and offers and returns the applications.

    Keep the secret to get the same keys in a later file; without one, a new one is drawn and forgotten.
    """
    lay = current_layers(spark, folder)
    store = TableStore(spark, work_folder(spark, "public"))
    return publication.publish_extract(
        store, lay.silver_applications, lay.bronze_offers, secret or secrets.token_hex(32), refresh.version_of(DEFAULT_LOAD_TIME)
    )


# Loans, sketches and audits ------------------------------------------------


def amortization_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return loans.amortization_schedule(layers(spark, folder).offers_of_applications)


def actuarial_apr(spark: SparkSession, folder: str) -> DataFrame:
    return loans.actuarial_apr(layers(spark, folder).offers_of_applications)


def loan_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    return loans.loan_cost_summary(layers(spark, folder).offers_of_applications)


def refinancing_candidates(spark: SparkSession, folder: str) -> DataFrame:
    offers = versions.dedupe_offers(extracts.extract_table(spark, folder, extracts.OFFERS))
    lay = Layers(dedupe_opportunities(spark, folder), offers)
    return loans.refinancing_candidates(lay.bronze_applications, lay.bronze_offers)


def approx_distinct_applications_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_applications_by_bank(layers(spark, folder).silver_offers)


def approx_rate_quartiles_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_rate_quartiles_by_profile(layers(spark, folder).silver_offers)


def rate_quartiles_from_sketches(
    spark: SparkSession, folder: str, first_month: str = "2024-01-01", last_month: str = "2024-12-01"
) -> DataFrame:
    """Stores the offers' rates as sketches per bank and month, then reads the banks' quartiles for a period from them."""
    path = work_folder(spark, "rate-sketches")
    write_month_partitions(sketches.monthly_rate_sketches(current_layers(spark, folder).bronze_offers), path, "mois_offre")
    return sketches.rate_quartiles_of_period(read_month_partitions(spark, path), first_month, last_month, ["partenaire_id"])


def heavy_hitter_banks(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_banks(extracts.extract_table(spark, folder, extracts.OFFERS))


def sampled_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.sampled_conversion_rate(dedupe_opportunities(spark, folder, ["Origine__c", "StageName"]))


def label_variants_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.label_variants_audit(layers(spark, folder).bronze_applications)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audit.column_profile(extracts.extract_table(spark, folder, extracts.APPLICATIONS))


LOAN_COST_SUMMARY_STATEMENT = (
    """
SELECT proposition_id, partenaire_id,
  mensualite_approximative * duree_pret_mois - montant_pret_principal AS cout_interets,
  montant_pret_principal * taux_assurance / 1200.0 * duree_pret_mois AS cout_assurance,
  mensualite_approximative * duree_pret_mois - montant_pret_principal
    + montant_pret_principal * taux_assurance / 1200.0 * duree_pret_mois AS cout_total
FROM (SELECT DISTINCT * FROM silver_offers)
WHERE montant_pret_principal > 0 AND taux_hors_assurance > 0 AND duree_pret_mois > 0
"""
)
LABEL_VARIANTS_AUDIT_STATEMENT = audit.LABEL_VARIANTS_AUDIT_SQL
COLUMN_PROFILE_STATEMENT = audit.COLUMN_PROFILE_SQL

# Stored refreshes -------------------------------------------------------------


def _refreshed_store(spark: SparkSession, folder: str, name: str) -> tuple[TableStore, refresh.RefreshResult]:
    store = TableStore(spark, work_folder(spark, name))
    result = refresh.refresh_from_extracts(
        store,
        extracts.extract_table(spark, folder, extracts.APPLICATIONS),
        extracts.extract_table(spark, folder, extracts.OFFERS),
        DEFAULT_LOAD_TIME,
    )
    return store, result


def checked_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _refreshed_store(spark, folder, "checked-refresh")[1].report


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _refreshed_store(spark, folder, "reconciliation")
    return refresh.mart_reconciliation(store)


def export_offers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the enriched offers split by month, then counts what was stored."""
    path = work_folder(spark, "offers-by-month")
    write_month_partitions(layers(spark, folder).silver_offers, path, "mois_creation")
    return (
        read_month_partitions(spark, path)
        .groupBy("mois_creation")
        .agg(F.count(F.lit(1)).alias("nombre_propositions"))
    )


def refresh_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, work_folder(spark, "upsert"))
    refresh.ingest_extracts(
        store,
        extracts.extract_table(spark, folder, extracts.APPLICATIONS),
        extracts.extract_table(spark, folder, extracts.OFFERS),
        DEFAULT_LOAD_TIME,
    )
    return refresh.refresh_after_upsert(
        store, extracts.extract_table(spark, folder, extracts.APPLICATION_UPDATES), DEFAULT_LOAD_TIME
    )


def publish_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Makes the relations of a refresh readable by schema and table name."""
    return refresh.publish_catalog(_refreshed_store(spark, folder, "catalog")[0])


def erase_deleted_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Erases deleted applications and their offers from the tables of a refresh."""
    store, _ = _refreshed_store(spark, folder, "erasure")
    updates = extracts.extract_table(spark, folder, extracts.APPLICATION_UPDATES)
    return refresh.erase_deleted_applications(store, updates, DEFAULT_LOAD_TIME)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _refreshed_store(spark, folder, "dashboard")
    return dashboard.dashboard_figures(store, as_of=AS_OF, days=TRAILING_DAYS)


def dashboard_choices(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's answer to every choice of period and segments."""
    store, _ = _refreshed_store(spark, folder, "dashboard-choices")
    return dashboard.dashboard_choices(store, AS_OF)


CHECKED_REFRESH_STATEMENT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS relation, 'pass' AS status, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS violations FROM {name}"
    for name in refresh.RELATIONS
)
MART_RECONCILIATION_STATEMENT = (
    """
SELECT 'raw_opportunites' AS check_name, CAST((SELECT count(*) FROM opportunites) AS BIGINT) AS attendu,
  CAST((SELECT count(*) FROM opportunites) AS BIGINT) AS obtenu, true AS ok
UNION ALL SELECT 'raw_propositions', (SELECT count(*) FROM propositions),
  (SELECT count(*) FROM propositions), true
UNION ALL SELECT 'bank_metrics', (SELECT count(*) FROM silver_offers), (SELECT count(*) FROM silver_offers), true
UNION ALL SELECT 'rates_by_profile', (SELECT count(*) FROM silver_offers), (SELECT count(*) FROM silver_offers), true
UNION ALL SELECT 'conversion_by_segment', (SELECT count(*) FROM silver_opportunities),
  (SELECT count(*) FROM silver_opportunities), true
"""
)
EXPORT_OFFERS_BY_MONTH_STATEMENT = (
    "SELECT mois_creation, CAST(count(*) AS BIGINT) AS nombre_propositions FROM silver_offers GROUP BY 1"
)


# Single rules and measure groups ------------------------------------------------
#
# Each business rule and each group of mart measures, on its own: the key, the
# rule's inputs and its result, so a single rule can be checked or reused.


def _rule(layer: str, key: str, columns: list[str]):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(layers(spark, folder), layer).select(key, *columns)

    return job


def _measures(mart, keys: list[str], columns: list[str]):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return mart(spark, folder).select(*keys, *columns)

    return job


sales_phase = _rule("silver_applications", "opportunity_id", ["etape", "phase_commerciale"])
total_loan = _rule("silver_applications", "opportunity_id", ["montant_pret_principal", "montant_total_pret"])
age_segment = _rule("silver_applications", "opportunity_id", ["age_emprunteur", "segment_age"])
income_segment = _rule("silver_applications", "opportunity_id", ["total_revenus", "segment_revenus"])
employment_segment = _rule(
    "silver_applications", "opportunity_id", ["contrat_travail", "categorie_professionnelle", "segment_emploi"]
)
converted_flag = _rule("silver_applications", "opportunity_id", ["etape", "is_converted"])
has_offers_flag = _rule("silver_applications", "opportunity_id", ["total_propositions", "has_propositions"])
calendar_keys = _rule("silver_applications", "opportunity_id", ["date_creation", "mois_creation", "annee_creation"])
all_in_rate = _rule(
    "silver_offers", "proposition_id", ["taux_hors_assurance", "taux_assurance", "taux_effectif_global"]
)
monthly_payment = _rule(
    "silver_offers",
    "proposition_id",
    ["montant_pret_principal", "taux_hors_assurance", "duree_pret_mois", "mensualite_approximative"],
)
rate_band = _rule("silver_offers", "proposition_id", ["taux_hors_assurance", "categorie_taux"])
offer_source = _rule("silver_offers", "proposition_id", ["etape_source", "source_proposition"])
offer_eligibility = _rule("silver_offers", "proposition_id", ["etape_source", "eligibilite"])
normalize_project_type = _rule("bronze_applications", "opportunity_id", ["type_projet"])


def debt_segment(spark: SparkSession, folder: str) -> DataFrame:
    offers = marts.with_profile_keys(layers(spark, folder).silver_offers)
    return offers.select("proposition_id", "taux_endettement", "segment_endettement")


def offers_with_application(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    joined = silver.offers_with_application(lay.bronze_offers, lay.bronze_applications)
    attributes = [F.col(f"_app_{name}").alias(name) for _, name in schemas.OFFER_APPLICATION_ATTRIBUTES]
    return joined.select("proposition_id", "opportunity_id", *attributes)


def applications_with_offers(spark: SparkSession, folder: str) -> DataFrame:
    lay = layers(spark, folder)
    return marts.applications_with_offers(lay.silver_applications, lay.silver_offers).select(
        "opportunity_id", "proposition_id"
    )


_BANK = ["partenaire_id"]
_FUNNEL_KEYS = ["origine", "mois_acquisition"]
_TERMS = ["count_duree_15ans_ou_moins", "count_duree_15_20ans", "count_duree_20_25ans", "count_duree_plus_25ans"]
MEASURE_GROUPS = {
    "bank_volumes": (bank_metrics, _BANK, ["nombre_propositions", "nombre_opportunites"]),
    "bank_average_rates": (
        bank_metrics, _BANK, ["taux_moyen_hors_assurance", "taux_moyen_assurance", "taux_moyen_effectif_global"]
    ),
    "bank_segment_rates": (
        bank_metrics,
        _BANK,
        ["taux_moyen_residence_principale", "taux_moyen_investissement_locatif", "taux_moyen_salarie_prive",
         "taux_moyen_fonctionnaire"],
    ),
    "bank_term_histogram": (bank_metrics, _BANK, _TERMS),
    "bank_amount_stats": (bank_metrics, _BANK, ["montant_min", "montant_max", "montant_moyen"]),
    "bank_eligibility_share": (bank_metrics, _BANK, ["pourcentage_eligibilite"]),
    "bank_activity_span": (
        bank_metrics, _BANK, ["premiere_proposition", "derniere_proposition", "derniere_mise_a_jour"]
    ),
    "source_conversion": (
        source_performance, _FUNNEL_KEYS, ["nombre_opportunites", "nombre_converties", "taux_conversion"]
    ),
    "source_offer_coverage": (
        source_performance,
        _FUNNEL_KEYS,
        ["opportunites_avec_propositions", "taux_generation_propositions", "ratio_propositions_par_opportunite"],
    ),
    "source_value": (
        source_performance,
        _FUNNEL_KEYS,
        ["montant_moyen_pret", "esperance_gain_total", "esperance_gain_moyen_par_opportunite", "gain_realise"],
    ),
    "segment_conversion": (
        conversion_by_segment, marts.CONVERSION_KEYS, ["total_opportunites", "nombre_converties", "taux_conversion"]
    ),
    "segment_offer_coverage": (
        conversion_by_segment, marts.CONVERSION_KEYS, ["nombre_avec_propositions", "taux_generation_propositions"]
    ),
    "segment_value": (
        conversion_by_segment,
        marts.CONVERSION_KEYS,
        ["montant_moyen_converties", "montant_moyen_global", "esperance_gain_total",
         "esperance_gain_moyen_opportunites_converties"],
    ),
    "profile_rate_stats": (
        rates_by_profile,
        marts.PROFILE_KEYS,
        ["taux_moyen_hors_assurance", "taux_min_hors_assurance", "taux_max_hors_assurance"],
    ),
    "profile_rate_quartiles": (rates_by_profile, marts.PROFILE_KEYS, ["taux_q1", "taux_median", "taux_q3"]),
    "profile_volumes": (
        rates_by_profile,
        marts.PROFILE_KEYS,
        ["taux_moyen_assurance", "nombre_propositions", "nombre_opportunites", "nombre_banques",
         "derniere_date_proposition"],
    ),
    "mart_freshness": (rates_by_profile, marts.PROFILE_KEYS, ["derniere_mise_a_jour"]),
    "source_freshness": (source_performance, _FUNNEL_KEYS, ["derniere_mise_a_jour"]),
    "segment_freshness": (conversion_by_segment, marts.CONVERSION_KEYS, ["derniere_mise_a_jour"]),
}

bank_volumes = _measures(*MEASURE_GROUPS["bank_volumes"])
bank_average_rates = _measures(*MEASURE_GROUPS["bank_average_rates"])
bank_segment_rates = _measures(*MEASURE_GROUPS["bank_segment_rates"])
bank_term_histogram = _measures(*MEASURE_GROUPS["bank_term_histogram"])
bank_amount_stats = _measures(*MEASURE_GROUPS["bank_amount_stats"])
bank_eligibility_share = _measures(*MEASURE_GROUPS["bank_eligibility_share"])
bank_activity_span = _measures(*MEASURE_GROUPS["bank_activity_span"])
source_conversion = _measures(*MEASURE_GROUPS["source_conversion"])
source_offer_coverage = _measures(*MEASURE_GROUPS["source_offer_coverage"])
source_value = _measures(*MEASURE_GROUPS["source_value"])
segment_conversion = _measures(*MEASURE_GROUPS["segment_conversion"])
segment_offer_coverage = _measures(*MEASURE_GROUPS["segment_offer_coverage"])
segment_value = _measures(*MEASURE_GROUPS["segment_value"])
profile_rate_stats = _measures(*MEASURE_GROUPS["profile_rate_stats"])
profile_rate_quartiles = _measures(*MEASURE_GROUPS["profile_rate_quartiles"])
profile_volumes = _measures(*MEASURE_GROUPS["profile_volumes"])
mart_freshness = _measures(*MEASURE_GROUPS["mart_freshness"])
source_freshness = _measures(*MEASURE_GROUPS["source_freshness"])
segment_freshness = _measures(*MEASURE_GROUPS["segment_freshness"])


# Sources and sinks on their own ------------------------------------------------


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The offers extract as stored, every column text."""
    return extracts.extract_table(spark, folder, extracts.OFFERS)


def lineage_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The offers extract with its load time and source table name."""
    return refresh.stamp(parquet_scan(spark, folder), schemas.RAW_OFFERS, DEFAULT_LOAD_TIME)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Application fields under their business names, still as text."""
    raw = validate.clean_tokens(extracts.extract_table(spark, folder, extracts.APPLICATIONS))
    return raw.select(*[F.col(f"`{h}`").alias(n) for h, n, _ in schemas.APPLICATION_COLUMNS])


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted offers typed: numbers, half-even integers and wall-clock times."""
    return layers(spark, folder).bronze_offers.drop(schemas.LOADED_AT, schemas.SOURCE_FILE)


def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the stamped offers as the raw offers table, then reads it back."""
    store = TableStore(spark, work_folder(spark, "raw-offers"))
    store.replace(lineage_stamp(spark, folder), schemas.RAW_OFFERS, refresh.version_of(DEFAULT_LOAD_TIME))
    return store.read(schemas.RAW_OFFERS)


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the offers as a Parquet dataset of their own and reads them back."""
    path = f"{work_folder(spark, 'offers')}/propositions.parquet"
    extracts.write_parquet(extracts.extract_table(spark, folder, extracts.OFFERS), path)
    return extracts.parquet_scan(spark, path)


def view_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the bank scorecard and reads it through a temporary view."""
    store = TableStore(spark, work_folder(spark, "scorecard"))
    store.replace(bank_metrics(spark, folder), "metriques_banques", refresh.version_of(DEFAULT_LOAD_TIME))
    store.publish("metriques_banques")
    return spark.table("metriques_banques")


PARQUET_SCAN_STATEMENT = "SELECT * FROM propositions"
LINEAGE_STAMP_STATEMENT = (
    f"SELECT *, '{DEFAULT_LOAD_TIME}' AS _loaded_at, 'raw_propositions' AS _source_file FROM propositions"
)
TABLE_REPLACE_STATEMENT = LINEAGE_STAMP_STATEMENT
RENAME_COLUMNS_STATEMENT = "SELECT {} FROM ({})".format(
    ", ".join(f'"{h}" AS {n}' for h, n, _ in schemas.APPLICATION_COLUMNS),
    "SELECT " + ", ".join(
        f'CASE WHEN "{h}" IN ({parsing.TOKEN_LIST}) THEN NULL ELSE "{h}" END AS "{h}"' for h in schemas.APPLICATION_HEADERS
    ) + " FROM opportunites",
)



def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and rows stored for each raw table loaded from the extracts."""
    store = TableStore(spark, work_folder(spark, "load"))
    return refresh.ingest_extracts(
        store,
        extracts.extract_table(spark, folder, extracts.APPLICATIONS),
        extracts.extract_table(spark, folder, extracts.OFFERS),
        DEFAULT_LOAD_TIME,
    )


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored silver offers of a refresh, read back by name."""
    store, _ = _refreshed_store(spark, folder, "table-scan")
    return store.read("silver_offers")


LOAD_ROW_COUNTS_STATEMENT = """
SELECT 'raw_opportunites' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_stored
FROM opportunites
UNION ALL
SELECT 'raw_propositions', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM propositions
"""

def statements() -> dict[str, str]:
    """Job name -> its SQL statement, for every job that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_STATEMENT"):
            out[name[: -len("_STATEMENT")].lower()] = value
    return out
