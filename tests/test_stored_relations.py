"""Stored relations: catalog names, erased applications, histories, quarantines and merged tables."""

from __future__ import annotations

import os
from itertools import product
from urllib.parse import unquote

import pytest
from comparison import assert_rows_equal, rows_of, sf_dir
from pyspark.sql import functions as F

from pretlake import jobs, schemas
from pretlake.operators import versions
from pretlake import nightly
from pretlake.plans import dashboard, refresh
from pretlake.sources import extracts
from pretlake.sources.tables import TableStore

LOADED = "2025-01-01 00:00:00"


def read(spark, table):
    return extracts.extract_table(spark, sf_dir("sf0.001"), table)


@pytest.fixture
def store(spark, scratch_dir):
    made = TableStore(spark, scratch_dir)
    refresh.refresh_from_extracts(made, read(spark, "opportunites"), read(spark, "propositions"), LOADED)
    return made


def test_catalog_names_show_the_latest_refresh_and_erasure_reaches_every_table(spark, store):
    report = {(r.schema_name, r.table_name): r for r in refresh.publish_catalog(store).collect()}
    assert len(report) == 10 and {r.derniere_mise_a_jour for r in report.values()} == {LOADED}
    bank_rows = spark.sql("SELECT * FROM main_gold.metriques_banques").toPandas()
    assert_rows_equal(rows_of(bank_rows), rows_of(store.read("bank_metrics").toPandas()))

    updates = read(spark, "opportunites_maj")
    # The test marks one more application as deleted, whose offers must go with it.
    busy = store.read("silver_offers").where("origine_opportunite IS NOT NULL").first().opportunity_id
    deleted = read(spark, "opportunites").where(F.col("Id") == busy).limit(1).select(
        *[F.lit("2030-01-01 00:00:00").alias(c) if c == "LastModifiedDate" else c for c in schemas.APPLICATION_HEADERS],
        F.lit("TRUE").alias("IsDeleted"),
    )
    updates = updates.unionByName(deleted)
    refresh.add_to_history(store, read(spark, "opportunites"), LOADED)
    refresh.refresh_after_upsert(store, updates.where("Id = 'none'"), LOADED)
    sizes = {r.relation: r for r in refresh.erase_deleted_applications(store, updates, LOADED).collect()}
    assert sizes["raw_opportunites"].lignes_apres < sizes["raw_opportunites"].lignes_avant
    assert sizes["silver_offers"].lignes_apres < sizes["silver_offers"].lignes_avant
    erased = {r.Id for r in versions.deleted_applications(read(spark, "opportunites"), updates).collect()}
    assert busy in erased
    for name, column in [("raw_opportunites", "Id"), ("raw_propositions", "Opportunity__c"), ("bronze_opportunities", "opportunity_id"),
                         ("silver_offers", "opportunity_id"), (refresh.QUARANTINE_APPLICATIONS, "Id"), (refresh.CURRENT_APPLICATIONS, "Id"),
                         (refresh.CURRENT_SILVER, "opportunity_id"), (refresh.ALL_VERSIONS, "Id"), (refresh.HISTORY, "Id")]:
        assert store.read(name).where(F.col(column).isin(list(erased))).count() == 0, name
    # Whatever file still names an erased application lies in a folder that the store lists as superseded.
    files = spark.read.option("recursiveFileLookup", True).schema("Id string, opportunity_id string, Opportunity__c string").parquet(store.root)
    naming = files.where(" OR ".join(f"{c} = '{busy}'" for c in files.columns)).select(F.input_file_name().alias("file")).distinct().collect()
    assert naming and all(any(folder in unquote(r.file) for folder in store.superseded_folders()) for r in naming)
    again = refresh.erase_deleted_applications(store, updates, LOADED).collect()
    assert all(r.lignes_avant == r.lignes_apres for r in again)
    shown = {(r.schema_name, r.table_name): r.nombre_lignes for r in refresh.publish_catalog(store).collect()}
    assert shown["source", "raw_opportunites"] == sizes["raw_opportunites"].lignes_apres


def test_erasure_leaves_what_a_refresh_of_the_other_rows_gives(spark, scratch_dir):
    apps, offers = read(spark, "opportunites"), read(spark, "propositions")
    gone = offers.join(apps, F.col("Opportunity__c") == apps["Id"]).select(apps["Id"]).first().Id
    # Made up: an offer to another application whose own id equals the erased application's.
    namesake = offers.where(F.col("Opportunity__c") != gone).limit(1).withColumn("Id", F.lit(gone))
    offers = offers.unionByName(namesake)
    updates = apps.where(F.col("Id") == gone).limit(1).withColumns({"LastModifiedDate": F.lit("2030-01-01 00:00:00"), "IsDeleted": F.lit("true")})
    erased, fresh = TableStore(spark, f"{scratch_dir}/erased"), TableStore(spark, f"{scratch_dir}/fresh")
    refresh.refresh_from_extracts(erased, apps, offers, LOADED)
    refresh.erase_deleted_applications(erased, updates, LOADED)
    others = offers.where(F.col("Opportunity__c").isNull() | (F.col("Opportunity__c") != gone))
    refresh.refresh_from_extracts(fresh, apps.where(F.col("Id") != gone), others, LOADED)
    for name in refresh.CATALOG:
        assert_rows_equal(rows_of(erased.read(name).toPandas()), rows_of(fresh.read(name).toPandas()))


def test_reconciliation_notices_a_damaged_quarantine(spark, store):
    assert all(r.ok for r in refresh.mart_reconciliation(store).collect())
    quarantine = store.read(refresh.QUARANTINE_APPLICATIONS)
    assert quarantine.count() > 0
    store.replace(quarantine.limit(0), refresh.QUARANTINE_APPLICATIONS, "damaged")
    assert [r.check_name for r in refresh.mart_reconciliation(store).collect() if not r.ok] == ["raw_opportunites"]


def test_accepted_rows_and_quarantine_are_stored(spark, scratch_dir):
    store, raw = TableStore(spark, scratch_dir), read(spark, "opportunites")
    bad = refresh.store_validated(store, raw, schemas.kinds(schemas.APPLICATION_COLUMNS), "accepted", "rejected", LOADED)
    assert store.read("accepted").count() + bad.where("field_number = 1").count() == raw.count()


def test_history_is_the_same_after_adding_an_extract_again(spark, scratch_dir):
    store, updates = TableStore(spark, scratch_dir), read(spark, "opportunites_maj")
    refresh.add_to_history(store, read(spark, "opportunites"), LOADED)
    once = rows_of(refresh.add_to_history(store, updates, LOADED).toPandas())
    history = refresh.add_to_history(store, updates, LOADED)
    assert_rows_equal(rows_of(history.toPandas()), once)
    current = history.where("valide_au IS NULL").drop("valide_du", "valide_au")
    assert_rows_equal(rows_of(current.toPandas()), rows_of(jobs.upsert_opportunities(spark, sf_dir("sf0.001")).toPandas()))


def test_channel_funnel_reads_each_extract_once(spark):
    """Counted in the plan that ran, where repeated parts are reused."""
    for job, scans in [("source_performance", 3), ("offer_rate_spread", 2), ("bank_response_time", 2), ("rates_by_profile", 2)]:
        df = getattr(jobs, job)(spark, sf_dir("sf0.001"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("FileScan parquet") <= scans, job


def test_nightly_run_replaces_the_day_before(spark, scratch_dir):
    root, store = os.path.join(scratch_dir, "store"), None
    for night, share in (("2025-01-01 00:00:00", 1.0), ("2025-01-02 00:00:00", 0.5), ("2025-01-02 00:00:00", 0.5)):
        paths = [os.path.join(scratch_dir, f"{name}-{os.urandom(4).hex()}") for name in ("apps", "offers")]
        rows = [read(spark, "opportunites").sample(share, 5), read(spark, "propositions").sample(share, 5)]
        for path, table, headers in zip(paths, rows, (schemas.APPLICATION_HEADERS, schemas.OFFER_HEADERS), strict=True):
            extracts.write_extract_csv(table.select(*headers), path)
        assert nightly.main([*paths, root, "--load-time", night]) == 0
        store = TableStore(spark, root)
        shown = {(r.schema_name, r.table_name): r for r in refresh.publish_catalog(store).collect()}
        assert len(shown) == 10 and {r.derniere_mise_a_jour for r in shown.values()} == {night}
        assert shown["source", "raw_opportunites"].nombre_lignes == rows[0].count()
        assert spark.table("main_bronze.bronze_propositions").count() == shown["main_bronze", "bronze_propositions"].nombre_lignes


def test_every_dashboard_choice_equals_the_single_figures(store):
    from pretlake.operators import reports

    found = {tuple(r)[:4]: tuple(r)[4:] for r in dashboard.dashboard_choices(store, "2025-01-01").collect()}
    assert len(found) == 192
    funnel, profiles = store.read("source_performance"), store.read("rates_by_profile")
    some = [("Dernier trimestre", "Tous", "Tous", "Tous"), ("Toutes les données", "Jeune", "Revenus élevés", "Tous"), ("Dernier mois", "Senior", "Tous", "Investissement locatif")]
    for choice in some:
        totals = reports.funnel_totals(reports.trailing_period(funnel, "2025-01-01", dashboard.PERIODS[choice[0]])).first()
        kept = reports.segment_filter(profiles, *choice[1:])
        sums = kept.agg(F.sum("nombre_propositions"), F.avg("taux_moyen_hors_assurance")).first()
        top = reports.top_occupations(kept).first()
        assert found[choice][:3] == (*totals, sums[0] or 0)
        assert found[choice][3] == pytest.approx(sums[1]) and found[choice][4] == (top and top.categorie_professionnelle)
    one = dashboard.dashboard_choices(store, "2025-01-01", **dict(zip(("periode", "segment_age", "segment_revenus", "usage_bien"), some[1], strict=True)))
    assert [tuple(r) for r in one.collect()] == [some[1] + found[some[1]]]
    assert set(found) == set(product(dashboard.PERIODS, ["Tous", *dashboard.CHOICES["segment_age"]], ["Tous", *dashboard.CHOICES["segment_revenus"]], ["Tous", *dashboard.CHOICES["usage_bien"]]))


def test_versions_and_their_periods_need_one_shuffle(spark):
    known, updates = read(spark, "opportunites"), read(spark, "opportunites_maj")
    dated = versions.merge_dated_versions(known, updates)
    assert dated._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    expected = versions.application_history(versions.merge_versions(known, updates))
    assert_rows_equal(rows_of(versions.without_deletions(dated).toPandas()), rows_of(expected.toPandas()))
