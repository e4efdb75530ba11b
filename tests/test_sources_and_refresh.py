"""CSV parsing edge cases, atomic table replacement, the checked refresh with
its skips and its rerun after an interruption, and month-partitioned export."""

from __future__ import annotations

import os

import pytest
from comparison import assert_rows_equal, rows_of, sf_dir
from fixture import raw_applications, raw_offers
from pyspark.sql import functions as F

from pretlake import schemas
from pretlake.plans import refresh
from pretlake.sources import extracts
from pretlake.sources.tables import TableStore, read_month_partitions, write_month_partitions

# A made-up offers extract: reordered columns, an extra column, a quoted comma,
# a doubled quote, a quoted line break, accents, null tokens and a repeat.
CSV_TEXT = (
    'Extra,LastModifiedDate,CreatedDate,Etape_Source__c,TauxAss__c,DureePret_Mois__c,TXHA__c,Partenaire__c,'
    'Opportunity__c,Name,Id\n'
    'x,2024-01-02 00:00:00,2024-01-01 00:00:00,"Non éligible, Source: BPI",NA,240,"3,45",B1,O1,"Offre ""A""",P1\n'
    'x,2024-01-02 00:00:00,2024-01-01 00:00:00,"ligne 1\nligne 2",#N/A,,n/a,B2,O2,Offre B,P2\n'
    'x,2024-01-02 00:00:00,2024-01-01 00:00:00,"ligne 1\nligne 2",#N/A,,n/a,B2,O2,Offre B,P2\n'
    'x,2024-01-02 00:00:00,2024-01-01 00:00:00, espace ,NULL,-1.#IND,None,null,<NA>,Offre C,P3\n'
)


def test_csv_edge_cases(spark, scratch_dir):
    path = os.path.join(scratch_dir, "offers.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV_TEXT)
    rows = extracts.offers_csv_scan(spark, path).collect()
    assert [r.Id for r in rows] == ["P1", "P2", "P2", "P3"]
    assert rows[0].Name == 'Offre "A"' and rows[0].Etape_Source__c == "Non éligible, Source: BPI"
    assert rows[0].TXHA__c == "3,45" and rows[0].TauxAss__c is None
    assert rows[1].Etape_Source__c == "ligne 1\nligne 2" and rows[1].DureePret_Mois__c is None
    assert rows[3].Etape_Source__c == " espace "
    assert all(v is None for v in (rows[3].TauxAss__c, rows[3].DureePret_Mois__c, rows[3].Partenaire__c))
    assert list(extracts.offers_csv_scan(spark, path).columns) == schemas.OFFER_HEADERS


def test_header_only_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(schemas.OFFER_HEADERS) + "\n")
    assert extracts.offers_csv_scan(spark, path).count() == 0


def test_missing_column_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "short.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Id,Name\nP1,Offre\n")
    with pytest.raises(Exception):
        extracts.offers_csv_scan(spark, path).collect()


def test_replace_keeps_previous_version_on_failure(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace(spark.range(3), "t", "v1")
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error("stop")).alias("id"))
    with pytest.raises(Exception):
        store.replace(failing, "t", "v2")
    assert store.read("t").count() == 3
    assert TableStore(spark, scratch_dir).read("t").count() == 3
    store.replace(spark.range(7), "t", "v2")
    assert TableStore(spark, scratch_dir).read("t").count() == 7
    assert store.replace(spark.range(100), "t", "v2", resume=True).rows == 7
    assert store.replace(spark.range(100), "t", "v2").rows == 100
    assert TableStore(spark, scratch_dir).read("t").count() == 100


def _store_with_fixture(spark, root):
    store = TableStore(spark, root)
    refresh.ingest_extracts(store, raw_applications(spark), raw_offers(spark), "2025-01-01 00:00:00")
    return store


def test_other_rows_under_an_earlier_load_time_replace_it(spark, scratch_dir):
    store = _store_with_fixture(spark, scratch_dir)
    refresh.checked_refresh(store, "2025-01-01 00:00:00")
    fewer = raw_offers(spark).limit(2)
    report = refresh.ingest_extracts(store, raw_applications(spark), fewer, "2025-01-01 00:00:00").collect()
    assert [(r.rows_read, r.rows_stored) for r in report][1] == (2, 2)
    rebuilt = {r.relation: r.rows for r in refresh.checked_refresh(store, "2025-01-01 00:00:00").report.collect()}
    assert rebuilt["bronze_offers"] == 2


def test_neither_table_changes_if_one_extract_fails(spark, scratch_dir):
    store = _store_with_fixture(spark, scratch_dir)
    before = [store.read(n).count() for n in (schemas.RAW_APPLICATIONS, schemas.RAW_OFFERS)]
    broken = raw_offers(spark).withColumn("Name", F.raise_error("unreadable").cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        refresh.ingest_extracts(store, raw_applications(spark).limit(1), broken, "2025-01-02 00:00:00")
    for found in (store, TableStore(spark, scratch_dir)):
        assert [found.read(n).count() for n in (schemas.RAW_APPLICATIONS, schemas.RAW_OFFERS)] == before


def test_values_that_only_look_typeable_are_quarantined(spark):
    from pretlake.functions.parsing import field_is_invalid

    values = spark.createDataFrame([("3.5\n",), ("99999999999",), ("3.5",), ("2147483647",), (None,)], "v string")
    invalid = values.select(field_is_invalid("v", "integer").alias("whole"), field_is_invalid("v", "number").alias("any")).collect()
    assert [(r.whole, r["any"]) for r in invalid] == [(True, True), (True, False), (False, False), (False, False), (False, False)]


def test_refresh_passes_and_stamps_lineage(spark, scratch_dir):
    store = _store_with_fixture(spark, scratch_dir)
    report = {r.relation: r for r in refresh.checked_refresh(store, "2025-01-01 00:00:00").report.collect()}
    assert [r for r in refresh.RELATIONS if report[r].status != "pass"] == []
    assert report["silver_opportunities"].rows == 5 and report["silver_offers"].rows == 6
    raw = store.read(schemas.RAW_OFFERS).select(schemas.LOADED_AT, schemas.SOURCE_FILE).distinct().collect()
    assert [tuple(r) for r in raw] == [("2025-01-01 00:00:00", "raw_propositions")]
    assert store.read("bank_metrics").select("derniere_mise_a_jour").distinct().first()[0] == "2025-01-01 00:00:00"


def test_failing_check_skips_only_dependants(spark, scratch_dir):
    store = _store_with_fixture(spark, scratch_dir)
    damage = {"silver_opportunities": lambda df: df.withColumn("montant_total_pret", F.lit(None).cast("double"))}
    report = {r.relation: r for r in refresh.checked_refresh(store, "2025-01-01 00:00:00", overrides=damage).report.collect()}
    assert report["silver_opportunities"].status == "fail" and report["silver_opportunities"].violations == 5
    assert report["source_performance"].status == "skipped" and report["source_performance"].rows is None
    assert report["conversion_by_segment"].status == "skipped"
    assert report["bank_metrics"].status == "pass" and report["rates_by_profile"].status == "pass"


def test_rerun_after_interruption_equals_clean_run(spark, scratch_dir):
    clean_root = os.path.join(scratch_dir, "clean")
    clean = _store_with_fixture(spark, clean_root)
    expected = sorted(map(tuple, refresh.checked_refresh(clean, "2025-01-01 00:00:00").report.collect()))
    root = os.path.join(scratch_dir, "stopped")
    store = _store_with_fixture(spark, root)

    def stop(name):
        if name == "silver_offers":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        refresh.checked_refresh(store, "2025-01-01 00:00:00", after_write=stop)
    assert store.read("bronze_offers").count() == 6
    again = TableStore(spark, root)
    report = sorted(map(tuple, refresh.checked_refresh(again, "2025-01-01 00:00:00").report.collect()))
    assert report == expected
    for name in refresh.RELATIONS:
        a = sorted(map(tuple, again.read(name).collect()), key=str)
        b = sorted(map(tuple, clean.read(name).collect()), key=str)
        assert a == b, name
    commits = len(again._log())
    refresh.checked_refresh(again, "2025-01-01 00:00:00")
    assert len(TableStore(spark, root)._log()) == commits


def test_parquet_sink_replaces_what_it_wrote_before(spark, scratch_dir):
    path = os.path.join(scratch_dir, "offers.parquet")
    for rows in (raw_offers(spark), raw_offers(spark).limit(2).repartition(2)):
        extracts.write_parquet(rows, path)
        assert_rows_equal(rows_of(extracts.parquet_scan(spark, path).toPandas()), rows_of(rows.toPandas()))


def test_month_partitions_replace_only_written_months(spark, scratch_dir):
    folder = sf_dir("sf0.001")
    from pretlake.plans.layers import Layers

    offers = Layers.from_folder(spark, folder).silver_offers
    path = os.path.join(scratch_dir, "by_month")
    write_month_partitions(offers, path, "mois_creation")
    before = {r[0]: r[1] for r in read_month_partitions(spark, path).groupBy("mois_creation").count().collect()}
    assert sum(before.values()) == offers.count()
    month = sorted(m for m in before if m is not None)[0]
    # Compared as text: a Python datetime literal would be read in the session zone.
    same_month = F.date_format("mois_creation", "yyyy-MM") == month.strftime("%Y-%m")
    write_month_partitions(offers.where(same_month).limit(1), path, "mois_creation")
    after = {r[0]: r[1] for r in read_month_partitions(spark, path).groupBy("mois_creation").count().collect()}
    assert after[month] == 1
    assert {m: n for m, n in after.items() if m != month} == {m: n for m, n in before.items() if m != month}


def test_merge_after_another_refresh_equals_full_recomputation(spark, scratch_dir):
    from pretlake.operators import bronze, marts, silver, validate, versions

    folder = sf_dir("sf0.001")
    apps, offers, updates = (extracts.extract_table(spark, folder, t) for t in ("opportunites", "propositions", "opportunites_maj"))
    first, second = updates.randomSplit([0.5, 0.5], seed=11)
    store = TableStore(spark, scratch_dir)

    def full(merged):
        accepted = validate.accepted_applications(merged)
        typed = bronze.bronze_opportunities(accepted, "2025-01-08 00:00:00")
        return rows_of(marts.conversion_by_segment(silver.silver_opportunities(typed)).toPandas())

    def refreshed():
        refresh.ingest_extracts(store, apps, offers, "2025-01-01 00:00:00")
        refresh.checked_refresh(store, "2025-01-01 00:00:00")

    refreshed()
    got = refresh.refresh_after_upsert(store, first, "2025-01-08 00:00:00")
    assert_rows_equal(rows_of(got.toPandas()), full(versions.upsert_opportunities(apps, first)))
    got = refresh.refresh_after_upsert(store, second, "2025-01-08 00:00:00")
    assert_rows_equal(rows_of(got.toPandas()), full(versions.upsert_opportunities(apps, updates)))
    refreshed()
    got = refresh.refresh_after_upsert(store, second, "2025-01-08 00:00:00")
    assert_rows_equal(rows_of(got.toPandas()), full(versions.upsert_opportunities(apps, second)))


def test_dashboard_figures_from_stored_marts(spark, scratch_dir):
    from pretlake.plans import dashboard

    store = _store_with_fixture(spark, scratch_dir)
    refresh.checked_refresh(store, "2025-01-01 00:00:00")
    figures = {(r.figure, r.segment): r.value for r in dashboard.dashboard_figures(store, "2024-02-20", None).collect()}
    assert figures[("headline.nombre_banques", None)] == 2
    assert figures[("headline.nombre_propositions", None)] == 6
    assert figures[("funnel.total_opportunites", None)] == 3
    assert figures[("funnel.total_converties", None)] == 3
    assert figures[("term.nombre", "15 20ans")] == 2
    assert figures[("top_occupations.nombre_propositions", "Salarié du privé")] == 3
    narrowed = {(r.figure, r.segment): r.value for r in dashboard.dashboard_figures(
        store, "2024-02-20", 30, segment_age="Jeune").collect()}
    assert narrowed[("funnel.total_opportunites", None)] == 1
    assert narrowed[("age.nombre_propositions", "Jeune")] == 3
    assert ("age.nombre_propositions", "Milieu de vie") not in narrowed


def test_large_csv_extracts_are_split_into_files(spark, scratch_dir):
    """A file with quoted line breaks is read by one task, so files must not grow with the table."""
    rows = spark.range(10).selectExpr("cast(id as string) AS Id", "concat('a\n', id) AS Name").coalesce(1)
    extracts.write_extract_csv(rows, f"{scratch_dir}/csv", rows_per_file=3)
    got = extracts.csv_scan(spark, f"{scratch_dir}/csv")
    assert len(got.inputFiles()) == 4
    assert sorted(got.collect()) == sorted(rows.collect())


def test_stored_tables_are_compressed_with_zstandard(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace(spark.range(5), "numbers", "1")
    assert all(".zstd." in f for f in store.read("numbers").inputFiles())
