"""Streaming jobs give the batch results whatever the batching, and a restart
from the checkpoint neither loses nor doubles rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from comparison import assert_rows_equal, rows_of, sf_dir
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pretlake import jobs, schemas
from pretlake.operators import bronze, silver, validate, versions
from pretlake.plans.layers import DEFAULT_LOAD_TIME
from pretlake.sources import extracts
from pretlake.sources.tables import TableStore
from pretlake.streaming import extract_streams

FOLDER = "sf0.001"


def deliver(table, headers, folder, files):
    """Writes the table as ``files`` CSV files into ``folder``, in export order."""
    ordered = table.select(*headers).withColumn("_seq", F.monotonically_increasing_id())
    extracts.write_extract_csv(ordered.repartitionByRange(files, "_seq").drop("_seq"), folder)


def test_ingest_is_exactly_once_across_restarts(spark, scratch_dir):
    offers = extracts.extract_table(spark, sf_dir(FOLDER), "propositions")
    first, second = offers.randomSplit([0.5, 0.5], seed=3)
    source = os.path.join(scratch_dir, "in")
    table = os.path.join(scratch_dir, "raw")
    checkpoint = os.path.join(scratch_dir, "cp")
    deliver(first, schemas.OFFER_HEADERS, os.path.join(source, "a"), 3)
    src_glob = os.path.join(source, "*")
    extract_streams.ingest_offer_files(spark, src_glob, table, checkpoint)
    deliver(second, schemas.OFFER_HEADERS, os.path.join(source, "b"), 2)
    # Restart from the checkpoint: files already stored are not read again.
    got = extract_streams.ingest_offer_files(spark, src_glob, table, checkpoint, files_per_batch=2)
    expected = extracts.csv_scan(spark, src_glob, schemas.OFFER_HEADERS)
    assert got.count() == offers.count()
    assert_rows_equal(rows_of(got.drop(schemas.LOADED_AT, schemas.SOURCE_FILE).toPandas()), rows_of(expected.toPandas()))
    assert got.where(F.col(schemas.LOADED_AT).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")).count() == got.count()


@pytest.mark.parametrize("files", [1, 4])
def test_current_offers_match_batch_dedupe(spark, scratch_dir, files):
    offers = extracts.extract_table(spark, sf_dir(FOLDER), "propositions")
    source = os.path.join(scratch_dir, "in")
    deliver(offers, schemas.OFFER_HEADERS, source, files)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    got = extract_streams.current_offers(spark, source, store, os.path.join(scratch_dir, "cp"), 2)
    expected = jobs.dedupe_offers(spark, sf_dir(FOLDER))
    assert_rows_equal(rows_of(got.toPandas()), rows_of(expected.toPandas()))


def test_late_older_version_does_not_replace_newer(spark, scratch_dir):
    # Made-up offer versions: the newer one arrives first.
    header = ",".join(schemas.OFFER_HEADERS) + "\n"
    newer = "P1,B,O1,B1,3.5,240,0.2,x,2024-01-01 00:00:00,2024-02-01 00:00:00\n"
    older = "P1,A,O1,B1,3.9,240,0.2,x,2024-01-01 00:00:00,2024-01-15T00:00:00.000+0000\n"
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    with open(os.path.join(source, "1.csv"), "w") as f:
        f.write(header + newer)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    checkpoint = os.path.join(scratch_dir, "cp")
    extract_streams.current_offers(spark, source, store, checkpoint)
    with open(os.path.join(source, "2.csv"), "w") as f:
        f.write(header + older)
    got = extract_streams.current_offers(spark, source, TableStore(spark, store.root), checkpoint).collect()
    assert [(r.Id, r.Name, r.TXHA__c) for r in got] == [("P1", "B", "3.5")]


class StoppingStore(TableStore):
    """Fails right after it has stored one version of a table, before the stream can note its progress."""

    def __init__(self, spark, root, table, version):
        super().__init__(spark, root)
        self.stop = table, version

    def _append_log(self, *commits):
        super()._append_log(*commits)
        if self.stop in [(c.table_name, c.version) for c in commits]:
            raise RuntimeError("stopped by the test")


def run_with_stop(spark, scratch_dir, run, table):
    """Runs a stream job one file at a time, stops it in its second batch and starts it again."""
    root, checkpoint = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "cp")
    if table is not None:
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run(StoppingStore(spark, root, table, f"{1:012d}"), checkpoint)
    return run(TableStore(spark, root), checkpoint)


def test_current_offers_after_a_stop(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    deliver(extracts.extract_table(spark, sf_dir(FOLDER), "propositions"), schemas.OFFER_HEADERS, source, 3)
    run = lambda store, checkpoint: extract_streams.current_offers(spark, source, store, checkpoint, 1)
    got = run_with_stop(spark, scratch_dir, run, extract_streams.CURRENT_OFFERS)
    assert_rows_equal(rows_of(got.toPandas()), rows_of(jobs.dedupe_offers(spark, sf_dir(FOLDER)).toPandas()))
    stored = TableStore(spark, os.path.join(scratch_dir, "tables")).read(extract_streams.CURRENT_OFFERS)
    assert stored.count() == got.count()


@pytest.mark.parametrize("table", [None, extract_streams.SCORECARD])
def test_bank_scorecard_stream_equals_batch(spark, scratch_dir, table):
    folder = sf_dir(FOLDER)
    source = os.path.join(scratch_dir, "in")
    deliver(extracts.extract_table(spark, folder, "propositions"), schemas.OFFER_HEADERS, source, 3)
    apps = extracts.extract_table(spark, folder, "opportunites")

    def run(store, checkpoint):
        return extract_streams.bank_scorecard(spark, source, apps, store, checkpoint, DEFAULT_LOAD_TIME, 1)

    got = run_with_stop(spark, scratch_dir, run, table)
    assert_rows_equal(rows_of(got.toPandas()), rows_of(jobs.bank_metrics(spark, folder).toPandas()), rel=1e-9)


@pytest.mark.parametrize("table", [None, extract_streams.FUNNEL_TABLE])
@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_channel_funnel_stream_equals_batch(spark, scratch_dir, folder, table):
    apps = extracts.extract_table(spark, sf_dir(folder), "opportunites")
    source = os.path.join(scratch_dir, "in")
    # Newest versions first, so that older ones arrive late.
    deliver(apps.orderBy(F.col("LastModifiedDate").desc()), schemas.APPLICATION_HEADERS, source, 3)
    run = lambda store, checkpoint: extract_streams.channel_funnel(spark, source, store, checkpoint, 1)
    got = run_with_stop(spark, scratch_dir, run, table)
    latest_valid = versions.dedupe_opportunities(validate.accepted_applications(apps))
    current = silver.silver_opportunities(bronze.bronze_opportunities(latest_valid, DEFAULT_LOAD_TIME))
    expected = current.groupBy("origine", "mois_creation").agg(
        F.count(F.lit(1)).alias("nombre_opportunites"), F.sum("is_converted").cast("long").alias("nombre_converties")
    )
    assert_rows_equal(rows_of(got.toPandas()), rows_of(expected.toPandas()))


@pytest.mark.parametrize("table", [None, extract_streams.UNANSWERED])
def test_unanswered_applications(spark, scratch_dir, table):
    """Equal to a search over all offers of each application, with late files and after a stop."""
    folder = sf_dir(FOLDER)
    apps, offers = os.path.join(scratch_dir, "apps"), os.path.join(scratch_dir, "offers")
    deliver(extracts.extract_table(spark, folder, "opportunites"), schemas.APPLICATION_HEADERS, apps, 2)
    deliver(extracts.extract_table(spark, folder, "propositions").orderBy(F.col("CreatedDate").desc()), schemas.OFFER_HEADERS, offers, 3)
    run = lambda store, checkpoint: extract_streams.unanswered_applications(spark, apps, offers, store, checkpoint, "2024-10-01 00:00:00", 14, 1)
    got = rows_of(run_with_stop(spark, scratch_dir, run, table).toPandas())
    created, quoted = {}, {}
    lay = jobs.layers(spark, folder)
    for found, rows in ((created, lay.bronze_applications), (quoted, lay.bronze_offers)):
        for r in rows.select("opportunity_id", "date_creation").collect():
            if r.date_creation is not None:
                found[r.opportunity_id] = min(r.date_creation, found.get(r.opportunity_id, r.date_creation))
    expected = []
    for app, date in created.items():
        due, first = date + dt.timedelta(days=14), quoted.get(app)
        if due <= dt.datetime(2024, 10, 1) and (first is None or first > due):
            expected.append((app, date, due, first))
    assert len(expected) > 10
    assert_rows_equal(got, expected)


def test_no_files_yet(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    assert extract_streams.current_offers(spark, source, TableStore(spark, scratch_dir), os.path.join(scratch_dir, "cp")).collect() == []


def test_file_with_other_headers_stops_the_stream(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    offers = extracts.extract_table(spark, sf_dir(FOLDER), "propositions")
    deliver(offers, schemas.OFFER_HEADERS[::-1], source, 1)
    with pytest.raises(StreamingQueryException):
        extract_streams.ingest_offer_files(spark, source, os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "cp"))


def state_partitions(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "state", "0")))


def test_larger_files_spread_current_offers_over_more_tasks(spark, scratch_dir, monkeypatch):
    offers = extracts.extract_table(spark, sf_dir(FOLDER), "propositions")
    source, checkpoint = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "cp")
    deliver(offers, schemas.OFFER_HEADERS, source, 2)
    least = int(spark.conf.get(extract_streams.SHUFFLE_PARTITIONS))
    size = sum(os.path.getsize(os.path.join(source, f)) for f in os.listdir(source) if f.endswith(".csv"))
    monkeypatch.setattr(extract_streams, "FILE_BYTES_PER_TASK", size // (least + 3) + 1)
    got = extract_streams.current_offers(spark, source, TableStore(spark, os.path.join(scratch_dir, "tables")), checkpoint)
    assert state_partitions(checkpoint) == least + 3
    assert int(spark.conf.get(extract_streams.SHUFFLE_PARTITIONS)) == least
    assert_rows_equal(rows_of(got.toPandas()), rows_of(jobs.dedupe_offers(spark, sf_dir(FOLDER)).toPandas()))


def test_larger_files_spread_the_bank_scorecard_over_more_tasks(spark, scratch_dir, monkeypatch):
    offers, apps = (extracts.extract_table(spark, sf_dir(FOLDER), name) for name in ("propositions", "opportunites"))
    source, checkpoint = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "cp")
    deliver(offers, schemas.OFFER_HEADERS, source, 2)
    least = int(spark.conf.get(extract_streams.SHUFFLE_PARTITIONS))
    size = sum(os.path.getsize(os.path.join(source, f)) for f in os.listdir(source) if f.endswith(".csv"))
    monkeypatch.setattr(extract_streams, "FILE_BYTES_PER_TASK", size // (least + 3) + 1)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    got = extract_streams.bank_scorecard(spark, source, apps, store, checkpoint, DEFAULT_LOAD_TIME)
    assert state_partitions(checkpoint) == least + 3
    assert_rows_equal(rows_of(got.toPandas()), rows_of(jobs.bank_metrics(spark, sf_dir(FOLDER)).toPandas()))
