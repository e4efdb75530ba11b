"""Stored refreshes: ingestion, the checked daily rebuild, and merges.

Every relation is written to a ``TableStore`` and read back by the relations
that depend on it, so each layer is computed once per refresh. Writes replace
a table only after its new contents are complete (see ``sources.tables``), a
refresh is identified by its load time so that rerunning it skips what is
already stored, and a failed check skips only the relations that read the
failing one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pretlake import schemas
from pretlake.functions import parsing
from pretlake.operators import bronze, marts, quality, silver, validate, versions
from pretlake.sources.extracts import csv_scan
from pretlake.sources.tables import TableStore

RELATIONS = [
    "bronze_opportunities",
    "bronze_offers",
    "silver_opportunities",
    "silver_offers",
    "bank_metrics",
    "source_performance",
    "conversion_by_segment",
    "rates_by_profile",
]

# Relations each relation reads.
INPUTS = {
    "bronze_opportunities": [],
    "bronze_offers": [],
    "silver_opportunities": ["bronze_opportunities"],
    "silver_offers": ["bronze_offers", "bronze_opportunities"],
    "bank_metrics": ["silver_offers"],
    "source_performance": ["silver_opportunities", "silver_offers"],
    "conversion_by_segment": ["silver_opportunities"],
    "rates_by_profile": ["silver_offers"],
}

QUARANTINE_APPLICATIONS = "quarantine_opportunites"
QUARANTINE_OFFERS = "quarantine_propositions"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("violations", T.LongType()),
    ]
)


def version_of(load_time: str) -> str:
    """Identifier of a refresh: its load time as digits."""
    return "".join(ch for ch in load_time if ch.isdigit())


def stamp(raw: DataFrame, table: str, load_time: str) -> DataFrame:
    """Lineage columns of a raw table: one load time and the table's name."""
    return raw.withColumns({schemas.LOADED_AT: F.lit(load_time), schemas.SOURCE_FILE: F.lit(table)})


def ingest_extracts(
    store: TableStore, applications: DataFrame, offers: DataFrame, load_time: str
) -> DataFrame:
    """Store both parsed extracts as raw tables under one load time.

    Both are written before either replaces what is stored, so a file that
    can't be parsed leaves both tables as they were. Returns one row per raw
    table: rows read (counted while writing) and rows stored (counted from the
    stored table).
    """
    # Each load is a run of its own: reloading other rows under an earlier load time replaces them.
    version = f"{version_of(load_time)}-{uuid.uuid4().hex[:12]}"
    commits = store.replace_all(
        {
            schemas.RAW_APPLICATIONS: stamp(applications, schemas.RAW_APPLICATIONS, load_time),
            schemas.RAW_OFFERS: stamp(offers, schemas.RAW_OFFERS, load_time),
        },
        version,
    )
    rows = [(name, commit.rows, store.read(name).count()) for name, commit in commits.items()]
    return store.spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_stored bigint")


def store_validated(
    store: TableStore, raw: DataFrame, kinds: dict[str, str], accepted: str, quarantine: str, load_time: str
) -> DataFrame:
    """Store the rows of an extract that can be typed as table ``accepted`` and the
    invalid fields of the others as ``quarantine``, which is returned."""
    tables = {accepted: validate.accepted_rows(raw, kinds), quarantine: validate.quarantined_fields(raw, kinds)}
    store.replace_all(tables, f"{version_of(load_time)}-{uuid.uuid4().hex[:12]}")
    return store.read(quarantine)


@dataclass
class RefreshResult:
    report: DataFrame
    statuses: dict[str, str] = field(default_factory=dict)


def _refresh_version(load_time: str, loads: set[str]) -> str:
    """Identifier of the relations that a refresh builds from the raw tables of ``loads``."""
    return "-".join([version_of(load_time), *sorted(loads)])


def _stored_loads(store: TableStore) -> set[str]:
    return {store.commit_of(name).version for name in (schemas.RAW_APPLICATIONS, schemas.RAW_OFFERS)}


def _builders(store: TableStore, load_time: str) -> dict[str, Callable[[], DataFrame]]:
    return {
        "bronze_opportunities": lambda: bronze.bronze_opportunities(
            validate.accepted_applications(store.read(schemas.RAW_APPLICATIONS))
        ),
        "bronze_offers": lambda: bronze.bronze_offers(validate.accepted_offers(store.read(schemas.RAW_OFFERS))),
        "silver_opportunities": lambda: silver.silver_opportunities(store.read("bronze_opportunities")),
        "silver_offers": lambda: silver.silver_offers(
            store.read("bronze_offers"), store.read("bronze_opportunities"), _join_tasks(store, "bronze_offers")
        ),
        "bank_metrics": lambda: marts.bank_metrics(store.read("silver_offers")),
        "source_performance": lambda: marts.source_performance(
            store.read("silver_opportunities"), store.read("silver_offers")
        ),
        "conversion_by_segment": lambda: marts.conversion_by_segment(store.read("silver_opportunities")),
        "rates_by_profile": lambda: marts.rates_by_profile(store.read("silver_offers")),
    }


def _join_tasks(store: TableStore, offers: str) -> int | None:
    return silver.join_tasks(store.commit_of(offers).rows, int(store.spark.conf.get("spark.sql.shuffle.partitions")))


# Relations in dependency levels: those of one level read only earlier levels
# and are written concurrently, as parallel Spark jobs.
LEVELS = [
    ["bronze_opportunities", "bronze_offers"],
    ["silver_opportunities", "silver_offers"],
    ["bank_metrics", "source_performance", "conversion_by_segment", "rates_by_profile"],
]


def checked_refresh(
    store: TableStore,
    load_time: str,
    overrides: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    after_write: Callable[[str], None] | None = None,
    parallelism: int = 4,
) -> RefreshResult:
    """Rebuild bronze, silver and the marts from the stored raw tables, with checks.

    ``overrides`` maps a relation to a function applied to its built rows
    before storing (for instance to reproduce a damaged table); ``after_write``
    is called with each relation's name once it is stored. Quarantines of the
    rejected raw rows are stored alongside bronze. A relation whose declared
    checks fail is marked 'fail' and the relations reading it are 'skipped'.
    Relations of one dependency level are built concurrently. A refresh that
    was interrupted goes on where it stopped as long as the raw tables are the
    same; new ones are always built anew.
    """
    version = _refresh_version(load_time, _stored_loads(store))
    build = _builders(store, load_time)
    overrides = overrides or {}

    def write_quarantine(raw_name: str, quarantine: str, kinds: dict[str, str]) -> None:
        store.replace(validate.quarantined_fields(store.read(raw_name), kinds), quarantine, version, resume=True)

    def write_relation(name: str) -> tuple[str, int, int]:
        df = build[name]()
        if name in overrides:
            df = overrides[name](df)
        commit = store.replace(df, name, version, resume=True)
        if after_write is not None:
            after_write(name)
        violations = 0
        if any(c.relation == name for c in quality.DECLARED_CHECKS):
            results = quality.run_checks(name, store.read(name)).collect()
            violations = int(sum(r.violations for r in results))
        return ("fail" if violations else "pass", commit.rows, violations)

    statuses: dict[str, str] = {}
    outcome: dict[str, tuple] = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        side = [
            pool.submit(write_quarantine, schemas.RAW_APPLICATIONS, QUARANTINE_APPLICATIONS,
                        schemas.kinds(schemas.APPLICATION_COLUMNS)),
            pool.submit(write_quarantine, schemas.RAW_OFFERS, QUARANTINE_OFFERS, schemas.kinds(schemas.OFFER_COLUMNS)),
        ]
        for level in LEVELS:
            running = {}
            for name in level:
                if any(statuses.get(dep) in ("fail", "skipped") for dep in INPUTS[name]):
                    statuses[name] = "skipped"
                    outcome[name] = ("skipped", None, 0)
                else:
                    running[name] = pool.submit(write_relation, name)
            for name, future in running.items():
                outcome[name] = future.result()
                statuses[name] = outcome[name][0]
        for future in side:
            future.result()
    report = [(name, *outcome[name]) for name in RELATIONS]
    return RefreshResult(store.spark.createDataFrame(report, REPORT_SCHEMA), statuses)


def refresh_from_extracts(
    store: TableStore, applications: DataFrame, offers: DataFrame, load_time: str, **options
) -> RefreshResult:
    """Ingest both extracts, then run the checked refresh."""
    ingest_extracts(store, applications, offers, load_time)
    return checked_refresh(store, load_time, **options)


def daily_refresh(store: TableStore, applications: str, offers: str, load_time: str) -> tuple[DataFrame, DataFrame | None]:
    """Load two CSV extracts into a lasting store, rebuild and check every layer, and publish the result.

    Returns the report of the refresh and that of the published names. If a
    check fails, nothing is published and the names keep showing the refresh
    before. A session whose catalog does not outlast it publishes the store
    again with :func:`publish_catalog`.
    """
    spark = store.spark
    result = refresh_from_extracts(
        store,
        csv_scan(spark, applications, schemas.APPLICATION_HEADERS),
        csv_scan(spark, offers, schemas.OFFER_HEADERS),
        load_time,
    )
    passed = set(result.statuses.values()) == {"pass"}
    return result.report, publish_catalog(store) if passed else None


def mart_reconciliation(store: TableStore) -> DataFrame:
    """Row counts compared from raw extracts through bronze, the quarantines, silver and the marts."""
    read = store.read

    def count(name: str) -> int:
        return read(name).count()

    def rejected(quarantine: str) -> int:
        return read(quarantine).where("field_number = 1").count()

    rows = [
        ("raw_opportunites", count(schemas.RAW_APPLICATIONS), count("bronze_opportunities") + rejected(QUARANTINE_APPLICATIONS)),
        ("raw_propositions", count(schemas.RAW_OFFERS), count("bronze_offers") + rejected(QUARANTINE_OFFERS)),
        ("bank_metrics", count("silver_offers"), _sum(read("bank_metrics"), "nombre_propositions")),
        ("rates_by_profile", count("silver_offers"), _sum(read("rates_by_profile"), "nombre_propositions")),
        ("conversion_by_segment", count("silver_opportunities"), _sum(read("conversion_by_segment"), "total_opportunites")),
    ]
    return store.spark.createDataFrame(
        [(n, a, o, a == o) for n, a, o in rows], "check_name string, attendu bigint, obtenu bigint, ok boolean"
    )


def _sum(df: DataFrame, column: str) -> int:
    return int(df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0])


CURRENT_APPLICATIONS = "opportunites_courantes"
CURRENT_SILVER = "silver_opportunities_courantes"


def refresh_after_upsert(store: TableStore, updates: DataFrame, load_time: str) -> DataFrame:
    """Merge a re-export into the stored applications and recompute the segment
    conversion mart from all of them.

    The merge starts from the raw applications or from the stored merged table
    (``opportunites_courantes``), whichever is newer. The merged rows are
    validated, typed and enriched under ``load_time`` and stored as
    ``silver_opportunities_courantes``. Each call stores new versions.
    """
    version = f"{version_of(load_time)}-{uuid.uuid4().hex[:12]}"
    base = store.read(store.newest_of(CURRENT_APPLICATIONS, schemas.RAW_APPLICATIONS))
    store.replace(versions.upsert_opportunities(base, updates), CURRENT_APPLICATIONS, version)
    accepted = validate.accepted_applications(store.read(CURRENT_APPLICATIONS))
    store.replace(silver.silver_opportunities(bronze.bronze_opportunities(accepted, load_time)), CURRENT_SILVER, version)
    store.replace(marts.conversion_by_segment(store.read(CURRENT_SILVER)), "conversion_by_segment", version)
    return store.read("conversion_by_segment")


ALL_VERSIONS = "versions_opportunites"
HISTORY = "historique_opportunites"


def add_to_history(store: TableStore, rows: DataFrame, load_time: str) -> DataFrame:
    """Add an extract's applications to the stored versions and rebuild the history table from them.

    The versions keep deletions, which the history shows only as the end of the
    version before. They are stored with their periods, so the history is read
    off them row by row. Adding the same extract again changes nothing.
    """
    version = f"{version_of(load_time)}-{uuid.uuid4().hex[:12]}"
    known = store.read(ALL_VERSIONS) if store.exists(ALL_VERSIONS) else rows.limit(0)
    store.replace(versions.merge_dated_versions(known, rows), ALL_VERSIONS, version)
    store.replace(versions.without_deletions(store.read(ALL_VERSIONS)), HISTORY, version)
    return store.read(HISTORY)


#: Schema and name under which SQL users and the dashboard read each stored relation.
CATALOG = {
    schemas.RAW_APPLICATIONS: ("source", "raw_opportunites"),
    schemas.RAW_OFFERS: ("source", "raw_propositions"),
    "bronze_opportunities": ("main_bronze", "bronze_opportunites"),
    "bronze_offers": ("main_bronze", "bronze_propositions"),
    "silver_opportunities": ("main_silver", "opportunites_enrichies"),
    "silver_offers": ("main_silver", "propositions_enrichies"),
    "bank_metrics": ("main_gold", "metriques_banques"),
    "source_performance": ("main_gold", "performance_source"),
    "conversion_by_segment": ("main_gold", "taux_conversion_opportunites"),
    "rates_by_profile": ("main_gold", "taux_par_profil"),
}


def publish_catalog(store: TableStore) -> DataFrame:
    """Make the stored relations readable as ``schema.table`` and report their size and latest load time.

    Each name is a view of the relation's current version; publishing again
    after another refresh switches it to the new one.
    """
    reports = []
    for relation, (schema, table) in CATALOG.items():
        store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        path = store.commit_of(relation).path.replace("`", "``")
        store.spark.sql(f"CREATE OR REPLACE VIEW {schema}.{table} AS SELECT * FROM parquet.`{path}`")
        published = store.spark.table(f"{schema}.{table}")
        loaded = schemas.LOADED_AT if schemas.LOADED_AT in published.columns else "derniere_mise_a_jour"
        reports.append(published.agg(
            F.lit(schema).alias("schema_name"),
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("nombre_lignes"),
            F.max(loaded).alias("derniere_mise_a_jour"),
        ))
    return reduce(DataFrame.unionByName, reports)


#: Columns that name an application in the stored tables. An offer has an ``Id`` of its own, so the first one found counts.
_APPLICATION_IDS = ("Opportunity__c", "opportunity_id", "Id")


def _without(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows of a stored table that name none of the ``erased`` applications."""
    named = next(c for c in _APPLICATION_IDS if c in rows.columns)
    return rows.join(erased, F.col(named) == F.col("_erased"), "left_anti")


def erase_deleted_applications(store: TableStore, updates: DataFrame, load_time: str) -> DataFrame:
    """Erase applications that a re-export marks as deleted, with their offers, from every current table.

    All tables of the store that name an application lose its rows: raw tables,
    bronze and silver, merged applications, histories and what streams keep. The
    quarantines and the marts are then rebuilt from what remains, and so are
    bronze and silver if they don't belong to the stored raw tables. Returns the
    rows of each relation before and after.

    The store never deletes files, so superseded versions still hold the erased
    rows. Delete the folders that ``store.superseded_folders()`` lists to
    complete the erasure.
    """
    before = {name: store.commit_of(name).rows for name in CATALOG}
    erased = versions.deleted_applications(store.read(schemas.RAW_APPLICATIONS), updates).select(F.col("Id").alias("_erased")).persist()
    rebuilt = {*RELATIONS, QUARANTINE_APPLICATIONS, QUARANTINE_OFFERS}
    current = {name: store.read(name) for name in store.tables()}
    remaining = {name: _without(rows, erased) for name, rows in current.items()
                 if name not in rebuilt and not set(_APPLICATION_IDS).isdisjoint(rows.columns)}
    built_from = "-".join(sorted(_stored_loads(store)))
    version = f"{version_of(load_time)}-{uuid.uuid4().hex[:12]}"
    try:
        # Typed rows have no id where the raw one is a null token, so they can't be told by it.
        typed = [] if not erased.where(parsing.is_null_token("_erased")).isEmpty() else [
            name for name in (*LEVELS[0], *LEVELS[1]) if store.commit_of(name).version.endswith(f"-{built_from}")]
        store.replace_all(remaining, version)
        # The refresh below finds these as its own and goes on from them.
        store.replace_all({name: _without(current[name], erased) for name in typed}, _refresh_version(load_time, {version}))
    finally:
        erased.unpersist()
    statuses = checked_refresh(store, load_time).statuses
    stale = [name for name, status in statuses.items() if status == "skipped"]
    if stale:
        raise RuntimeError(f"erased rows remain in {stale}, which a failed check kept from being rebuilt")
    rows = [(name, before[name], store.commit_of(name).rows) for name in CATALOG]
    return store.spark.createDataFrame(rows, "relation string, lignes_avant bigint, lignes_apres bigint")
