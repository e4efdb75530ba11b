"""Record versions: current version per id, merges of re-exports, change diffs.

The extracts hold exact copies and older versions of the same record. The
current version of an id is the row with the latest LastModifiedDate read as
wall-clock time. It is picked with ``max_by`` in a grouped aggregation, which
Spark pre-aggregates in every task before the shuffle, so copies collapse
map-side. Whole rows are carried through that shuffle; callers that use a few
fields name them, and the others are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pretlake import schemas
from pretlake.functions import parsing

_ROW = "_row"


def _latest(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple."""
    packed = df.select(
        F.col(key).alias("_key"),
        F.struct(*order).alias("_order"),
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias(_ROW),
    )
    best = packed.groupBy("_key").agg(F.max_by(_ROW, "_order").alias(_ROW))
    return best.select(*[F.col(f"{_ROW}.`{c}`").alias(c) for c in columns])


def _modified(df: DataFrame) -> Column:
    return parsing.to_wallclock("LastModifiedDate")


def _current(raw: DataFrame, columns: list[str]) -> DataFrame:
    return _latest(raw, "Id", [_modified(raw), F.col("LastModifiedDate")], columns)


def dedupe_opportunities(raw: DataFrame, columns: list[str] = schemas.APPLICATION_HEADERS) -> DataFrame:
    """Current version of every application id, values as raw text."""
    return _current(raw, columns)


def dedupe_offers(raw: DataFrame, columns: list[str] = schemas.OFFER_HEADERS) -> DataFrame:
    """Current version of every offer id, values as raw text."""
    return _current(raw, columns)


def is_deleted(c: Column) -> Column:
    return F.coalesce(F.lower(c) == "true", F.lit(False))


def _merged(current: DataFrame, updates: DataFrame, columns: list[str]) -> DataFrame:
    """Latest version of each id over both tables, deletions included; the re-export wins a tie."""
    fields = list(dict.fromkeys(["Id", "LastModifiedDate", *columns]))
    union = current.select(*fields, F.lit(None).cast("string").alias("IsDeleted"), F.lit(0).alias("_prio")).unionByName(
        updates.select(*fields, "IsDeleted", F.lit(1).alias("_prio"))
    )
    return _latest(union, "Id", [_modified(union), F.col("_prio"), F.col("LastModifiedDate")], [*columns, "IsDeleted"])


def deleted_applications(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Ids whose latest version is marked deleted."""
    return _merged(current, updates, ["Id"]).where(is_deleted(F.col("IsDeleted"))).select("Id")


def upsert_opportunities(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a re-export into the applications.

    Over both tables' rows, each id keeps its latest version, the re-export
    winning a tie; ids whose winning version is marked deleted are removed.
    Re-applying the same re-export gives the same result.
    """
    latest = _merged(current, updates, schemas.APPLICATION_HEADERS)
    return latest.where(~is_deleted(F.col("IsDeleted"))).drop("IsDeleted")


def _flagged(df: DataFrame, priority: int, columns: list[str]) -> DataFrame:
    known_flag = F.col("IsDeleted") if "IsDeleted" in df.columns else F.lit(None).cast("string").alias("IsDeleted")
    return df.select(*columns, known_flag, F.lit(priority).alias("_prio"))


def merge_versions(known: DataFrame, added: DataFrame, columns: list[str] = schemas.APPLICATION_HEADERS) -> DataFrame:
    """Every version of every application, deletions included, once.

    A version is an id at a modification time; where both tables hold one, the
    added row counts, so adding the same rows again changes nothing. Either
    table may lack ``IsDeleted``. Of the other fields, ``columns`` are kept.
    """
    columns = list(dict.fromkeys([*columns, "Id", "LastModifiedDate"]))
    fields = [*columns, "IsDeleted"]
    rows = _flagged(known, 0, columns).unionByName(_flagged(added, 1, columns))
    packed = rows.select("Id", _modified(rows).alias("_at"), F.struct("_prio", "LastModifiedDate").alias("_order"), F.struct(*fields).alias(_ROW))
    return packed.groupBy("Id", "_at").agg(F.max_by(_ROW, "_order").alias(_ROW)).select(f"{_ROW}.*")


def merge_dated_versions(known: DataFrame, added: DataFrame) -> DataFrame:
    """The rows of ``merge_versions`` with their period of validity, ``valide_du`` and ``valide_au``.

    Rows are brought together by id once, and both steps then work in that order.
    """
    fields = [*schemas.APPLICATION_HEADERS, "IsDeleted"]
    rows = _flagged(known, 0, schemas.APPLICATION_HEADERS).unionByName(_flagged(added, 1, schemas.APPLICATION_HEADERS))
    together = rows.withColumn("valide_du", _modified(rows)).repartition("Id")
    same_version = Window.partitionBy("Id", "valide_du").orderBy(F.desc("_prio"), F.desc("LastModifiedDate"))
    once = together.withColumn("_rank", F.row_number().over(same_version)).where("_rank = 1")
    end = F.lead("valide_du").over(Window.partitionBy("Id").orderBy("valide_du"))
    return once.select(*fields, "valide_du", end.alias("valide_au"))


def without_deletions(dated: DataFrame) -> DataFrame:
    return dated.where(~is_deleted(F.col("IsDeleted"))).drop("IsDeleted")


def application_history(all_versions: DataFrame) -> DataFrame:
    """Versions with their period of validity, from ``merge_versions``.

    A version ends when the next one of its id begins; a deletion ends the one
    before it and has no row of its own. The last version has no end.
    """
    begin = _modified(all_versions)
    end = F.lead(begin).over(Window.partitionBy("Id").orderBy(begin))
    return without_deletions(all_versions.select("*", begin.alias("valide_du"), end.alias("valide_au")))


def snapshot_diff(before: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify every re-exported id as deleted, inserted, updated or unchanged.

    ``before`` holds one current version per id. A change is any column other
    than LastModifiedDate differing, nulls comparing equal.
    """
    cols = schemas.APPLICATION_HEADERS
    after = _current(updates, cols + ["IsDeleted"])
    b = before.select(F.col("Id").alias("_before_id"), *[F.col(f"`{c}`").alias(f"_b_{c}") for c in cols])
    joined = after.join(b, after["Id"] == b["_before_id"], "left")
    compared = [c for c in cols if c not in ("Id", "LastModifiedDate")]
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"`{c}`").eqNullSafe(F.col(f"`_b_{c}`"))
    change = (
        F.when(is_deleted(F.col("IsDeleted")), F.lit("deleted"))
        .when(F.col("_before_id").isNull(), F.lit("inserted"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "Id",
        change.alias("change_type"),
        F.col("_b_StageName").alias("etape_avant"),
        F.col("StageName").alias("etape_apres"),
    )


def stage_transitions(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Number of ids per (stage before, stage after) among those in both extracts and not deleted."""
    before = dedupe_opportunities(raw, ["Id", "StageName"]).select("Id", F.col("StageName").alias("etape_avant"))
    after = _current(updates, ["Id", "StageName", "IsDeleted"]).where(~is_deleted(F.col("IsDeleted")))
    return (
        after.select("Id", F.col("StageName").alias("etape_apres"))
        .join(before, "Id")
        .groupBy("etape_avant", "etape_apres")
        .agg(F.count(F.lit(1)).alias("nombre"))
    )


def _raw_ts_sql(c: str) -> str:
    return f"CAST(replace(regexp_replace({c}, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', ''), 'T', ' ') AS TIMESTAMP)"


# Independent statements (DuckDB dialect) over the raw extract views, for tests.
DEDUPE_OPPORTUNITIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY "Id"
    ORDER BY {_raw_ts_sql('"LastModifiedDate"')} DESC, "LastModifiedDate" DESC) AS rn
  FROM opportunites) WHERE rn = 1
"""

DEDUPE_OFFERS_SQL = DEDUPE_OPPORTUNITIES_SQL.replace("FROM opportunites", "FROM propositions")

UPSERT_OPPORTUNITIES_SQL = f"""
WITH u AS (
  SELECT *, NULL AS "IsDeleted", 0 AS prio FROM opportunites
  UNION ALL BY NAME
  SELECT *, 1 AS prio FROM opportunites_maj
), r AS (
  SELECT *, row_number() OVER (PARTITION BY "Id"
    ORDER BY {_raw_ts_sql('"LastModifiedDate"')} DESC, prio DESC, "LastModifiedDate" DESC) AS rn FROM u
)
SELECT {", ".join('"' + c + '"' for c in schemas.APPLICATION_HEADERS)} FROM r
WHERE rn = 1 AND coalesce(lower("IsDeleted") = 'true', false) = false
"""

SNAPSHOT_DIFF_SQL = f"""
WITH before AS ({DEDUPE_OPPORTUNITIES_SQL}),
after AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY "Id"
      ORDER BY {_raw_ts_sql('"LastModifiedDate"')} DESC, "LastModifiedDate" DESC) AS rn
    FROM opportunites_maj) WHERE rn = 1
)
SELECT a."Id",
  CASE WHEN lower(a."IsDeleted") = 'true' THEN 'deleted'
       WHEN b."Id" IS NULL THEN 'inserted'
       WHEN {" OR ".join(f'a."{c}" IS DISTINCT FROM b."{c}"' for c in schemas.APPLICATION_HEADERS if c not in ("Id", "LastModifiedDate"))}
         THEN 'updated'
       ELSE 'unchanged' END AS change_type,
  b."StageName" AS etape_avant, a."StageName" AS etape_apres
FROM after a LEFT JOIN before b ON a."Id" = b."Id"
"""

STAGE_TRANSITIONS_SQL = f"""
WITH d AS ({SNAPSHOT_DIFF_SQL})
SELECT etape_avant, etape_apres, CAST(count(*) AS BIGINT) AS nombre FROM d
WHERE change_type IN ('updated', 'unchanged') GROUP BY 1, 2
"""

APPLICATION_HISTORY_SQL = f"""
WITH u AS (
  SELECT *, NULL AS "IsDeleted", 0 AS prio FROM opportunites
  UNION ALL BY NAME
  SELECT *, 1 AS prio FROM opportunites_maj
), v AS (
  SELECT *, {_raw_ts_sql('"LastModifiedDate"')} AS valide_du FROM u
  QUALIFY row_number() OVER (PARTITION BY "Id", valide_du ORDER BY prio DESC, "LastModifiedDate" DESC) = 1
), p AS (SELECT *, lead(valide_du) OVER (PARTITION BY "Id" ORDER BY valide_du) AS valide_au FROM v)
SELECT {", ".join('"' + c + '"' for c in schemas.APPLICATION_HEADERS)}, valide_du, valide_au
FROM p WHERE coalesce(lower("IsDeleted") = 'true', false) = false
"""
