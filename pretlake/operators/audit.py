"""Audits of the raw and typed extracts: label variants and column profiles.

Both unpivot the audited columns into (column, value) rows and aggregate, so
the work spreads over (column, value) keys; only the small table of distinct
labels ever reaches Python, for Unicode normalisation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pretlake import schemas
from pretlake.functions import parsing

AUDITED_LABELS = ["origine", "categorie_professionnelle", "contrat_travail", "type_projet", "usage_bien", "etape"]


@pandas_udf(T.StringType())
def canonical_label(values: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space removed, inner runs made one space, lower case."""
    return values.map(lambda v: None if v is None else " ".join(unicodedata.normalize("NFC", v).split()).lower())


def _long(df: DataFrame, columns: list[str], value_name: str = "value") -> DataFrame:
    return df.unpivot([], columns, "column_name", value_name)


def label_variants_audit(bronze_apps: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw spellings that share a canonical form with another spelling."""
    cols = columns or AUDITED_LABELS
    counts = (
        _long(bronze_apps.select(*cols), cols, "valeur")
        .where(F.col("valeur").isNotNull())
        .groupBy("column_name", "valeur")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    keyed = counts.withColumn("forme_canonique", canonical_label(F.col("valeur")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "forme_canonique"))
    return (
        keyed.withColumn("_spellings", spellings)
        .where(F.col("_spellings") >= 2)
        .select("column_name", "forme_canonique", "valeur", "n")
    )


def column_profile(raw_apps: DataFrame) -> DataFrame:
    """Per raw application column: rows, nulls, null tokens, invalid values,
    distinct values and longest value (tokens excluded).

    One aggregation counts everything but the distinct values. Those are reduced
    to (column, value) pairs first, which spreads each column over many tasks.
    """
    kinds = {h: k for h, _, k in schemas.APPLICATION_COLUMNS}
    headers = [c for c in raw_apps.columns if c in set(schemas.APPLICATION_HEADERS)]
    kept = {h: F.when(~parsing.is_null_token(h), F.col(parsing.quoted(h))) for h in headers}

    def counts(header: str) -> Column:
        return F.struct(
            F.lit(header).alias("column_name"),
            F.count(F.lit(1)).alias("lignes"),
            F.count_if(F.col(parsing.quoted(header)).isNull()).alias("nuls"),
            F.count_if(parsing.is_null_token(header)).alias("jetons_nuls"),
            F.count_if(parsing.field_is_invalid(header, kinds.get(header, "text"))).alias("invalides"),
            F.max(F.length(kept[header])).alias("longueur_max"),
        )

    counted = raw_apps.agg(F.array(*map(counts, headers)).alias("columns")).select(F.inline("columns"))
    values = _long(raw_apps.select(*(value.alias(h) for h, value in kept.items())), headers).where("value is not null").distinct()
    distinct = values.groupBy("column_name").agg(F.count("*").alias("distincts"))
    return counted.join(distinct, "column_name", "left").select(
        "column_name", "lignes", "nuls", "jetons_nuls", "invalides", F.coalesce("distincts", F.lit(0).cast("long")).alias("distincts"), "longueur_max"
    )


# Independent statements (DuckDB dialect), for tests.
LABEL_VARIANTS_AUDIT_SQL = """
WITH l AS (
  UNPIVOT (SELECT origine, categorie_professionnelle, contrat_travail, type_projet, usage_bien, etape
           FROM bronze_opportunities)
  ON origine, categorie_professionnelle, contrat_travail, type_projet, usage_bien, etape
  INTO NAME column_name VALUE valeur
), c AS (
  SELECT column_name, valeur, CAST(count(*) AS BIGINT) AS n FROM l WHERE valeur IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT *, lower(trim(regexp_replace(nfc_normalize(valeur), '\\s+', ' ', 'g'))) AS forme_canonique FROM c
)
SELECT column_name, forme_canonique, valeur, n FROM k
QUALIFY count(*) OVER (PARTITION BY column_name, forme_canonique) >= 2
"""


def _column_profile_sql() -> str:
    flags = ", ".join(f"'{f}'" for f in parsing.FLAG_SPELLINGS)
    typeable = {
        "number": f"regexp_matches(v, '{parsing.NUMBER_PATTERN}')",
        "integer": f"regexp_matches(v, '{parsing.NUMBER_PATTERN}')",
        "flag": f"lower(v) IN ({flags})",
        "time": f"regexp_matches(v, '{parsing.TIME_PATTERN}')",
    }
    token = f"v IN ({parsing.TOKEN_LIST})"
    invalid_cases = " ".join(
        f"WHEN '{h}' THEN coalesce(NOT {token} AND NOT {typeable[k]}, false)" for h, _, k in schemas.APPLICATION_COLUMNS if k != "text"
    )
    cols = ", ".join('"' + h + '"' for h in schemas.APPLICATION_HEADERS)
    return f"""
WITH l AS (
  SELECT column_name, v FROM (SELECT {cols} FROM opportunites)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN ({cols}))
)
SELECT column_name, CAST(count(*) AS BIGINT) AS lignes, CAST(count_if(v IS NULL) AS BIGINT) AS nuls,
  CAST(count_if({token}) AS BIGINT) AS jetons_nuls,
  CAST(count_if(CASE column_name {invalid_cases} ELSE false END) AS BIGINT) AS invalides,
  CAST(count(DISTINCT CASE WHEN NOT {token} THEN v END) AS BIGINT) AS distincts,
  CAST(max(CASE WHEN NOT {token} THEN length(v) END) AS INTEGER) AS longueur_max
FROM l GROUP BY 1
"""


COLUMN_PROFILE_SQL = _column_profile_sql()
