"""Bronze layer: rename raw extract fields to business names and type them.

Input is the rows accepted by validation. No row is filtered or deduplicated;
text is kept byte for byte except the one project-type spelling rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretlake import schemas
from pretlake.functions import parsing, rules


def _typed_exprs(mapping: list[tuple[str, str, str]]) -> list[str]:
    """One SQL expression per bronze column, sent to the JVM in one call."""
    return [f"{parsing.typed_sql(parsing.quoted(h), k)} AS {n}" for h, n, k in mapping]


def _lineage_exprs(df: DataFrame, load_time: str | None) -> list[str]:
    """Load time stamped with ``load_time`` when given, else carried over from
    a raw table that already holds it; the source column is added after."""
    if load_time is not None or schemas.LOADED_AT not in df.columns:
        value = "CAST(NULL AS STRING)" if load_time is None else parsing.sql_literal(load_time)
        return [f"{value} AS {schemas.LOADED_AT}", f"'' AS {schemas.SOURCE_FILE}"]
    return [schemas.LOADED_AT, f"'' AS {schemas.SOURCE_FILE}"]


def bronze_opportunities(accepted: DataFrame, load_time: str | None = None) -> DataFrame:
    """46 business columns plus lineage, one row per accepted raw row."""
    typed = accepted.selectExpr(*_typed_exprs(schemas.APPLICATION_COLUMNS), *_lineage_exprs(accepted, load_time))
    return typed.withColumn("type_projet", rules.normalize_project_type(F.col("type_projet"))).withColumn(
        schemas.SOURCE_FILE, F.lit(schemas.RAW_APPLICATIONS)
    )


def bronze_offers(accepted: DataFrame, load_time: str | None = None) -> DataFrame:
    """Eight business columns plus lineage, one row per accepted raw row."""
    typed = accepted.selectExpr(*_typed_exprs(schemas.OFFER_COLUMNS), *_lineage_exprs(accepted, load_time))
    return typed.withColumn(schemas.SOURCE_FILE, F.lit(schemas.RAW_OFFERS))
