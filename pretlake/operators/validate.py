"""Field validation of raw extracts: split rows into accepted and quarantined.

A raw row is accepted when every checked field is null or can be typed. Each
invalid field of a rejected row yields one quarantine row carrying the row's
Id and LastModifiedDate, the field's header and its raw text, so bad values
can be traced back without failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretlake import schemas
from pretlake.functions import parsing


def clean_tokens(raw: DataFrame) -> DataFrame:
    """Turn null tokens into nulls in every text column; other values unchanged.

    The projection is sent as one list of SQL expressions (one call to the
    JVM for the whole table).
    """
    exprs = [
        f"{parsing.clean_sql(parsing.quoted(c))} AS {parsing.quoted(c)}" if t == "string" else parsing.quoted(c)
        for c, t in raw.dtypes
    ]
    return raw.selectExpr(*exprs)


def _any_invalid_sql(kinds: dict[str, str]) -> str:
    return " OR ".join(parsing.invalid_sql(parsing.quoted(h), k) for h, k in kinds.items())


def accepted_rows(raw: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """The rows whose fields can all be typed, null tokens turned into nulls.

    The row test is one boolean expression, so it stays in whole-stage code
    generation; the per-field breakdown is built for rejected rows only.
    """
    return clean_tokens(raw.where(f"NOT ({_any_invalid_sql(kinds)})"))


def quarantined_fields(raw: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """One row per invalid field of the other rows.

    ``field_number`` counts the invalid fields of a raw row from 1, so the rows
    numbered 1 are as many as the rejected raw rows.
    """
    candidates = ", ".join(
        f"CASE WHEN {parsing.invalid_sql(parsing.quoted(h), k)} "
        f"THEN named_struct('field', '{h}', 'value', {parsing.quoted(h)}) END"
        for h, k in kinds.items()
    )
    return raw.where(_any_invalid_sql(kinds)).select(
        parsing.null_tokens_to_null("Id").alias("Id"),
        parsing.null_tokens_to_null("LastModifiedDate").alias("LastModifiedDate"),
        F.expr(f"posexplode(array_compact(array({candidates}))) AS (position, bad)"),
    ).select("Id", "LastModifiedDate", "bad.field", "bad.value", (F.col("position") + 1).alias("field_number"))


def accepted_applications(raw: DataFrame) -> DataFrame:
    return accepted_rows(raw, schemas.kinds(schemas.APPLICATION_COLUMNS))


def accepted_offers(raw: DataFrame) -> DataFrame:
    return accepted_rows(raw, schemas.kinds(schemas.OFFER_COLUMNS))
