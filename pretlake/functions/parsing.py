"""Text-to-type parsing for CRM extract fields, as native Spark expressions.

Every raw field arrives as text. These builders null the export's null tokens,
test whether a field can be typed, and type it, without leaving the JVM.

Each rule is written once as Spark SQL expression text over a column name
(``*_sql``) and wrapped as a ``Column`` with ``F.expr``: a wide table's rules
then reach the JVM as one expression per column instead of one remote call
per literal, which keeps plan construction fast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing: the null tokens of pandas' CSV reader
# defaults, which the extracts' producers use; the empty field is included.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# '$' would also match before a final line break, so patterns end with '\\z'.
# Plain decimal number: optional sign, digits, optional point followed by digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# Timestamp: date, 'T' or space, time, optional fraction, optional zone suffix.
TIME_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)
# Zone suffix dropped to keep the written wall-clock time.
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
# Spellings of a valid flag, compared after lower-casing.
FLAG_SPELLINGS = ["true", "false", "1", "0"]
TRUE_SPELLINGS = ["true", "1"]


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


TOKEN_LIST = ", ".join(sql_literal(t) for t in NULL_TOKENS)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_token_sql(c: str) -> str:
    return f"({c} IN ({TOKEN_LIST}))"


def clean_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKEN_LIST}) THEN NULL ELSE {c} END"


def valid_sql(c: str, kind: str) -> str:
    if kind == "number":
        return f"({c} RLIKE {sql_literal(NUMBER_PATTERN)})"
    if kind == "integer":
        # A number beyond the integer range can't be typed.
        return f"({c} RLIKE {sql_literal(NUMBER_PATTERN)} AND abs(bround(try_cast({c} AS DOUBLE), 0)) <= 2147483647)"
    if kind == "flag":
        return f"(lower({c}) IN ({', '.join(sql_literal(s) for s in FLAG_SPELLINGS)}))"
    if kind == "time":
        return f"({c} RLIKE {sql_literal(TIME_PATTERN)})"
    return "true"


def invalid_sql(c: str, kind: str) -> str:
    """True for a raw field that is neither null, nor a null token, nor
    typeable as ``kind``; never null. No null token is a valid number, flag
    or time, so the test reads the raw text directly."""
    if kind == "text":
        return "false"
    return f"coalesce(NOT {valid_sql(c, kind)} AND NOT {null_token_sql(c)}, false)"


def typed_sql(c: str, kind: str) -> str:
    """A valid (or null) field typed as ``kind``."""
    if kind == "number":
        return f"try_cast({c} AS DOUBLE)"
    if kind == "integer":
        # Read as a number, then rounded half to even ('29.7' and '30.5' give 30).
        return f"CAST(bround(try_cast({c} AS DOUBLE), 0) AS INT)"
    if kind == "flag":
        trues = ", ".join(sql_literal(s) for s in TRUE_SPELLINGS)
        return f"CASE WHEN lower({c}) IN ({trues}) THEN true WHEN {c} IS NOT NULL THEN false END"
    if kind == "time":
        # The zone suffix is dropped, not applied: the wall-clock time is kept,
        # so no value moves to another day or month whatever the session zone.
        return (
            f"try_cast(replace(regexp_replace({c}, {sql_literal(ZONE_SUFFIX_PATTERN)}, ''), 'T', ' ') "
            "AS TIMESTAMP_NTZ)"
        )
    return c


def is_null_token(c: str) -> Column:
    return F.expr(null_token_sql(quoted(c)))


def null_tokens_to_null(c: str) -> Column:
    return F.expr(clean_sql(quoted(c)))


def is_valid_number(c: str) -> Column:
    return F.expr(valid_sql(quoted(c), "number"))


def field_is_invalid(c: str, kind: str) -> Column:
    return F.expr(invalid_sql(quoted(c), kind))


def typed(c: str, kind: str) -> Column:
    return F.expr(typed_sql(quoted(c), kind))


def to_double(c: str) -> Column:
    return typed(c, "number")


def to_wallclock(c: str) -> Column:
    return typed(c, "time")
