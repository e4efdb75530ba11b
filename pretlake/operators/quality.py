"""Data checks: each finds the rows or values that violate a rule.

A check passes when it finds nothing. ``quality_checks`` batches the declared
checks of a table into one aggregate scan with ``count_if`` instead of one job
per check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pretlake.functions import rules


def check_not_null(df: DataFrame, columns: list[str], id_column: str) -> DataFrame:
    """One row (id, column_name) per row and listed column that is null."""
    flagged = df.select(
        F.col(id_column),
        F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])).alias("column_name"),
    )
    return flagged.where(F.col("column_name").isNotNull())


def check_accepted_values(df: DataFrame, column: str, accepted: list) -> DataFrame:
    """Distinct non-null values outside ``accepted`` with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring on more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


@dataclass(frozen=True)
class Check:
    relation: str
    column_name: str
    check_name: str
    accepted: tuple = ()

    def violation(self) -> Column:
        """Per-row violation test (not used for ``unique``)."""
        c = F.col(self.column_name)
        if self.check_name == "not_null":
            return c.isNull()
        if self.check_name == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.accepted))
        raise ValueError(self.check_name)


# The declared checks of the enriched applications and the bank scorecard.
DECLARED_CHECKS = [
    Check("silver_opportunities", "montant_total_pret", "not_null"),
    Check("silver_opportunities", "segment_age", "not_null"),
    Check("silver_opportunities", "segment_age", "accepted_values", tuple(rules.AGE_SEGMENTS)),
    Check("silver_opportunities", "segment_revenus", "accepted_values", tuple(rules.INCOME_SEGMENTS)),
    Check("silver_opportunities", "is_converted", "not_null"),
    Check("silver_opportunities", "is_converted", "accepted_values", (0, 1)),
    Check("bank_metrics", "partenaire_id", "unique"),
    Check("bank_metrics", "nombre_propositions", "not_null"),
]

def run_checks(relation: str, df: DataFrame, checks: list[Check] | None = None) -> DataFrame:
    """Violations per declared check of one relation, from one scan per kind.

    Row-level checks are batched into one aggregate; a uniqueness check counts
    non-null values occurring more than once.
    """
    checks = [c for c in (checks or DECLARED_CHECKS) if c.relation == relation]
    parts: list[DataFrame] = []
    row_checks = [c for c in checks if c.check_name != "unique"]
    if row_checks:
        counts = df.agg(*[F.count_if(c.violation()).alias(f"_c{i}") for i, c in enumerate(row_checks)])
        stacked = F.array(
            *[
                F.struct(
                    F.lit(c.relation).alias("relation"),
                    F.lit(c.column_name).alias("column_name"),
                    F.lit(c.check_name).alias("check_name"),
                    F.col(f"_c{i}").cast("long").alias("violations"),
                )
                for i, c in enumerate(row_checks)
            ]
        )
        parts.append(counts.select(F.inline(stacked)))
    for c in checks:
        if c.check_name == "unique":
            dupes = check_unique(df, c.column_name).agg(F.count(F.lit(1)).alias("violations"))
            parts.append(
                dupes.select(
                    F.lit(c.relation).alias("relation"),
                    F.lit(c.column_name).alias("column_name"),
                    F.lit(c.check_name).alias("check_name"),
                    F.col("violations").cast("long"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def quality_checks(silver_opportunities: DataFrame, bank_metrics: DataFrame) -> DataFrame:
    """The eight declared checks: relation, column, check, violations, passed."""
    results = run_checks("silver_opportunities", silver_opportunities).unionByName(
        run_checks("bank_metrics", bank_metrics)
    )
    return results.withColumn("passed", F.col("violations") == 0)


# Independent statements (DuckDB dialect), for tests.
CHECK_NOT_NULL_SQL = """
SELECT proposition_id, 'opportunity_id' AS column_name FROM bronze_offers WHERE opportunity_id IS NULL
UNION ALL
SELECT proposition_id, 'partenaire_id' FROM bronze_offers WHERE partenaire_id IS NULL
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT usage_bien AS value, CAST(count(*) AS BIGINT) AS n FROM bronze_opportunities
WHERE usage_bien IS NOT NULL
  AND usage_bien NOT IN ('Résidence principale', 'Investissement locatif', 'Résidence secondaire')
GROUP BY 1
"""

CHECK_UNIQUE_SQL = """
SELECT opportunity_id AS value, CAST(count(*) AS BIGINT) AS n FROM bronze_opportunities
WHERE opportunity_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

QUALITY_CHECKS_SQL = """
WITH s AS (
  SELECT
    count_if(montant_total_pret IS NULL) AS a,
    count_if(segment_age IS NULL) AS b,
    count_if(segment_age NOT IN ('Jeune', 'Milieu de vie', 'Senior', 'Non défini')) AS c,
    count_if(segment_revenus NOT IN ('Revenus modestes', 'Revenus moyens', 'Revenus élevés', 'Non défini')) AS d,
    count_if(is_converted IS NULL) AS e,
    count_if(is_converted NOT IN (0, 1)) AS f
  FROM silver_opportunities
), u AS (
  SELECT count(*) AS g FROM (SELECT partenaire_id FROM bank_metrics WHERE partenaire_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1)
), n AS (SELECT count_if(nombre_propositions IS NULL) AS h FROM bank_metrics),
r AS (
  SELECT 'silver_opportunities' AS relation, 'montant_total_pret' AS column_name, 'not_null' AS check_name, a AS v FROM s
  UNION ALL SELECT 'silver_opportunities', 'segment_age', 'not_null', b FROM s
  UNION ALL SELECT 'silver_opportunities', 'segment_age', 'accepted_values', c FROM s
  UNION ALL SELECT 'silver_opportunities', 'segment_revenus', 'accepted_values', d FROM s
  UNION ALL SELECT 'silver_opportunities', 'is_converted', 'not_null', e FROM s
  UNION ALL SELECT 'silver_opportunities', 'is_converted', 'accepted_values', f FROM s
  UNION ALL SELECT 'bank_metrics', 'partenaire_id', 'unique', g FROM u
  UNION ALL SELECT 'bank_metrics', 'nombre_propositions', 'not_null', h FROM n
)
SELECT relation, column_name, check_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM r
"""
