"""Every job with a SQL statement returns the same rows as the statement.

DuckDB runs the statements over the extracts and over the layers and marts that
Spark has written; those are checked against hand-worked rows elsewhere.
"""

from __future__ import annotations

import os

import pytest
from comparison import assert_matches_sql, duck, sf_dir

from pretlake import jobs
from pretlake.operators import marts
from pretlake.plans.layers import Layers

ORDERED = {"offers_by_age_ranked", "top_occupations", "bank_preview"}
STATEMENTS = jobs.statements()
#: Statements over the current version of each application.
CURRENT = {"win_rate_by_offer_count", "cohort_outcomes", "offer_counter_mismatch"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Makes a connection with the extracts, layers and marts of a folder, once for each."""
    made = {}

    def connect(name: str, current: bool):
        if (name, current) not in made:
            con, folder, root = duck(sf_dir(name)), sf_dir(name), tmp_path_factory.mktemp("tables")
            lay = jobs.layers(spark, folder)
            if current:
                lay = Layers(jobs.dedupe_opportunities(spark, folder), lay.raw_offers)
            written = {
                "bronze_opportunities": lay.bronze_applications,
                "bronze_offers": lay.bronze_offers,
                "silver_opportunities": lay.silver_applications,
                "silver_offers": lay.silver_offers,
                "bank_metrics": marts.bank_metrics(lay.silver_offers),
                "source_performance": marts.source_performance(lay.silver_applications, lay.silver_offers),
                "conversion_by_segment": marts.conversion_by_segment(lay.silver_applications),
                "rates_by_profile": marts.rates_by_profile(lay.silver_offers),
                "current_opportunites": jobs.dedupe_opportunities(spark, folder),
                "current_propositions": jobs.dedupe_offers(spark, folder),
            }
            for table, df in written.items():
                path = os.path.join(root, table)
                df.write.parquet(path)
                con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/*.parquet')")
            made[name, current] = con
        return made[name, current]

    return connect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, tables, name, folder):
    """Also on the small tables holding nulls, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, sf_dir(folder))
    assert_matches_sql(df, tables(folder, name in CURRENT), STATEMENTS[name], ordered=name in ORDERED)
