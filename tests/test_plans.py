"""Plan shapes: no Cartesian product or nested-loop join, no row-at-a-time
Python, and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import pytest
from comparison import assert_rows_equal, rows_of, sf_dir

from pretlake import jobs
from pretlake.operators import silver

# Jobs whose plans are checked without running them.
PLANNED = sorted({*jobs.statements(), *jobs.MEASURE_GROUPS}) + ["amortization_schedule", "actuarial_apr", "sampled_conversion_rate",
                                                   "approx_rate_quartiles_by_profile", "heavy_hitter_banks"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_or_row_python(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in text, banned
    if name != "label_variants_audit":
        assert "ArrowEvalPython" not in text


def test_marts_are_hash_aggregations(spark):
    for name in ("bank_metrics", "conversion_by_segment", "source_performance"):
        text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
        assert "SortAggregate" not in text, name


@pytest.mark.parametrize(
    ("name", "most"),
    [("offer_rate_spread", 2), ("best_offer_per_application", 2), ("amortization_schedule", 2), ("source_performance", 5)],
)
def test_offers_are_shuffled_once_per_application(spark, name, most):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("Exchange hashpartitioning") <= most, text


@pytest.mark.parametrize("name", ["bank_metrics", "rates_by_profile", "source_performance", "offer_rate_spread"])
def test_results_do_not_depend_on_partitioning(spark, name):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(rows_of(getattr(jobs, name)(spark, sf_dir("sf0.001")).toPandas()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_rows_equal(results[0], results[1], rel=1e-12)


@pytest.mark.parametrize("name", ["application_offer_summary", "offer_rate_spread", "silver_offers"])
def test_more_offers_are_joined_by_more_tasks(spark, monkeypatch, name):
    job, folder = getattr(jobs, name), sf_dir("sf0.001")
    expected = rows_of(job(spark, folder).toPandas())
    monkeypatch.setattr(silver, "OFFERS_PER_TASK", 50)
    grown = job(spark, folder)
    assert "REPARTITION_BY_NUM" in plan_text(grown)
    assert_rows_equal(rows_of(grown.toPandas()), expected)


def test_offers_are_counted_per_application_without_copies(spark):
    assert "Expand" not in plan_text(jobs.application_offer_summary(spark, sf_dir("sf0.001")))


def test_quartiles_are_not_built_per_application(spark):
    text = plan_text(jobs.rates_by_profile(spark, sf_dir("sf0.001")))
    partial = [line for line in text.splitlines() if "partial_percentile" in line]
    assert partial
    assert not any("opportunity_id" in line for line in partial)


def test_command_line_lists_every_job():
    from pretlake.__main__ import available_jobs

    listed = available_jobs()
    assert set(jobs.statements()) <= set(listed)
    assert {"conversion_propensity", "offer_rate_model", "bank_rate_clusters", "checked_refresh"} <= set(listed)
