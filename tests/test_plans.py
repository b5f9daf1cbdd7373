"""Physical plans: built-ins only, pruned scans, pushed filters, no day fan-out."""

from __future__ import annotations

import pytest

from vitrine.operators import joins
from vitrine.plans import kpis as kpi_jobs
from vitrine.plans import reports as report_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    """The final adaptive plan, as executed."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


KPI_JOBS = [
    kpi_jobs.clv_by_order_month,
    kpi_jobs.country_sales,
    kpi_jobs.clv_by_category,
    kpi_jobs.return_rates,
    kpi_jobs.category_market_share,
    kpi_jobs.segment_counts,
    kpi_jobs.revenue_growth_day_weighted,
    kpi_jobs.revenue_growth,
    kpi_jobs.clv_by_cohort,
    report_jobs.revenue_by_region,
    report_jobs.cohort_retention,
    report_jobs.daily_order_kpis,
    report_jobs.top_products_by_category,
]


@pytest.mark.parametrize("job", KPI_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_report_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(kpi_jobs.category_market_share(spark, sf0001))
    orders_scan = [line for line in plan.splitlines() if "shop_orders.parquet" in line][0]
    assert "ReadSchema: struct<product_id:bigint,total_price:decimal(18,2),order_status:string>" in orders_scan
    assert "IsNotNull(order_status)" in orders_scan
    assert "shop_users.parquet" not in plan


def test_day_weighting_scans_the_orders_once(spark, sf0001):
    plan = _plan(kpi_jobs.revenue_growth_day_weighted(spark, sf0001))
    assert plan.count("shop_orders.parquet") == 1
    assert "Join" not in plan


def _above(plan: str, leaf: str) -> list[str]:
    """Operators above the scan of ``leaf`` in a printed plan, the nearest first."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if leaf in line)

    def indent(line):
        return len(line) - len(line.lstrip(" :+-"))

    depth, found = indent(lines[at]), []
    for line in reversed(lines[:at]):
        if indent(line) < depth:
            depth = indent(line)
            found.append(line.lstrip(" :+-"))
    return found


# Without segment_counts, whose plan starts at a checkpoint.
@pytest.mark.parametrize("job", KPI_JOBS[:5] + KPI_JOBS[6:9], ids=lambda j: j.__name__)
def test_kpis_sum_orders_before_any_lookup(spark, sf0001, job, monkeypatch):
    # As if users and products were too many to broadcast.
    monkeypatch.setattr(joins, "is_small", lambda df, max_rows: False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    kinds = [op.split()[0] for op in _above(plan, "Relation [order_id") if op.startswith(("Join", "Aggregate"))]
    assert not kinds or kinds[0] == "Aggregate"


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(report_jobs.top_products_by_category(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
