"""Test report sort order and the tables that jobs persist in addition to their result."""

import pytest

from tests.support import bag, collect_rows
from tillhouse import sql
from tillhouse.jobs import discover_jobs

JOBS = discover_jobs()


def stored(run, name):
    return run.warehouse.read(name).drop("run_id", "run_time")


def test_trend_reports_are_persisted_and_count_all_fact_rows(spark, small_sample, run):
    JOBS["olap_trend_reports"](spark, small_sample, run)
    fact_count = run.warehouse.read("olap/fact_sales").count()
    reports = run.warehouse.read_layer("reports")
    assert len(reports) == 7
    for report in reports.values():
        assert (
            sum(count for (count,) in collect_rows(report, "sales_count")) == fact_count
        )
    assert len(bag(reports["olap_day_part_products"], "day_part")) == 4


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("region_sales_report", lambda row: -row.revenue),
        ("region_scorecard", lambda row: -row.revenue),
        ("region_revenue_share", lambda row: -row.revenue),
        ("region_revenue_bars", lambda row: -row.revenue),
        ("region_sales_by_id", lambda row: row.region_id),
        ("region_daily_sales", lambda row: (row.sale_date, row.region_name)),
    ],
)
def test_report_rows_are_sorted(spark, sample, name, order):
    sort_keys = list(map(order, JOBS[name](spark, sample).collect()))
    assert len(set(sort_keys)) > 5 and sort_keys == sorted(sort_keys)
