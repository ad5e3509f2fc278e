"""Check the physical plans of reports and loads for operations that scale poorly."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tillhouse import sql
from tillhouse.jobs import discover_jobs, uses_warehouse

JOBS = discover_jobs()
REPORTS = [name for name, job in JOBS.items() if not uses_warehouse(job)]


@pytest.fixture
def plan_of(spark, awkward, no_broadcast, capsys):
    def explain(name):
        JOBS[name](spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_forced_broadcasts_and_python_udfs(plan_of, name):
    assert not re.findall(
        r"Cartesian|NestedLoop|Broadcast|EvalPython|InPandas", plan_of(name)
    )


def test_writes_avoid_cross_joins_forced_broadcasts_and_python_udfs(
    spark, small_sample, no_broadcast, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("tillhouse.sources.warehouse.MAX_AMENDED_ROWS", 0)
    write_jobs = [
        JOBS[name] for name in sql.list_statement_names() if name not in REPORTS
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(lambda job: job(spark, small_sample), write_jobs))
    forbidden_operators = r"Cartesian|NestedLoop|Broadcast|EvalPython|InPandas"
    assert len(plans) > len(write_jobs) > 30
    assert not [path for path, plan in plans if re.search(forbidden_operators, plan)]


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("weekly_sales", 1, {"sale_date_time", "total_amount"}),
        ("payment_status_totals", 1, {"status", "amount"}),
        # Quantile sketches are merged in two stages. Only the sketches are shuffled.
        ("approx_basket_quantiles", 2, {"region_id", "total_amount"}),
        ("unpaid_sales", 2, {"sale_id", "client_id", "sale_date_time", "total_amount"}),
        (
            "sale_settlement_balance",
            2,
            {"sale_id", "total_amount", "payment_date", "amount", "status"},
        ),
        ("signup_cohort_revenue", 3, {"client_id", "total_amount", "created_at"}),
        ("customer_purchase_frequency", 3, {"client_id", "sale_date_time"}),
    ],
)
def test_shuffle_count_and_scanned_columns(plan_of, name, shuffles, columns):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert (
        set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))
        == columns
    )
