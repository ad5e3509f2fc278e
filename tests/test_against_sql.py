"""Check that every job with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, shuffled_joins
from tillhouse import QualityError, sql
from tillhouse.jobs import discover_jobs

JOBS = discover_jobs()

parametrize_sql_jobs = pytest.mark.parametrize("name", sql.list_statement_names())


def results(request, spark, source_dir):
    """Return a future per selected job. Jobs run concurrently because one alone leaves most cores idle."""
    selected_tests = {
        item.name for item in request.session.items if item.module is request.module
    }
    job_names = [
        n
        for n in sql.list_statement_names()
        if any(s.endswith(f"[{n}]") for s in selected_tests)
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            n: pool.submit(lambda job: job(spark, source_dir).toArrow(), JOBS[n])
            for n in job_names
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    return results(request, spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    with shuffled_joins(spark):
        return results(request, spark, awkward)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    return results(request, spark, empty)


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(on_sample, sample, name):
    assert_matches_sql(on_sample[name].result(), sample, sql.load_statement(name))


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_shuffle_joins(on_awkward, awkward, name):
    assert_matches_sql(on_awkward[name].result(), awkward, sql.load_statement(name))


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(on_empty, empty, name):
    if name == "payment_file_load":
        assert isinstance(on_empty[name].exception(), QualityError)
    else:
        assert_matches_sql(on_empty[name].result(), empty, sql.load_statement(name))


@pytest.mark.parametrize(
    "change", ["sales_count + 1 AS sales_count", "mean_basket * 1.00001 AS mean_basket"]
)
def test_comparison_detects_value_mismatch(spark, sample, change):
    mutated_sql = (
        f"SELECT * REPLACE ({change}) FROM ({sql.load_statement('weekday_sales')})"
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(JOBS["weekday_sales"](spark, sample), sample, mutated_sql)
