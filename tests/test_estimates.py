"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_query, collect_rows, to_tuples
from tillhouse.plans.reports import estimates

SALE_MONTH_SQL = "CAST(date_trunc('month', sale_date_time) AS DATE)"


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, tables):
    sql = f"""SELECT {SALE_MONTH_SQL} AS month, region_id, count(*), count(DISTINCT client_id)
              FROM ops_sales GROUP BY ROLLUP (month, region_id) HAVING count(*) > 0"""
    exact = {
        tuple(group): customer_count
        for *group, customer_count in to_tuples(run_duckdb_query(tables, sql))
    }
    estimated = collect_rows(estimates.approx_active_customers(spark, tables))
    assert len(estimated) == len(exact)
    for *group, customer_count in estimated:
        assert customer_count >= 1 and customer_count == pytest.approx(
            exact[tuple(group)], rel=0.05, abs=2
        )


def test_basket_quantiles(spark, tables):
    sql = "SELECT region_id, list(total_amount ORDER BY total_amount) FROM ops_sales GROUP BY 1"
    amounts = dict(to_tuples(run_duckdb_query(tables, sql)))
    estimated = sorted(collect_rows(estimates.approx_basket_quantiles(spark, tables)))
    assert [row[:2] for row in estimated] == [
        (region, percentile)
        for region in sorted(amounts)
        for percentile in (25, 50, 75, 90, 99)
    ]
    for region, percentile, sales_count, amount in estimated:
        lower_rank = bisect_left(amounts[region], amount)
        upper_rank = bisect_right(amounts[region], amount)
        assert sales_count == len(amounts[region]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.005) * sales_count + 1
        assert upper_rank >= (percentile / 100 - 0.005) * sales_count - 1


def test_best_sellers(spark, tables):
    sql = f"""SELECT {SALE_MONTH_SQL} AS month, product_id,
                     CAST(sum(count(*)) OVER (PARTITION BY month) AS BIGINT), count(*)
              FROM ops_sales GROUP BY 1, 2"""
    exact = {
        tuple(key): sales_count
        for *key, sales_count in to_tuples(run_duckdb_query(tables, sql))
    }
    estimated = {
        tuple(key): n
        for *key, n in collect_rows(estimates.approx_best_sellers(spark, tables))
    }
    assert {
        key for key, sales_count in exact.items() if sales_count > 0.01 * key[2]
    } <= estimated.keys()
    for key, sales_count in estimated.items():
        assert (
            exact[key] >= 0.005 * key[2]
            and abs(sales_count - exact[key]) <= 0.005 * key[2]
        )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = (
        "CASE WHEN id % 99 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 ELSE id END"
    )
    sales_df = spark.range(600_000).selectExpr(
        *[
            f"id AS {name}"
            for name in "sale_id client_id quantity total_amount region_id".split()
        ],
        f"{product_id_expr} AS product_id",
        "TIMESTAMP_NTZ '2025-01-01' AS sale_date_time",
    )
    (best_seller,) = estimates.approx_best_sellers(
        spark, {"ops_sales": sales_df}
    ).collect()
    assert (best_seller.product_id, best_seller.approx_sales) == (
        -1,
        pytest.approx(6061, abs=600),
    )
