"""Validate model outputs against independent reference fits and holdout sales."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from tests.support import run_duckdb_query, collect_rows, to_tuples, write_tables
from tillhouse import sql
from tillhouse.plans.insights.cross_sell import (
    cross_sell_product_groups,
    product_recommendations,
)
from tillhouse.plans.insights.customer_models import (
    customer_return_scores,
    customer_segments,
)
from tillhouse.plans.insights.daily_revenue import (
    daily_revenue_anomalies,
    region_revenue_forecast,
)
from tillhouse.sources.tables import read_table

HOLDOUT_START = datetime(2025, 4, 1)


@pytest.fixture(params=["small_sample", "sample", "large_sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def write_shop_tables(folder, sales):
    """Write ``ops_sales`` from (client ID, product ID, timestamp, amount) tuples."""
    rows = [
        (sale_id, *sale[:3], 1, Decimal(sale[3]), 1)
        for sale_id, sale in enumerate(sales)
    ]
    return write_tables(folder, {"ops_sales": rows})


def exclude_holdout(spark, tables):
    sales_df = read_table(spark, tables, "ops_sales")
    return {"ops_sales": sales_df.filter(f"sale_date_time < '{HOLDOUT_START}'")}


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(points, rng):
    """Return the within-cluster sum of squares from Lloyd's algorithm with k-means++ seeding."""
    centroids = [points[rng.integers(len(points))]]
    while len(centroids) < 5:
        min_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = None
    while not np.array_equal(labels, distances.argmin(axis=1)):
        labels = distances.argmin(axis=1)
        distances = squared_distances(points, labels)
    return distances.min(axis=1).sum()


def test_segmentation_cost_is_close_to_best_of_ten_kmeans_fits(spark, tables):
    segments_df = customer_segments(spark, tables)
    expected_rfm = run_duckdb_query(
        tables, sql.load_statement("customer_rfm_scores")
    ).select(segments_df.columns[:4])
    assert sorted(collect_rows(segments_df.drop("segment"))) == sorted(
        to_tuples(expected_rfm)
    )

    _, recency, frequency, monetary, labels = np.array(
        collect_rows(segments_df), dtype=float
    ).T
    points = np.column_stack([recency, np.log1p(frequency), np.log1p(monetary.clip(0))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    distances = squared_distances(points, labels)
    assigned_distances = distances[np.arange(len(points)), labels.astype(int)]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    rng = np.random.default_rng(0)
    assert assigned_distances.sum() <= 1.3 * min(
        compute_kmeans_cost(points, rng) for _ in range(10)
    )


@pytest.mark.parametrize("kinds", [0, 1, 3, 5])
def test_up_to_five_distinct_profiles_get_separate_segments(spark, tmp_path, kinds):
    distinct_amounts = ["10.00", "10.01", "10.02", "90000", "-5"][:kinds]
    amounts = distinct_amounts + distinct_amounts[:1] * 200
    shop = write_shop_tables(
        tmp_path, [(n, 1, HOLDOUT_START, amount) for n, amount in enumerate(amounts)]
    )
    assignments = set(
        collect_rows(customer_segments(spark, shop), "monetary", "segment")
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def area_under_curve(scores, labels):
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = sum(
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return doubled_ranks.mean() / 2 / len(negative_scores)


@pytest.mark.parametrize("tables", ["sample", "large_sample"], indirect=True)
def test_return_scores_match_or_beat_recency_baseline_on_holdout(spark, tables):
    _, recency, returned, score = np.array(
        collect_rows(customer_return_scores(spark, tables)), float
    ).T
    assert area_under_curve(score, returned > 0) >= area_under_curve(
        -recency, returned > 0
    )
    assert score.mean() == pytest.approx(returned.mean(), abs=0.1)


@pytest.mark.parametrize(
    "opened", ["2024-10-01", "2024-12-01", "2025-01-01", "2025-03-01"]
)
def test_return_scores_stay_accurate_with_short_history(spark, large_sample, opened):
    sales_df = read_table(spark, large_sample, "ops_sales").filter(
        f"sale_date_time >= '{opened}'"
    )
    scores = collect_rows(customer_return_scores(spark, {"ops_sales": sales_df}))
    _, recency, returned, score = np.array(scores, float).T
    assert area_under_curve(score, returned > 0) >= area_under_curve(
        -recency, returned > 0
    )
    assert score.mean() == pytest.approx(returned.mean(), abs=0.05)


def test_return_scores_have_no_holdout_leakage(spark, tables):
    scores = sorted(collect_rows(customer_return_scores(spark, tables)))
    query = """SELECT client_id,
                      DATE '2025-04-01' - max(day) FILTER (day < '2025-04-01') AS recency,
                      bool_or(day BETWEEN '2025-04-01' AND '2025-06-30')
               FROM (SELECT client_id, CAST(sale_date_time AS DATE) AS day FROM ops_sales)
               GROUP BY client_id HAVING recency IS NOT NULL ORDER BY client_id"""
    assert [row[:3] for row in scores] == to_tuples(run_duckdb_query(tables, query))
    train_only_scores = sorted(
        collect_rows(customer_return_scores(spark, exclude_holdout(spark, tables)))
    )
    assert [row[3] for row in train_only_scores] == pytest.approx(
        [row[3] for row in scores], abs=1e-9
    )
    assert all(0 <= row[3] <= 1 for row in scores)


def test_return_scores_fall_back_to_recency_with_insufficient_history(
    spark, tmp_path, empty
):
    sales = [(days, 1, HOLDOUT_START - timedelta(days=days), 5) for days in (1, 20, 60)]
    scores_df = customer_return_scores(
        spark, write_shop_tables(tmp_path, sales)
    ).orderBy("recency_days")
    recent, middle, lapsed = (
        score for (score,) in collect_rows(scores_df, "probability")
    )
    assert 1 > recent > middle > lapsed > 0
    assert customer_return_scores(spark, empty).isEmpty()


def test_recommendations_predict_holdout_co_purchases(spark, tables):
    baskets_sql = """SELECT sale_date_time, list(DISTINCT product_id) FROM ops_sales
                   WHERE quantity > 0 GROUP BY client_id, sale_date_time"""
    train_counts = Counter()
    holdout_counts = Counter()
    catalogue = set()
    for sold_at, products in to_tuples(run_duckdb_query(tables, baskets_sql)):
        (train_counts if sold_at < HOLDOUT_START else holdout_counts).update(
            permutations(products, 2)
        )
        catalogue.update(products if sold_at < HOLDOUT_START else [])
    co_purchased = defaultdict(list)
    for product, other in sorted(
        train_counts, key=lambda pair: (-train_counts[pair], pair)
    ):
        co_purchased[product].append(other)

    recommendations = sorted(collect_rows(product_recommendations(spark, tables)))
    expected_positions = [
        (product, position) for product in sorted(catalogue) for position in range(1, 6)
    ]
    assert [row[:2] for row in recommendations] == expected_positions
    recommended_pairs = {(product, other) for product, _, other, _ in recommendations}
    assert len(recommended_pairs) == len(recommendations)
    assert all(
        other in catalogue and other != product for product, other in recommended_pairs
    )
    assert recommendations == sorted(
        recommendations, key=lambda row: (row[0], -row[3], row[1])
    )
    baseline_hits = sum(
        holdout_counts[p, other]
        for p, others in co_purchased.items()
        for other in others[:5]
    )
    assert (
        sum(holdout_counts[pair] for pair in recommended_pairs) >= 0.7 * baseline_hits
    )
    train_only_df = product_recommendations(spark, exclude_holdout(spark, tables))
    assert sorted(collect_rows(train_only_df)) == recommendations


def test_pair_purchased_once_is_recommended(spark, tmp_path):
    shop = write_shop_tables(
        tmp_path, [(n // 2, n, datetime(2025, 1, 1), 5) for n in range(600)]
    )
    top_ranked_df = product_recommendations(spark, shop).filter("position = 1")
    assert dict(collect_rows(top_ranked_df, "product_id", "recommended_id")) == {
        n: n ^ 1 for n in range(600)
    }


@pytest.mark.parametrize(("checkouts", "size"), [(1, 50_000), (3, 20_000)])
def test_large_baskets_give_exact_results_without_pair_explosion(
    spark, tmp_path, checkouts, size
):
    sold_at = datetime(2025, 1, 1)
    sales = [
        (client, product, sold_at, 5)
        for client in range(checkouts)
        for product in range(size)
    ]
    shop = write_shop_tables(
        tmp_path, [*sales, (9, 700, sold_at, 5), (9, 900, sold_at, 5)]
    )
    recommendations_df = product_recommendations(spark, shop).orderBy(
        "product_id", "position"
    )
    recommended_ids = (
        np.array(collect_rows(recommendations_df, "recommended_id"))
        .reshape(size, 5)
        .tolist()
    )
    assert recommended_ids[0] == [700, 900, 1, 2, 3] and recommended_ids[900] == [
        700,
        0,
        1,
        2,
        3,
    ]
    assert recommended_ids.count([700, 900, 0, 1, 2]) == size - 5
    group_size_counts = Counter(
        collect_rows(cross_sell_product_groups(spark, shop), "group_size")
    )
    assert group_size_counts == {(size if checkouts == 3 else 1,): size}


@pytest.mark.parametrize("size", [0, 1, 3])
def test_recommends_all_other_products_in_small_catalogue(spark, tmp_path, size):
    shop = write_shop_tables(
        tmp_path, [(n, n, datetime(2025, 1, 1), 5) for n in range(size)]
    )
    recommended_pairs = collect_rows(
        product_recommendations(spark, shop), "product_id", "recommended_id"
    )
    assert sorted(recommended_pairs) == list(permutations(range(size), 2))


def test_forecast_matches_reference_least_squares_fit(spark, sample):
    def build_design_matrix(days):
        origin = date(2025, 1, 1)
        return np.array(
            [[*np.eye(7)[day.weekday()], (day - origin).days] for day in days]
        )

    series_sql = (
        "SELECT region_id, list(sale_date), list(revenue) FROM region_days GROUP BY 1"
    )
    coefficients = {
        region: np.linalg.lstsq(
            build_design_matrix(days), np.array(revenues, dtype=float)
        )[0]
        for region, days, revenues in to_tuples(
            run_duckdb_query(sample, sql.prepend_ctes(series_sql))
        )
    }
    forecast = collect_rows(region_revenue_forecast(spark, sample))
    assert len(forecast) == 28 * len(coefficients)
    for region, day, predicted, trend, _ in forecast:
        expected = (
            build_design_matrix([day])[0] @ coefficients[region],
            coefficients[region][-1],
        )
        assert (predicted, trend) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(("span", "rows"), [(1, 0), (13, 0), (14, 28)])
def test_forecast_requires_two_weeks_of_history(spark, tmp_path, span, rows):
    sales = [
        (1, 1, HOLDOUT_START + timedelta(days=offset), 5) for offset in (0, span - 1)
    ]
    assert (
        region_revenue_forecast(spark, write_shop_tables(tmp_path, sales)).count()
        == rows
    )


def test_one_cent_deviation_from_constant_baseline_is_anomaly(spark, tmp_path):
    amounts = ["99999999.97"] * 29 + ["99999999.98"]
    sales = [
        (1, 1, HOLDOUT_START + timedelta(days=n), amount)
        for n, amount in enumerate(amounts)
    ]
    result_df = daily_revenue_anomalies(
        spark, write_shop_tables(tmp_path, sales)
    ).orderBy("sale_date")
    assert collect_rows(result_df, "baseline_stddev", "is_anomaly") == [
        (0, False),
        (0, True),
    ]
