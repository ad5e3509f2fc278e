"""Test all warehouse layers end to end on ten sales, a dataset small enough to verify by hand.

The customers and products are synthetic.
"""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.awkward_shop import PAYMENT_CSV_HEADER
from tests.support import bag, collect_rows, stopping_before_commit, write_tables
from tillhouse import MissingTableError, Run
from tillhouse.plans.loads.nightly import nightly_run
from tillhouse.plans.loads.regions import region_rename_reload, roll_out_regions
from tillhouse.plans.loads.source import source_tables_init
from tillhouse.plans.loads.stars import olap_warehouse_load
from tillhouse.plans.payments.files import payment_file_clean
from tillhouse.plans.payments.load import payment_file_load
from tillhouse.plans.payments.reconciliation import payment_amount_mismatches
from tillhouse.plans.quality.stars import stored_star_validation
from tillhouse.plans.reports.periods import daily_sales_trend
from tillhouse.plans.reports.regions import region_scorecard
from tillhouse.sources.csv_files import read_lines
from tillhouse.sources.tables import read_folder

# Fields: client ID, product ID, timestamp, quantity, amount, region ID, payment method, and the
# raw amount string in the payment file.
SALES = [
    (1, 1, "2025-04-01 10:00", 2, "39.98", 2, "credit_card", "3,998"),
    (2, 2, "2025-04-02 11:30", 1, "15.00", 1, "paypal", "1,500"),
    (3, 3, "2025-04-02 14:15", 1, "49.99", 1, "credit_card", "49,99"),
    (1, 4, "2025-04-03 09:45", 1, "79.90", 2, "bank_transfer", "79,90"),
    (4, 1, "2025-04-03 16:20", 3, "59.97", 2, "credit_card", "59,97"),
    (5, 5, "2025-04-04 13:00", 1, "35.00", 2, "paypal", "35,00"),
    (2, 3, "2025-04-04 17:10", 2, "99.98", 1, "credit_card", "9 998"),
    (6, 6, "2025-04-05 12:00", 1, "120.00", 3, "bank_transfer", "12 000"),
    (3, 2, "2025-04-05 15:30", 2, "30.00", 3, "credit_card", "30,00"),
    (4, 4, "2025-04-06 10:50", 1, "79.90", 1, "paypal", "79,90"),
]
REGION_TOTALS = [
    (1, 4, Decimal("244.87")),
    (2, 4, Decimal("214.85")),
    (3, 2, Decimal("150.00")),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("ten_sales")
    created_at = datetime(2025, 4, 26, 7, 43, 45)
    inventory_time = datetime(2025, 4, 10, 7, 55)
    sales = []
    payments = []
    lines = [PAYMENT_CSV_HEADER]
    for id_, (
        client,
        product,
        time,
        quantity,
        amount,
        region,
        method,
        raw_amount,
    ) in enumerate(SALES, 1):
        sold_at = datetime.fromisoformat(time)
        paid_at = sold_at + timedelta(minutes=5)
        sales.append((id_, client, product, sold_at, quantity, Decimal(amount), region))
        payments.append(
            (id_, id_, client, paid_at, Decimal(amount), method, "completed")
        )
        lines.append(
            f'{id_},{id_},{client},{paid_at:%d/%m/%Y %X},"{raw_amount}",{method},completed'
        )
    ids = range(1, 7)
    tables = {
        "ops_categories": [(1, "Outdoor")],
        "ops_products": [(id_, f"Product {id_}", 1, Decimal(10)) for id_ in ids],
        "ops_clients": [
            (id_, "Élise", f"No {id_}", f"{id_}@shop.example", created_at)
            for id_ in ids
        ],
        "ops_inventory": [
            (id_, 50, 10, inventory_time + timedelta(minutes=5 * id_)) for id_ in ids
        ],
        "ops_regions": [
            (id_, f"area {id_}", f"a{id_}", created_at) for id_ in range(1, 5)
        ],
        "ops_sales": sales,
        "ops_payments": payments,
    }
    (data_dir / "payments_1.csv").write_text("\n".join(lines))
    csv_source = {
        "payment_file_lines": read_lines(spark, str(data_dir / "payments_1.csv"))
    }
    return read_folder(spark, write_tables(data_dir, tables)) | csv_source


@pytest.fixture(scope="module")
def loaded(spark, shop, tmp_path_factory):
    run = Run.start(spark, str(tmp_path_factory.mktemp("warehouse")), strict=True)
    nightly_run(spark, shop, run)
    return run


def test_olap_star_schema_passes_validation(loaded):
    report = loaded.warehouse.read("reports/olap_validation").first()
    row_counts = [
        report[f"{name}_rows"]
        for name in "customer date method product time fact".split()
    ]
    assert row_counts == [6, 8, 3, 6, 27, 10]
    assert (report.revenue, report.mean_amount) == (
        Decimal("609.72"),
        pytest.approx(60.972),
    )
    assert report.date_range == "2025-04-01 - 2025-04-06"
    assert report.time_range == "09:45:00 - 17:10:00"
    assert report.passed and loaded.failures() == []


def test_star_schema_is_queryable_with_sql(spark, loaded):
    loaded.warehouse.register_views("star", prefix="shop_")
    ranked_revenue = spark.sql(
        """SELECT day_of_week, full_name, sum(total_amount) AS revenue
           FROM shop_fact_sales JOIN shop_dim_date USING (date_key)
           JOIN shop_dim_customer USING (customer_key) GROUP BY ALL ORDER BY revenue DESC"""
    )
    assert tuple(ranked_revenue.first()) == (
        "Saturday",
        "ÉLISE NO 6",
        Decimal("120.00"),
    )


def test_region_scorecard_totals_and_classes(spark, shop):
    scorecard = region_scorecard(spark, shop).orderBy("position")
    assert (
        collect_rows(scorecard, "region_id", "sales_count", "revenue") == REGION_TOTALS
    )
    assert collect_rows(scorecard, "performance_class", "basket_class") == [
        ("leader", "balanced"),
        ("performing", "upsell"),
        ("to_develop", "premium"),
    ]


def test_daily_revenue(spark, shop):
    daily_revenue = collect_rows(
        daily_sales_trend(spark, shop).orderBy("sale_date"), "revenue"
    )
    assert [
        str(revenue) for (revenue,) in daily_revenue
    ] == "39.98 64.99 139.87 134.98 150.00 79.90".split()


def test_misplaced_decimal_separators_load_as_is_and_fail_reconciliation(spark, shop):
    cleaned = payment_file_clean(spark, shop).orderBy("line_no")
    amounts = [amount for (amount,) in collect_rows(cleaned, "amount")]
    assert amounts == [
        3.998,
        1.5,
        49.99,
        79.9,
        59.97,
        35.0,
        9998.0,
        12000.0,
        30.0,
        79.9,
    ]
    updated_source = shop | {"ops_payments": payment_file_load(spark, shop)}
    mismatches = collect_rows(
        payment_amount_mismatches(spark, updated_source), "sale_id"
    )
    assert sorted(mismatches) == [(1,), (2,), (7,), (8,)]


def test_region_rollout_and_rename_propagate_to_all_layers(spark, shop, loaded, run):
    warehouse = run.warehouse

    def rename_regions():
        return region_rename_reload(spark, warehouse.read_layer("source"), run)

    source_tables_init(spark, shop, run)
    warehouse.save(
        "source/ops_sales", warehouse.read("source/ops_sales").drop("region_id")
    )
    for layer in ("star", "olap"):
        for name, df in loaded.warehouse.read_layer(layer).items():
            if name != "dim_region":
                warehouse.save(f"{layer}/{name}", df.drop("region_key"))
    with pytest.raises(MissingTableError, match="ops_regions"):
        rename_regions()

    region_overrides = shop["ops_sales"].filter("region_id <> 1")
    first_result = bag(roll_out_regions(run, region_overrides, shop["ops_regions"]))
    totals = warehouse.read("reports/region_totals_by_layer")
    for layer in ("source", "raw", "star", "olap"):
        layer_totals = totals.filter(totals.layer == layer)
        assert (
            sorted(collect_rows(layer_totals, "region_id", "sales_count", "revenue"))
            == REGION_TOTALS
        )
    facts = bag(warehouse.read("olap/fact_sales"))
    assert (
        bag(roll_out_regions(run, region_overrides, shop["ops_regions"]))
        == first_result
    )
    assert bag(warehouse.read("olap/fact_sales")) == facts

    with stopping_before_commit("star/fact_sales"):
        rename_regions()
    assert stored_star_validation(run, layer="star").first().passed
    renamed = rename_regions().orderBy("region_id")
    assert collect_rows(renamed, "region_id", "sales_count", "revenue") == [
        *REGION_TOTALS,
        (4, 0, 0),
    ]
    for table in (
        "source/ops_regions",
        "raw/ops_regions",
        "star/dim_region",
        "olap/dim_region",
    ):
        names = collect_rows(warehouse.read(table).orderBy("region_id"), "region_name")
        assert names == [("ANALAMANGA",), ("ALAOTRA MANGORO",), ("BOENY",), ("AREA 4",)]
    assert (
        stored_star_validation(run, layer="olap").first().passed
        and run.failures() == []
    )
