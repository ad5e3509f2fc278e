"""Explicit schemas for every input table and both warehouse models. No schema is inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


def columns(**types: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_columns(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns retyped, or appended if new."""
    return columns(**{field.name: field.dataType for field in schema} | types)


def _make_landing_schema(schema: StructType) -> StructType:
    return columns(row_no=BIGINT, load_date=DATE, **dict.fromkeys(schema.names, TEXT))


# Operational database. The first column of each table is its primary key.
CATEGORIES = columns(category_id=BIGINT, name=TEXT)
PRODUCTS = columns(product_id=BIGINT, name=TEXT, category_id=BIGINT, price=MONEY)
CLIENTS = columns(
    client_id=BIGINT, first_name=TEXT, last_name=TEXT, email=TEXT, created_at=TIMESTAMP
)
SALES = columns(
    sale_id=BIGINT,
    client_id=BIGINT,
    product_id=BIGINT,
    sale_date_time=TIMESTAMP,
    quantity=INT,
    total_amount=MONEY,
    region_id=BIGINT,
)
INVENTORY = columns(
    product_id=BIGINT, stock_quantity=INT, reorder_threshold=INT, updated_at=TIMESTAMP
)
PAYMENTS = columns(
    payment_id=BIGINT,
    sale_id=BIGINT,
    client_id=BIGINT,
    payment_date=TIMESTAMP,
    amount=MONEY,
    method=TEXT,
    status=TEXT,
)
REGIONS = columns(
    region_id=BIGINT, region_name=TEXT, region_code=TEXT, created_at=TIMESTAMP
)

# The regions table is optional in the operational database; the other six are required.
CORE_SOURCE = {
    "ops_categories": CATEGORIES,
    "ops_products": PRODUCTS,
    "ops_clients": CLIENTS,
    "ops_sales": SALES,
    "ops_inventory": INVENTORY,
    "ops_payments": PAYMENTS,
}
SOURCE = CORE_SOURCE | {"ops_regions": REGIONS}

# Star schema: date keys (yyyyMMdd) and time keys (HHmmss) are integers.
STAR = {
    "dim_date": columns(
        date_key=INT,
        day=INT,
        month=INT,
        quarter=INT,
        year=INT,
        day_of_week=TEXT,
        day_of_week_num=INT,
    ),
    "dim_time": columns(time_key=INT, hour=INT, minute=INT, second=INT, am_pm=TEXT),
    "dim_customer": columns(
        customer_key=BIGINT,
        client_id=BIGINT,
        full_name=TEXT,
        email=TEXT,
        signup_date=DATE,
    ),
    "dim_product": columns(
        product_key=BIGINT,
        product_id=BIGINT,
        product_name=TEXT,
        category_id=BIGINT,
        category_name=TEXT,
        price=MONEY,
    ),
    "dim_payment_method": columns(payment_method_key=BIGINT, method=TEXT),
    "dim_region": columns(
        region_key=BIGINT, region_id=BIGINT, region_name=TEXT, region_code=TEXT
    ),
    "fact_sales": columns(
        sale_key=BIGINT,
        sale_id=BIGINT,
        date_key=INT,
        time_key=INT,
        product_key=BIGINT,
        customer_key=BIGINT,
        quantity=BIGINT,
        total_amount=MONEY,
        payment_method_key=BIGINT,
        region_key=BIGINT,
    ),
}

# OLAP star schema: date keys are dates and time keys are HH:mm:ss strings, which sort
# chronologically and, unlike Spark's TIME type, need no feature flag.
OLAP = STAR | {
    "dim_date": columns(
        date_key=DATE,
        day=SMALLINT,
        month=SMALLINT,
        quarter=SMALLINT,
        year=SMALLINT,
        day_of_week=TEXT,
    ),
    "dim_time": columns(
        time_key=TEXT, hour=SMALLINT, minute=SMALLINT, second=SMALLINT, am_pm=TEXT
    ),
    "fact_sales": with_columns(STAR["fact_sales"], date_key=DATE, time_key=TEXT),
}

PRICE_HISTORY = columns(
    product_id=BIGINT,
    start_date=DATE,
    end_date=DATE,
    current_flag=BOOLEAN,
    price=MONEY,
    price_tier=TEXT,
    price_key=BIGINT,
)

PROMOTIONS = columns(
    promotion_id=BIGINT, promotion_name=TEXT, start_date=DATE, end_date=DATE
)

# Star schema extensions for promotions and effective-dated prices.
DIM_PROMOTION = with_columns(PROMOTIONS, promotion_key=BIGINT)
BRIDGE = columns(product_key=BIGINT, promotion_key=BIGINT, allocation_pct=PERCENT)
DIM_PRICE = columns(
    price_key=BIGINT,
    product_key=BIGINT,
    price=MONEY,
    price_tier=TEXT,
    start_date=DATE,
    end_date=DATE,
    current_flag=BOOLEAN,
)

# Every table that a job may read from its source.
INPUTS = SOURCE | {
    "raw_sales": _make_landing_schema(SALES),
    "raw_clients": _make_landing_schema(CLIENTS),
    "raw_products": _make_landing_schema(PRODUCTS),
    "payment_file_lines": columns(file_id=BIGINT, line_no=BIGINT, line=TEXT),
    "archive_facts": with_columns(STAR["fact_sales"], quantity=INT),
    "promotions": PROMOTIONS,
    "product_promotions": columns(
        product_id=BIGINT, promotion_id=BIGINT, allocation_pct=PERCENT
    ),
}
