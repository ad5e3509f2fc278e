"""Parsing, deduplication and filtering of raw sales and prices, shared by loads and checks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators.columns import parse_valid_rows
from tillhouse.operators.dedup import last_per_key

# A raw sale is valid if these columns can be parsed. The region is optional.
REQUIRED_SALE_COLUMNS = [name for name in schemas.SALES.names if name != "region_id"]


def get_latest_valid_sales(raw_sales: DataFrame) -> DataFrame:
    """Return the latest valid record for each sale, cast to the sales schema."""
    valid_sales = parse_valid_rows(raw_sales, schemas.SALES, REQUIRED_SALE_COLUMNS)
    return last_per_key(valid_sales, ["sale_id"], ["row_no"])


def parse_landed_prices(raw_products: DataFrame) -> DataFrame:
    """Parse landed prices, keeping every row with a valid product ID and price."""
    prices = raw_products.select("row_no", "load_date", "product_id", "price")
    return parse_valid_rows(prices, schemas.PRODUCTS, ["product_id", "price"])


def get_latest_daily_prices(raw_products: DataFrame) -> DataFrame:
    """Return the latest valid price for each product and load date."""
    return last_per_key(
        parse_landed_prices(raw_products), ["product_id", "load_date"], ["row_no"]
    )


def landed_before(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows loaded before ``cutoff_date``."""
    return df.filter(F.col("load_date") < cutoff_date)


def landed_since(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows loaded on or after ``cutoff_date``."""
    return df.filter(F.col("load_date") >= cutoff_date)
