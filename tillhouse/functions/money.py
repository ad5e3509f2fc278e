"""Exact arithmetic on monetary amounts, and business rules for comparing them."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.common import ColumnOrName, to_column

TOTAL_TYPE = DecimalType(20, 2)
CENT = Decimal("0.01")

# Maps each price tier to its exclusive upper bound.
PRICE_TIERS = {"Low": 20, "Medium": 100}
TOP_PRICE_TIER = "High"


def total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null amounts."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, which sum faster than high-precision decimals."""
    return (to_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return (to_column(cents) * CENT).cast(TOTAL_TYPE)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double; null if ``denominator`` is 0."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage; null if ``denominator`` is 0."""
    return safe_ratio(numerator, denominator) * 100


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, result_type: DecimalType
) -> Column:
    """Divide two decimals, rounding half away from zero; null if ``denominator`` is 0.

    Decimal division already rounds, so rounding again can be wrong for values near a tie. To avoid
    double rounding, the quotient is first truncated exactly to one digit beyond the target scale.
    """
    scale_factor = 10 ** (result_type.scale + 1)
    scaled = to_column(numerator) * scale_factor
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator).cast(
        DecimalType(30, 0)
    )
    return (truncated / scale_factor).cast(result_type)


def amounts_differ(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two amounts differ by more than one cent."""
    return F.abs(to_column(left) - to_column(right)) > CENT


def totals_match(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two totals differ by less than one cent."""
    return F.abs(to_column(left) - to_column(right)) < CENT


def price_tier(price: ColumnOrName) -> Column:
    """Return the tier for a price; null for a null price."""
    price = to_column(price)
    lower_tiers = [
        F.when(price < upper_bound, name) for name, upper_bound in PRICE_TIERS.items()
    ]
    return F.coalesce(*lower_tiers, F.when(price.isNotNull(), TOP_PRICE_TIER))
