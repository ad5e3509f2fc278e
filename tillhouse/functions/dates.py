"""Date and time functions for TIMESTAMP_NTZ columns.

Spark's ``date_format`` and ``date_trunc`` convert these timestamps through the session time zone,
which shifts values in a daylight saving transition. These functions are time zone independent.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.common import ColumnOrName, to_column
from tillhouse.schemas import TIMESTAMP

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# The shop's day part labels, mapped to inclusive hour ranges.
DAY_PARTS = {"Matin": (6, 11), "Après-midi": (12, 17), "Soirée": (18, 22)}
NIGHT = "Nuit"


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal from a datetime."""
    return F.lit(moment.isoformat(sep=" ")).cast(TIMESTAMP)


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(moment), "month")


def week_start(moment: ColumnOrName) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(F.to_date(moment), "week")


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(moment).cast(TIMESTAMP) + F.make_dt_interval(hours=F.hour(moment))


def weekday_number(day: ColumnOrName) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def weekday_name(iso_weekday: ColumnOrName) -> Column:
    """Return the English name for an ISO weekday number."""
    return F.element_at(F.lit(DAY_NAMES), to_column(iso_weekday))


def day_part(moment: ColumnOrName) -> Column:
    """Return the day part label for a timestamp."""
    return day_part_of_hour(F.hour(moment))


def day_part_of_hour(hour: ColumnOrName) -> Column:
    """Return the day part label for an hour of the day."""
    cases = [
        F.when(to_column(hour).between(*hours), name)
        for name, hours in DAY_PARTS.items()
    ]
    return F.coalesce(*cases, F.lit(NIGHT))


def timestamp_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(to_column(moment).cast("string"), ".", 1)


def clock_text(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp_text(moment), " ", -1)


def time_of_day(moment: ColumnOrName) -> Column:
    """The whole second as Spark's TIME type, which needs ``spark.sql.timeType.enabled``."""
    return F.make_time(F.hour(moment), F.minute(moment), F.second(moment))


def date_key(day: ColumnOrName) -> Column:
    """Encode a date as a yyyyMMdd integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def time_key(moment: ColumnOrName) -> Column:
    """Encode the time of day as an HHmmss integer key."""
    return F.hour(moment) * 10000 + F.minute(moment) * 100 + F.second(moment)


def split_date_time_key(key: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split a date key into (year, month, day), or a time key into (hour, minute, second)."""
    key = to_column(key)
    return (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100


def date_from_key(key: ColumnOrName) -> Column:
    """Convert an eight-digit yyyyMMdd key to a date; null if the key is invalid."""
    midnight = F.try_make_timestamp_ntz(
        *split_date_time_key(key), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(to_column(key).between(10_000_000, 99_999_999), F.to_date(midnight))


def is_valid_time_key(key: ColumnOrName) -> Column:
    """Check whether the key encodes a time from 00:00:00 to 23:59:59; null for a null key."""
    hour, minute, second = split_date_time_key(key)
    return (to_column(key) >= 0) & (hour < 24) & (minute < 60) & (second < 60)


def clock_from_key(key: ColumnOrName) -> Column:
    """Format a time key as ``HH:mm:ss``, defaulting to midnight if it is null or invalid."""
    formatted = F.concat_ws(
        ":", *[F.lpad(part.cast("string"), 2, "0") for part in split_date_time_key(key)]
    )
    return F.when(is_valid_time_key(key), formatted).otherwise("00:00:00")
