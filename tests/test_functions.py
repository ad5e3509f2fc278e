"""Test column functions against Python reference implementations. Malformed inputs are synthetic."""

import csv
import re
from datetime import date, datetime, time
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.awkward_shop import (
    EDGE_CASE_AMOUNTS,
    EDGE_CASE_INTEGERS,
    EDGE_CASE_TIMESTAMPS,
)
from tests.support import collect_rows
from tillhouse import schemas
from tillhouse.functions import dates, money, parsing, text
from tillhouse.functions.csv_fields import field_value, split_fields
from tillhouse.functions.in_sql import register_functions
from tillhouse.operators.columns import cast_to_strings, parse_columns
from tillhouse.session import session_setting


def apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df, function("value"))]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def parse_expected_amount(amount_str):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", amount_str):
        return None
    with localcontext(prec=5000):
        amount = Decimal(amount_str).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def test_parse_integer_matches_reference(spark, either_ansi_mode):
    def parse_expected(value):
        if (
            re.fullmatch(r" *[+-]?[0-9]+ *", value or "")
            and -(2**63) <= int(value) < 2**63
        ):
            return int(value)
        return None

    values = [*EDGE_CASE_INTEGERS, str(-(2**63)), *generate_all_strings("07+-. \t", 4)]
    assert apply_to_values(spark, parsing.parse_integer, values) == [
        parse_expected(value) for value in values
    ]


def test_parse_amount_matches_reference(spark, either_ansi_mode):
    values = [*EDGE_CASE_AMOUNTS, *generate_all_strings("05+-., e", 5)]
    expected = [
        parse_expected_amount((value or "").replace(" ", "").replace(",", "."))
        for value in values
    ]
    assert apply_to_values(spark, parsing.parse_amount, values) == expected


def test_parse_loose_amount_matches_reference(spark, either_ansi_mode):
    values = [*EDGE_CASE_AMOUNTS, *generate_all_strings("05-., €", 5)]
    expected = [
        parse_expected_amount(re.sub("[^0-9,.]", "", value or "").replace(",", "."))
        for value in values
    ]
    assert apply_to_values(spark, parsing.parse_loose_amount, values) == expected


def test_parse_timestamp_matches_reference(spark, either_ansi_mode):
    def parse_expected(value):
        prefix = (value or "").strip(" ")[:19]
        for date_fmt, time_fmt in product(
            ["%Y-%m-%d", "%d/%m/%Y"], ["", " %H:%M", " %H:%M:%S"]
        ):
            pattern = re.sub(
                "%.", "[0-9]{2}", (date_fmt + time_fmt).replace("%Y", "[0-9]{4}")
            )
            if re.fullmatch(pattern, prefix):
                try:
                    return datetime.strptime(prefix, date_fmt + time_fmt)
                except ValueError:
                    return None
        return None

    rng = Random(2)
    values = list(EDGE_CASE_TIMESTAMPS)
    for valid in ["2024-02-29 23:59:59", "31/03/2024 02:30:00"] * 1500:
        index = rng.randrange(len(valid))
        mutated = valid[:index] + rng.choice("01236-/: T") + valid[index + 1 :]
        values.append(mutated[: rng.choice([10, 13, 16, 19, 19])])
    assert apply_to_values(spark, parsing.parse_timestamp, values) == [
        parse_expected(value) for value in values
    ]


def fields(line):
    return F.transform(split_fields(line), field_value)


def test_csv_parsing_matches_reference(spark):
    def parse_expected(line):
        if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', line + ","):
            return None
        return [value or None for value in next(csv.reader([line]), None) or [""]]

    lines = generate_all_strings('a," ', 7)
    assert apply_to_values(spark, fields, lines) == [
        parse_expected(line) for line in lines
    ]


def test_csv_parsing_handles_very_long_lines(spark):
    lines = ["x," * 200_000 + "y", '"' + 'a""' * 200_000 + '"', '"' + 'a""' * 200_000]
    assert apply_to_values(spark, fields, lines) == [
        ["x"] * 200_000 + ["y"],
        ['a"' * 200_000],
        None,
    ]


def test_normalization_preserves_accents_and_trims_only_spaces(spark):
    values = [" straße ", "émile  a", "\ttab\xa0", "", None]
    expected = ["STRASSE", "ÉMILE  A", "\tTAB\xa0", "", None]
    assert apply_to_values(spark, text.normalized, values) == expected


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_timestamps = [datetime(2024, 3, 31, 2, 30, 5, 999_999)]
    expected_by_function = {
        dates.timestamp_text: "2024-03-31 02:30:05",
        dates.clock_text: "02:30:05",
        dates.time_key: 23005,
        dates.hour_start: datetime(2024, 3, 31, 2),
        dates.week_start: date(2024, 3, 25),
        dates.day_part: "Nuit",
    }
    for function, expected in expected_by_function.items():
        assert apply_to_values(
            spark, function, dst_gap_timestamps, "timestamp_ntz"
        ) == [expected]


def test_time_of_day_returns_native_time_type(spark):
    timestamps = [datetime(2025, 4, 1, 9, 45, 1, 500)]
    with session_setting(spark, "spark.sql.timeType.enabled", "true"):
        assert apply_to_values(
            spark, dates.time_of_day, timestamps, "timestamp_ntz"
        ) == [time(9, 45, 1)]


def test_invalid_keys_decode_to_null_date_or_midnight(spark):
    keys = [20240229, 20230229, 9990101, -20240101, None]
    decoded_dates = apply_to_values(spark, dates.date_from_key, keys, "int")
    assert decoded_dates == [date(2024, 2, 29), None, None, None, None]
    decoded_times = apply_to_values(
        spark, dates.clock_from_key, [5, 235959, 240000, 6000, -1, None], "int"
    )
    assert decoded_times == ["00:00:05", "23:59:59"] + ["00:00:00"] * 4


def test_rounded_ratio_avoids_double_rounding(spark):
    large_amount = Decimal("200000000000000000.00")
    pairs = [
        (large_amount / 20 + Decimal(offset), large_amount)
        for offset in ("-0.01", "0", "0.01")
    ]
    pairs += [(-numerator, denominator) for numerator, denominator in pairs] + [
        (Decimal(1), Decimal(-4))
    ]
    df = spark.createDataFrame(
        [*pairs, (large_amount, Decimal(0))], "part decimal(20,2), whole decimal(20,2)"
    )

    def compute_expected(numerator, denominator):
        tenths = Fraction(numerator) / Fraction(denominator) * 10
        return Decimal(int(tenths + Fraction(1 if tenths > 0 else -1, 2))) / 10

    actual = collect_rows(df, money.rounded_ratio("part", "whole", DecimalType(20, 1)))
    assert actual == [(compute_expected(*pair),) for pair in pairs] + [(None,)]


def test_cast_to_strings_and_parse_columns_round_trip(spark):
    sales = [
        (-(2**63), 0, 1, datetime(2024, 3, 31, 2, 30), -1, Decimal("-0.50"), None),
        (2**63 - 1, 1, 1, datetime(1, 1, 1), 0, Decimal("0.00"), 3),
    ]
    raw_df = cast_to_strings(spark.createDataFrame(sales, schemas.SALES))
    assert collect_rows(raw_df, "total_amount", "region_id") == [
        ("-0.50", ""),
        ("0.00", "3"),
    ]
    assert collect_rows(parse_columns(raw_df, schemas.SALES, strict=True)) == sales


def test_strict_parsing_error_includes_invalid_value(spark):
    raw_df = spark.createDataFrame([("7.0",)], "quantity string")
    with pytest.raises(PySparkException, match="Unreadable quantity: 7.0"):
        parse_columns(raw_df, schemas.SALES, strict=True).collect()


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    expected_by_expr = {
        "parse_integer(' 007')": 7,
        "parse_timestamp('02/04/2025 11:35')": datetime(2025, 4, 2, 11, 35),
        "parse_amount('1 234,5')": Decimal("1234.50"),
        "parse_loose_amount('-12,50 €')": Decimal("12.50"),
        "normalized(' é ')": "É",
        "date_key(DATE '2025-04-02')": 20250402,
        "time_key(TIMESTAMP_NTZ '2025-04-02 01:02:03')": 10203,
        "day_part(TIMESTAMP_NTZ '2025-04-02 22:59:59')": "Soirée",
        "date_from_key(20250402)": date(2025, 4, 2),
        "clock_from_key(10203)": "01:02:03",
        "price_tier(20)": "Medium",
    }
    assert list(spark.sql(f"SELECT {', '.join(expected_by_expr)}").first()) == list(
        expected_by_expr.values()
    )
