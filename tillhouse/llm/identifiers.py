"""PII detection in pure Spark SQL: email addresses, IP addresses, card and phone numbers."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The kind assigned to a match that is invalid only because an identifier adjoins other numbers.
NUMBERS = "numbers"

# A payment card number starting with an issuer prefix, either ungrouped or in standard groups.
_CARD_NUMBER_PATTERN = (
    r"(?<![0-9])(?=[3-6]|2[2-7])"
    r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
)


class IdentifierRule(NamedTuple):
    """How to match, validate and normalise one kind of identifier.

    ``holds_one`` checks whether an invalid match contains an identifier.
    """

    pattern: str
    is_valid: Callable[[Column], Column]
    normalised: Callable[[Column], Column]
    holds_one: Callable[[Column], Column] = lambda _: F.lit(False)

    def is_sensitive(self, value: Column) -> Column:
        """Check whether a match is a valid identifier or contains one."""
        return self.is_valid(value) | self.holds_one(value)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    """Check that a value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, position: Column) -> Column:
        doubled_digit_sum = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled_digit_sum).otherwise(digit).cast("int")

    digits = _extract_digits(value)
    total = F.reduce(
        F.transform(F.split(F.reverse(digits), ""), luhn_value), F.lit(0), F.try_add
    )
    return F.length(digits).between(12, 19) & (total % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _contains_card(value: Column) -> Column:
    return F.exists(
        F.regexp_extract_all(value, F.lit(_CARD_NUMBER_PATTERN), 0), _is_card
    )


def _contains_phone(value: Column) -> Column:
    return value.rlike(r"^\+(?:[ ().-]*+[0-9]){9,15}[().-]*+ ") & ~_is_card(value)


# Lookbehinds anchor matches to the start of a run, and possessive quantifiers prevent backtracking.
# This finds the same matches as the naive patterns, in linear time and without recursion.
IDENTIFIER_RULES = {
    "email": IdentifierRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    "ip": IdentifierRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address, F.lower
    ),
    "card": IdentifierRule(
        r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits, _contains_card
    ),
    "phone": IdentifierRule(
        r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, _contains_phone
    ),
}


def has_identifier(text: Column) -> Column:
    """Check a text for identifiers. A cheap prefilter skips the four searches for most prose."""
    checks = (
        F.exists(_extract_matches(text, rule), rule.is_sensitive)
        for rule in IDENTIFIER_RULES.values()
    )
    return text.rlike("[0-9@]") & reduce(or_, checks)


def extract_identifiers(texts: DataFrame) -> DataFrame:
    """Return one row per identifier found in deduplicated texts (``text_id``, ``text``).

    Each row has the ``kind``, the ``start`` and ``end`` offsets in code points, and a hash of the
    identifier as ``entity``. Matches of one kind are leftmost and non-overlapping. Invalid matches
    are dropped unless they contain an identifier, in which case they are kept whole as ``NUMBERS``.
    """
    text = F.col("text")
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            _extract_matches(text, rule).alias("value"),
            F.split(text, rule.pattern).alias("before"),
        )
        for kind, rule in IDENTIFIER_RULES.items()
    ]
    value = F.col("col.value")
    matches = (
        texts.select("text_id", F.inline(F.array(*match_structs)))
        .select("text_id", "kind", F.posexplode(F.arrays_zip("value", "before")))
        .filter(value.isNotNull())
        .select(
            "text_id",
            "kind",
            "pos",
            F.length("col.before").alias("gap"),
            F.length(value).alias("length"),
            _case_by_kind(lambda rule: rule.is_valid(value)).alias("is_valid"),
            _case_by_kind(lambda rule: rule.holds_one(value)).alias("holds_one"),
            F.xxhash64(
                "kind", _case_by_kind(lambda rule: rule.normalised(value))
            ).alias("entity"),
        )
    )
    match_window = Window.partitionBy("text_id", "kind").orderBy("pos")
    return (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(match_window)
        )
        .filter("is_valid OR holds_one")
        .withColumn("kind", F.when(F.col("is_valid"), F.col("kind")).otherwise(NUMBERS))
        .selectExpr("text_id", "kind", "`end` - length AS start", "`end`", "entity")
    )


def _extract_matches(text: Column, rule: IdentifierRule) -> Column:
    return F.regexp_extract_all(text, F.lit(rule.pattern), 0)


def _case_by_kind(build_expr: Callable[[IdentifierRule], Column]) -> Column:
    cases = (
        F.when(F.col("kind") == kind, build_expr(rule))
        for kind, rule in IDENTIFIER_RULES.items()
    )
    return F.coalesce(*cases)
