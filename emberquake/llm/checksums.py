"""Column expressions that validate candidate identifiers matched by regex patterns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Validator = Callable[[Column], Column]


def digit_count_validator(min_digits: int, max_digits: int) -> Validator:
    """Build a validator that checks the digit count is within the given inclusive range."""
    return lambda text: F.length(_extract_digits(text)).between(min_digits, max_digits)


def luhn_validator(min_digits: int, max_digits: int) -> Validator:
    """Build a validator for the digit count and Luhn checksum of card and device numbers."""

    def compute_term(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            F.translate(digit, "123456789", "246813579")
        )

    def is_valid(text: Column) -> Column:
        terms = F.transform(
            F.split(F.reverse(_extract_digits(text)), ""), compute_term
        ).cast("array<int>")
        return F.when(
            digit_count_validator(min_digits, max_digits)(text),
            _array_sum(terms) % 10 == 0,
        ).otherwise(False)

    return is_valid


def weighted_sum_validator(weights: Sequence[int], modulus: int) -> Validator:
    """Build a validator requiring one digit per weight and a weighted sum of 0 mod ``modulus``."""

    def is_valid(text: Column) -> Column:
        digits = F.split(_extract_digits(text), "").cast("array<int>")
        return (
            _array_sum(F.zip_with(digits, F.lit(list(weights)), lambda d, w: d * w))
            % modulus
            == 0
        )

    return is_valid


def mod_97(text: Column) -> Column:
    """Validate an IBAN: with its first four characters moved to the end, it must be 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        multiplier = F.when(char <= "9", 10).otherwise(100)
        return (remainder * multiplier + F.conv(char, 36, 10).cast("int")) % 97

    rotated = F.regexp_replace(F.replace(text, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return (F.length(rotated) >= 15) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def octets(text: Column) -> Column:
    """Check that every dot-separated part is an integer no greater than 255."""
    parts = F.split(text, r"\.")
    return F.forall(
        parts, lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)
