"""Column functions for parsing typed values from exported strings and normalising free text.

Spark's casts are lenient: they accept ``2024-1``, ``1e3`` or a value wrapped in tabs. Each parser therefore validates
the format first. Leading and trailing spaces are ignored, and invalid input returns null instead of raising.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for integers, dates (from year 0001), times of day and prices.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_PRICE_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return F.when(
        _matches_pattern(text, _INTEGER_PATTERN), F.trim(text).try_cast("bigint")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(_matches_pattern(text, _DATE_PATTERN), F.trim(text).try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a time of day with optional seconds and format it as ``HH:MM:SS``."""
    time = F.trim(text)
    with_seconds = F.when(
        F.length(time) <= len("HH:MM"), F.concat(time, F.lit(":00"))
    ).otherwise(time)
    return F.when(
        _matches_pattern(text, _TIME_PATTERN),
        F.lpad(with_seconds, len("HH:MM:SS"), "0"),
    )


def parse_price(text: Column) -> Column:
    """Parse a plain decimal number as ``decimal(10,2)``, rounding to cents."""
    return F.when(
        _matches_pattern(text, _PRICE_PATTERN), F.trim(text).try_cast("decimal(10,2)")
    )


def hour_of_day(time: Column) -> Column:
    """Extract the hour from a strict ``HH:MM:SS`` string, or return null for any other format."""
    return F.when(
        time.rlike(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"),
        time.substr(1, 2).try_cast("int"),
    )


def normalise(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters only. Return null if the result is empty."""
    trimmed = F.trim(text)
    # For pure ASCII, lower gives the same result as translate and is much faster.
    is_ascii = F.length(trimmed) == F.octet_length(trimmed)
    lowercased = F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    return F.when(trimmed != "", lowercased)
