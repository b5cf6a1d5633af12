"""Edge case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clubledger.functions import dates, numbers, text


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


# The malformed values are synthetic.
@pytest.mark.parametrize(
    ("parser", "valid", "invalid"),
    [
        (
            text.parse_integer,
            {" 7 ": 7, "+7": 7, "0" * 40 + "7": 7, "-9223372036854775808": -(2**63)},
            ["", "7.0", "7\n", "\t7", "1e3", "٧", "9223372036854775808", "- 7"],
        ),
        (
            text.parse_date,
            {
                " 2024-02-29 ": date(2024, 2, 29),
                "0001-01-01": date.min,
                "1582-10-10": date(1582, 10, 10),
            },
            [
                "",
                "2023-02-29",
                "0000-01-01",
                "2024-2-9",
                "2024",
                "2024-02-29T00:00",
                "29/02/2024",
            ],
        ),
        (
            text.parse_time,
            {
                "7:05": "07:05:00",
                " 17:05 ": "17:05:00",
                "7:05:09": "07:05:09",
                "23:59:59": "23:59:59",
            },
            ["", "24:00", "7:5", "007:05", "07:60", "07:05:60", "07:05:09.1"],
        ),
        (
            text.parse_price,
            {
                "5.": Decimal(5),
                ".005": Decimal("0.01"),
                "-.005": Decimal("-0.01"),
                "0.004" + "9" * 50: Decimal(0),
            },
            ["", ".", "1,5", "$5", "1e2", "1.2.3", "99999999.995"],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(spark, parser, valid, invalid):
    parsed = evaluate(spark, *(parser(F.lit(value)) for value in [*valid, *invalid]))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_normalise_changes_only_ascii_letters_and_spaces(spark):
    assert evaluate(
        spark, *(text.normalise(F.lit(value)) for value in (" ÉVA ", "\tA", "  "))
    ) == ["Éva", "\ta", None]


def test_ratio_rounds_half_away_from_zero(spark):
    fractions = [
        ("1", "8"),
        ("-1", "8"),
        ("4999999999999", "1000000000000000"),
        ("1", "0"),
    ]
    ratios = evaluate(spark, *(numbers.ratio(*fraction) for fraction in fractions))
    assert ratios == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.00"), None]


def test_month_arithmetic(spark):
    assert evaluate(
        spark,
        dates.months_apart(date(2024, 1, 31), date(2024, 2, 1)),
        dates.months_apart(date(2024, 1, 1), date(2022, 12, 31)),
        dates.from_epoch_month(dates.epoch_month(date(1969, 12, 31))),
        dates.ceil_to_month_start(date(2024, 2, 1)),
        dates.ceil_to_month_start(date(2024, 2, 2)),
    ) == [1, -13, date(1969, 12, 1), date(2024, 2, 1), date(2024, 3, 1)]
    assert dates.month_end(date(2025, 2, 28), -12) == date(2024, 2, 29)
    assert dates.month_end(date(2025, 2, 28), -2) == date(2024, 12, 31)
