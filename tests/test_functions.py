"""Test the scalar functions against hand-picked values."""

from datetime import date
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from creditloom.functions.dates import age_on, date_key, parse_date
from creditloom.functions.finance import annuity_payment, implied_income, per_month
from creditloom.functions.numbers import (
    parse_id,
    parse_number,
    safe_divide,
    rounded_ratio,
    round_to_micros,
)
from creditloom.functions.sql import (
    StepFunction,
    differs_or_null,
    literal,
    map_lookup,
    is_in,
)
from creditloom.functions.text import capitalise, is_missing, trim_whitespace
from tests.builders import TODAY


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return [row[0] for row in df.selectExpr(expression).collect()]


CASES = {
    "trimmed": (
        trim_whitespace("x"),
        {" \t a b\xa0　\n": "a b", "é": "é", " ": "", None: None},
    ),
    "capitalised": (
        capitalise("x"),
        {"hILL TOP": "Hill top", " Hill": " hill", "éTÉ": "Été"},
    ),
    "is_missing": (
        is_missing("x"),
        {None: True, "": True, "NA": True, "na": False, " ": False},
    ),
    "parse_number": (
        parse_number("x"),
        {"1,20,000": 120_000, " 18.5 %": 18.5, "+3": 3, "-0.5": -0.5}
        | dict.fromkeys(
            ["-", "12k", "5d", "1e3", ".5", "5.", "1 2", "NaN", "٣", "", None]
        ),
    ),
    "parse_id": (
        parse_id("x"),
        {"12.0": 12, "+7": 7, "9,223,372,036,854,775,807": 2**63 - 1}
        | dict.fromkeys(["9223372036854775808", "12.5", "Total"]),
    ),
    "parse_date": (
        parse_date("x"),
        dict.fromkeys(
            ["2026-02-03", "03-02-2026 23:59:59", "\t02/03/2026 ", "46,056.99"],
            date(2026, 2, 3),
        )
        | {"0": date(1899, 12, 30), "29-02-2024": date(2024, 2, 29)}
        | dict.fromkeys(
            ["29-02-2026", "2026-2-3", "2026-02-03T01:00:00", "0000-01-01", "-0.5"]
        )
        | dict.fromkeys(["1000001", "today", None]),
    ),
    "date_key": (
        date_key("x"),
        {date(2000, 1, 1): "2000-01-01", date(1999, 12, 31): "0", None: "0"},
    ),
    "age_on": (
        age_on(TODAY, "x"),
        {date(2025, 10, 7): 1, date(2025, 10, 8): 0, date(2026, 10, 8): -1},
    ),
    "ratio": (safe_divide("6", "x"), {4.0: 1.5, 0.0: 0, None: 0}),
    "rounded_ratio": (
        rounded_ratio("1", "x"),
        {8.0: 0.13, -8.0: -0.13, 2.0**-30: 2**30, 0.0: 0},
    ),
    "settled": (
        round_to_micros("x"),
        {0.1 + 0.2: 0.3, 500.4103125: 500.410313, -2.5e-6: -3e-6, 1e9: 1e9},
    ),
    "differs": (differs_or_null("x", "x"), {1: False, None: True}),
    "bands": (
        StepFunction({10: "a", 20: "b"}, "c").of("x"),
        {10: "a", 11: "b", 21: "c", None: None},
    ),
    "per_month": (per_month("x"), {12.0: 0.01, 0.12: 0.01, 1.0: 1 / 1200}),
    "empty_list": (is_in("x", []), {"a": False}),
    "long_map": (
        map_lookup("x", {n: n / 2 for n in range(200)}),
        {199: 99.5, 200: None, None: None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_known_values(spark, name):
    expression, expected = CASES[name]
    assert dict(zip(expected, evaluate(spark, expression, expected))) == expected


def test_literal_round_trips_special_characters(spark):
    texts = [
        "O'Hara",
        "a\\b\\",
        "${env:HOME}",
        "two\nlines",
        "\\u0041",
        "100%_",
        "'; --",
        "गाँव 🙂",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_annuity_payment(spark):
    payments = evaluate(spark, annuity_payment("x", "12", "1200"), [0.01, 0.0, 1e-300])
    assert payments == pytest.approx([106.618546, 100, 100])
    assert evaluate(spark, annuity_payment("x", "0", "1200"), [0.01, 0.0]) == [
        None,
        None,
    ]


def test_rounding_ties_match_exact_decimal_arithmetic(spark):
    totals = [Decimal(cents) / 100 for cents in range(1_260_000, 1_290_000, 5)]
    amounts = [float(total) for total in totals]

    expected_ratios = [
        float((total / 250).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total in totals
    ]
    assert evaluate(spark, rounded_ratio("x", "250"), amounts) == expected_ratios

    expected_incomes = [
        (total / Decimal("0.49")).quantize(Decimal("1e1"), ROUND_HALF_EVEN)
        for total in totals
    ]
    assert evaluate(spark, implied_income("x", 49, 10), amounts) == expected_incomes
