"""Loan calculations."""

from creditloom.functions.numbers import to_micros
from creditloom.functions.sql import Sql


def annuity_payment(rate: Sql, periods: Sql, principal: Sql) -> Sql:
    """Return the fixed payment that amortises ``principal`` at ``rate`` per period, or null for 0 periods."""
    return f"""IF(1 + {rate} = 1,
        try_divide({principal}, {periods}),
        try_divide({principal} * {rate}, 1 - pow(1 + {rate}, -({periods}))))"""


def per_month(annual_rate: Sql) -> Sql:
    """Convert an annual rate to a monthly rate. Inputs >= 1 are percentages; smaller ones are fractions."""
    return f"({annual_rate} / IF({annual_rate} >= 1, 1200, 12))"


def implied_income(instalment: Sql, percent: int, step: int) -> Sql:
    """Return the income of which ``instalment`` is ``percent`` percent, rounded half-even to ``step``.

    Uses a single division of whole numbers, so rounding ties are exact in floating point.
    """
    return f"(rint({to_micros(instalment)} / {percent * step * 10_000}) * {step})"
