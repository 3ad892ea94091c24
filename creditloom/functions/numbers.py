"""Numeric parsing, division and rounding.

Amounts are doubles. They are rounded to six decimals before any threshold comparison or rounding
tie-break, so floating-point error and summation order cannot change a decision.
"""

from creditloom.functions.sql import Sql
from creditloom.functions.text import full_match_pattern


def _extract_number(text: Sql, pattern: str) -> Sql:
    cleaned = f"replace(replace({text}, ','), '%')"
    return f"nullif(regexp_extract({cleaned}, {full_match_pattern(pattern)}, 1), '')"


def extract_decimal(text: Sql) -> Sql:
    """Extract the decimal string from text such as ``12,000`` or ``18%``; null for ``12k`` or ``-``."""
    return _extract_number(text, r"([+-]?[0-9]+(?:\.[0-9]+)?)")


def parse_number(text: Sql) -> Sql:
    """Parse a manually entered number as a double, returning null if invalid."""
    return f"CAST({extract_decimal(text)} AS DOUBLE)"


def parse_id(text: Sql) -> Sql:
    """Parse an ID as a BIGINT without precision loss (``12.0`` becomes 12), returning null if invalid."""
    digits = _extract_number(text, r"([+-]?[0-9]+)(?:\.0+)?")
    return f"try_cast({digits} AS BIGINT)"


def safe_divide(dividend: Sql, divisor: Sql) -> Sql:
    """Divide two values, returning 0 if either is null or the divisor is 0."""
    return f"coalesce(try_divide({dividend}, {divisor}), 0)"


def to_micros(amount: Sql) -> Sql:
    """Convert an amount to whole millionths, rounded half-up, for comparison and grouping.

    Uses ``rint`` because ``round`` allocates a BigDecimal per row. The scale factor is one ULP
    above 1e6 so that ties round up.
    """
    return f"rint(({amount}) * 1.0000000000000002e6)"


def round_to_micros(amount: Sql) -> Sql:
    """Round an amount to six decimals."""
    return f"({to_micros(amount)} / 1e6)"


def rounded_ratio(dividend: Sql, divisor: Sql) -> Sql:
    """Return :func:`safe_divide` rounded half-up to two decimals: 0.504 gives 0.5 and 0.505 gives 0.51.

    Both operands are scaled to whole numbers first, so rounding ties are exact in floating point.
    """
    underflow_safe_divisor = (
        f"IF(abs({divisor}) < 1e-6, {divisor} * 1e6, {to_micros(divisor)})"
    )
    percent = safe_divide(f"{to_micros(dividend)} * 100", underflow_safe_divisor)
    return f"(round({percent}) / 100)"


def round_half_even(amount: Sql, step: int) -> Sql:
    """Round to the nearest multiple of ``step``, with ties going to the even multiple."""
    return f"(rint(({amount}) / {step}) * {step})"
