"""Helpers for building Spark SQL expressions.

Credit rules are long, ordered ``CASE`` expressions. As SQL strings they read like the written policy
and need only one Py4J call each, whereas a ``Column`` tree needs several calls per node.
Values that come from data or from a caller must be escaped with :func:`literal`.
"""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from typing import NamedTuple

Sql = str
LiteralValue = str | int | float | bool | date | None

# Quotes and backslashes would terminate or alter a string literal, and "$" triggers variable substitution.
_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def literal(value: LiteralValue) -> Sql:
    """Convert a Python value to a SQL literal. Floats become DOUBLE and datetimes TIMESTAMP_NTZ."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, int):
        return str(value).lower()
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def null_as_false(condition: Sql) -> Sql:
    """Coalesce a null condition to false, making it safe to negate or publish."""
    return f"coalesce({condition}, false)"


def differs_or_null(left: Sql, right: Sql) -> Sql:
    """Return true if the values differ or either is null, including when both are null."""
    return f"coalesce({left} <> {right}, true)"


def is_in(value: Sql, entries: Iterable[LiteralValue]) -> Sql:
    """Build an ``IN`` predicate, or ``false`` if ``entries`` is empty."""
    in_list = ", ".join(map(literal, entries))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(rules: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    """Build a ``CASE`` expression from ``(condition, result)`` rules. The first match applies."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in rules
    )
    return f"CASE {branches} ELSE {otherwise} END"


def map_lookup(
    key: Sql, mapping: Mapping[LiteralValue, LiteralValue], result_type: str = "DOUBLE"
) -> Sql:
    """Look up ``key`` in a small mapping, returning null if it is absent."""
    if not mapping:
        return f"CAST(NULL AS {result_type})"
    pairs = ", ".join(
        f"{literal(map_key)}, {literal(value)}" for map_key, value in mapping.items()
    )
    return f"CAST(map({pairs})[{key}] AS {result_type})"


class StepFunction(NamedTuple):
    """A step function defined by ascending inclusive upper bounds, with a default above the last bound."""

    up_to: Mapping[float, LiteralValue]
    beyond: LiteralValue

    def of(self, amount: Sql) -> Sql:
        """Return the result for the band containing ``amount``, or null if ``amount`` is null."""
        rules = [
            (f"{amount} <= {bound}", literal(result))
            for bound, result in self.up_to.items()
        ]
        return case_when([*rules, (f"{amount} IS NOT NULL", literal(self.beyond))])
