"""Cleaning and normalisation of manually entered text."""

from creditloom.functions.sql import Sql, literal, is_in

# Characters with the Unicode White_Space property. By default, Spark's trim only strips spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Sentinel strings that the source systems use for missing values.
MISSING_MARKERS = ("", "NA", "NULL")
# Placeholder for null names in reports.
MISSING_NAME_LABEL = "(none)"


def trim_whitespace(text: Sql) -> Sql:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def match_key(text: Sql) -> Sql:
    """Trim and uppercase text for case-insensitive matching."""
    return f"upper({trim_whitespace(text)})"


def capitalise(text: Sql) -> Sql:
    """Uppercase the first character and lowercase the rest, even in multi-word strings."""
    return f"concat(upper(substr({text}, 1, 1)), lower(substr({text}, 2)))"


def is_missing(text: Sql) -> Sql:
    """Return whether text is null or a missing-value marker. The result is never null."""
    return f"({text} IS NULL OR {is_in(text, MISSING_MARKERS)})"


def missing_to_null(text: Sql) -> Sql:
    """Replace missing-value markers with null."""
    return f"IF({is_missing(text)}, NULL, {text})"


def name_or_placeholder(text: Sql) -> Sql:
    """Replace a null name with a placeholder, since report key columns must be non-null."""
    return f"coalesce({text}, {literal(MISSING_NAME_LABEL)})"


def full_match_pattern(pattern: str) -> Sql:
    """Build a regex literal that matches ``pattern`` against a whole string, ignoring surrounding whitespace."""
    return literal(rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z")
