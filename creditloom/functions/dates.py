"""Date parsing for the formats used in spreadsheets and extracts."""

from datetime import date, datetime, time, timedelta

from creditloom.functions.numbers import parse_number
from creditloom.functions.sql import Sql, literal
from creditloom.functions.text import full_match_pattern

UNIX_EPOCH = date(1970, 1, 1)
SPREADSHEET_EPOCH = date(1899, 12, 30)
MAX_DATE_SERIAL = 1_000_000
NULL_DATE_KEY = "0"

_YEAR, _TWO = "((?!0000)[0-9]{4})", "([0-9]{2})"
# yyyy-MM-dd, dd-MM-yyyy or MM/dd/yyyy, each with an optional time of day.
_DATE_PATTERN = full_match_pattern(
    f"(?:{_YEAR}-{_TWO}-{_TWO}|{_TWO}-{_TWO}-{_YEAR}|{_TWO}/{_TWO}/{_YEAR})"
    "(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
)
# Only one format can match, so the capture groups of the other two are empty.
_ISO_REPLACEMENT = literal("$1$6$9-$2$5$7-$3$4$8")


def calendar_date(text: Sql) -> Sql:
    """Parse a date string, returning null for an invalid date or an unsupported format."""
    iso_date = f"regexp_replace({text}, {_DATE_PATTERN}, {_ISO_REPLACEMENT})"
    return (
        f"CASE WHEN {text} RLIKE {_DATE_PATTERN} THEN try_cast({iso_date} AS DATE) END"
    )


def date_from_offset(epoch: date, days: Sql) -> Sql:
    """Add ``days`` to ``epoch``, returning null if it is negative or exceeds ``MAX_DATE_SERIAL``."""
    return f"""CASE WHEN {days} >= 0 AND {days} <= {MAX_DATE_SERIAL}
        THEN date_add({literal(epoch)}, CAST({days} AS INT)) END"""


def parse_date(text: Sql) -> Sql:
    """Parse a date string or spreadsheet serial number as a date, returning null if invalid."""
    return f"coalesce({calendar_date(text)}, {date_from_offset(SPREADSHEET_EPOCH, parse_number(text))})"


def parse_timestamp(text: Sql) -> Sql:
    """Parse the same formats as :func:`parse_date` into a timestamp with second precision."""
    time_part = f"regexp_extract({text}, ' ([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})')"
    base_timestamp = (
        f"try_cast({parse_date(text)} || ' ' || {time_part} AS TIMESTAMP_NTZ)"
    )
    serial_seconds = f"coalesce(int(rint({parse_number(text)} % 1 * 86400)), 0)"
    return f"timestampadd(SECOND, {serial_seconds}, {base_timestamp})"


def date_key(date_expr: Sql) -> Sql:
    """Format a date as a string join key. Null and out-of-range dates map to ``NULL_DATE_KEY``."""
    return f"""CASE WHEN year({date_expr}) BETWEEN 2000 AND 2261 THEN CAST({date_expr} AS STRING)
        ELSE {literal(NULL_DATE_KEY)} END"""


def age_on(as_of_date: date, birth_date: Sql) -> Sql:
    """Return the age on ``as_of_date`` in whole 365-day years."""
    return f"CAST(floor(datediff({literal(as_of_date)}, {birth_date}) / 365) AS INT)"


def midnight_before(as_of_date: date, days: int) -> Sql:
    """Return a timestamp literal for the start of the day ``days`` days before ``as_of_date``."""
    return literal(datetime.combine(as_of_date - timedelta(days), time.min))
