"""Daily snapshots of open applications. CB is the credit bureau, CAMS the submitted appraisal."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.dates import parse_date
from creditloom.functions.numbers import parse_number, safe_divide
from creditloom.functions.sql import literal
from creditloom.functions.text import is_missing
from creditloom.operators.relational import (
    derive_columns,
    first_per_key,
    last_per_key,
    add_optimiser_barrier,
)

ONBOARDING_STAGE = "CUSTOMER ON BOARDING CREATION"
IS_ONBOARDING = f"stage = {literal(ONBOARDING_STAGE)}"
NO_APPRAISAL = "CAMS not filled"
# Validity period, in days, of the applicant's and the co-applicant's bureau reports.
APPLICANT_PULL_DAYS = 45
COAPPLICANT_PULL_DAYS = 60

_DATE_COLUMNS = ("coapp_cb_date", "cams_date")
_INCOME_COLUMNS = ("household_income", "family_income")
_NUMERIC_COLUMNS = ("mfi_credit_score", *_INCOME_COLUMNS, "revised_installment")


def get_snapshot(applications: DataFrame, snapshot_date: date) -> DataFrame:
    """Filter applications to the given snapshot date."""
    return applications.filter(f"snapshot_date = {literal(snapshot_date)}")


def get_first_application(
    applications: DataFrame, snapshot_date: date, *columns: str
) -> DataFrame:
    """Return ``columns`` from each lead's first row in the given snapshot, regardless of stage."""
    return first_per_key(
        get_snapshot(applications, snapshot_date), ["lead_id"], columns
    )


def cast_application_columns(applications: DataFrame) -> DataFrame:
    """Parse the date and numeric columns, listing those that fail to parse in ``bad_fields``.

    An income of 0 means "not asked". It becomes null but is not reported as invalid.
    """
    parsed_df = applications
    for columns, parse in (
        (_DATE_COLUMNS, parse_date),
        (_NUMERIC_COLUMNS, parse_number),
    ):
        parse_exprs = {f"{name}_read": parse(name) for name in columns}
        parsed_df = add_optimiser_barrier(
            derive_columns(parsed_df, **parse_exprs), *parse_exprs
        )
    typed_exprs = {name: f"{name}_read" for name in (*_DATE_COLUMNS, *_NUMERIC_COLUMNS)}
    error_exprs = [
        f"IF({typed_exprs[name]} IS NULL AND NOT {is_missing(name)}, '{name}', NULL)"
        for name in typed_exprs
    ]
    typed_exprs |= {
        name: f"nullifzero({typed_exprs[name]})" for name in _INCOME_COLUMNS
    }
    return parsed_df.selectExpr(
        "row_seq",
        "snapshot_date",
        "lead_id",
        *(f"{expr} AS {name}" for name, expr in typed_exprs.items()),
        f"{safe_divide(typed_exprs['revised_installment'], typed_exprs['household_income'])} AS foir",
        f"concat_ws(',', {', '.join(error_exprs)}) AS bad_fields",
    )


def with_bureau_status(applications: DataFrame) -> DataFrame:
    """Filter to the onboarding stage and flag bureau report or appraisal issues."""
    return with_bureau_comment(applications.filter(IS_ONBOARDING))


def with_bureau_comment(applications: DataFrame) -> DataFrame:
    """Add ``bureau_comment`` and ``bureau_issue``, regardless of stage.

    Each row is evaluated against its own snapshot date, so multi-day and streaming input both work.
    """
    return derive_columns(
        applications,
        coapp_pulled_on=parse_date("coapp_cb_date"),
        bureau_comment=f"""CASE
            WHEN datediff(snapshot_date, date(cb_date)) > {APPLICANT_PULL_DAYS}
                THEN 'App CB expired'
            WHEN coapp_pulled_on IS NULL OR coapp_pulled_on > DATE '2030-12-31'
                OR datediff(snapshot_date, coapp_pulled_on) > {COAPPLICANT_PULL_DAYS}
                THEN 'Co-app CB expired'
            WHEN {is_missing("mfi_credit_score")}
                OR NOT ({is_missing("cb_remarks")} OR cb_remarks = 'Consumer record not found')
                THEN 'CB Repull'
            WHEN {is_missing("cams_date")} THEN {literal(NO_APPRAISAL)}
            ELSE '' END""",
        bureau_issue=f"bureau_comment NOT IN ('', {literal(NO_APPRAISAL)})",
    )


def daily_pulls(applications: DataFrame) -> DataFrame:
    """Return one bureau pull per lead and snapshot date, using the last row's ``cb_date``."""
    return last_per_key(
        applications, ["lead_id", "snapshot_date"], ["row_seq", "cb_date"]
    )


def with_previous_pull(pulls: DataFrame) -> DataFrame:
    """Add each lead's previous non-null ``cb_date``, its snapshot date, and a ``repulled`` flag.

    The input has one row per lead per day, so window partitions are bounded by the number of days.
    """
    preceding_window = """IGNORE NULLS OVER (PARTITION BY lead_id ORDER BY snapshot_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    lagged_df = derive_columns(
        pulls,
        previous_snapshot=f"last(nvl2(cb_date, snapshot_date, NULL)) {preceding_window}",
        previous_cb_date=f"last(cb_date) {preceding_window}",
    )
    return derive_columns(lagged_df, repulled="cb_date <> previous_cb_date")
