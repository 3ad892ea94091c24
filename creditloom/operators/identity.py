"""KYC checks that compare an application's identity and bank details with the customer's history."""

from pyspark.sql import DataFrame

from creditloom.functions.sql import null_as_false
from creditloom.functions.text import missing_to_null
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    first_per_key,
    join_lookup,
    union_all,
)

# Maps each check's flag column to the column it compares.
IDENTITY_CHECKS = {
    "voter_ok": "voter_id",
    "national_ok": "national_id",
    "bank_ok": "bank_code",
    "account_ok": "account_no",
}

# The source system uses a single space as the status of an application with no account yet.
IS_CURRENT = "account_status <=> ' '"
_REFERENCE_ORDER = "struct(account_status IS NULL, account_status, row_seq)"


def match_identity(demographics: DataFrame) -> DataFrame:
    """Return the current applications with a non-null flag per check and an overall ``kyc_ok``.

    The reference record is the customer's historical row whose status sorts first. A missing value
    or a missing reference record counts as a mismatch.
    """
    identity_columns = ", ".join(IDENTITY_CHECKS.values())
    reference_records = aggregate(
        demographics.filter(f"NOT {IS_CURRENT}"),
        ["cust_id"],
        on_file=f"min_by(struct(row_seq, {identity_columns}), {_REFERENCE_ORDER})",
    )
    return derive_columns(
        join_lookup(demographics.filter(IS_CURRENT), reference_records, ["cust_id"]),
        reference_seq="on_file.row_seq",
        **{
            flag: null_as_false(f"{missing_to_null(column)} = on_file.{column}")
            for flag, column in IDENTITY_CHECKS.items()
        },
        kyc_ok=" AND ".join(IDENTITY_CHECKS),
    )


def records_that_matter(demographics: DataFrame) -> DataFrame:
    """Return the current applications and each customer's historical reference record."""
    non_key_columns = [name for name in demographics.columns if name != "cust_id"]
    reference_records = first_per_key(
        demographics.filter(f"NOT {IS_CURRENT}"),
        ["cust_id"],
        non_key_columns,
        _REFERENCE_ORDER,
    )
    return union_all(demographics.filter(IS_CURRENT), reference_records)


def with_mismatches(matched: DataFrame) -> DataFrame:
    """Add ``mismatches``: the comma-separated mismatched columns, or ``no_history`` if there is no reference."""
    mismatch_exprs = ", ".join(
        f"IF({flag}, NULL, '{column}')" for flag, column in IDENTITY_CHECKS.items()
    )
    return derive_columns(
        matched,
        mismatches=f"IF(reference_seq IS NULL, 'no_history', concat_ws(',', {mismatch_exprs}))",
    )
