"""Declared schemas of the input tables.

``row_seq`` is a row's position in its source. It is unique and is the only ordering key for "first"
and "last", so results do not depend on how files are partitioned or ordered.
"""

from pyspark.sql import DataFrame, SparkSession

INCOME_EARNERS = ("cust", "coapp")
INCOME_HEADS = (
    "rental",
    "pension",
    "daily",
    "salary",
    "agriculture",
    "allied",
    "govt",
    "remittances",
    "house_agri",
)
_INCOME_COLUMNS = ", ".join(
    f"{earner}_{category} double"
    for earner in INCOME_EARNERS
    for category in (*INCOME_HEADS, "total")
)

SCHEMAS = {
    "leads": """
        lead_id bigint, cust_id bigint, loan_cycle string, state_name string, branch_name string,
        first_name string, coapp_relation string, credit_score double, declared_income double,
        dob date, ccr_date timestamp_ntz, retail_date timestamp_ntz""",
    "tradelines": """
        row_seq bigint, lead_id bigint, report_id bigint, institution string, cb_type string,
        account_status string, loan_category string, ac_open string, term_frequency string,
        interest_rate string, sanction_amount double, current_balance double,
        installment_amount double, past_due_amount double, writtenoff_amount double,
        no_of_installments double, date_opened date, date_reported date, date_closed date""",
    "disbursements": """
        row_seq bigint, cust_id bigint, loan_product string, in_portfolio boolean,
        total_monthly_income double, disbursement_date date""",
    "portfolio": "row_seq bigint, cust_id bigint, loan_product string",
    "lead_lists": "list_name string, lead_id bigint, cust_id bigint, cb_date timestamp_ntz",
    "applications": """
        row_seq bigint, snapshot_date date, lead_id bigint, cust_id bigint, customer_name string,
        state_name string, branch_name string, loan_cycle string, stage string, cb_remarks string,
        cb_date timestamp_ntz, coapp_cb_date string, cams_date string, mfi_credit_score string,
        household_income string, family_income string, revised_installment string,
        member_address string""",
    "decision_history": """
        row_seq bigint, decided_on date, lead_id bigint, product string, cust_id bigint,
        state_name string, branch string, cust_name string, credit_score double, decision string,
        mfi_outstanding double, mfi_past_due double, total_installment double,
        monthly_income double, foir double, new_monthly_income double, lender_count double,
        scored_cb_date timestamp_ntz""",
    "demographics": """
        row_seq bigint, lead_id bigint, cust_id bigint, account_status string, voter_id string,
        national_id string, bank_code string, account_no string, loan_type string""",
    "appraisal_lines": """
        row_seq bigint, lead_id bigint, report_id bigint, cust_id bigint, line_source string,
        date_opened string, date_reported string, sanction_amount double, current_balance double,
        entered_emi double, entered_flag string, entered_remarks string""",
    "income_template": f"""
        row_seq bigint, lead_id bigint, family_monthly_income double, {_INCOME_COLUMNS}""",
    "report_files": "file_path string, file_bytes binary",
    "policy_sheet": """
        row_seq bigint, sheet string, product_list string, proposed_emi string, loan_name string,
        loan_kind string, default_rate string, default_tenure double, branch string,
        product string, good_limit double, bad_limit double, alias_from string, alias_to string""",
    "policy_lists": "list_name string, entry string, figure double",
}
SCHEMAS |= {
    "export_files": SCHEMAS["report_files"],
    "next_leads": SCHEMAS["leads"],
    "next_tradelines": SCHEMAS["tradelines"],
    "next_applications": SCHEMAS["applications"].replace("snapshot_date date,", ""),
}


class InputError(ValueError):
    """Raised when a job cannot safely process an input."""


def get_column_types(table_name: str) -> dict[str, str]:
    """Return a mapping of column name to declared data type, in schema order."""
    return dict(column.split() for column in SCHEMAS[table_name].split(","))


def create_empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Create an empty DataFrame with the table's declared schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in get_column_types(table_name).items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
