"""Test ingestion of spreadsheet exports and SQL query results. All names and numbers are synthetic."""

from datetime import date, datetime

import pytest

from creditloom.jobs import landing
from creditloom.jobs.underwriting import run_underwriting
from creditloom.operators.applications import cast_application_columns
from creditloom.plans.standard import StandardScoring
from creditloom.schemas import InputError
from creditloom.sinks.reports import Report
from creditloom.sources.inputs import Inputs
from tests.builders import TODAY, YESTERDAY, collect_by_key, drop, build_workbook

APPLICATION_HEADERS = (
    "LEAD_ID,Customer ID,Customer Name,STATE,Branch_Name,LOAN CYCLE,Stage,CB REMARKS,CB_DATE,"
    "Blank Intentionally_2,CAMS Submission Date,MFI Credit Score,Blank Intentionally_7,"
    "Revised Monthly Installment"
)


def build_sheet_xml(*lines):
    rows = (
        "".join(f"<c><v>{cell}</v></c>" for cell in line.split(",")) for line in lines
    )
    return "".join(f"<row>{cells}</row>" for cells in rows)


def test_scores_leads_directly_from_spreadsheets(spark, tmp_path, output_dir):
    bureau_sheets = {
        "Summary": build_sheet_xml(
            "LEAD_ID,ICUST_ID,LOAN CYCLE,STATE,BRANCH_NAME,COAPP_RELATION,CCR_CREDIT_SCR,declared_income",
            "1,11,MTL,North,HILL,Husband,720,18000",
        ),
        "Accounts": build_sheet_xml(
            "Bureau accounts",
            "LEAD_ID,EQUIFAXID,INSTITUTION,CB_TYPE,ACCOUNT_STATUS,LOAN_CATEGORY_OWNERSHIP_TYPE,AC_OPEN,"
            "TERM_FREQUENCY,INTEREST_RATE,SANCTION_AMOUNT,CURRENT_BALANCE,INSTALLMENT_AMOUNT,"
            "PAST_DUE_AMOUNT,WRITTENOFF_AMOUNT,NO_OF_INSTALLMENTS,DATE_OPENED,DATE_REPORTED,DATE_CLOSED",
            "1,5,Alder,CCR- MFI,Current,JLG,Yes,Weekly,24%,50000,30000,600,NULL,0,104,45809,46290,NULL",
            "1,5,Personal Loan,CCR- RETAIL,Current,,Yes,,7.0000000000000007E-2,5E4,30000,0,,,24,45809,46290,",
            "1x,5,Mistyped",
            "Total",
        ),
        "Pulls": build_sheet_xml(
            "LEAD_ID,CCR_DATE,RETAIL_DATE",
            "1,46297,46000",
            *2 * ["1,46296.75,01-10-2026 09:30:05"],
            "1,,46300",
        ),
        "Births": build_sheet_xml("LEAD_ID,DOB", "1,1991-01-01"),
    }
    files = {
        "bureau/today.xlsx": build_workbook(bureau_sheets),
        "disbursements/all.csv": "CUST ID,Total Monthly Income,Disbursement Date\n11,21000,\n11,9,",
        "portfolio/2026-10-06.csv": "CUST ID,Loan Product\n12,IGL Repeat",
        "portfolio/2026-10-07.csv": "CUST ID,Loan Product\n11,IGL Repeat",
        "lead_lists/override.xlsx": build_workbook(
            {
                "Asked": build_sheet_xml("CUST ID", "12"),
                "Agreed": build_sheet_xml("CUST ID", "11"),
            }
        ),
        "policy_lists/lists.csv": "list_name,entry,figure\nrenewal,IGL Repeat,0",
    }
    drop(tmp_path, files)
    inputs = Inputs(spark, str(tmp_path), sheets={"lead_lists": "Agreed"})
    inputs.check(
        "leads",
        "tradelines",
        "disbursements",
        "portfolio",
        "lead_lists",
        "policy_lists",
    )
    assert collect_by_key(
        inputs["leads"], "lead_id", "dob", "ccr_date", "retail_date"
    ) == {
        1: (
            date(1991, 1, 1),
            datetime(2026, 10, 1, 18),
            datetime(2026, 10, 1, 9, 30, 5),
        )
    }
    columns = (
        "product",
        "monthly_income",
        "listed",
        "round(total_installment, 2)",
        "decision",
    )
    tables = run_underwriting(inputs, output_dir, TODAY).tables()
    decisions_df = tables["decisions"].join(
        tables["validation"].select("lead_id", "listed"), "lead_id"
    )
    assert collect_by_key(decisions_df, "lead_id", *columns) == {
        1: ("MTL R", 21_000, True, 7_638.63, "Approve")
    }
    assert collect_by_key(inputs["portfolio"], "cust_id", "loan_product") == {
        11: "IGL Repeat"
    }
    quarantined_df = Report(spark, output_dir, "set_aside/bureau", TODAY).table("rows")
    assert collect_by_key(quarantined_df, "cells[0]", "reason") == {
        "1x": "no_id",
        "Total": "no_id",
    }
    declared_income_df = StandardScoring(
        inputs, TODAY, use_declared_income=True
    ).prepared
    assert collect_by_key(declared_income_df, "lead_id", "monthly_income") == {
        1: 18_000
    }


def test_snapshot_date_and_order_are_derived_from_file_names(spark, tmp_path):
    files = {
        f"applications/north/{snapshot_date}.csv": f"{APPLICATION_HEADERS}\n{lead_id},,,,,,,,2026-10-01,,,,9000,"
        for lead_id, snapshot_date in [(1, TODAY), (2, YESTERDAY)]
    }
    drop(tmp_path, files)
    rows = Inputs(spark, str(tmp_path))["applications"].orderBy("row_seq").collect()
    assert [
        (row.lead_id, row.snapshot_date, row.cb_date, row.family_income) for row in rows
    ] == [
        (2, YESTERDAY, datetime(2026, 10, 1), "9000"),
        (1, TODAY, datetime(2026, 10, 1), "9000"),
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("CUST ID,Product\n1,IGL", "no column for loan_product"),
        ('CUST ID,"Loan', "no readable"),
    ],
)
def test_rejects_export_that_would_lose_data(spark, tmp_path, content, problem):
    drop(
        tmp_path,
        {"portfolio/a.csv": "CUST ID,Loan Product\n1,IGL", "portfolio/b.csv": content},
    )
    with pytest.raises(InputError, match=f"b.csv has {problem}"):
        Inputs(spark, str(tmp_path)).check("portfolio")


def test_query_result_is_conformed_and_written_to_landing_table(spark, output_dir):
    values = {
        "LEAD_ID": "7",
        "CAMS Submission Date": "TIMESTAMP_NTZ '2026-10-07 10:00:00.5'",
        "Blank Intentionally_7": "1.2e7",
    }
    columns = [
        f"{values.get(name, 'string(NULL)')} AS `{name}`"
        for name in APPLICATION_HEADERS.split(",")
    ]
    result_df = spark.sql(f"SELECT {', '.join(columns)}, 8 AS LEAD_ID")
    landing.land_query_result(result_df, "applications", output_dir, TODAY)

    typed_df = cast_application_columns(
        landing.get_landing_table(spark, output_dir, "applications").read()
    )
    assert collect_by_key(
        typed_df, "lead_id", "snapshot_date", "cams_date", "family_income"
    ) == {7: (TODAY, TODAY, 12_000_000)}
    with pytest.raises(InputError, match="no column for stage"):
        landing.land_query_result(
            result_df.drop("Stage"), "applications", output_dir, TODAY
        )
