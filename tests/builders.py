"""Builders for small test input tables. All names and numbers are synthetic."""

import io
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from creditloom.schemas import SCHEMAS, get_column_types
from creditloom.sources.inputs import Inputs

TODAY = date(2026, 10, 7)
YESTERDAY = TODAY - timedelta(1)
PULLED_AT = datetime(2026, 10, 1, 9, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_RETAINED_REMARKS = [
    "-",
    "Calculated EMI",
    "Past Due/ Write-Off",
    "SHG not considered",
    "Settled",
]
POLICY_LISTS = {
    "home": ["Home Finance"],
    "waived": ["Waived Credit"],
    "regional_waived": ["Regional Bank"],
    "unregistered": ["Thrift Club"],
    "tenth_bank": ["Tenth Bank"],
    "overreporter": ["Tenth Bank", "Loud Finance"],
    "no_hit_overreporter": ["Tenth Bank"],
    "scaled_balance": ["Loud Finance"],
    "gold": ["Gold Loan"],
    "housing": ["Housing Loan", "Property Loan"],
    "business": ["business loan - secured"],
    "joint_remark": ["Micro Loan", "Micro Remark"],
    "joint_zero": ["Micro Loan"],
    "no_hit_joint_zero": ["Micro Loan", "Micro Remark"],
    "balance_cap": {"Gold Loan": 0.01, "Credit Card": 0.05},
    "no_hit_balance_cap": {"Gold Loan": 0.005, "Credit Card": 0.02},
    "senior_count": {"Housing Loan": 120, "Personal Loan": 36},
    "benchmark_count": {"Personal Loan": 60},
    "terminal": ["Closed Account", "Loss", "Settled"],
    "severe": ["720+ days past due", "Doubtful"],
    "delinquent": ["720+ days past due", "Loss", "Settled", "Cancelled"],
    "no_hit_terminal": ["Closed Account", "Loss", "Settled", "Restructured"],
    "no_hit_delinquent": ["720+ days past due", "Loss"],
    "no_hit_named": ["Loss", "Settled"],
    "no_hit_wiped": ["Closed Account", "Loss"],
    "shg_group": ["SHG Group"],
    "shg_individual": ["SHG Individual", "SHG individual"],
    "excluded_relation": ["Brother"],
    "state_group_1": ["NORTH"],
    "state_group_2": ["SOUTH", "SOUTH_MT"],
    "state_group_3": ["WEST"],
    "special_state": ["South_MT"],
    "four_lender_state": ["South", "South_MT"],
    "renewal": ["IGL Repeat"],
    "overdue_limit": {"IGL 1": 3000, "IGL 2": 3000, "MTL": 0, "CTL": 5000},
    "exposure_remark": _RETAINED_REMARKS,
    "lender_remark": _RETAINED_REMARKS,
    "rejection": ["Overdue&WriteOff", "Poor Credit Score", "Reject- OD"],
    "approvable": ["Approve", "FOIR"],
}
POLICY_SHEET = [
    {"product_list": "IGL 1", "proposed_emi": "3,000"},
    {
        "loan_name": "Gold Loan",
        "loan_kind": "Bullet",
        "default_rate": "9%",
        "default_tenure": 12,
    },
    {
        "branch": "Riverside",
        "product": "IGL 1",
        "good_limit": 200_000,
        "bad_limit": 150_000,
    },
    {"alias_from": "Alder Credit Ltd", "alias_to": "Alder Credit"},
    {"alias_from": "Home Finance Ltd", "alias_to": "Home Finance"},
]
# Default column values for each table. Tests specify only the values they override.
_DEFAULT_ROWS = {
    "leads": {
        "lead_id": 1,
        "loan_cycle": "IGL 1",
        "state_name": "North",
        "branch_name": "Riverside",
        "coapp_relation": "Husband",
        "credit_score": 720,
        "dob": date(1991, 1, 1),
        "ccr_date": PULLED_AT,
        "retail_date": PULLED_AT,
    },
    "tradelines": {
        "lead_id": 1,
        "institution": "Alder Credit",
        "cb_type": "CCR- MFI",
        "account_status": "Current",
        "loan_category": "Individual",
        "ac_open": "Yes",
        "term_frequency": "Monthly",
        "sanction_amount": 50_000,
        "current_balance": 30_000,
        "installment_amount": 2_500,
        "no_of_installments": 24,
        "date_opened": date(2025, 6, 1),
        "date_reported": TODAY - timedelta(30),
    },
    "applications": {
        "snapshot_date": TODAY,
        "lead_id": 1,
        "loan_cycle": "IGL1",
        "stage": "CUSTOMER ON BOARDING CREATION",
        "cb_date": PULLED_AT,
        "coapp_cb_date": "2026-10-01",
        "cams_date": "07-10-2026",
        "mfi_credit_score": "720",
        "household_income": "20,000",
        "revised_installment": "5000",
    },
    "decision_history": {"lead_id": 1, "decision": "Approve"},
    "demographics": {
        "cust_id": 1,
        "account_status": " ",
        "voter_id": "V1",
        "national_id": "N1",
        "bank_code": "B1",
        "account_no": "001",
    },
    "appraisal_lines": {
        "lead_id": 1,
        "line_source": "CCIR(Microfinance)",
        "date_opened": "2025-06-01",
        "date_reported": "07-09-2026",
        "sanction_amount": 50_000,
        "current_balance": 30_000,
    },
    "policy_sheet": {"sheet": "master"},
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the table's schema, filling in a sequential ``row_seq`` and default values."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in get_column_types(table_name).items()
        }
    )
    defaults = _DEFAULT_ROWS.get(table_name.removeprefix("next_"), {})
    filled_rows = [
        {"row_seq": seq} | defaults | row for seq, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(filled_rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables. Policy tables default to the test policy, and the others to empty."""
    policy_lists = [
        {
            "list_name": name,
            "entry": entry,
            "figure": entries[entry] if isinstance(entries, dict) else 0,
        }
        for name, entries in POLICY_LISTS.items()
        for entry in entries
    ]
    tables = {"policy_lists": policy_lists, "policy_sheet": POLICY_SHEET} | tables
    for name in SCHEMAS.keys() - {"portfolio"}:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def build_inputs(spark: SparkSession, folder: Path, **tables: list[dict]) -> Inputs:
    """Write the tables with :func:`write_tables` and return them as :class:`Inputs`."""
    return Inputs(spark, write_tables(folder, **tables))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each unique key to a column value, or to a tuple for multiple columns."""
    rows = df.selectExpr(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def get_plan_metrics(df: DataFrame, operator_prefix: str, metric: str) -> list[int]:
    """Run a query and return a metric for each physical operator whose name starts with ``operator_prefix``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    while stack:
        name = (node := stack.pop()).nodeName()
        if name.startswith(operator_prefix):
            metric_values.append(node.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return metric_values


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of records written by each shuffle."""
    return get_plan_metrics(df, "Exchange", "shuffleRecordsWritten")


@contextmanager
def scanned_paths(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the paths of every file scan planned inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    paths = []

    def iter_executions() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = status_store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    full_path_conf = {
        "spark.sql.maxMetadataStringLength": 100_000,
        "spark.sql.ui.explainMode": "simple",
    }
    with settings(spark, full_path_conf):
        yield paths
    for execution in takewhile(
        lambda e: e.executionId() > last_execution_id, iter_executions()
    ):
        initial_plan = execution.physicalPlanDescription().rpartition(
            "== Initial Plan =="
        )[2]
        for path_list in re.findall(r"FileIndex\(\d+ paths\)\[(.*?)\]", initial_plan):
            paths += path_list.split(", ")


def build_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an .xlsx file from each sheet's row XML. Worksheet files are numbered in reverse tab order."""
    base_url = "http://schemas.openxmlformats.org"
    main_ns = f"{base_url}/spreadsheetml/2006/main"
    rels_ns = f"{base_url}/officeDocument/2006/relationships"
    sheet_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    tabs_xml = "".join(
        f'<sheet name="{name}" r:id="id{n}"/>' for name, n in sheet_numbers.items()
    )
    targets = {
        f"id{n}": ("worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in sheet_numbers.values()
    }
    targets["strings"] = ("sharedStrings", "sharedStrings.xml")
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        workbook_xml = f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{tabs_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{main_ns}">{shared_strings}</sst>'
        )
        for name, rows_xml in sheets.items():
            sheet_xml = f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/sheet{sheet_numbers[name]}.xml", sheet_xml)
    return buffer.getvalue()


def drop(folder: Path, files: dict[str, str | bytes]) -> None:
    """Write each file to its relative path under ``folder``, creating parent directories as needed."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
