"""Synthetic edge-case tables, sampled from the boundary values of every rule threshold.

Every nullable column contains some nulls. The keys are skewed: one lead and one customer account for a
third of the rows, and one account is duplicated hundreds of times across widely spaced row numbers.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from creditloom.operators.adjustments import STANDARD
from creditloom.schemas import get_column_types
from tests.builders import POLICY_LISTS, POLICY_SHEET, PULLED_AT, TODAY, write_tables

N_LEADS = 2_500
NULL_FRACTION = 0.04


def _days_ago(*days: int) -> list[date]:
    return [TODAY - timedelta(count) for count in days]


def _midnight_boundaries(*days: int) -> list[datetime]:
    midnights = [datetime.combine(day, time.min) for day in _days_ago(*days)]
    return [
        midnight + timedelta(microseconds=offset)
        for midnight in midnights
        for offset in (-1, 0, 1)
    ]


def _boundary_values(*thresholds: float) -> list[float]:
    return [threshold + offset for threshold in thresholds for offset in (-1, 0, 1)]


_LENDERS = [
    *(
        "Alder Credit",
        "Alder Credit Ltd",
        "Alder Credit\t",
        "Birch Trust",
        "Cedar Bank",
        "Elm Fund",
    ),
    *(
        "Home Finance",
        "Home Finance Ltd",
        "Home Finance ",
        "Waived Credit",
        "Regional Bank",
    ),
    *(
        "Thrift Club",
        "Tenth Bank",
        "Loud Finance",
        "Other",
        "Micro Loan",
        "Micro Remark",
    ),
]
_LOAN_TYPES = [
    *STANDARD.sanction_caps,
    *(
        "Gold Loan",
        "Credit Card",
        "Property Loan",
        "Tractor Loan",
        "Construction Equipment Loan",
    ),
    *(" BUSINESS LOAN - SECURED", "Loan Against Shares / Securities"),
    "Loan Against Shares/ Securities",
]
_INCOMES = [
    0,
    20_000,
    25_050,
    90_000,
    *_boundary_values(13_000, 23_500, 24_501, 25_000, 26_000, 74_000, 75_000),
]
_INCOME_TEXTS = [*map(str, _INCOMES), "12,000", "\xa018000", "NA", "12k", "-5"]
_DATE_TEXTS = [
    "2025-06-01",
    "01-06-2025 10:00:00",
    "06/01/2025",
    "45809.9",
    "31-02-2025",
    "NULL",
]
_DECISIONS = ["Approve"] * 8 + [
    "FOIR",
    "Poor Credit Score - Approve",
    "Rejection- OD",
    "approve",
]
_IDENTIFIERS = ["same"] * 30 + ["Same", "same ", "NA", ""]

_COLUMN_VALUE_POOLS = {
    "leads": {
        "loan_cycle": ["IGL 1"] * 4
        + ["IGL 2", "IGL 10", "IGL 11", "MTL", "CROSS SELL", "IGL3Y", "ctl "],
        "state_name": ["North", " north", "South", "South_MT", "West", "Nowhere"],
        "branch_name": [
            "Riverside",
            "RIVERSIDE",
            "riverside ",
            "Hill top",
            "Étang",
            "Lakeside",
            "",
        ],
        "coapp_relation": ["Husband", "Husband", "Brother", "Son"],
        "credit_score": [720] * 15 + _boundary_values(100, 300, 650, 699, 901),
        "declared_income": _INCOMES,
        "dob": _days_ago(
            -400, *(365 * age + day for age in (0, 1, 2, 41, 60) for day in (-1, 0))
        ),
        "ccr_date": [PULLED_AT] * 20 + _midnight_boundaries(15, 30),
        "retail_date": [PULLED_AT] * 20 + _midnight_boundaries(45, 60),
    },
    "tradelines": {
        "report_id": [1, 2],
        "institution": _LENDERS * 2 + _LOAN_TYPES,
        "cb_type": ["CCR- MFI"] * 6
        + ["CCR- RETAIL"] * 3
        + ["COAPP- RETAIL"] * 2
        + ["CCR- OTHER"],
        "account_status": ["Current"] * 30
        + [
            *POLICY_LISTS["no_hit_terminal"],
            *POLICY_LISTS["severe"],
            "Cancelled",
            "Auctioned & Settled",
        ],
        "loan_category": ["Individual"] * 8
        + [
            "SHG Group",
            "SHG Individual",
            "SHG individual",
            "Joint Account",
            "Guarantor",
        ],
        "ac_open": ["Yes"] * 20 + ["No", "NO"],
        "term_frequency": ["Monthly"] * 6
        + [
            "Weekly",
            "Bi-weekly",
            "Bimonthly",
            "Quarterly",
            "Semiannually",
            "Annually",
            "Daily",
        ]
        + ["Others", "monthly", "0", "NA", ""],
        "interest_rate": ["0", "1", "0.99", "8", "18%", " 24.5 ", "-3", "floating"],
        "sanction_amount": [0, -0.0, -500, 3_000, 50_000.5]
        + _boundary_values(10_000, 25_000, 50_000, 80_000, 100_000, 200_000, 1_500_000),
        "current_balance": [30_000] * 20
        + [0, -120, 2_400, 2_500, *_boundary_values(150_000, 1_500_000)],
        "installment_amount": [
            0,
            0,
            300,
            600,
            600,
            1_500,
            2_500,
            2_501,
            3_000,
            -10,
            *_boundary_values(10_000),
        ],
        "past_due_amount": [0] * 30 + [3_000, 3_001],
        "writtenoff_amount": [0] * 40 + [2_000],
        "no_of_installments": [-1, 0, 2, 3, 4, 10, 11, 24, 24, 360],
        "date_opened": [date(2025, 6, 1)] * 8
        + [date(2021, 12, 31), date(2022, 1, 1), date(2022, 12, 31), date(2023, 1, 1)],
        "date_reported": _days_ago(30) * 12
        + _days_ago(-3, 360)
        + [date(2022, 9, 29), date(2022, 9, 30)],
        "date_closed": [None] * 40
        + [date(1900, 1, 1), date(1970, 1, 1), date(2020, 1, 1), date(2026, 1, 1)],
    },
    "disbursements": {
        "loan_product": ["IGL Repeat", "IGL Starter", "igl starter", "Stove"],
        "in_portfolio": [True, False],
        "total_monthly_income": _INCOMES,
        "disbursement_date": _days_ago(364, 365, 366),
    },
    "applications": {
        "state_name": ["North", " north", "South"],
        "loan_cycle": [
            "IGL1",
            "IGL2",
            "IGL5",
            "IGL6",
            "IGL8",
            "IGL10",
            "MTL",
            "MTL R",
            "CTL",
        ],
        "stage": ["CUSTOMER ON BOARDING CREATION"] * 9 + ["DISBURSEMENT"],
        "cb_remarks": ["NA"] * 12 + ["Consumer record not found", "Timed out"],
        "cb_date": [PULLED_AT] * 40 + _midnight_boundaries(45),
        "coapp_cb_date": ["2026-10-01"] * 25
        + [
            *map(str, _days_ago(60, 61)),
            "2030-12-31",
            "01/01/2031",
            "1000000",
            "1000001",
            "-1",
        ],
        "cams_date": ["07-10-2026"] * 25 + ["46302", "today", *_DATE_TEXTS],
        "mfi_credit_score": ["720"] * 20 + ["NA", "5d"],
        "household_income": _INCOME_TEXTS,
        "family_income": _INCOME_TEXTS,
        "revised_installment": [
            *map(str, _boundary_values(12_500, 36_500, 365_000)),
            "5000",
            "9423.5",
            "-",
        ],
    },
    "decision_history": {
        "decided_on": [None, None, *_days_ago(0, 1, 2, 3, 9)],
        "decision": _DECISIONS,
        "new_monthly_income": [*_INCOMES, 25_000.75],
        "scored_cb_date": [PULLED_AT] * 9 + _midnight_boundaries(45),
    },
    "demographics": {
        "account_status": [" ", " ", " ", "", "  ", "Active", "Closed"],
        **dict.fromkeys(
            ["voter_id", "national_id", "bank_code", "account_no"], _IDENTIFIERS
        ),
        "loan_type": ["Mid Loan", "MTL", "IGL"],
    },
    "appraisal_lines": {
        "report_id": [1] * 9 + [2],
        "line_source": [
            "CCIR(Microfinance)",
            " CCIR(Microfinance)",
            "CCIR(Retail)",
            "MFI",
            "MFI\t",
        ],
        "date_opened": [*_DATE_TEXTS, "1748736000", "9" * 30],
        "date_reported": [
            "2026-09-07",
            "1788739200000000000",
            "1788825599000000000",
            "5",
        ],
        "sanction_amount": [50_000, 50_000.5, 49_999.5, 10_000, 0],
        "current_balance": [30_000, 30_000, 30_000.4, 30_001, 0, 0.5],
        "entered_emi": [0, 999],
        "entered_flag": ["1", "2"],
    },
    "income_template": {
        column: [0, 0, 1_200.5, 18_000]
        for column, dtype in get_column_types("income_template").items()
        if dtype == "double"
    },
}
_ROW_COUNTS = {
    "tradelines": 24_000,
    "applications": 16_000,
    "demographics": 9_000,
    "decision_history": 7_000,
}
_TABLES_REQUIRING_LEAD_ID = (
    "tradelines",
    "applications",
    "decision_history",
    "income_template",
)
_EXTRA_POLICY_ROWS = [
    {"product_list": "MTL", "proposed_emi": "-"},
    {"product_list": "CTL", "proposed_emi": "1,200"},
    {"product_list": "CTL", "proposed_emi": "ask"},
    {"loan_name": "Housing Loan", "default_rate": "0.09", "default_tenure": 180},
    {"loan_name": "Personal Loan", "default_rate": "14", "default_tenure": 0},
    {"loan_name": "Loan Against Shares/ Securities", "default_rate": "11"},
    {"loan_name": "Personal Loan"},
    {"branch": "HILL TOP", "product": "IGL 1", "bad_limit": 30_000},
    {
        "branch": "Lakeside",
        "product": "IGL 1",
        "good_limit": 90_000,
        "sheet": "supplement",
    },
    {
        "branch": "Lakeside",
        "product": "IGL 1",
        "good_limit": 60_000,
        "bad_limit": 60_000,
    },
    {"branch": "lakeside", "product": "IGL 1", "good_limit": 120_000},
    {"alias_from": " Birch Trust ", "alias_to": "Cedar Bank"},
    {"alias_from": "Cedar Bank", "alias_to": "Birch Trust"},
    {"alias_from": "Elm Fund", "alias_to": "Cedar Bank"},
    {"alias_from": "Other", "alias_to": "Other"},
    {"alias_from": " ", "alias_to": "Elm Fund"},
]


def write_edge_tables(folder: Path, seed: int = 0) -> str:
    """Generate edge-case data for all input tables and write it to ``folder``."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < NULL_FRACTION else value

    def generate_skewed_id() -> int:
        return 7 if rng.random() < 1 / 3 else rng.randrange(-20, N_LEADS + 20)

    def generate_row(table: str) -> dict:
        lead_id = (
            generate_skewed_id()
            if table in _TABLES_REQUIRING_LEAD_ID
            else maybe_null(generate_skewed_id())
        )
        sampled = {
            column: maybe_null(rng.choice(values))
            for column, values in _COLUMN_VALUE_POOLS[table].items()
        }
        return {
            "lead_id": lead_id,
            "cust_id": maybe_null(generate_skewed_id()),
        } | sampled

    tables = {
        name: [generate_row(name) for _ in range(_ROW_COUNTS.get(name, N_LEADS))]
        for name in _COLUMN_VALUE_POOLS
    }
    for lead_id, lead in enumerate(tables["leads"], start=-10):
        lead["lead_id"] = lead_id
        if lead_id == 7:
            lead |= {"ccr_date": PULLED_AT, "retail_date": PULLED_AT}
    tables["tradelines"] += [
        {"lead_id": 7, "institution": maybe_null("Alder Credit")} for _ in range(900)
    ]
    for rows in tables.values():
        for row, seq in zip(rows, rng.sample(range(len(rows)), len(rows))):
            row["row_seq"] = seq * 37 - 1_000 + (2**60 if seq % 5 == 0 else 0)
    lead_lists = [
        {
            "list_name": rng.choice(["override", "approved"]),
            "lead_id": maybe_null(key),
            "cust_id": maybe_null(key),
        }
        for key in rng.choices(range(8, N_LEADS), k=N_LEADS)
    ]
    tables |= _generate_next_delivery(rng, tables)
    return write_tables(
        folder,
        **tables,
        lead_lists=lead_lists,
        policy_sheet=POLICY_SHEET + _EXTRA_POLICY_ROWS,
    )


def _generate_next_delivery(
    rng: random.Random, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Generate an incremental batch of new and existing leads, including the hot key, with some values resampled."""

    def resample_values(table: str, rows: list[dict]) -> list[dict]:
        pools_per_row = (
            rng.sample(list(_COLUMN_VALUE_POOLS[table].items()), 2) for _ in rows
        )
        return [
            row | {name: rng.choice(values) for name, values in pools}
            for row, pools in zip(rows, pools_per_row)
        ]

    existing_leads = [lead for lead in tables["leads"] if lead["lead_id"] % 3 == 1]
    new_leads = [
        lead | {"lead_id": N_LEADS + i} for i, lead in enumerate(existing_leads[:15])
    ]
    sampled_tables = {
        name: [row for row in tables[name] if rng.random() < 0.8] for name in tables
    }
    current_applications = [
        row
        for row in sampled_tables["applications"]
        if row.get("snapshot_date", TODAY) == TODAY
    ]
    return {
        "next_leads": resample_values("leads", existing_leads + new_leads),
        "next_tradelines": resample_values("tradelines", sampled_tables["tradelines"]),
        "next_applications": resample_values("applications", current_applications),
    }
