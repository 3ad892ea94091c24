"""Approximate portfolio statistics computed from bounded-size sketches."""

from pyspark.sql import DataFrame

from creditloom.functions.text import name_or_placeholder
from creditloom.operators.relational import aggregate

# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_lead_sketches(tradelines: DataFrame) -> DataFrame:
    """Return the account count and a HyperLogLog sketch of lead ids per institution and reporting month."""
    sketches = aggregate(
        tradelines,
        [
            f"{name_or_placeholder('institution')} AS institution",
            "trunc(date_reported, 'month') AS month",
        ],
        n_accounts="count(*)",
        lead_sketch=f"hll_sketch_agg(lead_id, {HLL_PRECISION_BITS})",
    )
    month_expr = name_or_placeholder("substring_index(string(month), '-', 2)")
    return sketches.selectExpr(
        "institution", f"{month_expr} AS report_month", "n_accounts", "lead_sketch"
    )


def estimate_distinct_leads(sketches: DataFrame) -> DataFrame:
    """Estimate distinct leads per institution, by month and across ``all`` months.

    Sketches are mergeable, so the output of several runs can be combined without double-counting leads.
    A raw sketch's estimate depends on input order while a union's does not, so each sketch is unioned
    with itself to make the result deterministic.
    """
    period_sketches = sketches.selectExpr(
        "* EXCEPT (report_month)", "explode(array(report_month, 'all')) AS report_month"
    )
    merged_sketch = "hll_union_agg(lead_sketch)"
    return aggregate(
        period_sketches,
        ["institution", "report_month"],
        n_accounts="sum(n_accounts)",
        approx_leads=f"hll_sketch_estimate(hll_union({merged_sketch}, {merged_sketch}))",
    )


def compute_loan_size_quantiles(tradelines: DataFrame) -> DataFrame:
    """Return the min, max and approximate quantiles of open loan sizes per lender or loan type."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    summary = aggregate(
        tradelines.filter("date_closed IS NULL AND sanction_amount > 0"),
        [f"{name_or_placeholder('institution')} AS institution"],
        n_accounts="count(*)",
        min_sanction="min(sanction_amount)",
        estimates=f"percentile_approx(sanction_amount, array({probabilities}), {QUANTILE_ACCURACY})",
        max_sanction="max(sanction_amount)",
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return summary.selectExpr(
        "institution", "n_accounts", "min_sanction", *quantile_exprs, "max_sanction"
    )
