"""Compare decisions across days and policies, and analyse their sensitivity to thresholds and income."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from creditloom.functions.sql import StepFunction, case_when
from creditloom.functions.text import name_or_placeholder
from creditloom.labels import Decision
from creditloom.operators.checks import is_poor_score
from creditloom.operators.relational import aggregate, derive_columns, union_all
from creditloom.operators.reporting import BRANCH_KEY
from creditloom.operators.statistics import exact_median
from creditloom.scratch import materialise


def reconcile_labels(
    stored_df: DataFrame,
    new_df: DataFrame,
    label: str = "decision",
    only_disagreements: bool = False,
) -> DataFrame:
    """Count leads per pair of stored and new labels. Each input must have one ``label`` per lead."""
    label_pairs = stored_df.selectExpr("lead_id", f"{label} AS before").join(
        new_df.selectExpr("lead_id", f"{label} AS after"), "lead_id", "full"
    )
    group_keys = [
        f"{name_or_placeholder('before')} AS stored_label",
        f"{name_or_placeholder('after')} AS new_label",
    ]
    counts = derive_columns(
        aggregate(label_pairs, group_keys, n_leads="count(*)"),
        agrees="stored_label = new_label",
    )
    return counts.filter("NOT agrees") if only_disagreements else counts


def compare_policies(standard_df: DataFrame, no_hit_df: DataFrame) -> DataFrame:
    """Aggregate lead counts, exposure and instalments per pair of standard and no-hit decisions.

    ``no_hit_df`` must also have a ``fresh_no_hit`` column.
    """
    standard_df = standard_df.selectExpr(
        "lead_id", "struct(decision, exposure, total_installment) AS std"
    )
    return aggregate(
        no_hit_df.join(standard_df, "lead_id", "left"),
        [
            f"{name_or_placeholder('std.decision')} AS standard_label",
            "decision AS no_hit_label",
        ],
        n_leads="count(*)",
        n_fresh_no_hit="count_if(fresh_no_hit)",
        standard_exposure="coalesce(sum(std.exposure), 0)",
        no_hit_exposure="sum(exposure)",
        standard_installment="coalesce(sum(std.total_installment), 0)",
        no_hit_installment="sum(total_installment)",
    )


def compute_threshold_sensitivity(
    checked_leads: DataFrame,
    foir_pcts: Sequence[int] = (40, 45, 50, 55, 60),
    lender_limits: Sequence[int] = (2, 3, 4),
    min_scores: Sequence[int] = (600, 650, 700),
) -> DataFrame:
    """Count the leads that would pass outright for each combination of FOIR, lender and score thresholds.

    Leads are pre-aggregated by the strictest thresholds they meet, so only a few dozen rows are
    expanded across the threshold grid.
    """
    required_foir = StepFunction(
        {pct / 100: pct for pct in sorted(foir_pcts)}, None
    ).of("first_foir")
    required_lender_limit = StepFunction(
        {limit: limit for limit in sorted(lender_limits)}, None
    ).of("lenders")
    highest_score_met = case_when(
        (f"NOT {is_poor_score(score)}", str(score))
        for score in sorted(min_scores, reverse=True)
    )
    bucket_counts = aggregate(
        checked_leads,
        [
            "exposure_ok AND overdue_ok AS sound",
            f"{required_foir} AS foir_needed",
            f"{required_lender_limit} AS lenders_needed",
            f"{highest_score_met} AS score_met",
        ],
        n="count(*)",
    )
    padded_counts = union_all(
        bucket_counts, checked_leads.sparkSession.sql("SELECT 0L AS n")
    )
    grid = ", ".join(
        f"struct{thresholds}"
        for thresholds in product(foir_pcts, lender_limits, min_scores)
    )
    pass_condition = """sound AND foir_needed <= foir_pct
        AND lenders_needed <= max_lenders AND score_met >= min_score"""
    return aggregate(
        padded_counts.selectExpr(
            "*", f"inline(array({grid})) AS (foir_pct, max_lenders, min_score)"
        ),
        ["foir_pct", "max_lenders", "min_score"],
        n_leads="sum(n)",
        n_passed=f"sum(IF({pass_condition}, n, 0))",
    )


def summarise_income_gaps(decisions: DataFrame) -> DataFrame:
    """Summarise, per branch, the approvals where modelled income exceeds declared income."""
    gap_counts = aggregate(
        derive_columns(
            decisions, approved=f"startswith(decision, {Decision.APPROVE.sql})"
        ),
        [
            f"{BRANCH_KEY} AS branch_key",
            "approved",
            "IF(approved AND declared_income > 0, greatest(modelled_income - declared_income, 0), NULL)"
            " AS gap",
        ],
        n="count(*)",
    )
    gap_counts = materialise(gap_counts)
    totals = aggregate(
        gap_counts,
        ["branch_key"],
        n_leads="sum(n)",
        n_approved="sum(IF(approved, n, 0))",
        n_undeclared="sum(IF(approved AND gap IS NULL, n, 0))",
        n_raised="sum(IF(gap > 0, n, 0))",
        total_gap="coalesce(sum(gap * n), 0)",
    )
    medians = exact_median(
        gap_counts.filter("gap > 0"), "branch_key", "gap", "median_gap"
    )
    return totals.join(medians, "branch_key", "left")
