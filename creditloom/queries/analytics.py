"""Analytical queries on bureau data, lenders, customers and the credit policy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.analytics import bureau_quality, lenders, policy_review, sketches
from creditloom.analytics.identity_clusters import cluster_customers
from creditloom.analytics.repull_changes import diff_accounts
from creditloom.jobs import models
from creditloom.operators.history import get_latest_decisions
from creditloom.operators.leads import is_fresh_for_no_hit
from creditloom.operators.relational import derive_columns
from creditloom.plans.no_hit import NoHitScoring
from creditloom.plans.standard import StandardScoring
from creditloom.queries.defaults import RUN_DATE, run_job
from creditloom.session import run_concurrently
from creditloom.sources.inputs import Inputs


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leads whose bureau data needs review before scoring, by data quality issue."""
    inputs = Inputs(spark, data_dir)
    return bureau_quality.audit_inputs(inputs["leads"], inputs["tradelines"])


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open accounts that the bureau reports more than once for a lead."""
    return bureau_quality.find_duplicate_accounts(Inputs(spark, data_dir)["tradelines"])


def repull_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account-level changes for leads whose bureau report was pulled again."""
    inputs = Inputs(spark, data_dir)
    repulled_leads_df = inputs["next_leads"].join(
        inputs["leads"], "lead_id", "left_semi"
    )
    return diff_accounts(
        inputs["tradelines"], inputs["next_tradelines"], repulled_leads_df
    )


def implied_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interest rate implied by each open loan's instalment."""
    return bureau_quality.compute_implied_interest_rates(
        Inputs(spark, data_dir)["tradelines"]
    )


def reconcile_decisions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count leads by their stored decision and their decision on the run date."""
    inputs = Inputs(spark, data_dir)
    stored_decisions_df = get_latest_decisions(inputs["decision_history"], "decision")
    return policy_review.reconcile_labels(
        stored_decisions_df, StandardScoring(inputs, run_date).decisions
    )


def policy_comparison(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count leads by their pair of outcomes under the standard and no-hit policies."""
    inputs = Inputs(spark, data_dir)
    standard_df, no_hit_df = run_concurrently(
        spark,
        lambda: StandardScoring(inputs, run_date).decisions,
        lambda: NoHitScoring(inputs, run_date).decisions,
    )
    no_hit_df = derive_columns(no_hit_df, fresh_no_hit=is_fresh_for_no_hit(run_date))
    return policy_review.compare_policies(standard_df, no_hit_df)


def policy_sensitivity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the leads that would pass under different affordability, lender or score thresholds."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return policy_review.compute_threshold_sensitivity(scoring.checked)


def income_gap_audit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise, per branch, the approvals based on a modelled income above the declared income."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return policy_review.summarise_income_gaps(scoring.decisions)


def lender_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of microfinance lenders that lend to the same applicants."""
    inputs = Inputs(spark, data_dir)
    return lenders.lender_overlap(inputs["tradelines"], inputs.terms)


def lender_alias_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lender name to its root alias, exposing alias chains and cycles."""
    inputs = Inputs(spark, data_dir)
    return lenders.resolve_lender_aliases(inputs["tradelines"], inputs.terms)


def lender_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely lender for each name variant missing from the alias list."""
    inputs = Inputs(spark, data_dir)
    return lenders.suggest_aliases(inputs["tradelines"], inputs.terms)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cluster of customers linked by a shared document or bank account."""
    return cluster_customers(Inputs(spark, data_dir)["demographics"])


def approx_leads_by_institution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate distinct applicants per institution, by reporting month and overall."""
    report = run_job(models.store_lead_sketches, spark, data_dir, run_date)
    return sketches.estimate_distinct_leads(report.table("sketches"))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of open loan sizes per lender or loan type."""
    return sketches.compute_loan_size_quantiles(Inputs(spark, data_dir)["tradelines"])


def approval_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train the approval model and return the predicted approval probability for each stored decision."""
    report = run_job(models.train_approval_model, spark, data_dir, run_date)
    return report.table("scores").selectExpr(
        "lead_id", "approved", "held_out", "probability"
    )


def instalment_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train the instalment model and return the instalment predicted from each microfinance loan's terms."""
    report = run_job(models.train_instalment_model, spark, data_dir, run_date)
    return report.table("estimates").selectExpr(
        "row_seq", "known", "held_out", "estimate"
    )
