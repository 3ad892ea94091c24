"""Queries for the daily workflows around underwriting: landing, history, triage, appraisals and payout."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.sql import literal, map_lookup
from creditloom.jobs import daily, history, landing, underwriting, workflows
from creditloom.jobs.carry_over import DecisionHistory
from creditloom.jobs.timeline import update_timeline
from creditloom.jobs.workbook_cycle import run_workbook_cycle
from creditloom.jobs.workbook_scoring import score_workbooks
from creditloom.labels import ClearanceStatus, TriageRoute
from creditloom.operators import appraisal, timeline
from creditloom.operators.applications import (
    cast_application_columns,
    with_bureau_status,
)
from creditloom.operators.identity import IDENTITY_CHECKS, match_identity
from creditloom.operators.relational import aggregate, derive_columns, union_all
from creditloom.operators.triage import QUEUE_FILTERS
from creditloom.plans.standard import StandardScoring
from creditloom.plans.workflows import (
    PayoutPipeline,
    TriagePipeline,
    build_matched_lines,
    build_near_matched_lines,
)
from creditloom.queries.defaults import RUN_DATE, run_job
from creditloom.scratch import scratch_folder
from creditloom.session import run_concurrently
from creditloom.sources.deliveries import with_delivery, with_next_snapshot
from creditloom.sources.inputs import Inputs


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline and return the manifest of published tables."""
    return run_job(daily.run_day, spark, data_dir, run_date).table("manifest")


def carried_over_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline, then run the next day's delivery incrementally and return each lead's outcome."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark)
    next_day = run_date + timedelta(1)
    daily.run_day(inputs, output_dir, run_date)
    daily.run_day(with_delivery(inputs, next_day), output_dir, next_day)
    return daily.build_lead_summary(spark, output_dir, next_day)


def scoring_handover(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run three scoring jobs in one output folder and trace their decisions to payout and the next day's history."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark)
    next_day = run_date + timedelta(1)
    job_args = (inputs, output_dir, run_date)
    history.consolidate_history(*job_args)
    query_by_report = {
        underwriting.run_on_declared_income(
            *job_args
        ).name: "declared_income_decisions",
        underwriting.run_underwriting(*job_args).name: "underwrite",
        score_workbooks(*job_args).name: "bureau_workbook_scoring",
    }
    run_concurrently(
        spark,
        lambda: workflows.run_final_approvals(*job_args),
        lambda: history.consolidate_history(
            with_next_snapshot(inputs, next_day), output_dir, next_day
        ),
    )
    origin_expr = f"coalesce({map_lookup('origin', query_by_report, 'STRING')}, 'consolidate_history')"
    return daily.build_handover_summary(spark, output_dir, run_date).withColumn(
        "origin", F.expr(origin_expr)
    )


def workbook_daily_cycle(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each application in the delivered workbooks with its decision, action and payout outcome."""
    return run_job(run_workbook_cycle, spark, data_dir, run_date).table("applications")


def application_timeline(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply every snapshot in date order and return the time each application spent in each status."""
    next_day = run_date + timedelta(1)
    output_dir = scratch_folder(spark)
    inputs = with_next_snapshot(Inputs(spark, data_dir), next_day)
    snapshot_dates = {
        day
        for (day,) in inputs["applications"]
        .select("snapshot_date")
        .distinct()
        .collect()
    }
    for day in sorted(snapshot_dates - {next_day}):
        update_timeline(inputs, output_dir, day)
    return update_timeline(inputs, output_dir, next_day)


def waiting_times(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the timeline's waiting intervals by branch, stage and issue to show bottlenecks."""
    return timeline.compute_waiting_times(
        application_timeline(spark, data_dir, run_date)
    )


def land_daily_inputs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land the extracts twice for the same run date to exercise idempotency, then count the rows read back."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark)
    landing.land_extracts(inputs, output_dir, run_date)
    landing.land_extracts(inputs, output_dir, run_date)
    return landing.build_landing_summary(spark, output_dir)


def largest_bureau_file(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the landed tradelines of the lead with the most accounts, whose bureau file may mix several people."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark)
    landing.land_extracts(inputs, output_dir, run_date)
    account_counts = aggregate(inputs["tradelines"], ["lead_id"], n="count(*)")
    (lead_id,) = account_counts.selectExpr(
        "coalesce(min_by(lead_id, struct(-n, lead_id)), 0)"
    ).first()
    return landing.find_landed_records(spark, output_dir, "lead_id", lead_id)[
        "tradelines"
    ].drop("run_date")


def consolidate_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the decision history after merging new decisions and evicting leads with a new bureau pull."""
    return run_job(history.consolidate_history, spark, data_dir, run_date).drop(
        "row_seq", "follows_seq"
    )


def history_replay(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay the history one snapshot at a time and return each lead's retention status and evictions."""
    replayed = run_job(history.replay_history, spark, data_dir, run_date)
    return replayed.selectExpr(
        "lead_id", "row_seq", "scored_cb_date", "kept", "evictions", "last_evicted"
    )


def rescore_queue(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the new and previous decisions for each lead that triage queued for scoring."""
    return run_job(history.rescore_queue, spark, data_dir, run_date).table("outcomes")


def rescored_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the current decisions after rescoring queued leads into the consolidated history."""
    job_args = (Inputs(spark, data_dir), scratch_folder(spark), run_date)
    consolidated = DecisionHistory(*job_args).consolidate()
    history.rescore_queue(*job_args)
    decision_columns = (
        "lead_id",
        "decision",
        "new_monthly_income",
        "decided_on",
        "scored_cb_date",
    )
    return consolidated.table("history").selectExpr(
        *decision_columns, "follows_seq IS NOT NULL AS rescored"
    )


def typed_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the dates and amounts in application snapshots, listing the fields that failed to parse."""
    return cast_application_columns(Inputs(spark, data_dir)["applications"])


def bureau_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bureau report or appraisal issues for each application at the onboarding stage."""
    return with_bureau_status(Inputs(spark, data_dir)["applications"]).selectExpr(
        "row_seq", "snapshot_date", "lead_id", "bureau_comment", "bureau_issue"
    )


def route_leads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Route the run date's applications to bureau follow-up, rescoring or rejection."""
    pipeline = TriagePipeline(Inputs(spark, data_dir), run_date)
    return pipeline.routed.selectExpr("row_seq", "lead_id", "stored_label", "route")


def triage_income(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag the applications that need an income change, with the target income."""
    pipeline = TriagePipeline(Inputs(spark, data_dir), run_date)
    return pipeline.assessed.filter(
        f"route IS DISTINCT FROM {TriageRoute.RESCORE.sql}"
    ).selectExpr(
        "row_seq",
        "lead_id",
        "prior_income",
        "disbursed_on",
        "listed",
        "foir",
        "needs_change",
        "target_income",
    )


def triage(spark: SparkSession, data_dir: str, run_date: date = RUN_DATE) -> DataFrame:
    """Run the triage job and return the day's action for each application at the onboarding stage."""
    report = run_job(workflows.run_triage, spark, data_dir, run_date)
    return report.table("complete").selectExpr(
        "row_seq",
        "lead_id",
        "bureau_comment",
        "stored_label",
        "action",
        "modelled_income",
    )


def triage_queues(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the applications in each of the five daily work queues."""
    report = run_job(workflows.run_triage, spark, data_dir, run_date)
    queues = (
        derive_columns(df, queue_name=literal(name))
        for name, df in report.tables(*QUEUE_FILTERS).items()
    )
    return union_all(*queues).selectExpr(
        "queue_name",
        "row_seq",
        "lead_id",
        "cust_id",
        "loan_cycle",
        "state_name",
        "branch_name",
        "action",
        "stored_label",
        "modelled_income",
    )


def kyc_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each current application's identity and bank details with the customer's historical records."""
    return match_identity(Inputs(spark, data_dir)["demographics"]).selectExpr(
        "row_seq", "lead_id", "cust_id", "reference_seq", *IDENTITY_CHECKS, "kyc_ok"
    )


def approval_candidates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return approvable leads with their appraisal and prior loan, routed by the pre-payout checks."""
    pipeline = PayoutPipeline(Inputs(spark, data_dir), run_date)
    return pipeline.candidates.selectExpr(
        "row_seq",
        "lead_id",
        "cust_id",
        "decision",
        "credit_score",
        "mfi_outstanding",
        "lender_count",
        "cams_date",
        "household_income",
        "revised_installment",
        "prior_income",
        "disbursed_on",
        "route",
    )


def approval_income(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each cleared candidate's required income, with the old and new income brackets."""
    pipeline = PayoutPipeline(Inputs(spark, data_dir), run_date)
    return pipeline.assessed.filter(f"route = {ClearanceStatus.PASSED.sql}").selectExpr(
        "row_seq", "lead_id", "foir", "new_income", "old_bracket", "new_bracket"
    )


def final_approvals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the clearance job and return each approved lead's pre-payout outcome."""
    report = run_job(workflows.run_final_approvals, spark, data_dir, run_date)
    return report.table("complete").selectExpr(
        "row_seq",
        "lead_id",
        "cust_id",
        "outcome",
        "household_income",
        "modelled_income",
    )


def appraisal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appraisal lines with their source, dates and amounts normalised for matching."""
    return appraisal.with_match_keys(
        Inputs(spark, data_dir)["appraisal_lines"]
    ).selectExpr("row_seq", "lead_id", "line_source", *appraisal.MATCH_KEYS)


def match_obligations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each appraisal obligation line with its matching scored account, if any."""
    lines = build_matched_lines(StandardScoring(Inputs(spark, data_dir), run_date))
    return lines.filter(f"NOT {appraisal.IS_PROPOSED_LOAN}").selectExpr(
        "row_seq",
        "lead_id",
        "match_status",
        "account_seq",
        "emi",
        "foir_flag",
        "remarks",
    )


def near_match_lines(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each unmatched appraisal line with its near-match account and the fields that differ."""
    return build_near_matched_lines(StandardScoring(Inputs(spark, data_dir), run_date))


def sync_appraisal(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the appraisal lines of fully matched leads, updated with the modelled EMIs."""
    report = run_job(workflows.sync_appraisals, spark, data_dir, run_date)
    return report.table("lines").selectExpr(
        "row_seq",
        "lead_id",
        "line_source",
        "stage",
        "loan_cycle",
        "emi",
        "foir_flag",
        "remarks",
    )


def first_igl_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first outstanding income-generating loan (IGL), which a later cycle replaces."""
    return appraisal.get_first_igl_loans(Inputs(spark, data_dir)["portfolio"])


def income_scenario(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a synthetic breakdown of each modelled income by income category, alongside the declared income."""
    report = run_job(workflows.publish_income_scenario, spark, data_dir, run_date)
    return report.table("synthetic_income")


def earner_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each earner's declared total, whether the income categories sum to it, and the synthetic total."""
    report = run_job(workflows.publish_income_scenario, spark, data_dir, run_date)
    return report.table("synthetic_earner_totals")
