"""Underwriting jobs that turn raw bureau accounts into stored decisions.

Accounts are scored once. Per-lead results are derived from the written obligations table, and all
steps after validation read the written validation table.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from creditloom.jobs.handover import publishing_decisions, write_decisions
from creditloom.jobs.intake import (
    PORTFOLIO_REPORT_GLOB,
    ingest_latest_portfolio,
    publish_quarantined_rows,
)
from creditloom.jobs.limits import persist_default_limits
from creditloom.operators.limits import find_leads_missing_limit, unresolved_pairs
from creditloom.operators.reporting import (
    DECISION_METRIC_COLUMNS,
    DECISION_SHEET_COLUMNS,
    LEAD_IDENTITY_COLUMNS,
    LOAN_SHEET_COLUMNS,
    OBLIGATION_COLUMNS,
    VALIDATION_COLUMNS,
    run_metrics,
)
from creditloom.operators.rollup import EXPOSURE_COMPONENTS
from creditloom.plans.no_hit import NoHitScoring
from creditloom.plans.scoring import ScoringPipeline
from creditloom.plans.standard import StandardScoring
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sinks.reports import Report
from creditloom.sources.inputs import Inputs


def run_underwriting(
    inputs: Inputs,
    output_dir: str,
    run_date: date,
    include_stale: bool = False,
    reassess: bool = True,
    use_declared_income: bool = False,
    hand_over: bool = True,
) -> Report:
    """Score leads under the standard policy, and publish the decisions with their intermediate results.

    Decisions feed the day's payout check and the next day's history unless ``hand_over`` is false (a trial run).
    """
    scoring = StandardScoring(
        inputs, run_date, include_stale, reassess, use_declared_income
    )
    report = _validate_inputs_and_report(scoring, output_dir)
    with publishing_decisions(report, inputs, hand_over, **scoring.options) as draft:
        scoring = materialize_scored_accounts(
            scoring, output_dir, partial(draft.write, "obligations")
        )
        intermediate_columns = ("first_reasons", "base_total", *EXPOSURE_COMPONENTS)
        written_tables = draft.write_all(
            {
                "loanwise": scoring.accounts.selectExpr(*LOAN_SHEET_COLUMNS),
                "validation": scoring.checked.selectExpr(
                    *VALIDATION_COLUMNS, *intermediate_columns
                ),
            }
        )
        scoring = scoring.using(checked=written_tables["validation"])
        decisions, _ = run_concurrently(
            inputs.spark,
            lambda: write_decisions(
                draft, scoring.decisions, (*DECISION_SHEET_COLUMNS, "declared_income")
            ),
            lambda: draft.write(
                "unresolved_limits", find_leads_missing_limit(scoring.checked)
            ),
        )
        counts = draft.notes["counts"]
        draft.write(
            "metrics",
            run_metrics(inputs["leads"], inputs["tradelines"], decisions, counts),
        )
    return report


def run_on_declared_income(
    inputs: Inputs,
    output_dir: str,
    run_date: date,
    pattern: str = PORTFOLIO_REPORT_GLOB,
    hand_over: bool = True,
) -> Report:
    """Score leads on their declared income, for example when no disbursement report is available.

    Renewals are identified from each office's latest portfolio report.
    """
    portfolio, _ = run_concurrently(
        inputs.spark,
        lambda: ingest_latest_portfolio(inputs, output_dir, run_date, pattern),
        lambda: StandardScoring(inputs, run_date).sharding,
    )
    inputs = inputs.replacing(portfolio=portfolio)
    return run_underwriting(
        inputs, output_dir, run_date, use_declared_income=True, hand_over=hand_over
    )


def run_no_hit_underwriting(
    inputs: Inputs,
    output_dir: str,
    run_date: date,
    include_stale: bool = True,
    reassess: bool = True,
    use_declared_income: bool = False,
    hand_over: bool = False,
) -> Report:
    """Score leads under the no-hit policy, and publish the decisions and the flagged loan sheet.

    These decisions are advisory, and feed payout and the history only if ``hand_over`` is true.
    """
    base_scoring = NoHitScoring(
        inputs, run_date, include_stale, reassess, use_declared_income
    )
    report = _validate_inputs_and_report(base_scoring, output_dir)
    with publishing_decisions(
        report, inputs, hand_over, **base_scoring.options
    ) as draft:
        loan_columns = (*OBLIGATION_COLUMNS, "lowered_emi", "no_hit_flag")
        loans, scoring, _ = run_concurrently(
            inputs.spark,
            lambda: draft.write(
                "loanwise", base_scoring.flagged_accounts.selectExpr(*loan_columns)
            ),
            lambda: persist_default_limits(base_scoring, output_dir),
            lambda: draft.write(
                "leads_without_age", base_scoring.leads.filter("dob IS NULL")
            ),
        )
        validation = scoring.using(live_accounts=loans).checked
        validation = draft.write(
            "validation", validation.selectExpr(*VALIDATION_COLUMNS, "shown_lenders")
        )
        decision_columns = (
            *LEAD_IDENTITY_COLUMNS,
            *DECISION_METRIC_COLUMNS,
            "shown_lenders",
            "declared_income",
        )
        run_concurrently(
            inputs.spark,
            lambda: write_decisions(
                draft, scoring.using(checked=validation).decisions, decision_columns
            ),
            lambda: draft.write("unresolved_pairs", unresolved_pairs(validation)),
        )
    return report


def materialize_scored_accounts(
    scoring: StandardScoring,
    output_dir: str,
    write_fn: Callable[[DataFrame], DataFrame] = materialise,
) -> StandardScoring:
    """Concurrently write the scored accounts with ``write_fn`` and store the limits; return a pipeline using both."""
    detail_columns = (
        []
        if scoring.lead_details is None
        else scoring.lead_details.drop("lead_id").columns
    )
    accounts, scoring_with_limits = run_concurrently(
        scoring.inputs.spark,
        lambda: write_fn(
            scoring.accounts.selectExpr(*OBLIGATION_COLUMNS, *detail_columns)
        ),
        lambda: persist_default_limits(scoring, output_dir),
    )
    return scoring_with_limits.using(accounts=accounts)


def _validate_inputs_and_report(scoring: ScoringPipeline, output_dir: str) -> Report:
    """Validate the inputs while the accounts are profiled, publish quarantined rows and return the run's report.

    Each combination of policy and income basis has its own report, so these runs never overwrite each other.
    """
    inputs = scoring.inputs
    run_concurrently(
        inputs.spark, lambda: inputs.check(*scoring.tables), lambda: scoring.attached
    )
    publish_quarantined_rows(inputs, output_dir, scoring.run_date)
    income_suffix = "_declared" if scoring.use_declared_income else ""
    return Report(
        inputs.spark,
        output_dir,
        f"{scoring.name}{income_suffix}_scoring",
        scoring.run_date,
    )
