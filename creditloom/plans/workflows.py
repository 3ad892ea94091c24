"""Daily pipelines that run before underwriting (triage) and after it (appraisal updates and payout)."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from creditloom.operators import appraisal, approvals, triage
from creditloom.operators.applications import get_snapshot, with_bureau_status
from creditloom.operators.history import consolidate, in_force, upsert_decisions
from creditloom.operators.identity import match_identity
from creditloom.operators.leads import aggregate_customer_facts
from creditloom.operators.relational import join_lookup
from creditloom.plans.scoring import ACCOUNT_TABLES
from creditloom.plans.standard import StandardScoring
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sources.inputs import Inputs

TRIAGE_TABLES = (
    "applications",
    "decision_history",
    "disbursements",
    "lead_lists",
    "policy_lists",
)
CLEARANCE_TABLES = ("demographics", "applications", "disbursements", "policy_lists")
PAYOUT_TABLES = (*CLEARANCE_TABLES, "decision_history")
APPRAISAL_TABLES = (
    *ACCOUNT_TABLES,
    "appraisal_lines",
    "applications",
    "disbursements",
    "portfolio",
)


class TriagePipeline:
    """Daily triage pipeline. Uses the consolidated ``history_df`` if given, or builds it from the inputs."""

    def __init__(
        self, inputs: Inputs, run_date: date, history_df: DataFrame | None = None
    ):
        self.inputs = inputs
        self.run_date = run_date
        if history_df is None:
            latest_df = upsert_decisions(inputs["decision_history"])
            history_df = in_force(
                consolidate(latest_df, inputs["applications"], run_date)
            )
        self.history = history_df

    @cached_property
    def routed(self) -> DataFrame:
        """Applications in onboarding on the run date, with their bureau status and route."""
        snapshot_df = with_bureau_status(
            get_snapshot(self.inputs["applications"], self.run_date)
        )
        return triage.route_applications(snapshot_df, self.history, self.inputs.lists)

    @cached_property
    def assessed(self) -> DataFrame:
        """Routed applications with the target income an approval would be based on."""
        customers_df = aggregate_customer_facts(
            self.inputs["disbursements"], self.inputs["lead_lists"]
        )
        tagged_df = triage.with_approval_tag(self.routed, self.inputs["lead_lists"])
        return triage.with_target_income(tagged_df, customers_df)

    @cached_property
    def actions(self) -> DataFrame:
        """Assessed applications with their triage action."""
        return triage.with_action(
            self.assessed, self.inputs["lead_lists"], self.run_date
        )


class PayoutPipeline:
    """Daily pipeline that clears approved leads for payout."""

    def __init__(self, inputs: Inputs, run_date: date):
        self.inputs = inputs
        self.run_date = run_date

    @cached_property
    def candidates(self) -> DataFrame:
        """Current applications of approvable leads, routed by appraisal status and identity match."""
        inputs = self.inputs
        return approvals.candidates(
            match_identity(inputs["demographics"]),
            inputs["decision_history"],
            inputs["applications"],
            inputs["disbursements"],
            inputs.lists,
            self.run_date,
        )

    @cached_property
    def assessed(self) -> DataFrame:
        """Candidates with their new income and income bracket."""
        return approvals.with_new_income(self.candidates)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Candidates with their payout outcome."""
        return approvals.with_outcome(self.assessed, self.run_date)


def build_matched_lines(scoring: StandardScoring) -> DataFrame:
    """Return all appraisal lines with their match keys and the scored account each one matches."""
    lines_df, sharding = run_concurrently(
        scoring.inputs.spark,
        lambda: _materialise_keyed_lines(scoring.inputs),
        lambda: scoring.sharding,
    )
    accounts_df = scoring.using(
        leads=_filter_leads_by_lines(scoring, lines_df), sharding=sharding
    ).accounts
    return appraisal.match_obligations(lines_df, accounts_df)


def build_near_matched_lines(scoring: StandardScoring) -> DataFrame:
    """Return unmatched lines with their closest accounts. Only match keys are needed, so scoring is skipped."""

    def get_lead_accounts(leads_df: DataFrame) -> DataFrame:
        accounts_df, leads_df = scoring.using(leads=leads_df).narrowed()
        return join_lookup(accounts_df, leads_df, ["lead_id"], "left_semi")

    lines_df = _materialise_keyed_lines(scoring.inputs)
    matched_df = appraisal.match_lines(
        lines_df, get_lead_accounts(_filter_leads_by_lines(scoring, lines_df))
    )
    key_cols = ("row_seq", "lead_id", "line_source", *appraisal.MATCH_KEYS)
    unmatched_df = materialise(
        matched_df.filter(appraisal.IS_UNMATCHED).selectExpr(*key_cols)
    )
    return appraisal.find_near_matches(
        unmatched_df, get_lead_accounts(_filter_leads_by_lines(scoring, unmatched_df))
    )


def _materialise_keyed_lines(inputs: Inputs) -> DataFrame:
    """Add match keys to the appraisal lines and materialise them, as matching reads them several times."""
    return materialise(appraisal.with_match_keys(inputs["appraisal_lines"]))


def _filter_leads_by_lines(scoring: StandardScoring, lines_df: DataFrame) -> DataFrame:
    """Filter the leads to score to those in ``lines_df``, as other leads' accounts cannot match a line."""
    return scoring.leads.join(lines_df.select("lead_id").distinct(), "lead_id")
