"""Underwriting pipeline for the no-hit policy."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from creditloom.functions.numbers import to_micros
from creditloom.functions.sql import Sql
from creditloom.functions.text import trim_whitespace
from creditloom.operators import adjustments, limits, no_hit_decisions, no_hit_emi
from creditloom.operators.accounts import classify_accounts
from creditloom.operators.checks import (
    use_first_decision_as_final,
    run_eligibility_checks,
)
from creditloom.operators.leads import is_fresh_for_no_hit
from creditloom.operators.relational import replace_columns, derive_columns
from creditloom.operators.rollup import compute_no_hit_subtotals
from creditloom.plans.scoring import ScoringPipeline
from creditloom.policy import is_on_list
from creditloom.scratch import materialise


@dataclass(frozen=True)
class NoHitScoring(ScoringPipeline):
    """Scores all leads, or only those with very recent bureau pulls if ``include_stale`` is false."""

    include_stale: bool = True

    name = "no_hit"
    variant = adjustments.NO_HIT
    zeroes_closed_accounts = False
    catch_all_limits = limits.NULL_LIMITS

    @property
    def is_scored(self) -> Sql:
        return "true" if self.include_stale else is_fresh_for_no_hit(self.run_date)

    @cached_property
    def keyed(self) -> DataFrame:
        in_special_state = is_on_list("special_state", "state_name")
        branch_expr = f"IF({in_special_state}, 'Mt_' || lower(branch_name), branch)"
        leads_df = self.policy.consult(self.prepared, "state_name")
        return derive_columns(
            replace_columns(leads_df, branch=branch_expr),
            branch_key="branch",
            product_key="product",
        )

    @cached_property
    def sheet_limits(self) -> DataFrame:
        return limits.get_master_limits(self.inputs["policy_sheet"])

    @cached_property
    def default_limits(self) -> DataFrame:
        """Default limits. Join keys match exactly here, so a whitespace-padded branch is a typo and gets none."""
        valid_branch_df = self.with_stored_limits.filter(
            f"branch_key = {trim_whitespace('branch_key')}"
        )
        return limits.default_limits(
            valid_branch_df, self.policy, self.catch_all_limits
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """Classified accounts."""
        return classify_accounts(
            self.attached, self.policy, no_hit_emi.has_regional_waiver()
        )

    @cached_property
    def with_terms(self) -> DataFrame:
        """Accounts with their resolved rate, principal and tenure."""
        return no_hit_emi.resolve_loan_terms(self.cleaned)

    @cached_property
    def with_base_emi(self) -> DataFrame:
        """Accounts with their unadjusted EMI."""
        return no_hit_emi.with_base_emi(self.with_terms)

    @cached_property
    def benchmarked(self) -> DataFrame:
        """Accounts with their EMI capped at the benchmark."""
        return no_hit_emi.cap_by_benchmark(self.with_base_emi)

    @cached_property
    def ranked(self) -> DataFrame:
        """Accounts with a duplicate rank. Duplicates are matched on EMI, regardless of institution."""
        return self.sharding.with_duplicate_rank(
            self.benchmarked, to_micros("lowered_emi")
        )

    @cached_property
    def heavy_accounts(self) -> DataFrame | None:
        """Ranked accounts of skewed leads that span several tasks, materialised once for both per-lead totals."""
        return (
            materialise(self.sharding.heavy_rows(self.ranked))
            if self.sharding.heavy_leads
            else None
        )

    @cached_property
    def with_final_emi(self) -> DataFrame:
        with_total_df = self.sharding.with_lead_total(
            self.ranked, "lead_emi", "lowered_emi", self.heavy_accounts
        )
        return no_hit_emi.with_final_emi(with_total_df, self.policy, self.run_date)

    @cached_property
    def live_accounts(self) -> DataFrame:
        """Finalised accounts, with the amounts of ended accounts set to zero."""
        return no_hit_emi.zero_ended_accounts(self.accounts)

    @cached_property
    def flagged_accounts(self) -> DataFrame:
        """``live_accounts`` with first-cycle co-applicants' loans flagged."""
        skewed_df = self.heavy_accounts
        if skewed_df is not None:
            skewed_df = self.using(
                sharding=self.sharding, ranked=skewed_df, heavy_accounts=skewed_df
            ).live_accounts
        with_total_df = self.sharding.with_lead_total(
            self.live_accounts, "own_emi", no_hit_emi.APPLICANT_EMI, skewed_df
        )
        return no_hit_emi.flag_coapplicant_loans(with_total_df)

    @cached_property
    def subtotals(self) -> DataFrame:
        return compute_no_hit_subtotals(self.live_accounts, self.policy)

    @cached_property
    def checked(self) -> DataFrame:
        """Applicants with their totals, the four eligibility checks and the first decision."""
        checked_df = run_eligibility_checks(
            self.totalled, no_hit_decisions.max_lenders_expr()
        )
        return no_hit_decisions.with_first_decision(checked_df)

    @cached_property
    def overridden(self) -> DataFrame:
        """Applicants after applying customer overrides and the regional exception."""
        return no_hit_decisions.apply_overrides(self.checked, self.policy)

    @cached_property
    def decisions(self) -> DataFrame:
        """Applicants with their final decision."""
        if not self.reassess:
            return use_first_decision_as_final(self.checked)
        return no_hit_decisions.apply_income_rules(self.overridden)
