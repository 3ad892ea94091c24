"""Underwriting pipeline for the standard policy."""

from functools import cached_property

from pyspark.sql import DataFrame

from creditloom.functions.sql import Sql
from creditloom.functions.text import match_key
from creditloom.operators import adjustments, limits, standard_decisions, standard_emi
from creditloom.operators.accounts import classify_accounts
from creditloom.operators.checks import (
    use_first_decision_as_final,
    run_eligibility_checks,
)
from creditloom.operators.leads import is_fresh
from creditloom.operators.relational import derive_columns
from creditloom.operators.rollup import compute_standard_subtotals
from creditloom.plans.scoring import ScoringPipeline


class StandardScoring(ScoringPipeline):
    """Scores leads with fresh bureau pulls, or all leads if ``include_stale`` is true."""

    name = "standard"
    variant = adjustments.STANDARD
    zeroes_closed_accounts = True
    catch_all_limits = limits.FALLBACK_LIMITS

    @property
    def is_scored(self) -> Sql:
        return "true" if self.include_stale else is_fresh(self.run_date)

    @cached_property
    def keyed(self) -> DataFrame:
        return derive_columns(
            self.prepared,
            branch_key=match_key("branch"),
            product_key=match_key("product"),
        )

    @cached_property
    def sheet_limits(self) -> DataFrame:
        return limits.get_effective_limits(self.inputs["policy_sheet"])

    @cached_property
    def cleaned(self) -> DataFrame:
        """Classified accounts, with duplicates ranked within each institution."""
        return classify_accounts(
            self.sharding.attach_leads(*self.join_sides, rank_by="institution"),
            self.policy,
        )

    @cached_property
    def screened(self) -> DataFrame:
        """Accounts with the reason, if any, that their EMI is zero."""
        return standard_emi.with_zero_reason(self.cleaned)

    @cached_property
    def with_terms(self) -> DataFrame:
        """Accounts with their resolved rate, principal and tenure."""
        return standard_emi.resolve_loan_terms(self.screened)

    @cached_property
    def with_base_emi(self) -> DataFrame:
        """Accounts with their unadjusted EMI."""
        return standard_emi.with_base_emi(self.with_terms)

    @cached_property
    def with_final_emi(self) -> DataFrame:
        return standard_emi.with_final_emi(self.with_base_emi, self.run_date)

    @cached_property
    def subtotals(self) -> DataFrame:
        return compute_standard_subtotals(self.accounts, self.policy)

    @cached_property
    def checked(self) -> DataFrame:
        """Applicants with their totals, the four eligibility checks and the first decision."""
        return standard_decisions.with_first_decision(
            run_eligibility_checks(self.totalled)
        )

    @cached_property
    def decisions(self) -> DataFrame:
        """Applicants with their final decision and its reasons."""
        if not self.reassess:
            return derive_columns(
                use_first_decision_as_final(self.checked), reasons="first_reasons"
            )
        return standard_decisions.finalise_decisions(
            standard_decisions.reassess(self.checked)
        )
