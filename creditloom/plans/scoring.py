"""Base underwriting pipeline with the stages shared by the standard and no-hit policies."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame

from creditloom.functions.sql import Sql
from creditloom.observing import measured
from creditloom.operators import adjustments, limits
from creditloom.operators.accounts import fill_missing_values
from creditloom.operators.key_filter import KeyFilter
from creditloom.operators.leads import (
    BORROWER_COLUMNS,
    get_borrower_attributes,
    prepare_leads,
    combine_with_portfolio,
)
from creditloom.operators.rollup import compute_lead_totals, with_lead_totals
from creditloom.operators.sharding import Sharding
from creditloom.policy import Policy
from creditloom.schemas import create_empty_table
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sources.inputs import Inputs

ACCOUNT_TABLES = ("leads", "tradelines", "policy_sheet", "policy_lists")
SCORING_TABLES = (*ACCOUNT_TABLES, "disbursements", "portfolio", "lead_lists")


@dataclass(frozen=True)
class ScoringPipeline(ABC):
    """Base class for scoring pipelines. Each stage adds columns to those of the previous stage.

    ``include_stale`` scores leads regardless of the age of their bureau pulls. If ``reassess`` is false,
    the first decision is final. ``use_declared_income`` assesses leads on their declared income instead
    of the income on file; in that mode, disbursements are not needed if a portfolio is provided.
    """

    inputs: Inputs
    run_date: date
    include_stale: bool = False
    reassess: bool = True
    use_declared_income: bool = False
    given: dict[str, DataFrame | Sharding] = field(default_factory=dict, repr=False)

    name: ClassVar[str]
    variant: ClassVar[adjustments.AdjustmentConfig]
    zeroes_closed_accounts: ClassVar[bool]
    catch_all_limits: ClassVar[tuple[int | None, int | None]]

    def __post_init__(self) -> None:
        for name, stage in self.given.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise TypeError(f"{type(self).__name__} has no stage named {name}")
            object.__setattr__(self, name, stage)

    def using(self, **stages: DataFrame | Sharding) -> Self:
        """Return a copy of the pipeline with ``stages`` overridden and downstream stages built on them.

        This lets a job continue from a table it has already written instead of recomputing it.
        """
        return replace(self, given=self.given | stages)

    def only(
        self, applicants_df: DataFrame, tradelines_df: DataFrame | None = None
    ) -> Self:
        """Return a pipeline for a subset of the applicants, reading accounts from ``tradelines_df`` if given.

        Default limits depend on all leads. The rows in ``applicants_df`` already include their limits,
        so they get the same decisions as in a full run.
        """
        subset_pipeline = self.using(leads=applicants_df)
        if tradelines_df is not None:
            subset_pipeline = subset_pipeline.using(filled=self.fill(tradelines_df))
        return subset_pipeline.using(
            totalled=with_lead_totals(applicants_df, subset_pipeline.totals)
        )

    def fill(self, tradelines_df: DataFrame) -> DataFrame:
        """Bureau accounts with their blanks filled as this policy wants."""
        return fill_missing_values(tradelines_df, self.zeroes_closed_accounts)

    @property
    def policy(self) -> Policy:
        """The policy lists and terms in effect."""
        return self.inputs.policy

    @property
    def options(self) -> dict[str, str | bool]:
        """The run options to record in the manifest."""
        flags = ("include_stale", "reassess", "use_declared_income")
        return {"policy": self.name} | {flag: getattr(self, flag) for flag in flags}

    @property
    def tables(self) -> list[str]:
        """Names of the input tables this run reads."""
        skipped_tables = (
            ["disbursements"]
            if self.use_declared_income and "portfolio" in self.inputs
            else []
        )
        return [name for name in SCORING_TABLES if name not in skipped_tables]

    @property
    @abstractmethod
    def is_scored(self) -> Sql:
        """SQL predicate that selects the leads to score."""

    @cached_property
    def leads(self) -> DataFrame:
        """The leads to score."""
        return self.inputs["leads"].filter(self.is_scored)

    @cached_property
    def prepared(self) -> DataFrame:
        """Leads with their product, branch, income and override list membership."""
        inputs, loans_table = self.inputs, "disbursements"
        loans_df = (
            inputs[loans_table]
            if loans_table in self.tables
            else create_empty_table(inputs.spark, loans_table)
        )
        if "portfolio" in inputs:
            loans_df = combine_with_portfolio(loans_df, inputs["portfolio"])
        return prepare_leads(
            self.leads,
            loans_df,
            inputs["lead_lists"],
            self.policy,
            self.use_declared_income,
        )

    @property
    @abstractmethod
    def keyed(self) -> DataFrame:
        """Prepared leads with ``branch_key`` and ``product_key``, the join keys for the limit lookup."""

    @property
    @abstractmethod
    def sheet_limits(self) -> DataFrame:
        """Limits from the policy sheet, with the same join keys as ``keyed``."""

    @cached_property
    def with_stored_limits(self) -> DataFrame:
        """Leads with their tier and the policy sheet's limit for that tier.

        Materialised because it is read twice: to derive the default limits and to apply them.
        """
        return materialise(limits.with_stored_limit(self.keyed, self.sheet_limits))

    @cached_property
    def default_limits(self) -> DataFrame:
        """Default limits for branch and product pairs missing from the policy sheet."""
        return limits.default_limits(
            self.with_stored_limits, self.policy, self.catch_all_limits
        )

    @cached_property
    def applicants(self) -> DataFrame:
        """Leads with all attributes that do not depend on their bureau accounts."""
        return limits.with_exposure_limit(self.with_stored_limits, self.default_limits)

    @cached_property
    def filled(self) -> DataFrame:
        """All bureau accounts, with missing values filled."""
        return self.fill(self.inputs["tradelines"])

    @cached_property
    def sharding(self) -> Sharding:
        """How accounts are partitioned across tasks. The policy loads while the skew is measured."""
        sharding, _ = run_concurrently(
            self.inputs.spark, self._measure_accounts, lambda: self.policy
        )
        return sharding

    def _measure_accounts(self) -> Sharding:
        """Measure account skew. The full-table result is cached for all runs on these inputs, under either policy."""
        if "filled" in self.given:
            return Sharding.measure(self.filled)
        accounts_df = fill_missing_values(self.inputs["tradelines"], zero_closed=False)
        open_sanction_expr = "IF(date_closed IS NULL, sanction, 0)"
        return self.inputs.once(
            "sharding", lambda: Sharding.measure(accounts_df, open_sanction_expr)
        )

    @cached_property
    def lead_details(self) -> DataFrame | None:
        """Optional extra columns keyed by ``lead_id``, joined to the accounts in their single shuffle."""
        return None

    @cached_property
    def join_sides(self) -> tuple[DataFrame, DataFrame]:
        """The accounts and borrower attributes to join. Account skew is measured concurrently."""
        _, (accounts_df, leads_df) = run_concurrently(
            self.inputs.spark, lambda: self.sharding, self.narrowed
        )
        borrowers_df = get_borrower_attributes(leads_df, self.policy, self.run_date)
        if self.lead_details is not None:
            borrowers_df = borrowers_df.join(self.lead_details, "lead_id", "left")
        return accounts_df, borrowers_df

    @cached_property
    def attached(self) -> DataFrame:
        """Accounts of the leads to score, joined to their borrower attributes."""
        return self.sharding.attach_leads(*self.join_sides)

    def narrowed(self) -> tuple[DataFrame, DataFrame]:
        """Return the accounts and leads, pre-filtering accounts to keep other leads' rows out of the shuffle."""
        if "filled" in self.given or (self.include_stale and "leads" not in self.given):
            return self.filled, self.leads
        leads_df, metrics = measured(
            materialise, self.leads.select(*BORROWER_COLUMNS, "dob"), n_keys="count(*)"
        )
        return (
            KeyFilter.build(leads_df, "lead_id", **metrics).passing(self.filled),
            leads_df,
        )

    @property
    @abstractmethod
    def with_final_emi(self) -> DataFrame:
        """Accounts with their duplicate rank and their EMI before exclusions and caps."""

    @cached_property
    def balance_capped(self) -> DataFrame:
        """Accounts after applying exclusions and balance-based caps."""
        return adjustments.cap_by_balance(self.with_final_emi, self.variant)

    @cached_property
    def sanction_capped(self) -> DataFrame:
        """Accounts after applying caps based on the sanctioned amount."""
        return adjustments.cap_by_sanction(self.balance_capped, self.variant)

    @cached_property
    def accounts(self) -> DataFrame:
        """Accounts with their finalised obligation and remark."""
        return adjustments.finalise_obligations(self.sanction_capped, self.variant)

    @property
    @abstractmethod
    def subtotals(self) -> DataFrame:
        """Account metrics aggregated by lead and lender."""

    @cached_property
    def totals(self) -> DataFrame:
        """Per-lead totals for the leads that have accounts."""
        return compute_lead_totals(self.subtotals)

    @cached_property
    def totalled(self) -> DataFrame:
        """Applicants with their account totals.

        The default limits are joined last. By then adaptive query execution knows that table is small
        and avoids shuffling the leads for the join.
        """
        default_limits_df, totals_df = run_concurrently(
            self.inputs.spark, lambda: self.default_limits, lambda: self.totals
        )
        return limits.with_exposure_limit(
            with_lead_totals(self.with_stored_limits, totals_df), default_limits_df
        )

    @property
    @abstractmethod
    def decisions(self) -> DataFrame:
        """Applicants with their totals, eligibility checks and final decision."""
