"""Maintain the exposure limits table so that derived defaults stay stable across runs."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.sql import literal
from creditloom.operators.limits import (
    BRANCH_PRODUCT_KEYS,
    merge_limits,
    unresolved_pairs,
)
from creditloom.operators.relational import derive_columns, union_all, upsert
from creditloom.plans.no_hit import NoHitScoring
from creditloom.plans.scoring import ScoringPipeline
from creditloom.plans.standard import StandardScoring
from creditloom.scratch import materialise
from creditloom.sinks.reports import Report
from creditloom.sinks.tables import VersionedTable
from creditloom.sources.inputs import Inputs

_IS_DERIVED = "derived_in IS NOT NULL"


def upsert_limits(inputs: Inputs, output_dir: str, run_date: date) -> DataFrame:
    """Upsert default limits for new branch-product pairs and return the rows derived in this run."""
    stored_limits, version = _store_limits(
        StandardScoring(inputs, run_date), output_dir
    )
    return stored_limits.filter(f"derived_in = {version}")


def resolve_no_hit_limits(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Persist the no-hit policy's limits and publish a report of per-lead limits and pairs missing a limit."""
    pipeline = persist_default_limits(NoHitScoring(inputs, run_date), output_dir)
    report = Report(inputs.spark, output_dir, "no_hit_lead_limits", run_date)
    with report.publishing() as draft:
        lead_limits = pipeline.applicants.selectExpr(
            "lead_id", *BRANCH_PRODUCT_KEYS, "tier", "exposure_limit"
        )
        draft.write_all(
            {
                "lead_limits": lead_limits,
                "unresolved_pairs": unresolved_pairs(lead_limits),
            }
        )
    return report


def get_limit_table(pipeline: ScoringPipeline, output_dir: str) -> VersionedTable:
    """Return a policy's table of sheet limits and defaults, with the version and date each default was derived."""
    return VersionedTable(pipeline.inputs.spark, f"{output_dir}/{pipeline.name}_limits")


def persist_default_limits[Run: ScoringPipeline](pipeline: Run, output_dir: str) -> Run:
    """Persist defaults for new pairs and return a pipeline that reuses the prepared leads and those defaults.

    A stored default only applies to other runs from the next day onward. This keeps the decisions of same-day
    jobs independent of execution order, even if they score different leads against different sheet versions.
    """
    pipeline = _with_previous_limits(pipeline, output_dir)
    defaults = materialise(pipeline.default_limits)
    pipeline = pipeline.using(
        with_stored_limits=pipeline.with_stored_limits, default_limits=defaults
    )
    _store_limits(pipeline, output_dir)
    return pipeline


def with_limits_recalled[Run: ScoringPipeline](pipeline: Run, output_dir: str) -> Run:
    """Return a pipeline in which previously stored defaults take precedence, without writing to the limits table."""
    table = get_limit_table(pipeline, output_dir)
    if not table.exists():
        return pipeline
    pipeline = _with_previous_limits(pipeline, output_dir)
    stored_defaults = table.read().filter(_IS_DERIVED)
    matched_defaults = stored_defaults.join(
        pipeline.default_limits, list(BRANCH_PRODUCT_KEYS), "left_semi"
    )
    defaults = upsert(pipeline.default_limits, matched_defaults, BRANCH_PRODUCT_KEYS)
    return pipeline.using(
        with_stored_limits=pipeline.with_stored_limits, default_limits=defaults
    )


def _with_previous_limits[Run: ScoringPipeline](pipeline: Run, output_dir: str) -> Run:
    """Return a pipeline with the defaults derived before the run date merged into its sheet limits."""
    table = get_limit_table(pipeline, output_dir)
    if not table.exists():
        return pipeline
    previous_defaults = (
        table.read()
        .filter(f"derived_on < {literal(pipeline.run_date)}")
        .drop("in_force")
    )
    return pipeline.using(
        sheet_limits=merge_limits(pipeline.sheet_limits, previous_defaults)
    )


def _store_limits(pipeline: ScoringPipeline, output_dir: str) -> tuple[DataFrame, int]:
    """Update the limits table and return its rows and version number.

    A stored default is retained with ``in_force`` set to false while this run's sheet has a limit for its pair.
    """

    def build_updated_limits(
        stored_limits: DataFrame | None, version: int
    ) -> DataFrame:
        audit_columns = {
            "sheet": "'derived'",
            "derived_in": str(version),
            "derived_on": literal(pipeline.run_date),
        }
        defaults = derive_columns(pipeline.default_limits, **audit_columns)
        if stored_limits is None:
            return derive_columns(
                merge_limits(pipeline.sheet_limits, defaults), in_force="true"
            )
        stored_defaults = stored_limits.filter(_IS_DERIVED).drop("in_force")
        overridden_defaults = stored_defaults.join(
            pipeline.sheet_limits.filter("good_limit IS NOT NULL"),
            list(BRANCH_PRODUCT_KEYS),
            "left_semi",
        )
        merged = merge_limits(pipeline.sheet_limits, defaults, stored_defaults)
        return union_all(
            derive_columns(merged, in_force="true"),
            derive_columns(overridden_defaults, in_force="false"),
        )

    table = get_limit_table(pipeline, output_dir)
    return (
        table.update(build_updated_limits, run_date=pipeline.run_date),
        table.version_number,
    )
