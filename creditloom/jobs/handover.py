"""Hand over each day's decisions from the scoring jobs to payout and the decision history.

Each scoring job publishes its own report. Just before publishing, it allocates a *turn*, a sequence number
unique within the run date, and records it in the manifest. The handover is therefore atomic with publishing
the report, and a rerun replaces only that job's decisions. A trial run allocates no turn, so the job's
previous handover stays in effect.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal
from creditloom.observing import measured
from creditloom.operators import history
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    union_all,
)
from creditloom.operators.reporting import DECISION_COUNT_AGGREGATES
from creditloom.sinks.reports import ReportDraft, Report
from creditloom.sinks.versions import Versions, list_matching_dates, retry_on_conflict
from creditloom.sources.inputs import Inputs

_HANDOVER_DIR = "handover"


class Handover:
    """The decisions published under an output directory by one day's scoring jobs."""

    def __init__(self, spark: SparkSession, output_dir: str, day: date):
        self.day = day
        self._spark, self._output_dir = spark, output_dir
        self._turns = Versions(spark, f"{output_dir}/{_HANDOVER_DIR}/run_date={day}")

    @classmethod
    def between(
        cls, spark: SparkSession, output_dir: str, start_date: date, end_date: date
    ) -> list["Handover"]:
        """Return a handover for each day in the inclusive range with an allocated turn, oldest first."""
        days = list_matching_dates(spark, f"{output_dir}/{_HANDOVER_DIR}")
        return [
            cls(spark, output_dir, day) for day in days if start_date <= day <= end_date
        ]

    def take_turn(self, report_name: str) -> int:
        """Allocate a sequence number greater than any allocated so far for this day."""

        def allocate_turn() -> int:
            version = self._turns.begin()
            self._turns.commit_exclusively(version, {"report": report_name})
            return version.number

        return retry_on_conflict(allocate_turn)

    @cached_property
    def reports(self) -> dict[int, Report]:
        """The reports that hand over decisions, keyed by turn."""
        report_names = {
            self._turns.manifest(version)["report"]
            for version in self._turns.published()
        }
        candidates = (
            Report(self._spark, self._output_dir, name, self.day)
            for name in report_names
        )
        return dict(filter(None, map(_get_latest_handover, candidates)))

    @cached_property
    def decisions(self) -> DataFrame:
        """One undated history row per lead, from the latest job that scored it. Requires at least one report.

        ``origin`` and ``turn`` identify that job, and ``replaced_decision`` is the previous job's decision.
        """
        scored = union_all(
            *(
                _build_history_rows(report, turn)
                for turn, report in self.reports.items()
            )
        )
        value_columns = ", ".join(name for name in scored.columns if name != "lead_id")
        newest_first = "sort_array(collect_list(struct(turn, decision)), false)"
        return aggregate(
            scored,
            ["lead_id"],
            newest=f"max_by(struct({value_columns}), turn)",
            replaced_decision=f"get({newest_first}, 1).decision",
        ).selectExpr("lead_id", "newest.*", "replaced_decision")

    @property
    def applications(self) -> list[DataFrame]:
        """The day's applications that jobs loaded from their own files, which no input snapshot contains."""
        reports = (self.reports[turn] for turn in sorted(self.reports))
        return [
            report.table("applications")
            for report in reports
            if "applications" in report.manifest()["tables"]
        ]


@contextmanager
def publishing_decisions(
    report: Report, inputs: Inputs, hand_over: bool = True, **options: Any
) -> Iterator[ReportDraft]:
    """Publish a scoring job's report, record its options in the manifest and hand over its ``decisions``.

    Also records the high-water mark of ``decision_history``, so that rows added later supersede these decisions.
    """
    with report.publishing() as draft:
        draft.notes["options"] = options | {"hand_over": hand_over}
        yield draft
        if hand_over:
            has_history = "decision_history" in inputs
            draft.notes["follows_seq"] = (
                history.highest_seq(inputs["decision_history"]) if has_history else None
            )
            handover = Handover(inputs.spark, report.output_dir, report.run_date)
            draft.notes["turn"] = handover.take_turn(report.name)


def write_decisions(
    draft: ReportDraft,
    decisions: DataFrame,
    columns: Sequence[str],
    hidden: bool = False,
) -> DataFrame:
    """Write the given decision ``columns`` and record the counts observed during the write in the manifest."""
    written, draft.notes["counts"] = measured(
        lambda df: draft.write("decisions", df.selectExpr(*columns), hidden),
        decisions,
        **DECISION_COUNT_AGGREGATES,
    )
    return written


def _get_latest_handover(report: Report) -> tuple[int, Report] | None:
    """Return the turn of the job's latest non-trial run and the report pinned to that version, or None."""
    for version in reversed(report.versions.published()):
        if turn := report.versions.manifest(version)["notes"].get("turn"):
            return turn, report.pinned(version)
    return None


def _build_history_rows(report: Report, turn: int) -> DataFrame:
    follows_seq = f"bigint({literal(report.manifest()['notes']['follows_seq'])})"
    history_rows = replace_columns(
        history.to_history_rows(report.table("decisions")), follows_seq=follows_seq
    )
    return derive_columns(history_rows, origin=literal(report.name), turn=str(turn))
