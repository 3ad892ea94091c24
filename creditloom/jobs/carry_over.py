"""State carried between runs that share an output directory: the decision history and approvals."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import cached_property, reduce
from itertools import chain, count
from typing import Any

from pyspark.sql import DataFrame

from creditloom.functions.sql import literal, is_in
from creditloom.jobs.handover import Handover
from creditloom.operators import history
from creditloom.operators.applications import daily_pulls, get_snapshot
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    last_per_key,
    union_all,
    upsert,
)
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sinks.bucketed import Layers
from creditloom.sinks.reports import Report
from creditloom.sinks.versions import retry_on_conflict
from creditloom.sources.deliveries import followed_by
from creditloom.sources.inputs import Inputs

# Triage report table that the next day's run reads as its list of previous approvals.
APPROVED_LIST = "approved_list"


class DecisionHistory:
    """A run's snapshot of the decision history shared by consolidation, triage, rescoring and payout.

    The history is stored as the dated report ``history``. Its ``history`` table holds the active decisions,
    and ``evictions`` holds tombstones for voided ones so that older input cannot restore them. A run reads
    the latest version on or before its run date, so it never reads or modifies a later day's state.

    Stored rows are bucketed by lead and never shuffled; only new rows are repartitioned to match. Writes use
    optimistic concurrency: if another run has published since the base version was read, the write is retried.
    """

    def __init__(self, inputs: Inputs, output_dir: str, run_date: date):
        self.report = Report(inputs.spark, output_dir, "history", run_date)
        self._inputs = inputs
        self._output_dir = output_dir
        self._run_date = run_date
        stored = Report.latest(inputs.spark, output_dir, "history", run_date)
        self._stored = stored
        self._layers = stored.layers() if stored else None
        self._notes = stored.manifest()["notes"] if stored else {}
        self._base = (
            stored.version.number if stored and stored.run_date == run_date else 0
        )

    @property
    def is_consolidated(self) -> bool:
        """Whether the stored history has been consolidated for the run date."""
        return self._notes.get("consolidated_on") == str(self._run_date)

    @cached_property
    def merged(self) -> DataFrame:
        """The latest row per lead across the input, the stored history and earlier days' decisions."""
        incoming_dfs = [self._offered, *self._carried]
        if self._layers:
            incoming_dfs = map(self._layers.aligned, incoming_dfs)
        return history.upsert_decisions(*incoming_dfs, *self._stored_rows)

    @cached_property
    def consolidated(self) -> DataFrame:
        """The merged history with the run date's evictions marked."""
        previous_handover = Handover(
            self._inputs.spark, self._output_dir, self._run_date - timedelta(1)
        )
        return history.consolidate(
            self.merged, self._applications_with(previous_handover), self._run_date
        )

    @property
    def on_file(self) -> DataFrame:
        """Decisions not evicted before the run date, as a drop-in replacement for the input table."""
        if not self._stored and not self._carried:
            return self._inputs["decision_history"]
        return self.merged.filter(
            f"evicted_on IS NULL OR evicted_on = {literal(self._run_date)}"
        )

    def consolidate(self) -> Report:
        """Publish the consolidated history as a new version."""
        return self._retrying(
            lambda state: state._publish(
                state.consolidated, consolidated_on=self._run_date
            )
        )

    def record(
        self, job_report: Report, build_rows: Callable[["DecisionHistory"], DataFrame]
    ) -> Report:
        """Upsert a job's rows for the run date without rewriting the rest of the history.

        Rows without a ``row_seq`` supersede all others, and rows that are already current are skipped.
        The handover from ``job_report`` is marked as merged.
        """
        turn = (str(job_report.run_date), job_report.manifest()["notes"]["turn"])
        return self._retrying(lambda state: state._upsert(build_rows(state), turn))

    def _retrying(self, update: Callable[["DecisionHistory"], Report]) -> Report:
        reloaded_states = (
            DecisionHistory(self._inputs, self._output_dir, self._run_date)
            for _ in count()
        )
        states = chain([self], reloaded_states)
        return retry_on_conflict(lambda: update(next(states)))

    def _upsert(self, df: DataFrame, turn: tuple[str, int]) -> Report:
        df = materialise(df)
        existing_df = history.filter_history_by_leads(self.merged, df)
        changes_df = materialise(
            history.conform_history(history.find_unrecorded_rows(df, existing_df))
        )
        new_df = self._numbered(changes_df.filter("row_seq IS NULL"), *self._carried)
        changes_df = union_all(changes_df.filter("row_seq IS NOT NULL"), new_df)
        pending_df = self.merged
        if self._layers:
            pending_df = history.filter_history_by_leads(
                pending_df, union_all(self._offered, *self._carried)
            )
        return self._publish(
            upsert(pending_df, changes_df, ["lead_id"]), self._layers, turn
        )

    def _publish(
        self,
        df: DataFrame,
        base_layers: Layers | None = None,
        *turns: tuple[str, int],
        **notes: date,
    ) -> Report:
        merged_turns = {
            *self._taken,
            *turns,
            *((str(h.day), turn) for h in self._handovers for turn in h.reports),
        }
        watermark = str(
            max(
                (h.day for h in self._handovers if h.reports),
                default=self._carried_from,
            )
        )
        df = df.select(*history.STORED_TYPES)
        with self.report.publishing(after=self._base) as draft:
            run_concurrently(
                self._inputs.spark,
                lambda: draft.write_bucketed(df, "lead_id", base_layers),
                lambda: self._input,
            )
            draft.add_view("history", "evicted_on IS NULL", without=["evicted_on"])
            draft.add_view("evictions", "evicted_on IS NOT NULL", hidden=True)
            draft.notes |= (
                self._notes | notes | {"input": self._input, "carried_from": watermark}
            )
            draft.notes["turns_taken"] = sorted(
                turn for turn in merged_turns if turn[0] >= watermark
            )
        return self.report

    def _numbered(self, df: DataFrame, *existing_dfs: DataFrame) -> DataFrame:
        existing_dfs = (self._offered, *self._stored_rows, *existing_dfs)
        return history.assign_row_seq(df, self._input["highest_seq"], *existing_dfs)

    @cached_property
    def _stored_rows(self) -> list[DataFrame]:
        """The stored history. An unbucketed version is read as plain tables; the next one is written bucketed."""
        if self._layers:
            return [self._layers.read()]
        return list(self._stored.tables().values()) if self._stored else []

    @cached_property
    def _input(self) -> dict[str, Any]:
        """The input's ``row_seq`` high-water mark, its checksum, and whether changes were append-only."""
        previous_stats = self._notes.get("input", {"highest_seq": -1, "digest": 0})
        digest = "bit_xor(xxhash64(row_seq, lead_id))"
        prefix_digest = f"coalesce({digest} FILTER (WHERE row_seq <= {previous_stats['highest_seq']}), 0)"
        stats_df = aggregate(
            history.conform_history(self._inputs["decision_history"]),
            [],
            highest_seq="coalesce(max(row_seq), -1)",
            digest=f"coalesce({digest}, 0)",
            only_added_to=f"{prefix_digest} = {previous_stats['digest']}",
        )
        return stats_df.first().asDict()

    @cached_property
    def _offered(self) -> DataFrame:
        """Input rows to merge: those above the high-water mark, or all rows if any arrived late."""
        df = history.conform_history(self._inputs["decision_history"])
        if self._layers and self._input["only_added_to"]:
            return df.filter(f"row_seq > {self._notes['input']['highest_seq']}")
        return df

    @property
    def _taken(self) -> set[tuple[str, int]]:
        return set(map(tuple, self._notes.get("turns_taken", ())))

    @property
    def _carried_from(self) -> date:
        return date.fromisoformat(self._notes.get("carried_from") or str(date.min))

    @cached_property
    def _handovers(self) -> list[Handover]:
        """Handovers from earlier days. Once a day is merged, reruns of the days before it are ignored."""
        yesterday = self._run_date - timedelta(1)
        return Handover.between(
            self._inputs.spark, self._output_dir, self._carried_from, yesterday
        )

    @cached_property
    def _carried(self) -> list[DataFrame]:
        """Undated decisions from earlier days that have not yet been merged into the stored history."""
        pending_dfs = [
            self._as_scored(handover, turns)
            for handover in self._handovers
            if (
                turns := [
                    turn
                    for turn in handover.reports
                    if (str(handover.day), turn) not in self._taken
                ]
            )
        ]
        if not pending_dfs:
            return []
        columns = [name for name in history.STORED_TYPES if name != "lead_id"]
        latest_df = materialise(
            last_per_key(union_all(*pending_dfs), ["lead_id"], columns, "scored_on")
        )
        return [materialise(self._numbered(latest_df))]

    def _as_scored(self, handover: Handover, turns: list[int]) -> DataFrame:
        """Return the decisions for ``turns``, joined to each lead's bureau pull as of the scoring date.

        They may be merged days later, when the previous day's snapshot no longer identifies that pull.
        """
        pulls = daily_pulls(
            get_snapshot(self._applications_with(handover), handover.day)
        )
        decisions = handover.decisions.filter(is_in("turn", turns))
        joined_df = decisions.join(
            pulls.select("lead_id", "cb_date"), "lead_id", "left"
        )
        return derive_columns(
            replace_columns(joined_df, scored_cb_date="cb_date"),
            scored_on=literal(handover.day),
        )

    def _applications_with(self, handover: Handover) -> DataFrame:
        return reduce(followed_by, handover.applications, self._inputs["applications"])


def with_previous_approvals(inputs: Inputs, output_dir: str, run_date: date) -> Inputs:
    """Replace the ``approved`` list with the approvals from the latest triage before ``run_date``, if any."""
    previous_triage = Report.latest(
        inputs.spark, output_dir, "triage", run_date - timedelta(1)
    )
    if not previous_triage:
        return inputs
    other_lists = inputs["lead_lists"].filter("list_name <> 'approved'")
    return inputs.replacing(
        lead_lists=union_all(other_lists, previous_triage.table(APPROVED_LIST))
    )
