"""Jobs that maintain the stored decision history: consolidation, rescoring and replay."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from creditloom.functions.sql import null_as_false, literal
from creditloom.jobs.carry_over import DecisionHistory
from creditloom.jobs.handover import publishing_decisions, write_decisions
from creditloom.jobs.limits import with_limits_recalled
from creditloom.labels import TriageRoute
from creditloom.operators import history
from creditloom.operators.applications import daily_pulls, get_snapshot
from creditloom.operators.relational import replace_columns, derive_columns, upsert
from creditloom.operators.reporting import DECISION_SHEET_COLUMNS
from creditloom.plans.standard import StandardScoring
from creditloom.plans.workflows import TriagePipeline
from creditloom.schemas import create_empty_table
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sinks.reports import Report
from creditloom.sinks.tables import VersionedTable
from creditloom.sources.inputs import Inputs


def consolidate_history(inputs: Inputs, output_dir: str, run_date: date) -> DataFrame:
    """Merge new decisions into the stored history, and evict leads with a new bureau pull.

    Each run reads all rows of ``decision_history``, dated or not, plus the decisions that any
    scoring job handed over on an earlier day. The job is idempotent.
    """
    inputs.check("decision_history", "applications")
    return DecisionHistory(inputs, output_dir, run_date).consolidate().table("history")


def rescore_queue(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Score only the leads queued by triage, and upsert their decisions into the history.

    Rescored leads drop out of the queue, so a rerun adds back the leads from the day's earlier outcomes.
    """
    history_store = DecisionHistory(inputs, output_dir, run_date)
    report = Report(inputs.spark, output_dir, "rescoring", run_date)
    scoring = with_limits_recalled(StandardScoring(inputs, run_date), output_dir)
    applications = get_snapshot(inputs["applications"], run_date)

    def build_queue() -> DataFrame:
        active_decisions = history.in_force(
            history.filter_history_by_leads(history_store.consolidated, applications)
        )
        routed = TriagePipeline(inputs, run_date, active_decisions).routed
        to_score = (
            routed.filter(f"route = {TriageRoute.RESCORE.sql}")
            .select("lead_id")
            .distinct()
        )
        previous = history.get_latest_decisions(history_store.on_file, "decision").toDF(
            "lead_id", "previous_decision"
        )
        queued = to_score.join(previous, "lead_id", "left")
        if report.is_published():
            queued = upsert(
                queued, report.table("outcomes").select(queued.columns), ["lead_id"]
            )
        return materialise(queued)

    queue, applicants = run_concurrently(
        inputs.spark, build_queue, lambda: materialise(scoring.applicants)
    )
    rescoring = scoring.only(applicants.join(queue, "lead_id"))
    with publishing_decisions(report, inputs) as draft:
        decisions = write_decisions(
            draft, rescoring.decisions, DECISION_SHEET_COLUMNS, hidden=True
        )
        draft.write("outcomes", _build_outcomes(queue, inputs["leads"], decisions))

    with_cb_date = decisions.join(
        daily_pulls(applications).select("lead_id", "cb_date"), "lead_id"
    )
    updates = history.to_history_rows(
        derive_columns(
            with_cb_date, decided_on=literal(run_date), scored_cb_date="cb_date"
        )
    )
    history_store.record(report, lambda _: updates.drop(*history.SNAPSHOT_COLUMN_TYPES))
    return report


def _build_outcomes(
    queue: DataFrame, leads: DataFrame, decisions: DataFrame
) -> DataFrame:
    return (
        queue.join(leads.selectExpr("lead_id", "true AS known"), "lead_id", "left")
        .join(
            decisions.selectExpr("lead_id", "decision", "modelled_income"),
            "lead_id",
            "left",
        )
        .selectExpr(
            "lead_id",
            "IF(known, IF(decision IS NULL, 'stale', 'scored'), 'unknown') AS outcome",
            "decision",
            "modelled_income",
            "previous_decision",
            f"{null_as_false('decision <> previous_decision')} AS changed",
        )
    )


def replay_history(inputs: Inputs, output_dir: str, run_date: date) -> DataFrame:
    """Rebuild the history by consolidating once per snapshot, for example after an outage.

    Each day is checkpointed as a table version, so a restarted replay resumes after the last completed day.
    Undated decisions are treated as made on the day before ``run_date``.
    """
    applications = inputs["applications"]
    yesterday = literal(run_date - timedelta(1))
    decisions = replace_columns(
        inputs["decision_history"], decided_on=f"coalesce(decided_on, {yesterday})"
    )
    snapshot_dates = sorted(
        day for (day,) in applications.select("snapshot_date").distinct().collect()
    )

    table = VersionedTable(inputs.spark, f"{output_dir}/replayed_history")
    if table.exists():
        state = table.read()
        checkpoint_date = date.fromisoformat(table.notes()["day"])
    else:
        state = history.init_replay_state(
            create_empty_table(inputs.spark, "decision_history")
        )
        checkpoint_date = date.min
    for previous_day, day in pairwise(snapshot_dates):
        if day > checkpoint_date:
            date_filter = f"decided_on >= {literal(checkpoint_date)} AND decided_on < {literal(day)}"
            replayed = history.replay_day(
                state, decisions.filter(date_filter), applications, previous_day, day
            )
            state = table.publish(replayed, day=day)
            checkpoint_date = day
    return state
