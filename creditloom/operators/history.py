"""Decision history: one decision per lead, valid while its bureau pull is still the current one.

Decisions come from the ``decision_history`` input and from pipeline runs. Generated rows use a separate
``row_seq`` range and store the input's high-water mark in ``follows_seq``. They supersede input rows up
to that mark, and are superseded by input rows added later, such as manual corrections.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from creditloom.functions.sql import Sql, null_as_false, literal, is_in
from creditloom.operators.numbering import with_serial_numbers
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    last_per_key,
    join_lookup,
    union_all,
    deduplicate_columns,
)
from creditloom.schemas import get_column_types

HISTORY_TYPES = get_column_types("decision_history")
SNAPSHOT_COLUMN_TYPES = {
    "fresh_cb_date": "timestamp_ntz",
    "same_pull": "boolean",
    "cams_date": "string",
    "stage": "string",
}
STORED_TYPES = (
    HISTORY_TYPES
    | SNAPSHOT_COLUMN_TYPES
    | {"follows_seq": "bigint", "evicted_on": "date"}
)
GENERATED_ROW_SEQ_START = 2**48

_NON_KEY_COLUMNS = [name for name in HISTORY_TYPES if name != "lead_id"]
_IS_STILL_VALID = "(same_pull OR fresh_cb_date IS NULL)"


def get_latest_decisions(history: DataFrame, *columns: str) -> DataFrame:
    """Return the latest history row per lead, with the given ``columns`` (all by default)."""
    return last_per_key(history, ["lead_id"], columns or _NON_KEY_COLUMNS)


def conform_history(rows: DataFrame) -> DataFrame:
    """Cast to the stored schema by name, keeping the first duplicate column and null-filling missing ones."""
    rows = deduplicate_columns(rows)
    existing_columns = {name.lower() for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in STORED_TYPES.items()
        )
    )


def to_history_rows(decisions: DataFrame) -> DataFrame:
    """Convert scored leads to the stored schema, without assigning sequence numbers."""
    renamed = derive_columns(
        decisions,
        cust_name="first_name",
        mfi_outstanding="exposure",
        new_monthly_income="modelled_income",
        lender_count="lenders",
    )
    return conform_history(renamed)


def highest_seq(*tables: DataFrame) -> int:
    """Return the maximum ``row_seq`` across ``tables``, or -1 if they are all empty."""
    return union_all(*tables).selectExpr("coalesce(max(row_seq), -1)").first()[0]


def assign_row_seq(rows: DataFrame, follows_seq: int, *known: DataFrame) -> DataFrame:
    """Assign ``row_seq`` to generated decisions in lead order, above the maximum in the ``known`` tables.

    ``follows_seq`` is the default input high-water mark for rows that do not already have one.
    """
    row_seq_expr = f"serial_no + {max(highest_seq(*known), GENERATED_ROW_SEQ_START)}"
    numbered = with_serial_numbers(rows, "lead_id")
    follows_seq_expr = f"coalesce(follows_seq, {follows_seq})"
    return conform_history(
        replace_columns(numbered, row_seq=row_seq_expr, follows_seq=follows_seq_expr)
    )


def filter_history_by_leads(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter the history to the leads in ``rows``. A bucketed history is not shuffled."""
    return history.join(rows.select("lead_id").distinct(), "lead_id", "left_semi")


def find_unrecorded_rows(rows: DataFrame, recorded: DataFrame) -> DataFrame:
    """Return the rows with no match in ``recorded``, comparing all their columns except sequence numbers."""
    join_keys = [
        name for name in rows.columns if name not in ("row_seq", "follows_seq")
    ]
    return join_lookup(
        rows, recorded.select(join_keys), join_keys, "left_anti", nulls_match=join_keys
    )


def upsert_decisions(offered: DataFrame, *stored_tables: DataFrame) -> DataFrame:
    """Upsert the ``offered`` rows into the stored history, keeping the latest whole row per lead.

    The stored row wins a tie, so resubmitting an evicted row does not reinstate it.
    """
    rows = conform_history(offered)
    order_by = "row_seq"
    if stored_tables:
        rows = union_all(
            rows,
            *(
                derive_columns(conform_history(table), is_stored="true")
                for table in stored_tables
            ),
        )
        order_by = "struct(coalesce(follows_seq, row_seq), row_seq, is_stored)"
    return last_per_key(
        rows,
        ["lead_id"],
        [name for name in STORED_TYPES if name != "lead_id"],
        order_by,
    )


def consolidate(
    history: DataFrame, applications: DataFrame, run_date: date
) -> DataFrame:
    """Set ``evicted_on`` for leads whose bureau report was pulled again, and fill null ``decided_on`` dates.

    A decision is assumed to be based on the previous day's pull, unless it is a generated row that records
    its own pull date and enters the history on ``run_date``.
    """
    run_date_sql = literal(run_date)
    is_new = f"coalesce(decided_on, {run_date_sql}) = {run_date_sql}"
    has_known_pull = (
        f"follows_seq IS NOT NULL AND {is_new} AND scored_cb_date IS NOT NULL"
    )
    compared = _compare_bureau_pulls(
        history.drop(*SNAPSHOT_COLUMN_TYPES),
        applications,
        run_date - timedelta(1),
        run_date,
        has_known_pull,
    )
    return replace_columns(
        compared,
        decided_on=f"coalesce(decided_on, {run_date_sql})",
        evicted_on=f"coalesce(evicted_on, IF({_IS_STILL_VALID}, NULL, {run_date_sql}))",
    ).selectExpr(*STORED_TYPES)


def in_force(history: DataFrame) -> DataFrame:
    """Return the decisions that have not been evicted."""
    return history.filter("evicted_on IS NULL").drop("evicted_on")


def init_replay_state(decisions: DataFrame) -> DataFrame:
    """Add the initial replay state to history rows: ``kept`` is true and there are no evictions."""
    return derive_columns(
        decisions, kept="true", evictions="0L", last_evicted="date(NULL)"
    )


def replay_day(
    state: DataFrame,
    offered: DataFrame,
    applications: DataFrame,
    previous_day: date,
    day: date,
) -> DataFrame:
    """Replay one day's consolidation. Evicted leads stay in ``state`` with ``kept`` set to false.

    An incoming decision in ``offered`` replaces the stored one, even if that has a higher ``row_seq``.
    """
    rows = union_all(
        derive_columns(state, is_new="false"),
        derive_columns(init_replay_state(offered), is_new="true"),
    )
    merged = aggregate(
        rows,
        ["lead_id"],
        newest=f"max_by(struct({', '.join(_NON_KEY_COLUMNS)}, kept), struct(is_new, row_seq))",
        evictions="max(evictions)",
        last_evicted="max(last_evicted)",
    ).selectExpr(
        "* EXCEPT (newest)", "newest.*", "newest.scored_cb_date AS stored_pull"
    )
    is_newly_evicted = f"kept AND NOT {_IS_STILL_VALID}"
    return replace_columns(
        _compare_bureau_pulls(merged, applications, previous_day, day),
        scored_cb_date="IF(kept, scored_cb_date, stored_pull)",
        kept=f"kept AND {_IS_STILL_VALID}",
        evictions=f"evictions + int({is_newly_evicted})",
        last_evicted=f"IF({is_newly_evicted}, {literal(day)}, last_evicted)",
    ).selectExpr(*HISTORY_TYPES, "kept", "evictions", "last_evicted")


def _compare_bureau_pulls(
    history: DataFrame,
    applications: DataFrame,
    previous_day: date,
    day: date,
    has_known_pull: Sql = "false",
) -> DataFrame:
    """Add the current snapshot's columns and ``same_pull``, which compares the scored and current pulls.

    ``scored_cb_date`` is first updated from the previous snapshot, if any, unless ``has_known_pull``.
    """

    def latest_value_expr(snapshot_day: date, column: str) -> str:
        return f"max_by({column}, row_seq) FILTER (WHERE snapshot_date = {literal(snapshot_day)})"

    snapshots = aggregate(
        applications.filter(is_in("snapshot_date", [previous_day, day])),
        ["lead_id"],
        previous_cb_date=latest_value_expr(previous_day, "cb_date"),
        fresh_cb_date=latest_value_expr(day, "cb_date"),
        cams_date=latest_value_expr(day, "cams_date"),
        stage=latest_value_expr(day, "stage"),
    )
    joined = history.join(snapshots, "lead_id", "left")
    updated = replace_columns(
        joined,
        scored_cb_date=f"coalesce(IF({has_known_pull}, NULL, previous_cb_date), scored_cb_date)",
    )
    return derive_columns(
        updated, same_pull=null_as_false("scored_cb_date = fresh_cb_date")
    )
