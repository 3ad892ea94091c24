"""Status intervals: how long an application stays at one stage with the same bureau or appraisal issue.

An interval is a maximal run of consecutive snapshot dates on which a lead has the same status (gaps and
islands). Each interval stores its ``days``, so it can be split and merged without rereading the snapshots.
A lead has one row per day, so the size of its window partition is bounded by the number of days.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.sql import literal
from creditloom.operators.applications import IS_ONBOARDING, with_bureau_comment
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    last_per_key,
    union_all,
)

STATUS_INTERVAL_SCHEMA = """
    lead_id bigint, first_day date, last_day date, n_days bigint, stage string, bureau_comment string,
    branch_name string, ended_by string, days array<struct<day: date, branch_name: string>>"""

_STATUS_COLUMNS = ("stage", "bureau_comment")


def get_lead_statuses(snapshot_df: DataFrame) -> DataFrame:
    """Return each lead's last stage, bureau comment (null outside onboarding) and branch in a snapshot."""
    status_df = replace_columns(
        with_bureau_comment(snapshot_df),
        bureau_comment=f"IF({IS_ONBOARDING}, bureau_comment, NULL)",
    )
    return last_per_key(status_df, ["lead_id"], [*_STATUS_COLUMNS, "branch_name"])


def rebuild_status_intervals(
    intervals_df: DataFrame,
    statuses_df: DataFrame,
    day: date,
    snapshot_dates: Collection[date],
) -> DataFrame:
    """Rebuild all intervals of the leads affected when ``statuses_df`` replaces the statuses for ``day``.

    A lead is affected if it appears in the old or new data for that day, or on the previous snapshot date,
    since its interval may now end differently. A lead with no remaining intervals gets one row of nulls.
    """
    previous_date = max(
        (snapshot_date for snapshot_date in snapshot_dates if snapshot_date < day),
        default=day,
    )
    overlapping_df = intervals_df.filter(
        f"first_day <= {literal(day)} AND last_day >= {literal(previous_date)}"
    )
    affected_leads_df = (
        union_all(overlapping_df, statuses_df).select("lead_id").distinct()
    )
    existing_df = intervals_df.join(
        affected_leads_df, "lead_id", "left_semi"
    ).selectExpr("lead_id", *_STATUS_COLUMNS, "inline(days)")
    daily_df = union_all(
        existing_df.filter(f"day <> {literal(day)}"),
        derive_columns(statuses_df, day=literal(day)),
    )
    return affected_leads_df.join(
        _build_status_intervals(daily_df, snapshot_dates), "lead_id", "left"
    ).select(intervals_df.columns)


def compute_waiting_times(intervals_df: DataFrame) -> DataFrame:
    """Aggregate the counts and durations of open and changed intervals by branch and status."""
    return aggregate(
        intervals_df,
        ["branch_name", *_STATUS_COLUMNS],
        n_spells="count(*)",
        still_waiting="count_if(ended_by = 'open')",
        moved_on="count_if(ended_by = 'changed')",
        mean_days_to_move_on="avg(n_days) FILTER (WHERE ended_by = 'changed')",
        longest_wait="max(n_days) FILTER (WHERE ended_by = 'open')",
    )


def _build_status_intervals(
    daily_df: DataFrame, snapshot_dates: Collection[date]
) -> DataFrame:
    dates_desc = ", ".join(
        [*map(literal, sorted(snapshot_dates, reverse=True)), "date(NULL)"]
    )
    window = "OVER (PARTITION BY lead_id ORDER BY day)"
    status_expr = f"struct({', '.join(_STATUS_COLUMNS)})"
    flagged_df = derive_columns(
        derive_columns(daily_df, age=f"array_position(array({dates_desc}), day)"),
        goes_on=f"lag(age) {window} = age + 1 AND lag({status_expr}) {window} = {status_expr}",
        next_age=f"lead(age) {window}",
    )
    end_reason_expr = """CASE WHEN age = 1 THEN 'open' WHEN next_age = age - 1 THEN 'changed'
        WHEN next_age IS NOT NULL THEN 'gap' ELSE 'left' END"""
    return aggregate(
        derive_columns(flagged_df, first_day=f"max(IF(goes_on, NULL, day)) {window}"),
        ["lead_id", "first_day", *_STATUS_COLUMNS],
        last_day="max(day)",
        n_days="count(*)",
        branch_name="max_by(branch_name, day)",
        ended_by=f"max_by({end_reason_expr}, day)",
        days="sort_array(collect_list(struct(day, branch_name)))",
    )
