"""Detect account changes between a lead's previous and new bureau reports."""

from pyspark.sql import DataFrame

from creditloom.functions.numbers import round_to_micros
from creditloom.functions.sql import Sql
from creditloom.operators.relational import aggregate, derive_columns, union_all
from creditloom.operators.sharding import ACCOUNT_KEYS, Sharding


def diff_accounts(
    old_tradelines: DataFrame, new_tradelines: DataFrame, leads: DataFrame
) -> DataFrame:
    """Return the change type and the balance and arrears deltas for each account of the given ``leads``.

    The change type is added, dropped, closed, reopened, changed or unchanged. Accounts have no unique
    id, so they are matched on lead, institution, sanction and opening date. Duplicates are paired in
    order: the first old row with the first new row. Matching is null-safe, and null amounts count as 0.
    """
    combined = union_all(
        derive_columns(old_tradelines, is_new="false"),
        derive_columns(new_tradelines, is_new="true"),
    )
    accounts = derive_columns(
        combined, sanction="sanction_amount", opened="date_opened"
    )
    sharding = Sharding.measure(accounts)
    ranked = sharding.with_duplicate_rank(
        sharding.attach_leads(accounts, leads.select("lead_id")),
        "struct(institution, is_new)",
    )

    def delta_expr(*columns: str) -> Sql:
        amount = " + ".join(f"coalesce({column}, 0)" for column in columns)
        return f"{round_to_micros(f'sum(IF(is_new, 1, -1) * ({amount}))')} + 0"

    account_diffs = aggregate(
        ranked,
        [*ACCOUNT_KEYS, "institution", "duplicate_rank"],
        new_seq="max(row_seq) FILTER (WHERE is_new)",
        old_seq="max(row_seq) FILTER (WHERE NOT is_new)",
        closings="sum(IF(is_new, 1, -1)) FILTER (WHERE date_closed IS NOT NULL)",
        balance_change=delta_expr("current_balance"),
        arrears_change=delta_expr("past_due_amount", "writtenoff_amount"),
    )
    return account_diffs.selectExpr(
        """CASE
            WHEN old_seq IS NULL THEN 'added'
            WHEN new_seq IS NULL THEN 'dropped'
            WHEN closings > 0 THEN 'closed'
            WHEN closings < 0 THEN 'reopened'
            WHEN balance_change <> 0 OR arrears_change <> 0 THEN 'changed'
            ELSE 'unchanged' END AS change_kind""",
        "coalesce(new_seq, old_seq) AS row_seq",
        "old_seq",
        "lead_id",
        "institution",
        "balance_change",
        "arrears_change",
    )
