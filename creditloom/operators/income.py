"""Synthetic breakdown of a modelled income into income heads (categories).

These amounts are neither declared nor observed. They are stored in separate columns and flagged as
``synthetic`` so that they cannot be mistaken for a household's declared income.
"""

from pyspark.sql import DataFrame

from creditloom.functions.numbers import round_to_micros
from creditloom.functions.sql import Sql, null_as_false, literal
from creditloom.operators.history import get_latest_decisions
from creditloom.operators.relational import derive_columns, join_lookup
from creditloom.schemas import INCOME_EARNERS, INCOME_HEADS

# (low, high) ranges for the applicant's share of the total and the main head's share per earner.
APPLICANT_SHARE = (0.40, 0.45)
MAIN_HEAD_SHARE = (0.65, 0.85)
MODELLED_INCOME_HEADS = (
    "cust_daily",
    "cust_agriculture",
    "coapp_agriculture",
    "coapp_allied",
)

_HASH_RANGE = 2**32


def build_income_scenario(
    template: DataFrame, decision_history: DataFrame, seed: int = 0
) -> DataFrame:
    """Split each lead's modelled income, falling back to its declared income, into four integer amounts.

    Shares are derived from a hash of ``lead_id``, so they are deterministic across runs and retries.
    """

    def random_share_expr(
        amount: Sql, share_range: tuple[float, float], salt: str
    ) -> Sql:
        low, high = share_range
        uniform = f"pmod(xxhash64(lead_id, {int(seed)}, {literal(salt)}), {_HASH_RANGE}) / {_HASH_RANGE}"
        return f"bigint(rint({amount} * ({literal(low)} + {literal(high - low)} * {uniform})))"

    heads = (f"{earner}_{head}" for earner in INCOME_EARNERS for head in INCOME_HEADS)
    unmodelled_total = " + ".join(
        f"coalesce({head}, 0)" for head in heads if head not in MODELLED_INCOME_HEADS
    )
    return derive_columns(
        join_lookup(
            template,
            get_latest_decisions(decision_history, "new_monthly_income"),
            ["lead_id"],
        ),
        modelled_total="bigint(coalesce(nullifzero(new_monthly_income), family_monthly_income, 0))",
        applicant=random_share_expr("modelled_total", APPLICANT_SHARE, "applicant"),
        coapplicant="modelled_total - applicant",
        modelled_cust_daily=random_share_expr("applicant", MAIN_HEAD_SHARE, "daily"),
        modelled_cust_agriculture="applicant - modelled_cust_daily",
        modelled_coapp_agriculture=random_share_expr(
            "coapplicant", MAIN_HEAD_SHARE, "agriculture"
        ),
        modelled_coapp_allied="coapplicant - modelled_coapp_agriculture",
    ).selectExpr(
        "row_seq",
        "lead_id",
        "family_monthly_income AS declared_income",
        "modelled_total",
        *(f"modelled_{head}" for head in MODELLED_INCOME_HEADS),
        f"modelled_total + {unmodelled_total} AS modelled_family_total",
        "true AS synthetic",
    )


def compute_earner_totals(template: DataFrame, scenario: DataFrame) -> DataFrame:
    """Return the stated total and the declared and scenario sums of the heads, per template row and earner."""

    def sum_expr(columns: list[str]) -> Sql:
        return " + ".join(f"coalesce({column}, 0)" for column in columns)

    def build_stack_row(earner: str) -> Sql:
        heads = [f"{earner}_{head}" for head in INCOME_HEADS]
        unmodelled_heads = [head for head in heads if head not in MODELLED_INCOME_HEADS]
        modelled_heads = [
            f"modelled_{head}" for head in heads if head in MODELLED_INCOME_HEADS
        ]
        return f"{literal(earner)}, {earner}_total, {sum_expr(heads)}, {sum_expr(unmodelled_heads)}, {sum_expr(modelled_heads)}"

    earners = template.join(scenario.drop("lead_id"), "row_seq").selectExpr(
        "row_seq",
        "lead_id",
        f"""stack({len(INCOME_EARNERS)}, {", ".join(map(build_stack_row, INCOME_EARNERS))})
            AS (earner, stated_total, declared_total, untouched_total, modelled)""",
    )
    return earners.selectExpr(
        "row_seq",
        "earner",
        "lead_id",
        "stated_total",
        "declared_total",
        f"{null_as_false(round_to_micros('abs(stated_total - declared_total)') + ' < 0.005')} AS adds_up",
        "untouched_total",
        "untouched_total + modelled AS scenario_total",
        "true AS synthetic",
    )
