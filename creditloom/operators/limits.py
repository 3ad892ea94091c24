"""Exposure limits: the maximum an applicant may owe other microfinance lenders.

Limits are keyed by (branch, product) pair, with a good and a bad tier by credit score. Pairs
missing from the policy sheet fall back to a state-level default.
"""

from pyspark.sql import DataFrame

from creditloom.functions.sql import Sql, case_when, literal, map_lookup
from creditloom.functions.text import capitalise, match_key
from creditloom.operators.relational import (
    aggregate,
    last_per_key,
    join_lookup,
    union_all,
)
from creditloom.policy import Policy, is_on_list

BRANCH_PRODUCT_KEYS = ("branch_key", "product_key")

# Default (good, bad) limits by product, for each state group in the policy.
_LOWER_DEFAULT_LIMITS = {
    "IGL 1": (200_000, 175_000),
    "IGL 2": (250_000, 200_000),
    "MTL": (200_000, 175_000),
    "MTL R": (250_000, 200_000),
    "CTL": (250_000, 250_000),
}
_HIGHER_DEFAULT_LIMITS = {
    "IGL 1": (250_000, 225_000),
    "IGL 2": (300_000, 250_000),
    "MTL": (250_000, 225_000),
    "MTL R": (300_000, 250_000),
    "CTL": (300_000, 300_000),
}
_THREE_YEAR_DEFAULT_LIMITS = {
    "IGL3Y": (300_000, 250_000),
    "IGL3Y-90": (300_000, 250_000),
}
STATE_DEFAULT_LIMITS = {
    "state_group_1": _LOWER_DEFAULT_LIMITS,
    "state_group_2": _HIGHER_DEFAULT_LIMITS,
    "state_group_3": _HIGHER_DEFAULT_LIMITS | _THREE_YEAR_DEFAULT_LIMITS,
}
FALLBACK_LIMITS = (200_000, 175_000)
NULL_LIMITS = (None, None)


def get_effective_limits(policy_sheet: DataFrame) -> DataFrame:
    """Deduplicate the sheet's limits by branch and product, ignoring case and surrounding whitespace.

    Supplement rows take precedence over master rows, then later over earlier. Rows are never merged.
    """
    return last_per_key(
        policy_sheet.filter("branch IS NOT NULL AND product IS NOT NULL"),
        [
            f"{match_key('branch')} AS branch_key",
            f"{match_key('product')} AS product_key",
        ],
        ["good_limit", "bad_limit", "sheet"],
        order="struct(sheet = 'supplement', row_seq)",
    )


def get_master_limits(policy_sheet: DataFrame) -> DataFrame:
    """Return the master sheet's last non-null limit per tier, by capitalised branch and exact product."""
    return aggregate(
        policy_sheet.filter(
            "sheet = 'master' AND branch IS NOT NULL AND product IS NOT NULL"
        ),
        [f"{capitalise('branch')} AS branch_key", "product AS product_key", "sheet"],
        good_limit="max_by(good_limit, row_seq) FILTER (WHERE good_limit IS NOT NULL)",
        bad_limit="max_by(bad_limit, row_seq) FILTER (WHERE bad_limit IS NOT NULL)",
    )


def with_stored_limit(leads: DataFrame, limits: DataFrame) -> DataFrame:
    """Add each lead's ``tier`` and the ``stored_limit`` for its branch, product and tier.

    Scores under 100 mean "no credit record" and count as good. A pair with a null ``good_limit`` is
    treated as missing, and its leads that have no limit are flagged as ``needs_default``.
    """
    is_good_score = "credit_score < 100 OR (credit_score > 699 AND credit_score < 901)"
    return join_lookup(
        leads,
        limits.selectExpr(*BRANCH_PRODUCT_KEYS, "good_limit", "bad_limit"),
        BRANCH_PRODUCT_KEYS,
    ).selectExpr(
        "* EXCEPT (good_limit, bad_limit)",
        f"IF(product IS DISTINCT FROM 'CTL' AND ({is_good_score}), 'good', 'bad') AS tier",
        "IF(tier = 'good', good_limit, bad_limit) AS stored_limit",
        "stored_limit IS NULL AND good_limit IS NULL AS needs_default",
    )


def default_limits(
    leads: DataFrame, policy: Policy, fallback_limits: tuple[int | None, int | None]
) -> DataFrame:
    """Derive default limits per pair, using the state of its lowest ``lead_id`` flagged ``needs_default``.

    ``fallback_limits`` applies when the state group has no default for the product.
    """
    pairs = aggregate(
        leads.filter(
            "needs_default AND branch_key IS NOT NULL AND product_key IS NOT NULL"
        ),
        BRANCH_PRODUCT_KEYS,
        first_lead_id="min(lead_id)",
        state_key=match_key("min_by(state_name, lead_id)"),
    )

    def default_limit_expr(tier_index: int) -> Sql:
        state_default = case_when(
            (
                is_on_list(state_group, "state_key"),
                map_lookup(
                    "product_key",
                    {
                        product: limits[tier_index]
                        for product, limits in product_limits.items()
                    },
                ),
            )
            for state_group, product_limits in STATE_DEFAULT_LIMITS.items()
        )
        return f"coalesce({state_default}, {literal(fallback_limits[tier_index])})"

    pairs = policy.consult(
        policy.consult(pairs, "state_key"), "product_key", "overdue_limit"
    )
    return pairs.selectExpr(
        *BRANCH_PRODUCT_KEYS,
        "first_lead_id",
        f"{default_limit_expr(0)} AS good_limit",
        f"{default_limit_expr(1)} AS bad_limit",
        "coalesce(policy_overdue_limit, 0) AS overdue_limit",
    ).filter("good_limit IS NOT NULL")


def with_exposure_limit(leads: DataFrame, defaults: DataFrame) -> DataFrame:
    """Add ``exposure_limit``: the stored limit, falling back to the pair's default, or null if neither exists."""
    return join_lookup(
        leads,
        defaults.selectExpr(*BRANCH_PRODUCT_KEYS, "good_limit", "bad_limit"),
        BRANCH_PRODUCT_KEYS,
    ).selectExpr(
        "* EXCEPT (good_limit, bad_limit)",
        "coalesce(stored_limit, IF(tier = 'good', good_limit, bad_limit)) AS exposure_limit",
    )


def merge_limits(sheet_limits: DataFrame, *defaults: DataFrame) -> DataFrame:
    """Return one row per pair: the sheet's row if it has a ``good_limit``, else the earliest derived default.

    ``derived_in`` is the number of the run that derived a default. A pair's default is therefore
    stable across runs, until the pair is added to the sheet.
    """
    all_limits = union_all(sheet_limits, *defaults)
    precedence = "struct(good_limit IS NOT NULL, derived_in IS NULL, -derived_in)"
    return last_per_key(
        all_limits,
        BRANCH_PRODUCT_KEYS,
        [name for name in all_limits.columns if name not in BRANCH_PRODUCT_KEYS],
        precedence,
    )


def find_leads_missing_limit(leads: DataFrame) -> DataFrame:
    """Return the leads that fail the exposure check because they have no limit."""
    return leads.filter("exposure_limit IS NULL").selectExpr(
        "lead_id", *BRANCH_PRODUCT_KEYS, "tier"
    )


def unresolved_pairs(leads: DataFrame) -> DataFrame:
    """Count the leads with no exposure limit by branch, product and tier."""
    return aggregate(
        find_leads_missing_limit(leads),
        [*BRANCH_PRODUCT_KEYS, "tier"],
        n_leads="count(*)",
    )
