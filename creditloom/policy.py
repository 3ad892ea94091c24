"""Credit policy reference data: named lists, per-product and per-loan terms, and thresholds.

Lists and terms are maintained manually. They are aggregated into one materialised lookup table with a row
per name, which the rules join to. Spark knows that table's size, so it broadcasts a small policy and
shuffles a large one. Lender aliases grow with the bureau's spelling variants, so they are kept in a
separate table and affect only the cost of the alias join.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import parse_number
from creditloom.functions.sql import Sql, null_as_false, literal, map_lookup, is_in
from creditloom.functions.text import trim_whitespace
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    last_per_key,
    union_all,
)
from creditloom.scratch import materialise
from creditloom.session import run_concurrently

# Lists used by the rules, grouped by entry type. Membership is stored as a bitmask with one bit per list.
MEMBERSHIP_LISTS = """
    home waived regional_waived unregistered tenth_bank overreporter no_hit_overreporter scaled_balance
    gold housing business joint_remark joint_zero no_hit_joint_zero
    terminal severe delinquent no_hit_terminal no_hit_delinquent no_hit_named no_hit_wiped
    shg_group shg_individual excluded_relation
    state_group_1 state_group_2 state_group_3 special_state four_lender_state
    renewal exposure_remark lender_remark rejection approvable""".split()
# Lists that map each entry to a number, and the terms defined in the policy sheet.
NUMERIC_LISTS = (
    "balance_cap",
    "no_hit_balance_cap",
    "senior_count",
    "benchmark_count",
    "overdue_limit",
)
NUMBER_TERMS = ("proposed_emi", "default_rate", "default_tenure")
TEXT_TERMS = ("loan_kind",)

# Maximum monthly household income for a qualifying asset (QA) loan, and for any borrower.
# Each is paired with the total instalment that income is assumed to support.
QUALIFYING_INCOME = 25_000
QUALIFYING_INSTALMENT = 12_500
MAX_INCOME, MAX_INSTALMENT = 75_000, 36_500
MIN_INCOME = 13_000


@dataclass(frozen=True)
class Policy:
    """Lookup tables for the credit policy.

    ``names`` has one row per name, with a ``lists`` membership bitmask and a column per numeric list and term.
    ``aliases`` maps each known variant of a lender's ``name`` to its canonical name in ``alias_to``.
    """

    names: DataFrame
    aliases: DataFrame

    @classmethod
    def load(
        cls,
        policy_lists: DataFrame | None = None,
        policy_sheet: DataFrame | None = None,
    ) -> "Policy":
        """Build and materialise the lookup tables from the policy lists, the policy sheet or both."""
        sources = [
            (policy_lists, _select_list_entries),
            (policy_sheet, _unpivot_term_entries),
        ]
        entries_df = union_all(
            *(to_entries(df) for df, to_entries in sources if df is not None)
        )

        def last_value_expr(value_col: str, term: str) -> Sql:
            return f"max_by({value_col}, row_seq) FILTER (WHERE term = {literal(term)})"

        bit_mask_expr = map_lookup(
            "term", {name: _list_bit_mask(name) for name in MEMBERSHIP_LISTS}, "BIGINT"
        )
        names_df = aggregate(
            entries_df.filter("term <> 'alias_to'"),
            ["term_key AS name"],
            lists=f"bit_or({bit_mask_expr})",
            **{
                term: last_value_expr("number_value", term)
                for term in (*NUMERIC_LISTS, *NUMBER_TERMS)
            },
            **{term: last_value_expr("text_value", term) for term in TEXT_TERMS},
        )
        alias_entries_df = entries_df.filter("term = 'alias_to'")
        aliases_df = aggregate(
            alias_entries_df,
            ["term_key AS name"],
            alias_to="max_by(text_value, row_seq)",
        )
        if policy_sheet is None:
            return cls(materialise(names_df), aliases_df)
        return cls(
            *run_concurrently(
                names_df.sparkSession,
                *(partial(materialise, df) for df in (names_df, aliases_df)),
            )
        )

    def consult(self, df: DataFrame, column: str, *terms: str) -> DataFrame:
        """Left join the policy lookup table on ``column`` so that :func:`is_on_list` can test its values.

        Each of ``terms`` is added as ``policy_<term>``, which is null where the policy defines no value.
        """
        source_by_alias = {f"{column}_lists": "lists"} | {
            f"policy_{term}": term for term in terms
        }
        select_exprs = [
            f"{source} AS {alias}"
            for alias, source in source_by_alias.items()
            if alias not in df.columns
        ]
        if not select_exprs:
            return df
        lookup_df = self.names.selectExpr("name AS _consulted", *select_exprs)
        return df.join(lookup_df, F.expr(f"{column} = _consulted"), "left").drop(
            "_consulted"
        )

    def with_lender(self, df: DataFrame, institution: Sql) -> DataFrame:
        """Add the canonical ``lender`` for a reported name. Aliases are applied once, not transitively."""
        aliases_df = self.aliases.toDF("_variant", "policy_alias_to")
        result_df = derive_columns(df, bare_name=trim_whitespace(institution))
        result_df = result_df.join(
            aliases_df, F.expr("bare_name = _variant"), "left"
        ).drop("_variant")
        return derive_columns(result_df, lender="coalesce(policy_alias_to, bare_name)")


def is_on_list(list_name: str, column: str) -> Sql:
    """Return a list membership predicate for a column looked up with :meth:`Policy.consult`.

    The predicate is never null. A list that the policy data does not define is treated as empty.
    """
    return null_as_false(f"({column}_lists & {_list_bit_mask(list_name)}) <> 0")


def _list_bit_mask(list_name: str) -> int:
    return 1 << MEMBERSHIP_LISTS.index(list_name)


def get_policy_terms(policy_sheet: DataFrame) -> DataFrame:
    """Return the effective value for each term and key, which is the last one in the policy sheet."""
    entries_df = _unpivot_term_entries(policy_sheet)
    return last_per_key(
        entries_df, ["term", "term_key"], ["text_value", "number_value"]
    )


def _select_list_entries(policy_lists: DataFrame) -> DataFrame:
    return policy_lists.filter(
        is_in("list_name", [*MEMBERSHIP_LISTS, *NUMERIC_LISTS])
    ).selectExpr(
        "0L AS row_seq",
        "list_name AS term",
        "entry AS term_key",
        "string(NULL) AS text_value",
        "figure AS number_value",
    )


def _unpivot_term_entries(policy_sheet: DataFrame) -> DataFrame:
    """Unpivot the policy sheet's column groups into one row per populated key-value pair."""
    dash_as_zero = "replace(proposed_emi, '-', '0')"
    unpivoted_df = policy_sheet.selectExpr(
        "row_seq",
        f"""stack(5,
            'proposed_emi', product_list, proposed_emi IS NULL, NULL, {parse_number(dash_as_zero)},
            'loan_kind', loan_name, loan_kind IS NULL, loan_kind, NULL,
            'default_rate', loan_name, default_rate IS NULL, NULL, {parse_number("default_rate")},
            'default_tenure', loan_name, default_tenure IS NULL, NULL, default_tenure,
            'alias_to', nullif({trim_whitespace("alias_from")}, ''), alias_to IS NULL,
                {trim_whitespace("alias_to")}, NULL
        ) AS (term, term_key, is_blank, text_value, number_value)""",
    )
    return unpivoted_df.filter("term_key IS NOT NULL AND NOT is_blank").drop("is_blank")
