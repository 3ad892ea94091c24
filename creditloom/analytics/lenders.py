"""Account counts, alias resolution and borrower overlap for other microfinance lenders."""

from pyspark.sql import DataFrame

from creditloom.functions.sql import literal
from creditloom.functions.text import trim_whitespace
from creditloom.operators.accounts import IS_MFI
from creditloom.operators.relational import aggregate, derive_columns, join_lookup
from creditloom.policy import Policy
from creditloom.scratch import materialise

LENDERS_PER_BLOCK = 64
# Legal entity suffixes, ignored in name matching because they do not distinguish lenders.
LEGAL_SUFFIXES = ("LTD", "LIMITED", "PVT", "PRIVATE", "LLP", "PLC", "INC")
# A name is treated as a typo of another only if it is at least this many times less frequent.
TYPO_FREQUENCY_RATIO = 20


def count_accounts_by_lender(tradelines: DataFrame) -> DataFrame:
    """Count microfinance accounts per trimmed lender name."""
    raw_name_counts = aggregate(
        tradelines.filter(f"{IS_MFI} AND institution IS NOT NULL"),
        ["institution"],
        n="count(*)",
    )
    return aggregate(
        raw_name_counts,
        [f"{trim_whitespace('institution')} AS lender_name"],
        n_accounts="sum(n)",
    )


def lender_overlap(
    tradelines: DataFrame, policy: Policy, block_size: int = LENDERS_PER_BLOCK
) -> DataFrame:
    """Count the shared leads for each pair of lenders with an active loan to the same lead.

    The output needs every pair of a lead's lenders, so pair generation can be distributed but not avoided.
    Each lead's lenders are hashed into blocks of about ``block_size``, and each pair of blocks forms a
    tile of bounded size. Most leads fit in one tile, and identical tiles are aggregated before exploding.
    """
    is_active = f"{IS_MFI} AND date_closed IS NULL AND current_balance > 0 AND institution IS NOT NULL"
    lead_lenders = policy.with_lender(
        tradelines.filter(is_active), "institution"
    ).select("lead_id", "lender")
    lead_lenders = materialise(lead_lenders.distinct())
    lender_counts = aggregate(lead_lenders, ["lead_id"], lenders="count(*)").filter(
        "lenders > 1"
    )
    block_assignments = derive_columns(
        join_lookup(lead_lenders, lender_counts, ["lead_id"], "inner"),
        blocks=f"ceil(lenders / {block_size})",
        block="pmod(xxhash64(lender), blocks)",
    )
    tiles = aggregate(
        derive_columns(block_assignments, partner="explode(sequence(0, blocks - 1))"),
        ["lead_id", "least(block, partner) AS low", "greatest(block, partner) AS high"],
        these="sort_array(collect_list(lender) FILTER (WHERE block <= partner))",
        those="sort_array(collect_list(lender) FILTER (WHERE block >= partner))",
    )
    pairs = (
        aggregate(tiles, ["low = high AS diagonal", "these", "those"], n="count(*)")
        .selectExpr("*", "explode(these) AS this")
        .selectExpr(
            "this",
            "n",
            "explode(filter(those, that -> this < that OR NOT diagonal)) AS that",
        )
    )
    overlaps = aggregate(
        pairs,
        ["least(this, that) AS lender_a", "greatest(this, that) AS lender_b"],
        shared_leads="sum(n)",
    )
    lead_counts = aggregate(lead_lenders, ["lender"], leads="count(*)")
    for side in "ab":
        overlaps = join_lookup(
            overlaps,
            lead_counts.toDF(f"lender_{side}", f"leads_{side}"),
            [f"lender_{side}"],
        )
    return derive_columns(
        overlaps, overlap="shared_leads / (leads_a + leads_b - shared_leads)"
    )


def resolve_lender_aliases(tradelines: DataFrame, policy: Policy) -> DataFrame:
    """Map each lender name to the root of its alias chain, or to the smallest name in the cycle it enters."""
    roots = resolve_alias_chains(policy.aliases).withColumnRenamed(
        "name", "lender_name"
    )
    return (
        count_accounts_by_lender(tradelines)
        .join(roots, "lender_name", "left")
        .selectExpr(
            "lender_name",
            "coalesce(root_name, lender_name) AS root_name",
            "coalesce(hops, 0) AS hops",
            "coalesce(looped, false) AS looped",
            "n_accounts",
        )
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Return ``root_name``, ``hops`` and ``looped`` for each ``name`` whose ``alias_to`` is a different name.

    The first traversal detects cycles and the smallest name in each. Removing the outgoing edges of
    those names breaks every cycle, so the second traversal can count the hops to each root.
    """
    aliases = aliases.filter("name <> alias_to")
    paths = _traverse_aliases(aliases)
    cycle_nodes = paths.join(paths.selectExpr("reached AS name").distinct(), "name")
    cycle_roots = materialise(cycle_nodes.selectExpr("smallest AS name").distinct())
    resolved = _traverse_aliases(aliases.join(cycle_roots, "name", "left_anti")).select(
        "name", "reached", "hops"
    )
    resolved = resolved.union(
        cycle_roots.selectExpr("name", "name AS reached", "0L AS hops")
    )
    return join_lookup(
        resolved,
        cycle_roots.selectExpr("name AS reached", "true AS looped"),
        ["reached"],
    ).selectExpr(
        "name",
        "reached AS root_name",
        "int(hops) AS hops",
        "looped IS NOT NULL AS looped",
    )


def _traverse_aliases(aliases: DataFrame) -> DataFrame:
    """Follow all alias chains by pointer doubling until every path has terminated or completed a cycle.

    A path is active while its ``reached`` name has an alias. If no path terminates in an iteration, all
    active paths are in a cycle or lead into one, and neither the cycle nor the chain leading into it
    can be longer than the number of active paths.
    """
    paths = aliases.selectExpr(
        "name", "alias_to AS reached", "name AS smallest", "1L AS hops"
    )
    path_length, active_count = 1, None
    while True:
        joined = join_lookup(
            paths,
            paths.toDF("reached", "further", "next_smallest", "next_hops"),
            ["reached"],
        )
        extended_paths = materialise(
            joined.selectExpr(
                "name",
                "coalesce(further, reached) AS reached",
                "least(smallest, next_smallest) AS smallest",
                "hops + coalesce(next_hops, 0) AS hops",
                "further IS NOT NULL AS was_open",
            )
        )
        paths = extended_paths.drop("was_open")
        previous_active_count = active_count
        active_count = extended_paths.filter("was_open").count()
        if not active_count or (
            active_count == previous_active_count and path_length >= active_count
        ):
            return paths
        path_length *= 2


def suggest_aliases(tradelines: DataFrame, policy: Policy) -> DataFrame:
    """Suggest new rows for the alias table, each with supporting evidence.

    Names that match after normalising case, punctuation and legal suffixes are treated as one lender.
    Its canonical name is one from the alias table if possible, otherwise the most frequent. A much rarer
    name that differs by one typo is matched to the same lender. Typos are found by joining on
    single-character deletions of each name, which avoids pairwise comparison.

    Aliases are not applied transitively, so ``alias_to`` is the lender that ``resembles`` resolves to.
    ``similarity`` is the normalised Levenshtein similarity; a one-typo match is weak evidence for a short name.
    """
    normalised_name = "replace(upper(lender_name), '&', ' AND ')"
    strip_pattern = literal(
        rf"\b(?:{'|'.join(LEGAL_SUFFIXES)})\b|[^\p{{L}}\p{{M}}\p{{N}}]"
    )
    alias_targets = policy.aliases.selectExpr(
        "alias_to AS lender", "true AS is_target"
    ).distinct()
    names = derive_columns(
        join_lookup(
            policy.with_lender(count_accounts_by_lender(tradelines), "lender_name"),
            alias_targets,
            ["lender"],
        ),
        core=f"regexp_replace({normalised_name}, {strip_pattern}, '')",
    )
    names = materialise(names.filter("core <> ''"))
    name_groups = aggregate(
        names,
        ["core"],
        standard="""max_by(struct(lender_name, lender, core),
            struct(is_target, lender_name = lender, n_accounts, lender_name))""",
        family_accounts="sum(n_accounts)",
    )
    deletion_variants = derive_columns(
        name_groups,
        stub="""explode(transform(sequence(1, length(core) + 1),
            place -> overlay(core PLACING '' FROM place FOR 1)))""",
    )
    top_group_by_variant = aggregate(
        deletion_variants, ["stub"], nearby="max(struct(family_accounts, standard))"
    )
    typo_matches = aggregate(
        join_lookup(deletion_variants, top_group_by_variant, ["stub"]).filter(
            f"nearby.family_accounts >= {TYPO_FREQUENCY_RATIO} * family_accounts"
        ),
        ["core"],
        meant="max(nearby)",
    )
    unmapped_names = names.filter("policy_alias_to IS NULL")
    matches = derive_columns(
        join_lookup(
            unmapped_names, name_groups.join(typo_matches, "core", "left"), ["core"]
        ),
        best="coalesce(meant.standard, standard)",
    )
    return matches.filter("lender_name <> best.lender").selectExpr(
        "lender_name AS alias_from",
        "best.lender AS alias_to",
        "best.lender_name AS resembles",
        """CASE
            WHEN meant IS NOT NULL THEN 'spelling'
            WHEN upper(lender_name) = upper(best.lender_name) THEN 'case'
            ELSE 'wording' END AS differs_in""",
        "1 - levenshtein(core, best.core) / greatest(length(core), length(best.core)) AS similarity",
        "n_accounts",
        "coalesce(meant.family_accounts, family_accounts) AS lender_accounts",
    )
