"""General-purpose DataFrame operations that tolerate key skew."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import Sql


def _alias_expressions(columns: dict[str, Sql]) -> list[Sql]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def derive_columns(rows: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add columns. Each may reference earlier ones in the same call, which are still evaluated only once."""
    return rows.selectExpr("*", *_alias_expressions(columns))


def add_optimiser_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Force computed columns to be evaluated at this point in the plan, without changing any rows.

    Long chains of rules need this for two reasons. Predicate pushdown inlines each rule into the
    next, so a filter on their result grows exponentially. Whole-stage code generation also fuses
    the chain into one method that is too large for the JVM to compile. A single-row generator
    blocks the pushdown and starts a new method within the same stage.
    """
    column_list = ", ".join(columns)
    return rows.selectExpr(
        f"* EXCEPT ({column_list})", f"stack(1, {column_list}) AS ({column_list})"
    )


def replace_columns(rows: DataFrame, /, **columns: Sql) -> DataFrame:
    """Replace columns, evaluating every expression against the original values."""
    return rows.selectExpr(
        f"* EXCEPT ({', '.join(columns)})", *_alias_expressions(columns)
    )


def aggregate(rows: DataFrame, keys: Sequence[Sql], /, **measures: Sql) -> DataFrame:
    """Group by ``keys``, which may be aliased expressions, and compute the named measures."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[Sql], columns: Sequence[str], order: Sql = "row_seq"
) -> DataFrame:
    """Return ``columns`` from each key's first row by ``order``, including nulls. ``order`` must have no ties.

    Map-side partial aggregation reduces each key to one row per task before the shuffle.
    """
    return aggregate(
        rows, keys, **{name: f"min_by({name}, {order})" for name in columns}
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[Sql], columns: Sequence[str], order: Sql = "row_seq"
) -> DataFrame:
    """Return ``columns`` from each key's last row by ``order``. See :func:`first_per_key`."""
    return aggregate(
        rows, keys, **{name: f"max_by({name}, {order})" for name in columns}
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: Collection[str] = (),
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not the case for a table just grouped by the join key. Null-safe equality requires a
    different partitioning, forcing a separate shuffle of the lookup table so that hot keys are split.
    Null keys still do not match, unless the key is listed in ``nulls_match``.
    """
    lookup_keys = {key: f"_lookup_{key}" for key in keys}
    equality_checks = [f"{key} <=> {lookup_keys[key]}" for key in keys]
    not_null_checks = [
        f"{lookup_keys[key]} IS NOT NULL" for key in keys if key not in nulls_match
    ]
    condition = F.expr(" AND ".join(equality_checks + not_null_checks))
    return rows.join(lookup_df.withColumnsRenamed(lookup_keys), condition, how).drop(
        *lookup_keys.values()
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with the rows of ``updates_df`` added, replacing rows that have the same key."""
    return union_all(target_df.join(updates_df, list(keys), "left_anti"), updates_df)


def deduplicate_columns(rows: DataFrame) -> DataFrame:
    """Drop duplicate columns, keeping the first of each name. Names are case-insensitive, as in Spark."""
    names = rows.columns
    first_positions = {}
    for position, name in enumerate(names):
        first_positions.setdefault(name.lower(), position)
    if len(first_positions) == len(names):
        return rows
    indexed = rows.toDF(*(f"_{position}" for position in range(len(names))))
    deduplicated = indexed.select(
        *(f"_{position}" for position in first_positions.values())
    )
    return deduplicated.toDF(
        *(names[position] for position in first_positions.values())
    )
