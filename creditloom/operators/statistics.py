"""Exact order statistics for groups of any size."""

from pyspark.sql import DataFrame

from creditloom.operators.relational import aggregate, derive_columns, join_lookup

BUCKETS_PER_DOUBLING = 256


def exact_median(
    counts_df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of a positive column per key, averaging the middle two for an even count.

    ``counts_df`` has one row per key and value, with its frequency in ``n``. Spark's built-in median
    collects all of a group's values in one task. To avoid that, a logarithmic histogram locates the
    buckets that contain the median, and only the values in those buckets are sorted.
    """
    bucketed_df = derive_columns(
        counts_df, bucket=f"floor(log2({value_col}) * {BUCKETS_PER_DOUBLING})"
    )
    median_buckets_df = derive_columns(
        aggregate(bucketed_df, [key_col, "bucket"], in_bucket="sum(n)"),
        below=f"sum(in_bucket) OVER (PARTITION BY {key_col} ORDER BY bucket) - in_bucket",
        half=f"sum(in_bucket) OVER (PARTITION BY {key_col}) / 2",
    ).filter("below <= half AND half <= below + in_bucket")
    middle_values_df = derive_columns(
        join_lookup(
            bucketed_df,
            median_buckets_df,
            [key_col, "bucket"],
            "inner",
            nulls_match=[key_col],
        ),
        up_to=f"below + sum(n) OVER (PARTITION BY {key_col}, bucket ORDER BY {value_col})",
    ).filter("up_to - n <= half AND half <= up_to")
    return aggregate(
        middle_values_df,
        [key_col],
        **{output_col: f"(min({value_col}) + max({value_col})) / 2"},
    )
