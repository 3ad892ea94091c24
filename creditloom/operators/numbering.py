"""Consecutive row numbering by a unique integer key, without a single-partition sort.

Rows are bucketed into blocks by the high bits of their key. A row's number is its position within its
block plus the row count of all earlier blocks, computed as a hierarchical prefix sum with bounded fan-out.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    join_lookup,
)
from creditloom.session import get_shuffle_partitions

FAN_OUT_BITS = 18
BLOCKS_PER_PARTITION = 8
MIN_PARTITION_ROWS = 1_000
MAX_BROADCAST_BLOCKS = 500_000


def compute_block_offsets(
    block_counts: DataFrame, keys: Sequence[str], block_id_bits: int
) -> DataFrame:
    """Compute ``rows_before``, the exclusive prefix sum of ``n`` per key in ``block`` order.

    Block IDs must be non-negative and less than ``2 ** block_id_bits``.
    """
    parent_id = f"shiftright(block, {FAN_OUT_BITS})"
    local_offset = (
        f"sum(n) OVER (PARTITION BY {', '.join([*keys, parent_id])} ORDER BY block) - n"
    )
    if block_id_bits <= FAN_OUT_BITS:
        return block_counts.selectExpr(*keys, "block", f"{local_offset} AS rows_before")

    parent_counts = aggregate(
        block_counts, [*keys, f"{parent_id} AS block"], n="sum(n)"
    )
    parent_offsets = compute_block_offsets(
        parent_counts, keys, block_id_bits - FAN_OUT_BITS
    ).selectExpr(*keys, "block AS parent", "rows_before AS before_parent")
    blocks = block_counts.selectExpr(
        *keys, "block", f"{parent_id} AS parent", f"{local_offset} AS in_parent"
    )
    return join_lookup(
        blocks, parent_offsets, [*keys, "parent"], nulls_match=keys
    ).selectExpr(*keys, "block", "before_parent + in_parent AS rows_before")


def with_serial_numbers(df: DataFrame, key: str) -> DataFrame:
    """Prepend a consecutive, 1-based ``serial_no`` column in ascending ``key`` order.

    The output partitions, and any files written from them, are evenly sized and ordered by ``serial_no``.
    """
    min_key, max_key, row_count = df.selectExpr(
        f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)", "greatest(count(*), 1)"
    ).first()
    n_partitions = min(
        get_shuffle_partitions(df.sparkSession),
        math.ceil(row_count / MIN_PARTITION_ROWS),
    )
    rows_per_partition = math.ceil(row_count / n_partitions)
    shift = max((rows_per_partition // BLOCKS_PER_PARTITION).bit_length() - 1, 1)
    max_block_id = (max_key >> shift) - (min_key >> shift)

    bucketed = derive_columns(
        df, block=f"shiftright({key}, {shift}) - ({min_key >> shift})"
    )
    offsets = compute_block_offsets(
        aggregate(bucketed, ["block"], n="count(*)"), [], max_block_id.bit_length()
    )
    offsets = derive_columns(
        offsets, part=f"CAST(rows_before DIV {rows_per_partition} AS INT)"
    )
    if max_block_id < MAX_BROADCAST_BLOCKS:
        offsets = F.broadcast(offsets)
    row_number = f"row_number() OVER (PARTITION BY part, block ORDER BY {key})"
    return (
        bucketed.join(offsets, "block")
        .repartitionById(n_partitions, "part")
        .selectExpr(f"rows_before + {row_number} AS serial_no", *df.columns)
        .sortWithinPartitions("serial_no")
    )


def renumber_consecutively(df: DataFrame, column: str) -> DataFrame:
    """Renumber a stored ``monotonically_increasing_id`` as 0, 1, ..., regardless of partition boundaries."""
    partition_id = f"int(shiftright({column}, 33))"
    row_index = f"{column} % {1 << 33}"
    sizes = dict(aggregate(df, [partition_id], n="count(*)").collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return replace_columns(
        df,
        **{
            column: f"array({', '.join(map(str, offsets))})[{partition_id}] + {row_index}"
        },
    )
