"""Bin packing of work units into tasks by weight."""

import math

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import Sql
from creditloom.operators.relational import derive_columns
from creditloom.session import get_shuffle_partitions

# Approximate size of each lane (hash bucket). Lanes are packed independently to avoid a global sort.
UNITS_PER_LANE = 200_000


def estimate_task_count(spark: SparkSession, weight: int, least_per_task: int) -> int:
    """Estimate the task count: one per shuffle partition, or fewer if the tasks would be too small."""
    return max(
        min(get_shuffle_partitions(spark), math.ceil(weight / least_per_task)), 1
    )


def pack_into_tasks(
    units: DataFrame,
    id_columns: Sql,
    n_units: int,
    total_weight: int,
    most_per_task: int,
    least_per_task: int = 1,
) -> tuple[DataFrame, int]:
    """Assign each unit a ``task`` by its positive ``weight``, and return the units and the task count.

    The target weight per task is an even split of the total, capped at ``most_per_task``. Units are sorted
    by descending weight and split where the running total reaches a multiple of the target. A unit at or
    above the target therefore gets its own task, and every other task holds less than twice the target.
    ``id_columns`` lists the columns that uniquely identify a unit.
    """
    mean_weight = math.ceil(
        total_weight
        / estimate_task_count(units.sparkSession, total_weight, least_per_task)
    )
    target_weight = max(min(mean_weight, most_per_task), 1)
    n_lanes = n_units // UNITS_PER_LANE + 1
    capped_weight = f"least(weight, {target_weight})"
    offset = f"sum({capped_weight}) OVER (PARTITION BY lane ORDER BY weight DESC, {id_columns}) - {capped_weight}"
    bucketed = derive_columns(units, lane=f"pmod(xxhash64({id_columns}), {n_lanes})")
    packed = derive_columns(
        bucketed, task=f"int(({offset}) DIV {target_weight} * {n_lanes} + lane)"
    ).drop("lane")
    return packed, max(min(n_units, math.ceil(total_weight / target_weight)), 1)
