"""Tests for the generic relational operators, checked against plain Python results."""

import random
import statistics
from collections import Counter

import pyarrow as pa
import pytest

from creditloom.operators.components import connected_components
from creditloom.operators.numbering import with_serial_numbers
from creditloom.operators.relational import (
    derive_columns,
    first_per_key,
    last_per_key,
    join_lookup,
    add_optimiser_barrier,
    upsert,
    deduplicate_columns,
)
from creditloom.operators.statistics import exact_median
from tests.builders import collect_by_key


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_first_and_last_per_key_select_whole_rows(spark):
    df = table(
        spark, k=[1, 1, 1], row_seq=[5, 9, 2], a=["mid", None, "low"], b=[1, 2, None]
    )
    assert collect_by_key(first_per_key(df, ["k"], ["a", "b"]), "k", "a", "b") == {
        1: ("low", None)
    }
    assert collect_by_key(last_per_key(df, ["k"], ["a", "b"]), "k", "a", "b") == {
        1: (None, 2)
    }


def test_join_lookup_is_null_safe_only_when_requested(spark):
    df = table(spark, id=[1, 2, 3], k=[1, None, 4])
    lookup_df = table(spark, k=[1, None], v=["a", "b"])
    assert collect_by_key(join_lookup(df, lookup_df, ["k"]), "id", "v") == {
        1: "a",
        2: None,
        3: None,
    }
    assert collect_by_key(
        join_lookup(df, lookup_df, ["k"], "inner", ["k"]), "id", "v"
    ) == {1: "a", 2: "b"}


def test_optimiser_barrier_preserves_rows_and_nulls(spark):
    doubled_df = derive_columns(table(spark, id=[1, 2], x=[3, None]), y="2 * x")
    assert collect_by_key(add_optimiser_barrier(doubled_df, "y"), "id", "x", "y") == {
        1: (3, 6),
        2: (None, None),
    }


def test_upsert_replaces_whole_rows(spark):
    merged_df = upsert(
        table(spark, k=[1, 2], a=[1, 2]), table(spark, k=[2, 3], b=[8, 9]), ["k"]
    )
    assert collect_by_key(merged_df, "k", "a", "b") == {
        1: (1, None),
        2: (None, 8),
        3: (None, 9),
    }


def test_deduplicate_columns_keeps_first_occurrence(spark):
    deduplicated_df = deduplicate_columns(
        spark.sql("SELECT 1 AS a, 2 AS b, 3 AS A, 4 AS b")
    )
    assert deduplicated_df.first().asDict() == {"a": 1, "b": 2}


@pytest.mark.parametrize(
    "keys",
    [
        [42],
        list(range(-3_000, 6_000, 2)),
        [-(2**63), *range(5_000), *range(2**40, 2**41, 2**29), 2**63 - 1],
    ],
    ids=["one row", "dense", "huge gaps"],
)
def test_serial_numbers_are_consecutive_and_ordered(spark, keys):
    shuffled_keys = random.Random(1).sample(keys, len(keys))
    numbered_df = with_serial_numbers(table(spark, k=shuffled_keys), "k")
    rows = numbered_df.selectExpr(
        "serial_no", "k", "spark_partition_id() AS part"
    ).collect()
    assert [(row.serial_no, row.k) for row in rows] == list(enumerate(keys, start=1))
    assert max(Counter(row.part for row in rows).values()) <= 1_200


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        "one": [5.0],
        "far apart": [1.0, 1e9],
        "all equal": [7.5] * 6,
        "close": [1_000 + rng.random() for _ in range(400)],
        "ties": [float(rng.randrange(1, 9)) for _ in range(301)],
    }
    counts = Counter(
        (name, value) for name, values in groups.items() for value in values
    )
    names, values = zip(*counts)
    medians_df = exact_median(
        table(spark, k=names, v=values, n=list(counts.values())), "k", "v", "m"
    )
    assert collect_by_key(medians_df, "k", "m") == {
        name: statistics.median(v) for name, v in groups.items()
    }


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = range(1_000, 3_000)
    star = range(100, 160)
    cycle = range(-3, 0)
    edges = [
        *zip(chain, chain[1:]),
        *((159, node) for node in star),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    src, dst = zip(*edges, (1_001, 1_000), (999, 999))
    labels = collect_by_key(
        connected_components(table(spark, a=src, b=dst)), "node", "component"
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == set(map(frozenset, [chain, star, cycle]))
