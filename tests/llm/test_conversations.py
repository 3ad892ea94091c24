"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import batched, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import turn_alignment
from creditloom.llm.conversations import (
    repair_conversations,
    get_repaired_turns,
    summarise_repairs,
)
from tests import builders
from tests.llm import corpora

ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def reference_edits(role_codes: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Return the minimum edit cost and its edit script, as a shortest path through the role automaton.

    Unlike the production code, this uses no target lengths, banding or chunking.
    """
    suffix_best = {"": (0, ""), "a": (0, ""), "u": (3, "I"), "s": (6, "II")}
    for role_code, fault in zip(reversed(role_codes), reversed(faults)):
        best = {}
        for state, next_states in ROLE_TRANSITIONS.items():
            moves, penalty = [(4, "D", state)], 3 * (fault == "truncated")
            for next_state in next_states if fault in (None, "truncated") else ():
                moves += [(penalty, "K", next_state)] * (role_code == next_state)
                moves += [(penalty + 3, "R", next_state)] * (next_state != "s")
            best[state] = min(
                (cost + suffix_best[dst][0], edit + suffix_best[dst][1])
                for cost, edit, dst in moves
            )
        for state in 3 * list(ROLE_TRANSITIONS):
            cost, edit_script = best[ROLE_TRANSITIONS[state][-1]]
            best[state] = min(best[state], (cost + 3, "I" + edit_script))
        suffix_best = best
    return suffix_best[""]


def reference_summary(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((name for name, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    role_codes = [role[:1] for _, role, _ in rows]
    cost, edit_script = reference_edits(role_codes, faults)

    length = len(edit_script.replace("D", ""))
    row_iter = iter(rows)
    lines = []
    target_roles = "s" * (length % 2) + "ua" * (length // 2)
    for edit in edit_script:
        _, role, text = (None, None, "") if edit == "I" else next(row_iter)
        if edit != "D":
            lines.append(
                f"{role if edit == 'K' else ROLES[target_roles[len(lines)]]}:{text}"
            )
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)),
        cost,
        edit_script,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def reference_summaries(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: reference_summary(turns) for conv_id, turns in conversations.items()
    }


def create_turns_df(spark, rows: list[tuple]):
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def collect_summaries(edits_df) -> dict:
    return {row[0]: tuple(row[1:]) for row in summarise_repairs(edits_df).collect()}


def assert_alignment_matches_reference(chunks: list[str]) -> None:
    pattern = "".join(chunks)
    options = list(map(turn_alignment.options_for, chunks))
    outlines = list(map(turn_alignment.outlined, options))
    segments = turn_alignment.plan_segments(outlines)
    scripts = [opts[seg[:2]] for opts, seg in zip(options, segments)]
    n_trailing_inserts = len(segments[-1].closing)
    faults = [
        "blank" if turn == "-" else "truncated" if turn.isupper() else None
        for turn in pattern
    ]
    cost = (
        sum(script.cost for script in scripts)
        + 4 * pattern.count("-")
        + 3 * n_trailing_inserts
    )
    edit_script = "".join(script.audit for script in scripts) + "I" * n_trailing_inserts
    assert (cost, edit_script) == reference_edits(list(pattern.lower()), faults)

    pairs = list(batched(outlines, 2))
    parents = turn_alignment.plan_segments(list(map(turn_alignment.merged, pairs)))
    assert [
        seg
        for pair, parent in zip(pairs, parents)
        for seg in turn_alignment.plan_segments(pair, parent)
    ] == segments


def test_alignment_matches_reference_for_all_short_patterns():
    for length in range(1, 5):
        for pattern in product("suaoSUA-", repeat=length):
            assert_alignment_matches_reference(["".join(pattern)])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("suuuaaaoSUAO--", min_size=1, max_size=40), min_size=1, max_size=4)
)
def test_chunked_alignment_is_globally_optimal(chunks):
    assert_alignment_matches_reference(chunks)


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello to you"),
        (1, 5, "tool", " \n"),
        (1, 6, "user", "Thanks! "),
        (1, 7, "assistant", "Welcome."),
        (1, 8, "user", "Bye."),
    ]
    edits_df = repair_conversations(create_turns_df(spark, rows))
    assert collect_summaries(edits_df)[1][:-1] == (2, 1, 2, 1, 5, 21, "KKDDRDKKKI")
    assert sorted(map(tuple, get_repaired_turns(edits_df).collect())) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 3, "assistant", "Hello to you"),
        (1, 5, "user", "Thanks! "),
        (1, 6, "assistant", "Welcome."),
        (1, 7, "user", "Bye."),
        (1, 8, "assistant", ""),
    ]


@pytest.mark.parametrize("stretch_bits", [1, 8])
def test_edge_case_turns_match_reference(spark, stretch_bits):
    rng = random.Random(1)
    roles = [*4 * ["user", "assistant"], "system", "admin", "User", "🙂", "", None]
    texts = [
        *(f"Turn {n}." for n in range(12)),
        "Why?\n",
        "cut",
        "no. ",
        " ",
        *corpora.EDGE_CASE_TEXTS[:-1],
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, 12)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(300)]
        for _ in range(rng.randint(1, 12))
    ]
    rows += [
        *rows[::9],
        *rows[::18],
        (-1, 2**62, "user", "w" * 2_000_000),
        (-1, 0, "user", "First."),
    ]
    turns_df = corpora.with_conflicting_columns(
        create_turns_df(spark, rows)
    ).selectExpr("*", "1 AS stretch", "2 AS edit")
    assert collect_summaries(
        repair_conversations(turns_df, stretch_bits=stretch_bits)
    ) == reference_summaries(rows)


@pytest.mark.parametrize("fan_in_bits", [2, 10])
def test_long_conversation_is_distributed_across_partitions(spark, fan_in_bits):
    rng = random.Random(2)
    rows = [
        (
            7,
            turn,
            "user" if turn % 2 or rng.random() < 0.1 else "assistant",
            f"{turn}{rng.choice('....!?x')}",
        )
        for turn in range(4_000)
        if rng.random() < 0.95
    ]
    rows += 3_000 * [(7, 50, "user", "Again.")]
    with builders.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        edits_df = repair_conversations(
            create_turns_df(spark, rows), stretch_bits=6, fan_in_bits=fan_in_bits
        )
        partition_sizes = Counter(
            pid for (pid,) in edits_df.selectExpr("spark_partition_id()").collect()
        )
        assert collect_summaries(edits_df) == reference_summaries(rows)
    assert max(partition_sizes.values()) < 4_000 / 3


def test_duplicate_and_null_turn_numbers_are_distributed_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "system"]),
            f"{n}{rng.choice('....!?x')}",
        )
        for conv_id, turn, size in [
            (7, None, 3_000),
            (7, 5, 700),
            (7, 900, 3),
            (None, 0, 300),
            (8, 1, 2),
        ]
        for n in rng.choices(range(5_000), k=size)
    ]
    with builders.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        edits_df = repair_conversations(
            create_turns_df(spark, rows), stretch_bits=5, fan_in_bits=4
        )
        partition_sizes = Counter(
            pid for (pid,) in edits_df.selectExpr("spark_partition_id()").collect()
        )
        assert collect_summaries(edits_df) == reference_summaries(rows)
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_empty_input_returns_no_summaries(spark):
    assert collect_summaries(repair_conversations(create_turns_df(spark, []))) == {}
