"""Minimum-cost edit scripts that make a conversation's role initials match ``(s?(ua)+)?``.

The grammar has at most one string of each length. Turns are therefore aligned by Wagner-Fischer against the
string of every feasible length, each DP table is restricted to the Ukkonen band allowed by the best cost so
far, and the backtraced audit strings (one letter per edit) are compared to break ties.

To stay linear in the number of turns, a conversation is aligned in chunks. Each chunk is aligned from every
possible start state of the grammar, and chunks are then composed by matching end state to start state.
A chunk's audit ends with the edit of its last turn, so no audit is a prefix of another, and the minimal
composition consists of minimal parts. Composition therefore gives exactly the same cost and audit as a single
full alignment. For the same reason, long segments can be composed from summaries that replace each audit
with its rank.

Turns are encoded as a *shape* string with one letter per turn: ``s``, ``u``, ``a`` or ``o`` for any other
initial, in upper case if the turn is truncated, or :data:`FORCED_DELETE` if it must be deleted.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import batched
from typing import NamedTuple

REROLE_COST = 3
DELETE_COST = 4
INSERT_COST = 3
TRUNCATION_COST = 3
FORCED_DELETE = "-"
TURNS_PER_CHUNK = 16

# The grammar state is the last role initial emitted, or empty at the start.
START_STATE = ""
_STATES = (START_STATE, "s", "u", "a")
# The role initials that must be appended if a conversation ends in each state.
_CLOSING_ROLES = {START_STATE: "", "s": "ua", "u": "a", "a": ""}


class Script(NamedTuple):
    """An edit script, ordered by cost and then by audit. The cost excludes forced deletions.

    ``initials`` holds the role initial that each edit emits, or :data:`FORCED_DELETE` for a deletion.
    """

    cost: int
    audit: str
    initials: str

    def then(self, other: "Script") -> "Script":
        """Concatenate this script with ``other``."""
        return Script(
            self.cost + other.cost,
            self.audit + other.audit,
            self.initials + other.initials,
        )


class ScriptSummary(NamedTuple):
    """A compact summary of a script. Among scripts with the same start state, ``rank`` preserves audit order."""

    cost: int
    rank: int
    n_steps: int


class SegmentPlan(NamedTuple):
    """A segment's start state, end state and step offset, plus the initials to append if it is the last one."""

    before: str
    after: str
    first_step: int
    closing: str = ""


# The best script for a sequence of turns, or its summary, keyed by (start state, end state).
CandidateScripts = dict[tuple[str, str], Script]
ScriptSummaries = dict[tuple[str, str], ScriptSummary]


def options_for(shape: str) -> CandidateScripts:
    """Return the best script for these turns for each reachable pair of start and end states."""
    chunks = re.findall(
        f"(?:{FORCED_DELETE}*[^{FORCED_DELETE}]){{1,{TURNS_PER_CHUNK}}}{FORCED_DELETE}*|{FORCED_DELETE}+",
        shape,
    )
    candidates = list(map(_get_chunk_candidates, chunks))
    while len(candidates) > 1:
        candidates = [
            reduce(_compose_candidates, pair) for pair in batched(candidates, 2)
        ]
    return candidates[0]


def outlined(options: CandidateScripts) -> ScriptSummaries:
    """Reduce candidate scripts to the summaries that :func:`merged` and :func:`plan_segments` need."""
    audits = sorted(script.audit for script in options.values())
    return {
        states: ScriptSummary(x.cost, audits.index(x.audit), len(x.audit))
        for states, x in options.items()
    }


def merged(parts: Sequence[ScriptSummaries]) -> ScriptSummaries:
    """Merge the summaries of consecutive conversation segments into those of a single segment."""
    paths = {before: _find_best_paths(parts, before) for before in _STATES}
    return {
        (before, after): summary
        for before in paths
        for after, (summary, _) in paths[before].items()
    }


def plan_segments(
    parts: Sequence[ScriptSummaries], parent: SegmentPlan | None = None
) -> list[SegmentPlan]:
    """Split ``parent`` into one plan per consecutive part. Defaults to the conversation's minimum-cost repair."""
    paths = _find_best_paths(parts, parent.before if parent else START_STATE)
    if not parent:
        endings = (
            (summary.cost + INSERT_COST * len(_CLOSING_ROLES[x]), summary.rank, x)
            for x, (summary, _) in paths.items()
        )
        *_, end_state = min(endings)
        parent = SegmentPlan(START_STATE, end_state, 0, _CLOSING_ROLES[end_state])
    (_, backpointer), reversed_plans = paths[parent.after], []
    while backpointer:
        before, after, step_offset, backpointer = backpointer
        reversed_plans.append(
            SegmentPlan(before, after, parent.first_step + step_offset)
        )
    return [
        *reversed(reversed_plans[1:]),
        reversed_plans[0]._replace(closing=parent.closing),
    ]


def _find_best_paths(
    parts: Sequence[ScriptSummaries], start_state: str
) -> dict[str, tuple[ScriptSummary, tuple | None]]:
    """Return the best path to each reachable end state, as a summary and a linked list of backpointers."""
    paths = {start_state: (ScriptSummary(0, 0, 0), None)}
    for summaries in parts:
        best = {}
        for (before, after), summary in summaries.items():
            if before in paths:
                prefix, prev_backpointer = paths[before]
                sort_key = (prefix.cost + summary.cost, prefix.rank, summary.rank)
                if after not in best or sort_key < best[after][0]:
                    backpointer = (before, after, prefix.n_steps, prev_backpointer)
                    best[after] = (
                        sort_key,
                        prefix.n_steps + summary.n_steps,
                        backpointer,
                    )
        states_by_audit = sorted(best, key=lambda state: best[state][0][1:])
        paths = {
            state: (
                ScriptSummary(sort_key[0], states_by_audit.index(state), n_steps),
                backpointer,
            )
            for state, (sort_key, n_steps, backpointer) in best.items()
        }
    return paths


def _compose_candidates(
    first: CandidateScripts, second: CandidateScripts
) -> CandidateScripts:
    composed = {}
    for (before, between), head in first.items():
        for after in _STATES:
            if tail := second.get((between, after)):
                script = head.then(tail)
                composed[before, after] = min(
                    script, composed.get((before, after), script)
                )
    return composed


def _get_chunk_candidates(shape: str) -> CandidateScripts:
    """Align a chunk without its forced deletions, then add each back as early as possible, since D sorts first."""
    candidates = _align_valid_turns(shape.replace(FORCED_DELETE, ""))
    if FORCED_DELETE not in shape:
        return candidates
    n_leading, *deletions_after_turn = map(len, re.split(f"[^{FORCED_DELETE}]", shape))

    def add_forced_deletions(script: Script) -> Script:
        run_lengths = iter(deletions_after_turn)
        counts = [0 if edit == "I" else next(run_lengths) for edit in script.audit]
        audit, initials = (
            marker * n_leading
            + "".join(letter + marker * count for letter, count in zip(letters, counts))
            for letters, marker in (
                (script.audit, "D"),
                (script.initials, FORCED_DELETE),
            )
        )
        return Script(script.cost, audit, initials)

    return {
        states: add_forced_deletions(script) for states, script in candidates.items()
    }


@lru_cache(maxsize=1 << 14)
def _align_valid_turns(turns: str) -> CandidateScripts:
    # Deleting a truncated turn also avoids its truncation penalty, so those are the cheapest to delete.
    n_truncated = sum(map(str.isupper, turns))
    lower_bounds = [
        DELETE_COST * n + TRUNCATION_COST * max(n_truncated - n, 0)
        for n in range(len(turns) + 1)
    ]

    def find_best_script(targets: tuple[str, ...]) -> Script | None:
        best = None
        for target in sorted(targets, key=lambda target: abs(len(target) - len(turns))):
            length_diff, max_cost = len(target) - len(turns), (
                best.cost if best else math.inf
            )
            feasible_deletions = [
                deletions
                for deletions in range(max(-length_diff, 0), len(turns) + 1)
                if lower_bounds[deletions] + INSERT_COST * (deletions + length_diff)
                <= max_cost
            ]
            if feasible_deletions and (
                script := _align(turns, target, feasible_deletions[-1])
            ):
                best = min(script, best or script)
        return best

    targets_by_states = dict(_iter_target_sequences(turns))
    scripts = {
        targets: find_best_script(targets)
        for targets in set(targets_by_states.values())
    }
    return {
        states: scripts[targets]
        for states, targets in targets_by_states.items()
        if scripts[targets]
    }


def _iter_target_sequences(
    turns: str,
) -> Iterator[tuple[tuple[str, str], tuple[str, ...]]]:
    """Yield the feasible grammar strings per pair of start and end states. A turn needs at most one insertion."""
    max_length = 2 * len(turns)
    for before in _STATES:
        continuations = [("au" if before == "u" else "ua") * len(turns)]
        if before == START_STATE and "s" in turns.lower():
            continuations.append("s" + continuations[0])
        prefixes = sorted(
            {
                sequence[:length]
                for sequence in continuations
                for length in range(max_length + 1)
            }
        )
        for after in _STATES:
            yield (before, after), tuple(
                prefix for prefix in prefixes if (prefix[-1:] or before) == after
            )


@lru_cache(maxsize=1 << 8)
def _align(turns: str, target: str, deletions: int) -> Script | None:
    """Run Wagner-Fischer within the band that ``deletions`` allows, returning None if it holds no alignment.

    The DP table holds the cost from each cell to the end, so the backtrace runs forwards and yields the
    lexicographically smallest audit by taking the smallest letter among the cheapest moves. Nothing is
    inserted after the last turn; that is left to the next chunk or to the conversation's closing roles.
    """
    n_rows, n_cols = len(turns), len(target)
    insertions = deletions + n_cols - n_rows
    # A system turn can be kept, but never created by an insertion or a role change.
    padded_target = target + FORCED_DELETE
    initials = turns.lower()
    insert_costs = [
        INSERT_COST if initial in "ua" else math.inf for initial in padded_target
    ]
    rerole_costs = [
        REROLE_COST if initial in "ua" else math.inf for initial in padded_target
    ]

    costs = [[math.inf] * (n_cols + 2) for _ in range(n_rows + 2)]
    costs[n_rows][n_cols] = 0
    for row in reversed(range(n_rows)):
        current_row, next_row, initial = costs[row], costs[row + 1], initials[row]
        penalty = TRUNCATION_COST * turns[row].isupper()
        for col in range(
            min(row + insertions, n_cols), max(row - deletions, 0) - 1, -1
        ):
            current_row[col] = min(
                next_row[col] + DELETE_COST,
                current_row[col + 1] + insert_costs[col],
                next_row[col + 1]
                + penalty
                + (0 if initial == padded_target[col] else rerole_costs[col]),
            )
    if costs[0][0] == math.inf:
        return None

    row, col, audit, emitted = 0, 0, "", ""
    while (row, col) != (n_rows, n_cols):
        if costs[row][col] == costs[row + 1][col] + DELETE_COST:
            edit = "D"
        elif costs[row][col] == costs[row][col + 1] + insert_costs[col]:
            edit = "I"
        else:
            edit = "K" if initials[row] == padded_target[col] else "R"
        audit = audit + edit
        emitted = emitted + (FORCED_DELETE if edit == "D" else padded_target[col])
        row = row + (edit != "I")
        col = col + (edit != "D")
    return Script(costs[0][0], audit, emitted)
