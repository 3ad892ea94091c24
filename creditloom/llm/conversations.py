"""Repair conversation structure: an optional system turn, then alternating user and assistant turns.

Each conversation is split into segments of bounded length, so long ones are aligned and rewritten across
many tasks. Each segment has a candidate edit script for every pair of grammar states. Compact summaries of
these scripts are merged up a tree with bounded fan-in. The root selects the minimum-cost path, and each
level splits its plan among its children. See :mod:`creditloom.llm.turn_alignment` for the alignment algorithm.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from hashlib import sha256
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.functions.sql import Sql
from creditloom.llm import turn_alignment as alignment
from creditloom.llm.columns import named, text_of
from creditloom.observing import measured
from creditloom.operators.numbering import renumber_consecutively
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    join_lookup,
    union_all,
)
from creditloom.scratch import materialise
from creditloom.session import configure_session
from creditloom.shipping import ship_library

FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

_WHITE_SPACE = " \t\n\v\f\r"
_SEGMENT_KEY = ("conversation", "stretch")
_MESSAGE_KEY = ["conversation", "digest", "second_digest"]
_SORT_COLUMNS = ("turn", "role", "text", "is_copy")
# A span of turn numbers is skewed if it averages more than this many rows per turn number.
_MAX_ROWS_PER_TURN_NUMBER = 4
_CANDIDATES_TYPE = pa.struct({"outlines": pa.string(), "scripts": pa.string()})
_SEGMENT_PLANS_TYPE = pa.list_(
    pa.struct(
        zip(
            alignment.SegmentPlan._fields,
            (pa.string(), pa.string(), pa.int64(), pa.string()),
        )
    )
)
# Matches one turn's steps in a script: preceding insertions, its edit, and any insertions ending the conversation.
_TURN_STEPS_PATTERN = r"(?:I.)*+[DKR].(?:(?:I.)+$)?"
_SUMMARY_SCHEMA = """gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,
    audit string, repaired_sha256 string"""
_SUMMARIES_PER_BATCH = 10_000


def repair_conversations(
    turns: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    stretch_bits: int = 8,
    fan_in_bits: int = 10,
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation's role initials match ``(s?(ua)+)?``.

    A turn's ``fault`` is the first that applies of: blank (only ASCII whitespace), duplicate (same role and
    text as an earlier turn) and truncated (does not end in ``.``, ``!`` or ``?``). Its ``edit`` is K (keep,
    ``cost`` 0), R (switch role, cost 3) or D (delete, cost 4). Blank and duplicate turns are always deleted.
    Retaining a truncated turn costs an extra 3. Edit I inserts an empty user or assistant turn, at cost 3.
    Ties in cost are broken by the lexicographic order of the edit codes.

    The output has one row per edit, with ``conv_id``, ``step`` (zero-based), the input ``turn``, ``role``
    and ``text``, and ``new_role``, which is null for a deletion. Extra copies of an identical row share one
    deletion and are counted in ``n_rows``. :func:`get_repaired_turns` and :func:`summarise_repairs` take
    this output.

    Turns are ordered by turn number (nulls first), then role, then text. A null role or text is treated as
    empty, and null is a valid conversation id. Other columns are dropped, and an empty input produces an
    empty output. A segment covers ``2 ** stretch_bits`` turn numbers, or that many rows where turn numbers
    are skewed, and the merge tree has a fan-in of about ``2 ** fan_in_bits``. Neither setting affects the result.
    """
    ship_library(configure_session(turns.sparkSession))
    normalised = turns.select(
        F.struct(named(id_col).alias("id")),
        named(turn_col).cast("bigint"),
        text_of(role_col),
        text_of(text_col),
    ).toDF("conversation", "turn", "role", "text")
    segmented, parent_exprs = _assign_segments(
        normalised, int(stretch_bits), int(fan_in_bits)
    )
    partition_clause = f"PARTITION BY {', '.join(_SEGMENT_KEY)}"
    position_expr = (
        f"row_number() OVER ({partition_clause} ORDER BY {', '.join(_SORT_COLUMNS)})"
    )
    numbered_turns = derive_columns(
        segmented.repartition(*_SEGMENT_KEY), place=position_expr
    )
    turn_steps_expr = "regexp_extract_all(element_at(steps, place), '..', 0)"
    # Force a sort-merge join. Otherwise Spark might broadcast the turns and rewrite a whole conversation
    # in the task that selected its scripts.
    steps = numbered_turns.join(
        _select_edit_scripts(numbered_turns, parent_exprs).hint("merge"),
        list(_SEGMENT_KEY),
    ).selectExpr("* EXCEPT (steps)", f"posexplode({turn_steps_expr}) AS (nth, code)")
    return derive_columns(steps, edit="left(code, 1)", is_new="edit = 'I'").selectExpr(
        "conversation.id AS conv_id",
        f"first_step + row_number() OVER ({partition_clause} ORDER BY place, nth) - 1 AS step",
        *(f"IF(is_new, NULL, {name}) AS {name}" for name in ("turn", "role", "fault")),
        "IF(is_new, '', text) AS text",
        "IF(is_new, 1, n_rows) AS n_rows",
        "edit",
        """CASE WHEN edit = 'K' THEN role
            WHEN edit <> 'D' THEN IF(right(code, 1) = 'u', 'user', 'assistant') END AS new_role""",
        f"""CASE edit WHEN 'I' THEN {alignment.INSERT_COST} WHEN 'D' THEN {alignment.DELETE_COST} * n_rows
            ELSE IF(edit = 'R', {alignment.REROLE_COST}, 0)
                + IF(fault = 'truncated', {alignment.TRUNCATION_COST}, 0) END AS cost""",
    )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations. Turn numbers are increasing, with gaps where turns were deleted."""
    return edits.where("edit <> 'D'").selectExpr(
        "conv_id", "step AS turn", "new_role AS role", "text"
    )


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """Return one row per conversation with its fault counts and its repair's ``cost``, ``audit`` and digest.

    ``gaps`` counts the missing turn numbers between the minimum and the maximum, and ``illegal`` counts the
    adjacent turns whose role initials are not su, ua or au. Each fault type has a count column.
    ``repaired_sha256`` is the digest of the repaired turns as newline-separated ``role:text`` lines. Hashing
    is sequential, so each conversation streams through a single task, which buffers only its audit string.
    """
    schema = StructType([edits.schema["conv_id"], *StructType.fromDDL(_SUMMARY_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        summaries = (
            (conv_id, *_summarise_edits(conv_edits))
            for conv_id, conv_edits in groupby(rows, lambda row: row[0])
        )
        for summary_batch in batched(summaries, _SUMMARIES_PER_BATCH):
            yield pa.record_batch(list(zip(*summary_batch)), schema=arrow_schema)

    ship_library(edits.sparkSession)
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    select_exprs = (
        "conv_id",
        "turn",
        "role",
        "fault",
        "n_rows",
        "edit",
        "cost",
        "binary(new_role || ':' || text)",
    )
    return (
        sorted_edits.selectExpr(*select_exprs)
        .toDF(*select_exprs[:-1], "line")
        .mapInArrow(summarise_partition, schema)
    )


def _assign_segments(
    df: DataFrame, stretch_bits: int, fan_in_bits: int
) -> tuple[DataFrame, list[Sql]]:
    """Return the turns with ``fault`` and ``stretch`` columns, and the parent key expression for each tree level.

    The segment key ``stretch`` consists of a ``span`` of turn numbers and a ``slice`` within it. Only skewed
    spans have multiple slices: their rows are range-partitioned, sorted and sliced by row number.
    """
    span_expr = f"shiftright(turn, {stretch_bits})"
    is_skewed = f"n > {_MAX_ROWS_PER_TURN_NUMBER << stretch_bits}"
    skewed_spans, span_stats = measured(
        lambda spans: materialise(spans.where(is_skewed)),
        aggregate(df, ["conversation", f"{span_expr} AS span"], n="count(*)"),
        lowest="coalesce(min(span), 0)",
        highest="coalesce(max(span), 0)",
        most_rows=f"coalesce(max(IF({is_skewed}, n, 0)), 0)",
    )
    turns = derive_columns(_flag_faults(df), span=span_expr, slice="0L")
    if span_stats["most_rows"]:
        flagged = join_lookup(
            turns, skewed_spans, ["conversation", "span"], nulls_match=["span"]
        )
        sort_columns = ("conversation", *_SORT_COLUMNS)
        sorted_turns = (
            flagged.where("n IS NOT NULL")
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        numbered = renumber_consecutively(
            materialise(
                replace_columns(sorted_turns, slice="monotonically_increasing_id()")
            ),
            "slice",
        )
        sliced = replace_columns(numbered, slice=f"shiftright(slice, {stretch_bits})")
        turns = union_all(flagged.where("n IS NULL"), sliced).drop("n")

    def count_levels(key_range: int) -> int:
        return math.ceil(key_range.bit_length() / fan_in_bits)

    shifted_exprs = {
        name: f"shiftright(stretch.{name}, {fan_in_bits})" for name in ("span", "slice")
    }
    parent_keys = [
        *count_levels(span_stats["most_rows"] >> stretch_bits)
        * [("stretch.span", shifted_exprs["slice"])],
        *count_levels(span_stats["highest"] - span_stats["lowest"])
        * [(shifted_exprs["span"], "0L")],
    ]
    segmented = derive_columns(turns, stretch="struct(span, slice)").drop(
        "span", "slice"
    )
    return segmented, [
        f"struct({span_key} AS span, {slice_key} AS slice)"
        for span_key, slice_key in (*parent_keys[:-1], ("0L", "0L"))
    ]


def _flag_faults(df: DataFrame) -> DataFrame:
    """Add the ``fault`` column. Identical rows are collapsed into at most two rows before any shuffle."""
    df = derive_columns(
        df, digest="xxhash64(role, text)", second_digest="xxhash64(1, text, role)"
    )
    message_stats = aggregate(
        df, _MESSAGE_KEY, n="count(*)", numbered="count(turn)", lowest="min(turn)"
    )
    duplicate_messages = message_stats.where("n > 1").selectExpr(
        *_MESSAGE_KEY,
        "true AS is_repeated",
        "IF(numbered = n, lowest, NULL) AS first_turn",
    )
    flagged = join_lookup(df, materialise(duplicate_messages), _MESSAGE_KEY)
    dedup_key = ["conversation", "turn", "role", "text"]
    deduplicated = union_all(
        flagged.where("is_repeated IS NULL").selectExpr(
            *dedup_key, "turn AS first_turn", "1L AS copies"
        ),
        aggregate(
            flagged.where("is_repeated"), [*dedup_key, "first_turn"], copies="count(*)"
        ),
    )
    split_copies_expr = (
        "posexplode(array_remove(array(1L, copies - 1), 0L)) AS (is_copy, n_rows)"
    )
    exploded = deduplicated.selectExpr("*", split_copies_expr)
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault_expr = """CASE WHEN ending = '' THEN 'blank'
        WHEN is_copy = 1 OR turn IS DISTINCT FROM first_turn THEN 'duplicate'
        WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"""
    return exploded.withColumn("ending", last_char).selectExpr(
        *dedup_key, "is_copy", "n_rows", fault_expr
    )


def _select_edit_scripts(
    numbered_turns: DataFrame, parent_exprs: Sequence[Sql]
) -> DataFrame:
    """Return each segment's first step number and its per-turn ``steps``, as pairs of edit code and role initial."""
    initial_expr = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    symbol_expr = f"""CASE WHEN n_rows > 1 OR fault <> 'truncated' THEN '{alignment.FORCED_DELETE}'
        WHEN fault = 'truncated' THEN translate({initial_expr}, 'suao', 'SUAO') ELSE {initial_expr} END"""
    shapes = aggregate(
        numbered_turns,
        _SEGMENT_KEY,
        shape=f"array_join(sort_array(collect_list(struct(place, {symbol_expr} AS x))).x, '')",
    )
    candidates = shapes.withColumn(
        "offer",
        F.arrow_udf(_build_candidates, from_arrow_type(_CANDIDATES_TYPE))("shape"),
    )
    selected = derive_columns(
        _with_segment_plans(candidates.select(*_SEGMENT_KEY, "offer.*"), parent_exprs),
        script="str_to_map(scripts, ' ', '=')[leg.before || ',' || leg.after]",
        closed="script || regexp_replace(leg.closing, '.', 'I$0')",
    )
    steps_expr = f"regexp_extract_all(closed, '{_TURN_STEPS_PATTERN}', 0) AS steps"
    return selected.selectExpr(*_SEGMENT_KEY, "leg.first_step", steps_expr)


def _with_segment_plans(segments: DataFrame, parent_exprs: Sequence[Sql]) -> DataFrame:
    """Add each segment's plan as ``leg`` by recursively grouping siblings and splitting their parent's plan."""
    parent_expr, *ancestor_exprs = parent_exprs
    siblings_expr = (
        f"sort_array(collect_list(struct({', '.join(segments.columns[1:])})))"
    )
    groups = aggregate(
        segments, ["conversation", f"{parent_expr} AS stretch"], own=siblings_expr
    )
    if ancestor_exprs:
        merged = groups.select(
            *_SEGMENT_KEY,
            F.arrow_udf(_merge_script_summaries, "string")("own.outlines").alias(
                "outlines"
            ),
        )
        groups = groups.join(
            _with_segment_plans(merged, ancestor_exprs).select(*_SEGMENT_KEY, "leg"),
            list(_SEGMENT_KEY),
        )
    else:
        groups = groups.withColumn(
            "leg", F.lit(None).cast(from_arrow_type(_SEGMENT_PLANS_TYPE.value_type))
        )
    with_child_plans = groups.withColumn(
        "legs",
        F.arrow_udf(_split_segment_plans, from_arrow_type(_SEGMENT_PLANS_TYPE))(
            "own.outlines", "leg"
        ),
    )
    exploded = with_child_plans.selectExpr(
        "conversation", "inline(arrays_zip(own, legs)) AS (part, leg)"
    )
    return exploded.select("conversation", "part.*", "leg")


def _build_candidates(shapes: pa.Array) -> pa.Array:
    """Return the serialised script summaries and candidate scripts for each segment shape.

    Scripts are keyed by their start and end states, and each edit code is followed by its role initial.
    """

    def serialise_candidates(candidates: alignment.CandidateScripts) -> tuple[str, str]:
        encoded_scripts = (
            "".join(map(str.__add__, script.audit, script.initials))
            for script in candidates.values()
        )
        scripts = " ".join(
            f"{before},{after}={encoded}"
            for (before, after), encoded in zip(candidates, encoded_scripts)
        )
        return _serialize_script_summaries(alignment.outlined(candidates)), scripts

    encoded_shapes = shapes.dictionary_encode()
    serialised = [
        serialise_candidates(alignment.options_for(shape))
        for shape in encoded_shapes.dictionary.to_pylist()
    ]
    return pa.array(serialised, _CANDIDATES_TYPE).take(encoded_shapes.indices)


def _merge_script_summaries(groups: pa.Array) -> pa.Array:
    @cache
    def merge_group(*child_summaries: str) -> str:
        return _serialize_script_summaries(
            alignment.merged(list(map(_parse_script_summaries, child_summaries)))
        )

    return pa.array(
        [merge_group(*child_summaries) for child_summaries in groups.to_pylist()],
        pa.string(),
    )


def _split_segment_plans(groups: pa.Array, wholes: pa.Array) -> pa.Array:
    @cache
    def split_plan(
        parent_plan: alignment.SegmentPlan | None, *child_summaries: str
    ) -> list[alignment.SegmentPlan]:
        return alignment.plan_segments(
            list(map(_parse_script_summaries, child_summaries)), parent_plan
        )

    parent_plans = (
        plan_fields and alignment.SegmentPlan(**plan_fields)
        for plan_fields in wholes.to_pylist()
    )
    return pa.array(
        [
            split_plan(plan, *child_summaries)
            for plan, child_summaries in zip(parent_plans, groups.to_pylist())
        ],
        _SEGMENT_PLANS_TYPE,
    )


def _serialize_script_summaries(summaries: alignment.ScriptSummaries) -> str:
    return " ".join(
        ",".join(map(str, (*states, *summary))) for states, summary in summaries.items()
    )


@lru_cache(maxsize=1 << 12)
def _parse_script_summaries(text: str) -> alignment.ScriptSummaries:
    entries = (entry.split(",") for entry in text.split(" "))
    return {
        (before, after): alignment.ScriptSummary(*map(int, fields))
        for before, after, *fields in entries
    }


def _summarise_edits(edits: Iterator[tuple]) -> tuple:
    counts = Counter()
    audit = bytearray()
    digest = sha256()
    prev_turn = None
    prev_initial = None
    separator = b""
    for _, turn, role, fault, n_rows, edit, cost, line in edits:
        audit += edit.encode() * n_rows
        counts["cost"] += cost
        if line is not None:
            digest.update(separator + line)
            separator = b"\n"
        if edit != "I":
            counts[fault] += n_rows
            is_valid_transition = (
                prev_initial is None
                or (prev_initial, role[:1]) in VALID_ROLE_TRANSITIONS
            )
            counts["illegal"] += n_rows - is_valid_transition
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            prev_turn, prev_initial = turn, role[:1]
    metrics = (counts[name] for name in ("gaps", *FAULT_TYPES, "illegal", "cost"))
    return *metrics, audit.decode(), digest.hexdigest()
