"""Audit how much word usage diverges between the sources of each language.

Each source is represented as a column of integer weights over its language's vocabulary. Two columns are
compared by triangular discrimination: the sum of ``(p - q) ** 2 / (p + q)``. Most terms are rare, so a
column has few distinct values, and pairs are compared run by run rather than term by term:

1. The vocabulary is hash-partitioned into blocks of bounded size. Within a block, terms are sorted by
   their counts in all sources, lowest-cardinality source first (Lemire and Kaser, "Reordering columns for
   smaller indexes", 2011), and each source's column is run-length encoded.
2. Sources are hash-partitioned into panels. A task processes a tile (two panels of one block), merges the
   run boundaries of each pair of columns, and multiplies the divergence of each merged run by its length.

No task holds an entire vocabulary, source or language in memory, and nothing is collected to the driver.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    sizes_to_offsets,
    iter_chunks,
    pack_binary,
    run_length_encode,
    unpack_binary,
)
from creditloom.llm.columns import text_of
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    join_lookup,
    union_all,
)
from creditloom.scratch import materialise
from creditloom.session import configure_session, get_shuffle_partitions
from creditloom.shipping import ship_library

# A column's weights sum to roughly WEIGHT_SCALE. SMOOTHING is added to every count (additive smoothing).
WEIGHT_SCALE, SMOOTHING = 1_000_000_000, 2

_GROUP_KEY = ["lang", "source"]
_TEXT_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_COUNTS = 1_500_000
_TERM_COUNTS_SCHEMA = (
    "lang string, term string, docs bigint, sources array<string>, counts array<bigint>"
)
_ENCODED_COLUMNS_SCHEMA = "lang string, block bigint, source string, panels bigint, ends array<int>, weights array<int>"
_PAIRS_SCHEMA = "lang string, source string, other string, value bigint"


def audit_divergence(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    top_terms: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    counts_per_block: int = 100_000,
    sources_per_panel: int = 32,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and the source's own terms by divergence.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lower-cased. A language's vocabulary
    is the V terms that occur in at least ``min_documents`` of its documents. A term's weight in a source,
    or in the whole language, is ``1 + floor(WEIGHT_SCALE * (count + 2) / (N + 2 * V))``, where N is the
    total count of vocabulary terms there. The divergence of weights p and q is
    ``floor((p - q) ** 2 / (p + q))``. All arithmetic is exact.

    Where ``part`` is "pair", ``item`` is another source of the language and ``value`` is the divergence
    summed over the vocabulary. Where ``part`` is "term", ``item`` is one of the ``top_terms`` that occur in
    the source with a higher weight than in the language overall. ``rank`` starts at 1 and orders by
    descending value, with ties broken by the item's byte order.

    A null text, language or source is treated as an empty string, and rows are not deduplicated. A source
    with no vocabulary terms still gets pair rows, whose value is 0 if the vocabulary is empty. Other columns
    are ignored, and empty input gives empty output. ``counts_per_block`` and ``sources_per_panel`` only
    affect task size.
    """
    spark = configure_session(docs.sparkSession)
    ship_library(spark)
    texts = docs.select(*map(text_of, (lang_col, source_col, text_col))).toDF(
        *_GROUP_KEY, "text"
    )
    counts = materialise(_count_frequent_terms(texts, min_documents))
    group_sizes = materialise(
        _compute_group_sizes(texts, counts, counts_per_block, sources_per_panel)
    )
    weighted = derive_columns(
        join_lookup(counts, group_sizes, _GROUP_KEY, "inner"),
        p=_weight_expr("n", "total"),
    )

    pairs = _compute_pair_divergences(
        _run_length_encode_columns(weighted, group_sizes), get_shuffle_partitions(spark)
    )
    terms = (
        derive_columns(weighted, q=_weight_expr("lang_n", "lang_total"))
        .filter("p > q")
        .selectExpr(
            *_GROUP_KEY, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
        )
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(terms, "term").filter(f"rank <= {int(top_terms)}")
    )


def _count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Count the occurrences of each vocabulary term per source and per language.

    Tasks pre-aggregate to one row per term, so a term that occurs in every document shuffles little more
    data than a rare one. All three groupings reuse that shuffle. ``opens`` flags exactly one row per term.
    """
    term_window = "OVER (PARTITION BY lang, term)"
    frequent = derive_columns(
        texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA),
        lang_docs=f"sum(docs) {term_window}",
    ).filter(f"lang_docs >= {int(min_documents)}")
    exploded = frequent.selectExpr(
        "lang", "term", "inline(arrays_zip(sources, counts)) AS (source, n)"
    )
    counts = aggregate(exploded, ["lang", "term", "source"], n="sum(n)")
    return derive_columns(
        counts,
        lang_n=f"sum(n) {term_window}",
        opens=f"source = min(source) {term_window}",
    )


def _compute_group_sizes(
    texts: DataFrame, counts: DataFrame, counts_per_block: int, sources_per_panel: int
) -> DataFrame:
    """Return one row per language and source, with totals for both and the number of blocks and panels."""
    source_stats = aggregate(
        union_all(counts, texts.select(_GROUP_KEY)),
        _GROUP_KEY,
        total="coalesce(sum(n), 0)",
        entries="count(n)",
        opened="count_if(opens)",
    )
    language_stats = aggregate(
        source_stats,
        ["lang"],
        lang_total="sum(total)",
        vocabulary="sum(opened)",
        blocks=f"sum(entries) DIV {int(counts_per_block)} + 1",
        panels=f"(count(*) - 1) DIV {int(sources_per_panel)} + 1",
    )
    return join_lookup(source_stats, language_stats, ["lang"])


def _weight_expr(count: str, total: str) -> str:
    """Build the SQL for a term's weight, using DECIMAL since a scaled count of ten billion overflows BIGINT."""
    scaled = f"CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * {WEIGHT_SCALE}"
    return f"1 + {scaled} DIV greatest({total} + {SMOOTHING} * vocabulary, 1)"


def _run_length_encode_columns(
    weighted: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Encode one row per source and block. Null-term rows supply each source's weight for absent terms."""
    term_weights = weighted.selectExpr(
        *_GROUP_KEY, "panels", "p", "term", "pmod(xxhash64(term), blocks) AS block"
    )
    default_weights = group_sizes.selectExpr(
        *_GROUP_KEY,
        "panels",
        f"{_weight_expr('0', 'total')} AS p",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    partitioned = union_all(term_weights, default_weights).repartition(
        get_shuffle_partitions(group_sizes.sparkSession), "lang", "block"
    )
    return partitioned.groupBy("lang", "block").applyInArrow(
        _encode_block, _ENCODED_COLUMNS_SCHEMA
    )


def _compute_pair_divergences(columns: DataFrame, num_partitions: int) -> DataFrame:
    """Compare each pair of sources in one tile per block, and return the total in both directions."""
    tile_key = ("lang", "block", "low_panel", "high_panel")
    replicated = derive_columns(
        derive_columns(
            columns,
            panel="pmod(xxhash64(source), panels)",
            facing="explode(sequence(0L, panels - 1))",
        ),
        low_panel="least(panel, facing)",
        high_panel="greatest(panel, facing)",
    )
    partial_sums = (
        replicated.repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(_compare_tile, _PAIRS_SCHEMA)
    )
    symmetric = partial_sums.selectExpr(
        "lang", "stack(2, source, other, other, source) AS (source, item)", "value"
    )
    return aggregate(symmetric, [*_GROUP_KEY, "item"], value="sum(value)")


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return items.selectExpr(
        *_GROUP_KEY, f"'{part}' AS part", "item", "value", rank_expr
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's counts by language and term, flushing a full buffer to bound memory."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        start = 0
        for texts in iter_chunks(batch["text"], _TEXT_CHUNK_BYTES):
            buffer.append(_count_chunk(batch.slice(start, len(texts))))
            start = start + len(texts)
            buffered_rows = buffered_rows + len(buffer[-1])
            if buffered_rows >= _MAX_BUFFERED_COUNTS:
                yield from _aggregate_by_term(buffer)
                buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from _aggregate_by_term(buffer)


def _count_chunk(docs: pa.RecordBatch) -> pa.Table:
    """Count occurrences and documents per language, source and term."""
    terms, terms_per_doc = _tokenize(docs["text"])
    encoded = terms.dictionary_encode()
    stride = max(len(terms), 1)
    doc_term_keys, doc_term_offsets = run_length_encode(
        np.sort(
            np.repeat(stride * np.arange(len(docs)), terms_per_doc) + encoded.indices
        )
    )

    lang_ids, source_ids = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in _GROUP_KEY
    )
    _, first_rows, group_ids = np.unique(
        lang_ids * len(docs) + source_ids, return_index=True, return_inverse=True
    )
    keys = group_ids[doc_term_keys // stride] * stride + doc_term_keys % stride
    order = np.argsort(keys)
    group_term_keys, group_term_offsets = run_length_encode(keys[order])
    return pa.table(
        {
            **{
                name: docs[name].take(first_rows[group_term_keys // stride])
                for name in _GROUP_KEY
            },
            "term": encoded.dictionary.take(group_term_keys % stride),
            "n": np.diff(
                sizes_to_offsets(np.diff(doc_term_offsets)[order])[group_term_offsets]
            ),
            "docs": np.diff(group_term_offsets),
        }
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts in order, and the number of terms per text."""
    data, offsets = unpack_binary(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], 0)
    in_term = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    boundaries = np.flatnonzero(np.diff(in_term, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    terms = pack_binary(data[in_term], sizes_to_offsets(ends - starts)).view(
        pa.string()
    )
    return terms, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def _aggregate_by_term(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    by_source = pa.concat_tables(partial_counts).group_by(
        [*_GROUP_KEY, "term"], use_threads=False
    )
    by_term = by_source.aggregate([("n", "sum"), ("docs", "sum")]).group_by(
        ["lang", "term"], False
    )
    aggregated = by_term.aggregate(
        [("docs_sum", "sum"), ("source", "list"), ("n_sum", "list")]
    )
    renames = {"docs_sum_sum": "docs", "source_list": "sources", "n_sum_list": "counts"}
    result = aggregated.select(["lang", "term", *renames]).rename_columns(renames)
    return result.to_batches()


def _encode_block(counts: pa.Table) -> pa.Table:
    """Reorder a block's terms and run-length encode each source's column as run ends and weights."""
    counts = counts.sort_by(
        [("source", "ascending"), ("term", "ascending")], null_placement="at_start"
    )
    encoded = counts["term"].combine_chunks().dictionary_encode()
    weights = counts["p"].to_numpy()
    term_ids = encoded.indices.fill_null(0).to_numpy()
    source_starts = np.flatnonzero(encoded.is_null())
    spans = list(zip(source_starts, [*source_starts[1:], len(counts)]))

    def build_dense_column(start: int, stop: int) -> np.ndarray:
        dense = np.full(len(encoded.dictionary), weights[start], np.int32)
        dense[term_ids[start + 1 : stop]] = weights[start + 1 : stop]
        return dense

    # The sorts are stable, so the last column sorted on becomes the primary sort key.
    order = np.arange(len(encoded.dictionary))
    for span in sorted(spans, key=lambda span: -len(np.unique(weights[slice(*span)]))):
        order = order[np.argsort(build_dense_column(*span)[order], kind="stable")]

    run_weights, run_offsets = zip(
        *(run_length_encode(build_dense_column(*span)[order]) for span in spans)
    )
    run_ends = [offsets[1:].astype(np.int32) for offsets in run_offsets]
    list_type = pa.list_(pa.int32())
    columns = counts.take(source_starts).select(["lang", "block", "source", "panels"])
    columns = columns.append_column("ends", pa.array(run_ends, list_type))
    return columns.append_column("weights", pa.array(run_weights, list_type))


def _compare_tile(columns: pa.Table) -> pa.Table:
    """Compute one block's divergence for every pair with a source in each of the tile's panels."""
    panels = columns["panel"].to_numpy()
    encoded = list(zip(columns["ends"].to_numpy(), columns["weights"].to_numpy()))
    is_diagonal = columns["low_panel"][0] == columns["high_panel"][0]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(columns)), 2)
        if is_diagonal or panels[a] != panels[b]
    ]
    left_rows, right_rows = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "lang": columns["lang"].take(left_rows),
            "source": columns["source"].take(left_rows),
            "other": columns["source"].take(right_rows),
            "value": pa.array(
                [_run_length_divergence(*encoded[a], *encoded[b]) for a, b in pairs],
                pa.int64(),
            ),
        }
    )


def _run_length_divergence(
    ends: np.ndarray,
    weights: np.ndarray,
    other_ends: np.ndarray,
    other_weights: np.ndarray,
) -> int:
    """Compute the divergence between two run-length encoded columns.

    Both columns are constant between their merged boundaries. A shared boundary adds a zero-length run.
    """
    merged_ends = np.sort(np.concatenate([ends, other_ends]), kind="stable")
    p = weights[ends.searchsorted(merged_ends)].astype(np.int64)
    q = other_weights[other_ends.searchsorted(merged_ends)].astype(np.int64)
    return int(((p - q) ** 2 // (p + q)) @ np.diff(merged_ends, prepend=0))
