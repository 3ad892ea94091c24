"""Near-duplicate detection with SimHash fingerprints and a pivot distance table.

The pivot table holds the Hamming distances from each distinct fingerprint to 32 reference fingerprints. By
the triangle inequality, two rows that differ by more than the maximum distance in any coordinate cannot
match. Only the candidate pairs that pass this filter are compared bit by bit.

The table also provides the blocking keys. The pivots are Walsh patterns, so flipping one bit moves a row
one step along exactly one of 32 orthogonal diagonals. With the diagonals split into ``distance + 3`` groups,
matching rows agree on at least three whole groups. Each combination of three groups partitions the table
into cells, and every matching pair shares at least one cell. Skewed cells are split into tiles, and each
tile emits only a spanning forest.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from creditloom.llm.arrays import concat_ranges, run_length_encode, splitmix64
from creditloom.llm.columns import map_chunks, named, text_of, temp_column_name
from creditloom.llm.words import TokenizedTexts
from creditloom.operators.components import connected_components
from creditloom.operators.relational import aggregate, join_lookup
from creditloom.scratch import materialise
from creditloom.session import configure_session
from creditloom.shipping import ship_library

SHINGLE_SEED = 42
MIN_MATCHING_GROUPS = 3

# Pivot p has bits 2d and 2d + 1 set where _HADAMARD_MATRIX[p, d] is negative.
_HADAMARD_MATRIX = np.array(
    [
        [(-1) ** (pivot & diagonal).bit_count() for diagonal in range(32)]
        for pivot in range(32)
    ]
)
_BIT_PAIRS = np.uint64(1) << np.arange(0, 64, 2, dtype=np.uint64)
PIVOTS = (_HADAMARD_MATRIX < 0).astype(np.uint64) @ (3 * _BIT_PAIRS)


def simhash(text_col: str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits that are set in over half the XXH64 hashes of a text's shingles.

    A-Z are lowercased and words are split on ASCII whitespace. Repeated shingles count once per occurrence.
    A text shorter than ``shingle_words`` is a single shingle. A null text, or one without words, gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle holds at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(pc.ascii_lower(texts))
        shingle_lengths = np.clip(words.counts, 1, shingle_words)
        n_shingles = words.counts - shingle_lengths + 1
        shingles = words.phrases(
            concat_ranges(words.word_bounds[:-1], n_shingles),
            np.repeat(shingle_lengths, n_shingles),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            np.uint64,
            n_shingles.sum(),
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        votes = np.array(
            [
                doc_bits.sum(axis=0, dtype=np.int32)
                for doc_bits in np.split(bits, np.cumsum(n_shingles[:-1]))
            ]
        )
        return pa.array(np.packbits(votes > n_shingles[:, None] // 2).view(np.int64))

    return map_chunks(compute_fingerprints, text_of(text_col), pa.int64())


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest id in the
    connected component. Texts without words share fingerprint 0 and are clustered like any others. Clustering
    depends only on the text, so ids may repeat. ``component_id`` is null only if all ids in the cluster are.
    """
    fingerprinted, representatives = _compute_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    clustered = join_lookup(fingerprinted, representatives.drop("key"), ["fingerprint"])
    return clustered.selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per :func:`cluster_near_duplicates` cluster: the one with the smallest id.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    _, representatives = _compute_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    key_col = temp_column_name()
    row_num_col = temp_column_name()
    selected_keys = representatives.filter("key = leader").select(
        F.col("key").alias(key_col)
    )
    # Joining on a plain column of exactly the stored key's type lets the window reuse the join's shuffle.
    join_key = _row_key(id_col, text_col).cast(selected_keys.schema[key_col].dataType)
    matched = docs.select(join_key.alias(key_col), "*").join(selected_keys, key_col)
    numbered = matched.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered.filter(F.col(row_num_col) == 1).drop(key_col, row_num_col)


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = 512
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct fingerprints, with the same connectivity as all matching pairs.

    A skewed cell is hashed into slices of about ``slice_rows`` rows, and each pair of slices forms a tile.
    """
    if not 0 <= max_distance <= len(PIVOTS) - MIN_MATCHING_GROUPS:
        raise ValueError(
            f"max_distance must be from 0 to {len(PIVOTS) - MIN_MATCHING_GROUPS}"
        )
    ship_library(fingerprints.sparkSession)
    cells = fingerprints.select("fingerprint").mapInArrow(
        partial(_assign_cells, max_distance), "cell bigint, fingerprint bigint"
    )
    cell_sizes = aggregate(
        cells, ["cell"], members="count(*)", slices=f"ceil(count(*) / {slice_rows})"
    )
    sliced = join_lookup(
        cells, cell_sizes.filter("members > 1"), ["cell"], "inner"
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    tile_expr = "xxhash64(cell, least(own, other), greatest(own, other)) AS tile"
    tiles = sliced.selectExpr(tile_expr, "fingerprint")
    # The first pivot is zero, so a fingerprint's bit count is its first coordinate.
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", F.bit_count("fingerprint")
    )
    return sorted_tiles.mapInArrow(
        partial(_link_tiles, max_distance), "a bigint, b bigint"
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row per unsigned fingerprint, holding its Hamming distance to each pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS).view(np.int8)


def _row_key(id_col: str, text_col: str) -> Column:
    """Build the key that identifies a row and ranks it when choosing a cluster's representative."""
    doc_id = named(id_col)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(named(text_col)).alias("text"),
    )


def _compute_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and the minimum key of each distinct fingerprint and its cluster."""
    configure_session(docs.sparkSession)
    fingerprinted = docs.select(
        _row_key(id_col, text_col), simhash(text_col, shingle_words)
    )
    fingerprinted = materialise(fingerprinted.toDF("key", "fingerprint"))
    distinct = materialise(aggregate(fingerprinted, ["fingerprint"], key="min(key)"))
    components = connected_components(build_similarity_edges(distinct, max_distance))
    members = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    labelled = join_lookup(
        members, aggregate(members, ["component"], leader="min(key)"), ["component"]
    )
    representatives = distinct.join(
        labelled.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return fingerprinted, representatives.selectExpr(
        "fingerprint", "key", "coalesce(leader, key) AS leader"
    )


def _assign_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    group_masks = [
        3 * group.sum()
        for group in np.array_split(_BIT_PAIRS, max_distance + MIN_MATCHING_GROUPS)
    ]
    for batch in batches:
        distances = compute_pivot_distances(
            batch["fingerprint"].to_numpy().view(np.uint64)
        )
        # A row's coordinate along each diagonal is 0, 1 or 2, which fits in two bits.
        diagonals = ((distances - 32) @ _HADAMARD_MATRIX // 32 + 1).astype(
            np.uint64
        ) @ _BIT_PAIRS
        for seed, masks in enumerate(combinations(group_masks, MIN_MATCHING_GROUPS)):
            cells = splitmix64(diagonals & sum(masks), seed).view(np.int64)
            yield pa.record_batch({"cell": cells, "fingerprint": batch["fingerprint"]})


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit edges from sorted rows, buffering the last tile of each batch until it is complete."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        buffered = np.hstack(
            [buffered, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffered = np.hsplit(
            buffered, [run_length_encode(buffered[0])[1][-2]]
        )
        yield _build_spanning_forest(*complete, max_distance)
    yield _build_spanning_forest(*buffered, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare each row with later rows of its tile, until the first pivot's distance rules out a match."""
    bits = fingerprints.view(np.uint64)
    distances = compute_pivot_distances(bits)
    roots = np.arange(len(bits))
    left, lag = roots[:-1].copy(), 1
    while len(left):
        left = left[tiles[left + lag] == tiles[left]]
        left = left[distances[left + lag, 0] - distances[left, 0] <= max_distance]
        candidates = left[
            np.abs(distances[left] - distances[left + lag]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + lag]) <= max_distance
        ]
        _union_trees(roots, matches, matches + lag)
        lag += 1
        left = left[left + lag < len(bits)]
    non_roots = np.flatnonzero(roots != np.arange(len(bits)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the trees of each pair of rows in place, compressing paths so every row points at its root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
