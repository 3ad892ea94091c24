"""Document fingerprinting and diffing with invertible Bloom lookup tables (IBLTs) of paragraphs.

A fingerprint adds each paragraph's digest to a few of its cells. Subtracting two fingerprints cancels
the paragraphs common to both versions, however many there are. Pure cells, which hold a single digest,
are then peeled iteratively to recover the paragraphs that differ (Eppstein et al., "What's the
difference?", 2011). If too many differ, decoding fails and is retried with larger tables.

These are column functions, so several text columns can be processed in one pass::

    fingerprints = versions.select(
        compute_fingerprint("before").alias("old"), compute_fingerprint("after").alias("new")
    )
    fingerprints.select(diff_fingerprints("old", "new").alias("change")).select("change.likeness", "change.added")
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from creditloom.llm.arrays import (
    sizes_to_offsets,
    iter_chunks,
    pack_binary,
    splitmix64,
    unpack_binary,
)
from creditloom.llm.columns import named, text_of
from creditloom.shipping import ship_library

# Each table is split into equal-sized subtables, and a digest hashes to one cell in each.
NUM_SUBTABLES = 3
GROWTH_FACTOR = 2
# Retries build the larger tables in batches of as many pairs as fit in this many cells.
CELLS_PER_BATCH = 1 << 20

_CELL_DTYPE = np.dtype([("digests", "<u8"), ("checks", "<u4"), ("count", "<i4")])
_DIGESTS_TYPE = pa.list_(pa.int64())
_FINGERPRINT_TYPE = pa.struct({"sketch": pa.binary(), "paragraphs": _DIGESTS_TYPE})
_DIFF_TYPE = pa.struct(
    {
        "likeness": pa.float64(),
        "removed": _DIGESTS_TYPE,
        "added": _DIGESTS_TYPE,
        "cells": pa.int64(),
    }
)


def compute_fingerprint(text_col: str, cells: int = 18) -> Column:
    """Return a struct of a text's ``sketch`` (16 bytes per cell) and the digests of its ``paragraphs``.

    A paragraph is a non-blank line with leading and trailing ASCII whitespace stripped. Digests are in
    order of first appearance. The sketch ignores paragraph order and duplicates, and equal texts have
    equal sketches. A null or empty text has no paragraphs and an all-zero sketch.
    """
    if cells < NUM_SUBTABLES or cells % NUM_SUBTABLES:
        raise ValueError(f"cells must be a positive multiple of {NUM_SUBTABLES}")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        paragraphs = pa.concat_arrays(
            [_hash_paragraphs(chunk) for chunk in iter_chunks(texts)]
        )
        sketches = pack_binary(
            _build_tables(paragraphs, cells).ravel(), cells * np.arange(len(texts) + 1)
        )
        return pa.StructArray.from_arrays(
            [sketches, paragraphs], fields=list(_FINGERPRINT_TYPE)
        )

    ship_library(SparkSession.active())
    return F.arrow_udf(fingerprint_batch, from_arrow_type(_FINGERPRINT_TYPE))(
        text_of(text_col)
    )


def diff_fingerprints(old_col: str, new_col: str) -> Column:
    """Return a struct describing the diff of two fingerprint columns. All sketches must be the same size.

    The struct holds the sorted digests of the ``removed`` and ``added`` paragraphs, and the number of
    ``cells`` needed to decode them. ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1
    if both are empty. A digest is a 64-bit hash of a whole paragraph, so any edit to a paragraph counts as
    one removal and one addition.

    ``paragraphs`` is only read to build larger tables, so archived fingerprints may leave it null. The
    result is null if ``paragraphs`` is needed but missing, or if either fingerprint is null.
    """
    ship_library(SparkSession.active())
    return F.arrow_udf(_diff_arrays, from_arrow_type(_DIFF_TYPE))(
        named(old_col), named(new_col)
    )


def _diff_arrays(old: pa.Array, new: pa.Array) -> pa.Array:
    (old_sketches, old_digests), (new_sketches, new_digests) = (
        old.flatten(),
        new.flatten(),
    )
    pending = np.flatnonzero(pc.and_(old_sketches.is_valid(), new_sketches.is_valid()))
    if not len(pending):
        return pa.nulls(len(old), _DIFF_TYPE)
    stored_cells, offsets = unpack_binary(
        pa.chunked_array([old_sketches.take(pending), new_sketches.take(pending)]),
        _CELL_DTYPE,
    )
    num_cells = int(offsets[1])
    if (np.diff(offsets) != num_cells).any():
        raise ValueError("fingerprints of different sizes cannot be subtracted")

    results = []
    result_indices = np.full(len(old), -1)

    def try_decode(
        rows: np.ndarray, old_tables: np.ndarray, new_tables: np.ndarray
    ) -> None:
        diffs, is_decoded = _subtract_and_peel(old_tables, new_tables)
        result_indices[rows[is_decoded]] = sum(map(len, results)) + np.arange(
            is_decoded.sum()
        )
        results.append(diffs.filter(is_decoded))

    try_decode(pending, *stored_cells.reshape(2, -1, num_cells))
    pending = pending[
        np.asarray(pc.and_(old_digests.is_valid(), new_digests.is_valid()))[pending]
    ]
    while len(pending := pending[result_indices[pending] < 0]):
        num_cells *= GROWTH_FACTOR
        batch_size = max(1, CELLS_PER_BATCH // num_cells)
        for rows in np.split(pending, range(batch_size, len(pending), batch_size)):
            try_decode(
                rows,
                _build_tables(old_digests.take(rows), num_cells),
                _build_tables(new_digests.take(rows), num_cells),
            )
    return pa.concat_arrays(results).take(
        pa.array(result_indices, mask=result_indices < 0)
    )


def _subtract_and_peel(old: np.ndarray, new: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the diff of each pair of tables, and a mask of the pairs that were fully decoded."""
    residual = np.empty_like(old)
    for field in _CELL_DTYPE.names:
        residual[field] = old[field] - new[field]
    table_ids, digests, signs = _peel(residual)

    def collect_digests(sign: int) -> pa.Array:
        selected_ids = table_ids[signs == sign]
        values = digests[signs == sign].view(np.int64)
        offsets = sizes_to_offsets(np.bincount(selected_ids, minlength=len(residual)))
        return pa.ListArray.from_arrays(
            offsets, values[np.lexsort((values, selected_ids))]
        )

    removed = collect_digests(1)
    added = collect_digests(-1)
    old_size = old["count"].sum(axis=1) // NUM_SUBTABLES
    intersection_size = old_size - removed.value_lengths().to_numpy()
    union_size = old_size + added.value_lengths().to_numpy()
    similarity = np.where(
        union_size > 0, intersection_size / np.maximum(union_size, 1), 1.0
    )
    columns = [similarity, removed, added, np.full(len(residual), residual.shape[1])]
    return pa.StructArray.from_arrays(columns, fields=list(_DIFF_TYPE)), ~residual.view(
        np.uint64
    ).any(axis=1)


def _peel(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Peel pure cells in place until none remain. Return the recovered table indices, digests and signs."""
    cells, recovered = tables.reshape(-1), []
    candidates = np.arange(len(cells))
    # Each iteration empties a cell in every table it touches, barring a checksum collision.
    for _ in range(tables.shape[1]):
        candidates = candidates[np.abs(cells["count"][candidates]) == 1]
        signs = cells["count"][candidates]
        digests = cells["digests"][candidates] * signs.astype(np.uint64)
        is_pure = cells["checks"][candidates] * signs.astype(np.uint32) == _checksum(
            digests
        )
        table_ids = candidates[is_pure] // tables.shape[1]
        digests = digests[is_pure]
        signs = signs[is_pure]
        _, unique_indices = np.unique(
            digests + splitmix64(table_ids.astype(np.uint64)), return_index=True
        )
        recovered.append(
            (table_ids[unique_indices], digests[unique_indices], signs[unique_indices])
        )
        if not len(unique_indices):
            break
        candidates = _add(
            tables,
            table_ids[unique_indices],
            digests[unique_indices],
            -signs[unique_indices],
        )
    return tuple(map(np.concatenate, zip(*recovered)))


def _build_tables(paragraphs: pa.Array, num_cells: int) -> np.ndarray:
    tables = np.zeros((len(paragraphs), num_cells), _CELL_DTYPE)
    digests = paragraphs.flatten().to_numpy().view(np.uint64)
    table_ids = np.repeat(
        np.arange(len(paragraphs)), paragraphs.value_lengths().to_numpy()
    )
    _add(tables, table_ids, digests, np.ones(len(digests), np.int32))
    return tables


def _add(
    tables: np.ndarray, table_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Add or subtract digests in place and return the updated cell indices. Table size seeds the hashes."""
    cells = tables.reshape(-1)
    table_size = tables.shape[1]
    subtable_size = table_size // NUM_SUBTABLES
    slots = [
        splitmix64(digests, table_size + i) % subtable_size + i * subtable_size
        for i in range(NUM_SUBTABLES)
    ]
    cell_indices = (np.array(slots, np.int64) + table_ids * table_size).ravel()
    np.add.at(
        cells["digests"],
        cell_indices,
        np.tile(digests * signs.astype(np.uint64), NUM_SUBTABLES),
    )
    np.add.at(
        cells["checks"],
        cell_indices,
        np.tile(_checksum(digests) * signs.astype(np.uint32), NUM_SUBTABLES),
    )
    np.add.at(cells["count"], cell_indices, np.tile(signs, NUM_SUBTABLES))
    return cell_indices


def _checksum(digests: np.ndarray) -> np.ndarray:
    return splitmix64(digests).astype(np.uint32)


def _hash_paragraphs(texts: pa.Array) -> pa.Array:
    digests_per_text = [
        list(
            dict.fromkeys(
                map(xxh64_intdigest, filter(None, map(bytes.strip, text.split(b"\n"))))
            )
        )
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(digests_per_text, pa.list_(pa.uint64())).view(_DIGESTS_TYPE)
