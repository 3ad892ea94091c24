"""Substring deduplication, with a count-min sketch as a prefilter.

Documents are shuffled once, into blocks of bounded size. All later shuffles carry only packed numbers.

1. Each block counts its windows in a count-min sketch whose counters saturate at two. The sketch's width
   scales with the corpus, so it is sharded and never collected or broadcast. Each shard sums the blocks'
   non-zero counters and reports back to each block which of them reached two.
2. A window is a candidate if all its counters reached two. The sketch can only overestimate, so every
   repeated window is a candidate. Only the candidates are grouped, by a 128-bit digest of their words, and
   those that occur once are discarded as false positives.
3. Each block removes the words covered by its remaining candidates.

Each block pre-aggregates its counters and digests before the shuffle, so even a passage that makes up a
third of the corpus costs its shards at most two entries per block. Both go through
:mod:`creditloom.llm.tally`, which keeps the number of shuffled rows proportional to the corpus size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from creditloom.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    run_length_encode,
    splitmix64,
    unpack_binary,
)
from creditloom.llm.columns import named, text_of
from creditloom.llm.repeats import with_duplicate_index
from creditloom.llm.tally import (
    MESSAGE_SCHEMA,
    CounterIndexCodec,
    DigestCodec,
    Tally,
    split_notes,
)
from creditloom.llm.words import TokenizedTexts
from creditloom.shipping import ship_library

SKETCH_DEPTH = 2
# About eight counters per window in each sketch row, for a false positive rate of about 1 in 70.
COUNTERS_PER_BYTE = 4 / 3
# Per-row overhead added to the text size, so that empty texts do not accumulate in a few blocks.
ROW_BYTES = 16

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 << 20,
    max_fan_out: int = 4_096,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs at another position.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats
    within one document, and windows are evaluated on the original input. Each word is removed with its
    trailing whitespace; the rest of the text is unchanged. Adds ``n_words``, ``n_removed`` and
    ``removed_spans``, the half-open ranges of removed word indices.

    A null text becomes empty, and a text shorter than a window is unchanged. Duplicate rows count as repeats
    of each other and are distributed across blocks like any other rows. Ids may be null or repeat.
    A task needs roughly thirty times ``block_bytes`` of memory. A block writes to at most ``max_fan_out``
    others, and each further factor of ``max_fan_out`` blocks shuffles the counters and digests once more.
    """
    if window < 1 or max_fan_out < 2:
        raise ValueError(
            "a window holds at least one word, and a fan-out is at least two"
        )
    ship_library(docs.sparkSession)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    inputs = docs.select(named(id_col).cast("string"), text_of(text_col), "*")
    inputs = inputs.toDF(
        "id", "text", *(f"column_{index}" for index in range(len(docs.columns)))
    )
    replaced_cols = {text_col.lower(), *result_schema.names[1:]}
    original_names = dict(zip(inputs.columns[2:], docs.columns))
    passthrough_cols = {
        alias: name
        for alias, name in original_names.items()
        if name.lower() not in replaced_cols
    }

    plan = _Plan.for_corpus(inputs, window, block_bytes, max_fan_out)
    blocks = (
        plan.deal(inputs.select("id", "text", *passthrough_cols))
        .repartition("block")
        .groupBy("block")
    )
    # Use lambdas: Spark would count a bound method's ``self`` as a parameter and pass the grouping key.
    estimates = plan.counters.answered(
        blocks.applyInArrow(lambda block: plan.sketch(block), MESSAGE_SCHEMA)
    )
    candidates = blocks.cogroup(estimates.groupBy("node")).applyInArrow(
        lambda block, responses: plan.name_suspects(block, responses), MESSAGE_SCHEMA
    )
    digest_responses = plan.digests.answered(candidates)
    schema = StructType(
        [inputs.schema[alias] for alias in passthrough_cols] + result_schema.fields
    )
    deduplicated = blocks.cogroup(digest_responses.groupBy("node")).applyInArrow(
        lambda block, responses: plan.cut(block, responses).cast(
            to_arrow_schema(schema)
        ),
        schema,
    )
    return deduplicated.toDF(
        *passthrough_cols.values(), text_col, *result_schema.names[1:]
    )


@dataclass(frozen=True)
class _Plan:
    """The block and shard layout, and the steps that use it. The layout does not affect the results."""

    window: int
    blocks: int
    counters: Tally
    digests: Tally

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, window: int, block_bytes: int, max_fan_out: int
    ) -> "_Plan":
        total_bytes = (
            docs.agg(F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES)).first()[
                0
            ]
            or 1
        )
        blocks = max(
            2 * docs.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_bytes / block_bytes),
        )
        return cls.laid_out(
            window,
            blocks,
            SKETCH_DEPTH * math.ceil(COUNTERS_PER_BYTE * total_bytes),
            max_fan_out,
        )

    @classmethod
    def laid_out(
        cls, window: int, blocks: int, counters: int, max_fan_out: int
    ) -> "_Plan":
        tallies = (
            Tally.spanning(codec, blocks, max_fan_out)
            for codec in (CounterIndexCodec(counters), DigestCodec())
        )
        return cls(window, blocks, *tallies)

    def deal(self, docs: DataFrame) -> DataFrame:
        """Assign each document to a ``block`` by hash."""
        block_expr = f"pmod(xxhash64(id, text, repeat), {self.blocks}) AS block"
        return with_duplicate_index(docs, "repeat", "id", ["text"]).selectExpr(
            block_expr, *docs.columns
        )

    def sketch(self, docs: pa.Table) -> pa.Table:
        """Build a block's sketch, as messages listing its non-zero counters."""
        return self.counters.ask(
            docs["block"][0].as_py(), np.sort(self._cells(TokenizedTexts(docs["text"])))
        )

    def name_suspects(self, docs: pa.Table, estimates: pa.Table) -> pa.Table:
        """Emit the digests of a block's candidate windows, plus a note holding a bitmap of their positions."""
        words = TokenizedTexts(_sort_deterministically(docs)["text"])
        block_id = docs["block"][0].as_py()
        candidates = words.windows(self.window)[
            self._estimated_repeated(words, estimates)
        ]
        is_candidate = np.zeros(len(words.starts), bool)
        is_candidate[candidates] = True
        requests = self.digests.ask(block_id, np.sort(self._digests(words, candidates)))
        return pa.concat_tables(
            [requests, self.digests.note(block_id, np.packbits(is_candidate).tobytes())]
        )

    def cut(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove the candidate windows whose digests occur at least twice from a block's documents."""
        docs = _sort_deterministically(docs)
        words, (note, responses) = TokenizedTexts(docs["text"]), split_notes(responses)
        candidates = np.flatnonzero(np.unpackbits(unpack_binary(note["payload"])[0]))
        duplicates = candidates[
            _find_duplicate_keys(
                self.digests, self._digests(words, candidates), responses
            )
        ]
        passthrough = docs.drop_columns(["block", "id", "text"])
        columns = dict(zip(passthrough.column_names, passthrough.columns))
        return pa.table(columns | _remove_windows(words, duplicates, self.window))

    def _cells(self, words: TokenizedTexts) -> np.ndarray:
        """Return each window's counter index in every sketch row, concatenated row by row."""
        hashes = words.rolling_hashes(self.window)
        width = self.counters.keys.size // SKETCH_DEPTH
        rows = [
            splitmix64(hashes, row) % width + row * width for row in range(SKETCH_DEPTH)
        ]
        return np.concatenate(rows).view(np.int64)

    def _estimated_repeated(
        self, words: TokenizedTexts, estimates: pa.Table
    ) -> np.ndarray:
        """Return a mask of the windows whose merged counters all reached two."""
        is_saturated = _find_duplicate_keys(
            self.counters, self._cells(words), estimates
        )
        return is_saturated.reshape(SKETCH_DEPTH, -1).all(axis=0)

    def _digests(self, words: TokenizedTexts, window_starts: np.ndarray) -> np.ndarray:
        return np.fromiter(
            map(xxh3_128_digest, words.phrases(window_starts, self.window)),
            DigestCodec.dtype,
        )


def _find_duplicate_keys(
    tally: Tally, keys: np.ndarray, responses: pa.Table
) -> np.ndarray:
    order = np.argsort(keys)
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = tally.read(keys[order], responses)
    return is_duplicate


def _remove_windows(
    words: TokenizedTexts, window_starts: np.ndarray, window: int
) -> dict[str, pa.Array]:
    """Build the result columns, given the ascending start word indices of the windows to remove."""
    doc_idx = np.searchsorted(words.word_bounds, window_starts, "right") - 1
    is_new_span = (np.diff(window_starts, prepend=0) > window) | (
        np.diff(doc_idx, prepend=0) > 0
    )
    _, runs = run_length_encode(np.cumsum(is_new_span))
    doc_idx, start, stop = (
        doc_idx[runs[:-1]],
        window_starts[runs[:-1]],
        window_starts[runs[1:] - 1] + window,
    )
    span_offsets = np.searchsorted(doc_idx, np.arange(len(words.word_bounds)))

    padding_idx = words.text_bounds[1:] - 1
    next_word_start = np.append(words.starts, len(words.data))[stop]
    removed_bytes = (
        np.minimum(next_word_start, padding_idx[doc_idx]) - words.starts[start]
    )
    output_data = np.delete(
        words.data,
        np.append(concat_ranges(words.starts[start], removed_bytes), padding_idx),
    )
    output_bounds = (
        words.text_bounds
        - np.arange(len(span_offsets))
        - sizes_to_offsets(removed_bytes)[span_offsets]
    )

    relative_bounds = [
        (bound - words.word_bounds[doc_idx]).astype(np.int32) for bound in (start, stop)
    ]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "stop"])
    return {
        "text": pack_binary(output_data, output_bounds).view(pa.string()),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(np.diff(sizes_to_offsets(stop - start)[span_offsets])),
        "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
    }


def _sort_deterministically(docs: pa.Table) -> pa.Table:
    """Sort a block so that word indices are stable across shuffles and task retries."""
    return docs.sort_by([("id", "ascending"), ("text", "ascending")])
