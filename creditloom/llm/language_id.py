"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same size and hash functions and are
stored together, with one bit per language in each slot. A bitwise AND of a few lookups therefore returns
every language that contains an n-gram. A text is assigned the language that matches the most of its
n-grams, after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    sizes_to_offsets,
    iter_chunks,
    run_length_encode,
    splitmix64,
)
from creditloom.llm.columns import (
    map_chunks,
    named,
    text_of,
    temp_column_name,
    with_struct_fields,
)
from creditloom.operators.relational import aggregate, derive_columns
from creditloom.scratch import materialise
from creditloom.shipping import ship_library

UNDETERMINED = "und"
NUM_HASH_FUNCTIONS = 3
# Filters are collected and broadcast in groups of at most this size (256 languages at the default slot count).
GROUP_BYTES = 64 << 20

_RESULT_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NGRAM_HASH_BASE = np.uint64(0x100000001B3)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``n % 8`` of ``masks[n // 8, slot]`` belongs to ``languages[n]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The probability, per language, that its filter matches an n-gram that was never inserted."""
        set_bit_counts = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.masks
        ]
        return (
            np.ravel(set_bit_counts)[: len(self.languages)] / self.masks.shape[1]
        ) ** NUM_HASH_FUNCTIONS

    def groups(self) -> Iterator["LanguageFilters"]:
        """Yield the filters in order, in groups of bounded size. An empty model yields one empty group."""
        step = _planes_per_group(self.masks.shape[1])
        for start in range(0, max(len(self.masks), 1), step):
            languages = self.languages[8 * start : 8 * (start + step)]
            yield LanguageFilters(
                languages, self.orders, self.masks[start : start + step]
            )

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate, per text and language, the fraction of the text's n-grams that the language contains."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for ngrams, ngrams_per_text in _hash_ngrams(texts, self.orders):
            slots = _hash_to_slots(ngrams, self.masks.shape[1])
            bin_offsets = np.repeat(256 * np.arange(len(texts)), ngrams_per_text)
            for plane_index, plane in enumerate(self.masks):
                match_masks = np.bitwise_and.reduce(
                    [plane.take(slot) for slot in slots]
                )
                mask_counts = np.bincount(
                    bin_offsets + match_masks, minlength=256 * len(texts)
                )
                hits[:, plane_index] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
            totals += ngrams_per_text
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps)


def train_language_filters(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    orders: Sequence[int] = (3, 4),
    slot_bits: int = 21,
    min_rate: float = 5e-6,
    min_relative_rate: float = 0.25,
) -> LanguageFilters:
    """Count n-grams in the labelled texts and build a Bloom filter of ``2 ** slot_bits`` slots per language.

    N-grams are lower-cased letter sequences within one word, with lengths given by ``orders``; the two word
    boundaries count as letters. An n-gram is inserted into a language's filter if it makes up at least
    ``min_rate`` of the language's n-grams, which bounds the filter's load. Its rate must also be at least
    ``min_relative_rate`` times its highest rate in any language; otherwise quotations and boilerplate would
    put every n-gram into every filter.

    Rows with a null language or no letters are ignored, and rows are not deduplicated. Any number of
    languages is supported; each adds one bit per slot to the model.
    """
    if min(orders) < 2:
        raise ValueError("an n-gram has at least two characters")
    counts = materialise(_count_ngrams(labelled, text_col, lang_col, tuple(orders)))
    totals = dict(aggregate(counts, ["lang"], total="sum(n)").collect())
    languages = tuple(sorted(totals))
    num_slots = 1 << slot_bits
    masks = np.zeros(((len(languages) + 7) // 8, num_slots), np.uint8)
    if languages:
        language_lookup = {
            "lang": languages,
            "number": range(len(languages)),
            "total": [totals[x] for x in languages],
        }
        rates = derive_columns(
            counts.join(
                labelled.sparkSession.createDataFrame(pa.table(language_lookup)), "lang"
            ),
            rate="n / total",
        ).filter(F.col("rate") >= min_rate)
        members = derive_columns(
            rates, highest="max(rate) OVER (PARTITION BY gram)"
        ).filter(F.col("rate") >= min_relative_rate * F.col("highest"))
        words = materialise(_build_filter_words(members, num_slots))
        words_per_group = _planes_per_group(num_slots) * num_slots // 8
        for start in range(0, masks.size // 8, words_per_group):
            group_words = words.filter(
                f"word >= {start} AND word < {start + words_per_group}"
            ).toArrow()
            masks.reshape(-1).view("<i8")[group_words["word"].to_numpy()] = group_words[
                "bits"
            ].to_numpy()
    return LanguageFilters(languages, tuple(orders), masks)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in the predicted language.

    Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if the model has no languages. Each group of languages is scored in a
    separate pass over the texts, so a task never holds more than one group in memory.
    """
    best_col = temp_column_name()
    candidate_col = temp_column_name()
    first_group, *remaining_groups = filters.groups()
    docs = docs.withColumn(best_col, _predict_in_group(docs, first_group, text_col))
    for group in remaining_groups:
        scored = materialise(docs).withColumn(
            candidate_col, _predict_in_group(docs, group, text_col)
        )
        docs = scored.withColumn(
            best_col,
            F.expr(
                f"IF({candidate_col}.score > {best_col}.score, {candidate_col}, {best_col})"
            ),
        )
        docs = docs.drop(candidate_col)
    clipped = F.col(best_col).withField(
        "score", F.expr(f"least(greatest({best_col}.score, 0), 1)")
    )
    return with_struct_fields(docs, clipped).drop(best_col)


def _predict_in_group(docs: DataFrame, group: LanguageFilters, text_col: str) -> Column:
    broadcast_group = docs.sparkSession.sparkContext.broadcast(group)

    def predict_batch(texts: pa.Array) -> pa.Array:
        model = broadcast_group.value
        if not model.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _RESULT_TYPE)
        scores = model.shares(texts)
        has_letters = pa.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        best_lang = pc.if_else(
            has_letters,
            pa.array(model.languages).take(scores.argmax(axis=1)),
            UNDETERMINED,
        )
        best_score = pc.if_else(has_letters, scores.max(axis=1), 0.0)
        return pa.StructArray.from_arrays(
            [best_lang, best_score], fields=list(_RESULT_TYPE)
        )

    return map_chunks(predict_batch, text_of(text_col), _RESULT_TYPE)


def _planes_per_group(num_slots: int) -> int:
    return max(GROUP_BYTES // num_slots, 1)


def _count_ngrams(
    labelled: DataFrame, text_col: str, lang_col: str, orders: tuple[int, ...]
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                chunk_counts = []
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for ngrams, _ in _hash_ngrams(texts, orders):
                        distinct, offsets = run_length_encode(np.sort(ngrams))
                        chunk_counts.append(
                            pa.table({"gram": distinct, "n": np.diff(offsets)})
                        )
                summed = (
                    pa.concat_tables(chunk_counts)
                    .group_by("gram", use_threads=False)
                    .aggregate([("n", "sum")])
                )
                columns = [
                    pa.repeat(language, len(summed)),
                    summed["gram"],
                    summed["n_sum"],
                ]
                yield from pa.table(columns, ["lang", "gram", "n"]).to_batches()

    ship_library(labelled.sparkSession)
    rows = labelled.select(
        named(lang_col).cast("string").alias("lang"), text_of(text_col).alias("text")
    )
    partial_counts = rows.filter("lang IS NOT NULL").mapInArrow(
        count_partition, "lang string, gram bigint, n bigint"
    )
    return aggregate(partial_counts, ["lang", "gram"], n="sum(n)")


def _build_filter_words(members: DataFrame, num_slots: int) -> DataFrame:
    """Return the non-zero 64-bit words of the masks. Slot hashing must match :func:`_hash_to_slots`."""
    probes = members.selectExpr(
        "number", "gram", f"explode(sequence(0, {NUM_HASH_FUNCTIONS - 1})) AS probe"
    )
    bit_positions = derive_columns(
        probes,
        slot=f"((gram & {num_slots - 1}) + probe * (shiftright(gram, 32) | 1)) & {num_slots - 1}",
        place=f"(number DIV 8) * {num_slots} + slot",
        bit="place % 8 * 8 + number % 8",
    )
    return aggregate(
        bit_positions, ["place DIV 8 AS word"], bits="bit_or(shiftleft(1L, bit))"
    )


def _hash_to_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    step = (ngrams >> 32) | 1
    return [
        (ngrams + probe * step) & (num_slots - 1) for probe in range(NUM_HASH_FUNCTIONS)
    ]


def _hash_ngrams(
    texts: pa.Array, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hashes of all texts in sequence and the n-gram count per text."""
    lowered = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = sizes_to_offsets([len(text) for text in lowered])
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    in_word = _word_character_mask(int(code_points.max()).bit_length()).take(
        code_points
    )
    symbols = (code_points * in_word).astype(np.uint64)

    hashes = symbols
    is_valid_ngram = in_word[:-1] | in_word[1:]
    for order in range(2, max(orders) + 1):
        hashes = hashes[:-1] * _NGRAM_HASH_BASE + symbols[order - 1 :]
        if order > 2:
            is_valid_ngram = is_valid_ngram[:-1] & in_word[order - 2 : -1]
        if order in orders:
            positions = np.flatnonzero(is_valid_ngram)
            yield splitmix64(hashes[positions], order).view(np.int64), np.diff(
                np.searchsorted(positions, offsets)
            )


@cache
def _word_character_mask(bits: int) -> np.ndarray:
    """Return a mask of the code points below ``2 ** bits`` that are letters or combining marks."""
    return np.array(
        [
            category(chr(code_point))[0] in "LM"
            for code_point in range(min(1 << bits, 0x110000))
        ]
    )
