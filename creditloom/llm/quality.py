"""Quality rules, run as a short-circuit cascade.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Each rule's cost
and rejection rate are profiled on a sample, and rules run in descending order of rejections per second.
The order affects runtime and the reported rejection reason, but never whether a document is kept.
"""

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import iter_chunks
from creditloom.llm.columns import map_chunks, text_of, with_struct_fields
from creditloom.operators.relational import aggregate
from creditloom.shipping import ship_library

REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_UPPERCASE_BYTES = string.ascii_uppercase.encode()
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)


class TextMetrics:
    """Lazily computed metrics for a single UTF-8 text."""

    def __init__(self, text: bytes):
        self.text = text

    def count(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in ``characters``."""
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.text.split()

    @property
    def n_words(self) -> int:
        """Number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.text) - self.count(_WHITESPACE_AND_CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """Number of characters typical of markup and spam."""
        return self.count(_SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return list(filter(bytes.strip, self.text.split(b"\n")))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_stutters(self) -> int:
        """Number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by duplicate word 5-grams, including the first occurrence."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return REPEAT_WINDOW + sum(
            min(REPEAT_WINDOW, b - a) for a, b in zip(starts, starts[1:])
        )


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns true if a document should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


DEFAULT_RULES = (
    QualityRule("too_short", lambda text: text.n_words < 10),
    QualityRule(
        "repeated_phrases", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
    ),
    QualityRule(
        "repeated_lines", lambda text: 100 * text.n_dup_lines > 50 * len(text.lines)
    ),
    QualityRule("stuttering", lambda text: 100 * text.n_stutters > 30 * text.n_words),
    QualityRule(
        "symbols",
        lambda text: text.n_symbols > 0 and 100 * text.n_symbols > 10 * text.n_words,
    ),
    QualityRule(
        "shouting",
        lambda text: 100 * text.count(_UPPERCASE_BYTES) > 50 * text.word_chars,
    ),
    QualityRule(
        "few_letters",
        lambda text: 100 * text.count(_NON_LETTER_BYTES) > 60 * text.word_chars,
    ),
    QualityRule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 20 * text.n_words,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Rejection count and CPU time for a rule run in isolation on a sample."""

    rule: QualityRule
    sampled: int = 0
    rejected: int = 0
    seconds: float = 0.0

    @property
    def rejections_per_second(self) -> float:
        """Ratio of selectivity to cost, used to order the cascade."""
        return self.rejected / max(self.seconds, 1e-9)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
    sample_rows: int = 2000,
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` random documents, sorted by descending rejections per second.

    Rules with no rejections come last, cheapest first. An empty sample preserves the input order.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[0].cast(pa.binary())):
                texts, stats = chunk.to_pylist(), []
                for index, rule in enumerate(rules):
                    start_time = time.thread_time()
                    rejected = sum(
                        bool(rule.rejects(TextMetrics(text))) for text in texts
                    )
                    seconds = time.thread_time() - start_time
                    stats.append(
                        {
                            "rule": index,
                            "n": len(texts),
                            "rejected": rejected,
                            "seconds": seconds,
                        }
                    )
                yield pa.RecordBatch.from_pylist(stats)

    if not rules:
        return []
    ship_library(docs.sparkSession)
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0).select(
        text_of(text_col)
    )
    stats = sample.toDF("text").mapInArrow(
        profile_batches, "rule bigint, n bigint, rejected bigint, seconds double"
    )
    totals = aggregate(
        stats, ["rule"], n="sum(n)", rejected="sum(rejected)", seconds="sum(seconds)"
    )
    totals_by_rule = {index: values for index, *values in totals.collect()}
    profiles = [
        RuleProfile(rule, *totals_by_rule.get(index, ()))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        profiles, key=lambda profile: (-profile.rejections_per_second, profile.seconds)
    )


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    *,
    text_col: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Apply rules in the given order, adding ``kept`` and ``rejected_by`` (the first failed rule).

    ``report`` lists :class:`TextMetrics` counts to add for every document, regardless of which rules ran.
    Rows are evaluated independently. Null and empty texts have no words, so the default rules reject them.
    """
    result_type = pa.struct(
        dict.fromkeys(report, pa.int64())
        | {"rejected_by": pa.string(), "kept": pa.bool_()}
    )

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        failed_rule = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return (
            *(getattr(metrics, name) for name in report),
            failed_rule,
            failed_rule is None,
        )

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(text) for text in texts.cast(pa.binary()).to_pylist()],
            result_type,
        )

    return with_struct_fields(
        docs, map_chunks(evaluate_batch, text_of(text_col), result_type)
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    text_col: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Order the rules with :func:`profile_rules`, then run :func:`apply_cascade` on all documents."""
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, text_col=text_col)
    ]
    return apply_cascade(docs, ordered_rules, text_col=text_col, report=report)
