from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm import queries
from creditloom.llm.quality import (
    DEFAULT_RULES,
    TextMetrics,
    QualityRule,
    apply_cascade,
    apply_quality_rules,
    profile_rules,
)
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
    split_words,
)

CLEAN_TEXT = generate_text(1, 120)
# Deliberately low-quality texts, keyed by the first default rule that each fails.
LOW_QUALITY_TEXTS = {
    "too_short": "just nine words are not quite enough for this",
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT[:300]}",
    "repeated_lines": "\n".join(f"{word}\nmenu\nhome" for word in CLEAN_TEXT.split()),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "word_length": CLEAN_TEXT.replace(" ", ""),
}


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        ),
    )


@given(
    st.lists(
        st.sampled_from(["a ", "b ", "é", "\n", "\r", "#", "\x1c", "\u00a0", "🙂 "]),
        max_size=80,
    )
)
def test_metrics_match_reference(fragments):
    metrics = TextMetrics("".join(fragments).encode())
    assert tuple(
        getattr(metrics, name) for name in queries.BASE_METRICS
    ) == reference_metrics("".join(fragments))


def test_query_matches_reference(spark, corpus_dir):
    actual = collect_sorted_by_id(queries.quality_rule_results(spark, corpus_dir))
    for row, input_row in zip(
        actual, corpora.read_sample_rows(corpus_dir), strict=True
    ):
        n_words, *_, n_repeat_words = expected = reference_metrics(input_row["text"])
        assert tuple(row[name] for name in queries.BASE_METRICS) == expected
        assert row["base_failed"] == (n_words < 10 or 5 * n_repeat_words > n_words)
        assert not (row["base_failed"] and row["kept"])


def test_rule_results_agree_with_quality_labels(spark, larger_sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in corpora.read_sample_rows(larger_sample_dir, "labels")
    }
    actual = (
        queries.quality_rule_results(spark, larger_sample_dir)
        .filter("NOT base_failed")
        .collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in actual if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_each_rule_triggers_and_order_only_affects_rejection_reason(spark):
    docs = corpora.with_conflicting_columns(
        create_documents_df(
            spark, [CLEAN_TEXT, CLEAN_TEXT, None, "", *LOW_QUALITY_TEXTS.values()]
        )
    )
    forward, backward = (
        collect_sorted_by_id(apply_cascade(docs, DEFAULT_RULES[::step]))
        for step in (1, -1)
    )
    assert [row["rejected_by"] for row in forward] == [
        None,
        None,
        "too_short",
        "too_short",
        *LOW_QUALITY_TEXTS,
    ]
    assert (
        [row["kept"] for row in forward]
        == [row["kept"] for row in backward]
        == 2 * [True] + 10 * [False]
    )
    corpora.assert_other_columns_untouched(forward, "kept")


def test_rules_are_ordered_by_rejections_per_second(spark):
    rules = [
        QualityRule("idle", lambda metrics: False),
        QualityRule("dear", lambda metrics: sum(range(100_000)) > 0),
        QualityRule("cheap", lambda metrics: metrics.text.startswith(b"a")),
    ]
    profiles = profile_rules(create_documents_df(spark, 100 * ["a", "b"]), rules)
    actual = [
        (profile.rule.name, profile.rejected, profile.sampled) for profile in profiles
    ]
    assert actual == [("cheap", 100, 200), ("dear", 200, 200), ("idle", 0, 200)]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda metrics: not metrics.n_words),
        QualityRule("ratio", lambda metrics: 1 / metrics.n_words > 1),
    ]
    actual = collect_sorted_by_id(
        apply_cascade(create_documents_df(spark, ["", "a"]), rules)
    )
    assert [row["kept"] for row in actual] == [False, True]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []
