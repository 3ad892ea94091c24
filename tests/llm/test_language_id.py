import re
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest

from creditloom.llm import language_id, queries
from creditloom.llm.language_id import identify_language, train_language_filters
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
)

ALPHABETS = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx", "αβγ", "абв"]


def test_predicts_language_of_held_out_documents(spark, larger_sample_dir):
    input_rows = corpora.read_sample_rows(larger_sample_dir)
    actual = collect_sorted_by_id(queries.languages(spark, larger_sample_dir))
    assert [row["held_out"] for row in actual] == [
        crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in input_rows
    ]
    is_correct = [
        row["lang_pred"] == input_row["lang"]
        for row, input_row in zip(actual, input_rows)
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_handles_multiple_language_bitmasks_and_edge_cases(spark):
    # Each language's sample includes text in the first language, and one row has no label.
    texts = [
        f"{generate_text(1, 600, letters)} {generate_text(2, 30, 'abc')}"
        for letters in ALPHABETS
    ] + ["zzz zzz", None]
    filters = train_language_filters(
        create_documents_df(spark, texts, lang=[*ALPHABETS, None, "none"]), slot_bits=14
    )
    assert filters.languages == tuple(sorted(ALPHABETS))

    unseen_texts = (
        [generate_text(3, 20, letters).upper() for letters in ALPHABETS]
        + ["zzz zzz"]
        + EDGE_CASE_TEXTS
    )
    actual = collect_sorted_by_id(
        identify_language(
            corpora.with_conflicting_columns(create_documents_df(spark, unseen_texts)),
            filters,
        )
    )
    assert [row["lang_pred"] for row in actual[:10]] == ALPHABETS
    assert min(row["score"] for row in actual[:10]) > 0.95
    assert actual[10]["score"] == 0
    for text, row in zip(unseen_texts, actual):
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
    corpora.assert_other_columns_untouched(actual, "score")


def test_corrects_for_false_positives_and_breaks_ties_alphabetically(spark):
    texts = [generate_text(1, 60, "abcdefghij"), "xyz zyx", "xyz zyx"]
    labelled_df = create_documents_df(
        spark, texts, lang=["crowded", "twin b", "twin a"]
    )
    filters = train_language_filters(labelled_df, slot_bits=10)
    assert filters.false_positive_rates[0] > 0.4
    assert (
        abs(filters.shares(pa.array([generate_text(2, 3_000, "klmnopqrstuvw")]))[0, 0])
        < 0.05
    )
    assert (
        identify_language(create_documents_df(spark, ["xyz zyx"]), filters)
        .first()
        .lang_pred
        == "twin a"
    )


def test_language_is_undetermined_without_training_data(spark):
    filters = train_language_filters(create_documents_df(spark, []))
    assert tuple(
        identify_language(create_documents_df(spark, ["some text"]), filters).first()
    )[-2:] == ("und", 0)
    assert identify_language(create_documents_df(spark, []), filters).collect() == []


def test_many_languages_are_scored_in_size_limited_groups(spark, monkeypatch):
    monkeypatch.setattr(language_id, "GROUP_BYTES", 50 << 10)
    langs = [f"language {i:04d}" for i in range(1_025)]
    texts = [3 * chr(0x4E00 + i) for i in range(1_024)] + [3 * chr(0x4E00)]
    docs = create_documents_df(spark, texts, lang=langs)
    filters = train_language_filters(docs, slot_bits=10)
    assert [len(group.languages) for group in filters.groups()] == [400, 400, 225]
    actual = collect_sorted_by_id(identify_language(docs, filters))
    assert [row["lang_pred"] for row in actual] == [*langs[:-1], langs[0]]


def test_scores_match_exact_ngram_sets(spark, sample_dir):
    def extract_ngrams(text: str) -> list[str]:
        words = (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
        return [
            word[i : i + n]
            for word in words
            for n in (3, 4)
            for i in range(len(word) - n + 1)
        ]

    rows = corpora.read_sample_rows(sample_dir)
    counts = defaultdict(Counter)
    for row in rows:
        counts[row["lang"]].update(
            extract_ngrams(row["text"]) if crc32(b"%d" % row["doc_id"]) % 4 != 2 else ()
        )
    totals = {lang: lang_counts.total() for lang, lang_counts in counts.items()}

    def is_member(ngram: str, lang: str) -> bool:
        max_freq = max(counts[other][ngram] / totals[other] for other in counts)
        return counts[lang][ngram] / totals[lang] >= max(5e-6, 0.25 * max_freq)

    ngram_sets = {
        lang: {ngram for ngram in counts[lang] if is_member(ngram, lang)}
        for lang in sorted(counts)
    }
    for row, actual in zip(
        rows, collect_sorted_by_id(queries.languages(spark, sample_dir)), strict=True
    ):
        doc_ngrams = extract_ngrams(row["text"])
        scores = {
            lang: sum(ngram in ngram_set for ngram in doc_ngrams) / len(doc_ngrams)
            for lang, ngram_set in ngram_sets.items()
        }
        assert actual["score"] == pytest.approx(max(scores.values()), abs=1e-3)
        assert scores[actual["lang_pred"]] == max(scores.values())
