import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import divergence, queries
from creditloom.llm.divergence import audit_divergence
from tests.compare import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    generate_text,
)


def reference_audit(texts, langs, sources, min_documents: int) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in zip(texts, langs, sources, strict=True):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_weights(counts: Counter, vocabulary: list[str]) -> list[int]:
        total = sum(counts[term] + 2 for term in vocabulary)
        return [1 + 10**9 * (counts[term] + 2) // total for term in vocabulary]

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    rows = []
    for lang, by_source in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        lang_weights = compute_weights(sum(by_source.values(), Counter()), vocabulary)
        source_weights = {
            source: compute_weights(counts, vocabulary)
            for source, counts in by_source.items()
        }
        for source, weights in source_weights.items():
            pairs = [
                (-sum(map(term_divergence, weights, source_weights[other])), other)
                for other in source_weights.keys() - {source}
            ]
            source_counts = by_source[source]
            terms = [
                (-term_divergence(p, q), term)
                for term, p, q in zip(vocabulary, weights, lang_weights)
                if source_counts[term] and p > q
            ]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                rows += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return sorted(rows)


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries.SOURCE_DIVERGENCE_SQL.read_text()
        ).to_arrow_table()
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_rows(queries.source_divergence(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "sizes", [{}, {"counts_per_block": 150, "sources_per_panel": 3}]
)
def test_edge_cases_match_reference_across_block_and_panel_sizes(spark, sizes):
    rng = random.Random(1)
    texts = (
        [generate_text(seed, 40, "aBé") for seed in range(200)]
        + 3 * EDGE_CASE_TEXTS
        + [generate_text(0, 50_000, "ab")]
    )
    langs = rng.choices(["en", None, ""], k=len(texts))
    sources = rng.choices([*5 * ["hot"], *"abcdeé", "￿", "🙂", None], k=len(texts))
    # A language with an empty vocabulary, a source without terms, and two sources that tie.
    extra_rows = [("x", "rare", "a"), (None, "rare", "b"), ("1 2", "en", "mute")]
    extra_rows += [("ab ba", "en", source) for source in ("twin", "Twin")]
    texts, langs, sources = map(list, zip(*zip(texts, langs, sources), *extra_rows))

    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, texts, lang=langs, source=sources, term=langs)
    )
    actual = sorted(
        map(tuple, audit_divergence(docs, min_documents=3, **sizes).collect())
    )
    assert actual == reference_audit(texts, langs, sources, 3)
    assert ("rare", "a", "pair", "b", 0, 1) in actual


def test_term_reordering_keeps_run_length_encoding_compact():
    rng = np.random.default_rng(1)
    rows = [{"source": source, "term": None, "p": 2} for source in "abc"]
    for source in "abc":
        counts = enumerate(rng.poisson(0.5, 5_000))
        rows += [
            {"source": source, "term": f"t{n}", "p": 2 + count}
            for n, count in counts
            if count
        ]
    n_terms = len({row["term"] for row in rows} - {None})
    block = pa.Table.from_pylist(
        [row | {"lang": "", "block": 0, "panels": 1} for row in rows]
    )
    run_ends = divergence._encode_block(block)["ends"].to_pylist()
    assert [source_ends[-1] for source_ends in run_ends] == 3 * [n_terms]
    assert sum(map(len, run_ends)) < 3 * n_terms / 100


def test_weights_stay_exact_beyond_64_bits(spark):
    count, total = 10**13 + 7, 3 * 10**13 + 1
    counts_df = spark.sql(f"SELECT {count} AS n, {total} AS total, 10L AS vocabulary")
    (weight,) = counts_df.selectExpr(divergence._weight_expr("n", "total")).first()
    assert weight == 1 + 10**9 * (count + 2) // (total + 20)


def test_empty_input_returns_no_rows(spark):
    assert audit_divergence(create_documents_df(spark, [])).collect() == []
