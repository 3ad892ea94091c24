import math
from bisect import bisect
from collections import Counter
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from creditloom.llm import queries
from creditloom.llm.mixing import mix_sources, poisson_quantiles, compute_sampling_rates
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, collect_sorted_by_id

SOURCES = (
    3_000 * ["crawl"] + 600 * ["books"] + 399 * [None] + ["rare"] + 100 * ["unwanted"]
)
WEIGHTS = {"crawl": 2, "books": 5, None: 1, "rare": 2, "absent": 7}


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark, [None, "", "a", "b c"] * (len(SOURCES) // 4), source=SOURCES
    )


@pytest.mark.parametrize("mean", [0.0, 1e-9, 0.3, 1.0, 7.5, 900.0])
def test_poisson_quantiles_match_inverse_cdf(mean):
    probabilities = np.random.default_rng(1).random(2_000)
    pmf = (
        [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(2_000)]
        if mean
        else [1]
    )
    actual = poisson_quantiles(
        pa.array(probabilities), pa.array(np.full(len(probabilities), mean))
    )
    assert (
        actual.to_pylist()
        == np.searchsorted(np.cumsum(pmf), probabilities, "right").tolist()
    )


def test_mixture_matches_source_weights_and_is_shuffled(spark, docs):
    rates = compute_sampling_rates(docs, WEIGHTS, epochs=2)
    mixed = (
        mix_sources(corpora.with_conflicting_columns(docs), rates).toArrow().to_pylist()
    )
    counts = Counter(row["source"] for row in mixed)
    assert set(counts) == {"crawl", "books", None, "rare"}
    for source, count in counts.items():
        expected = 2 * len(SOURCES) * WEIGHTS[source] / 10
        assert abs(count - expected) < 4 * math.sqrt(expected)

    assert len({(row["doc_id"], row["copy"]) for row in mixed}) == len(mixed)
    assert Counter(row["doc_id"] for row in mixed) == {
        row["doc_id"]: row["n_copies"] for row in mixed
    }
    assert (
        abs(np.corrcoef([row["doc_id"] for row in mixed], range(len(mixed)))[0, 1])
        < 0.05
    )
    corpora.assert_other_columns_untouched(mixed, "copy", "rate")


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    rates = compute_sampling_rates(docs)
    baseline = collect_sorted_by_id(mix_sources(docs, rates), "shuffle_key")
    assert baseline == collect_sorted_by_id(
        mix_sources(docs.repartition(5), rates), "shuffle_key"
    )
    assert baseline != collect_sorted_by_id(
        mix_sources(docs, rates, seed=1), "shuffle_key"
    )


def test_sampling_rates_use_size_and_temperature(spark):
    sized_df = create_documents_df(
        spark, 5 * ["x"], source=list("aabcc"), n_chars=[500, 400, 100, None, -5]
    )
    rates = {
        row.source: row[1:]
        for row in compute_sampling_rates(sized_df, size_col="n_chars").collect()
    }
    assert rates == {
        "a": pytest.approx((0.75, 750 / 900)),
        "b": pytest.approx((0.25, 2.5)),
        "c": (0, 0),
    }


def test_samples_each_duplicate_row_without_truncating_long_texts(spark):
    duplicates_df = create_documents_df(spark, 2 * ["w" * 500_000], doc_id=[None, None])
    mixed = mix_sources(
        duplicates_df, compute_sampling_rates(duplicates_df, epochs=9)
    ).collect()
    copy_counts = [row.n_copies for row in mixed if row.copy == 0]
    assert (len(copy_counts), sum(copy_counts)) == (2, len(mixed))
    assert {len(row.text) for row in mixed} == {500_000}


def test_source_of_identical_rows_matches_weight_and_is_shuffled(spark):
    ids = 3_000 * [None] + list(range(3_000))
    sources = 3_000 * ["echo"] + 3_000 * ["web"]
    docs = create_documents_df(spark, 6_000 * ["same"], doc_id=ids, source=sources)
    mixed = mix_sources(
        docs, compute_sampling_rates(docs, {"echo": 1, "web": 3})
    ).collect()
    assert abs(Counter(row.source for row in mixed)["echo"] - 1_500) < 4 * math.sqrt(
        1_500
    )
    assert len({row.shuffle_key for row in mixed}) == len(mixed)


def test_query_matches_reference_poisson_counts_and_source_weights(
    spark, larger_sample_dir
):
    rows = corpora.read_sample_rows(larger_sample_dir)
    sizes = Counter(row["source"] for row in rows)
    weights = {source: queries.SOURCE_WEIGHTS.get(source, 1) for source in sizes}
    expected_counts = {
        source: len(rows) * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    rates = {source: expected_counts[source] / sizes[source] for source in sizes}
    assert min(rates.values()) < 0.5 and max(rates.values()) > 2

    def reference_copy_count(row: dict) -> int:
        encoded_fields = (row[name].encode() for name in ("source", "text"))
        hash_inputs = [
            bytes(4),
            row["doc_id"].to_bytes(8, "little"),
            *encoded_fields,
            bytes(8),
        ]
        row_hash = reduce(
            lambda seed, value: xxh64_intdigest(value, seed), hash_inputs, 42
        )
        rate = rates[row["source"]]
        pmf = (
            math.exp(-rate) * rate**count / math.factorial(count) for count in range(40)
        )
        return bisect(list(accumulate(pmf)), row_hash / 2**64)

    mixed = (
        queries.source_mixture(spark, larger_sample_dir)
        .select("doc_id", "source")
        .collect()
    )
    assert Counter(row.doc_id for row in mixed) == Counter(
        {row["doc_id"]: reference_copy_count(row) for row in rows}
    )
    actual_counts = Counter(row.source for row in mixed)
    assert all(
        abs(actual_counts[source] - count) < 4 * math.sqrt(count)
        for source, count in expected_counts.items()
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = create_documents_df(spark, [])
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(empty_df, {"a": -1})
