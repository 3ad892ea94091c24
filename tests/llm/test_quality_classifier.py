import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import byte_network, queries
from creditloom.llm.byte_network import Network
from creditloom.llm.quality_classifier import score_quality, train_quality_network
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
)

# Synthetic spam.
SPAM_TEXT = " BUY$$$ NOW$$$ "


def random_network(seed: int) -> Network:
    randn = np.random.default_rng(seed).standard_normal
    return Network(
        randn((513, 3)), 0.3 * randn((4, 3, 5)), 0.2 * randn((2, 5)), randn(1)
    )


def reference_probability(network: Network, text: str) -> float:
    """Compute the probability one window at a time, without sharing a buffer between texts."""
    data = text.encode()
    padding = [512] * (network.width - 1)
    chunk_size = byte_network.WINDOWS_PER_CHUNK
    token_ids = [
        byte
        + 256 * (end >= 8 and data[end - 8 : end] in data[max(end - 40, 0) : end - 1])
        for end, byte in enumerate(data, start=1)
    ]
    n_windows = chunk_size * ((len(token_ids) + len(padding)) // chunk_size + 1)
    embedded = network.embeddings[padding + token_ids + [512] * 2 * chunk_size]
    activations = [
        np.tensordot(embedded[i : i + network.width], network.filters)
        for i in range(n_windows)
    ]
    pooled = np.reshape(activations, (-1, chunk_size, len(activations[0]))).max(axis=1)
    logit = (
        pooled.max(axis=0) @ network.weights[0]
        + pooled.mean(axis=0) @ network.weights[1]
    )
    return 1 / (1 + np.exp(-logit - network.bias[0]))


def labels(spark, rows: list[tuple]):
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(2)]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "quality"]))


@pytest.mark.parametrize("bytes_at_once", [1, 37, 1 << 17])
def test_chunked_convolution_matches_reference(monkeypatch, bytes_at_once):
    monkeypatch.setattr(byte_network, "_BYTES_AT_ONCE", bytes_at_once)
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]] + [
        generate_text(1, 200)[:length] for length in range(120, 132)
    ]
    texts += [
        generate_text(2, 150),
        9 * "again and ",
        "abcdefgh",
        "abcdefgh",
        20 * "\0",
    ]
    network = random_network(1)
    expected = [reference_probability(network, text) for text in texts]
    assert network.probabilities(pa.array(texts)) == pytest.approx(expected)


def test_scoring_long_text_has_bounded_peak_memory():
    network = Network.untrained(32, 6, 8, bias=0, seed=0)
    texts = pa.array([800_000 * "again and "])
    tracemalloc.start()
    try:
        network.probabilities(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * texts.nbytes


def test_gradient_matches_finite_differences():
    network = random_network(2)
    rng = np.random.default_rng(3)
    texts = pa.array([generate_text(1, 60), "", 90 * "the "])
    targets = np.array([1, 0, 0.5])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        probabilities = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(texts)
        return -np.mean(
            targets * np.log(probabilities) + (1 - targets) * np.log(1 - probabilities)
        )

    for name, grad in network.gradient(texts, targets)._asdict().items():
        delta = 1e-7 * rng.standard_normal(grad.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (grad * delta).sum(), rel=1e-4
        )


def test_predicts_quality_of_held_out_documents(spark, larger_sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in corpora.read_sample_rows(larger_sample_dir, "labels")
    }
    actual = collect_sorted_by_id(queries.quality_scores(spark, larger_sample_dir))
    assert len(actual) == len(corpora.read_sample_rows(larger_sample_dir))
    for row in actual:
        assert row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in actual
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_sharded_training_learns_spam_at_any_position_and_scores_edge_cases(spark):
    texts = [
        generate_text(seed, 8)
        + SPAM_TEXT * (seed % 2)
        + generate_text(-seed, seed % 40)
        for seed in range(120)
    ]
    label_rows = [(seed, 1 - seed % 2) for seed in range(120)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    docs = create_documents_df(spark, texts)
    options = {"max_examples": 100, "examples_per_shard": 50}
    network = train_quality_network(
        corpora.with_conflicting_columns(docs), labels(spark, label_rows), **options
    )
    retrained = train_quality_network(
        docs.union(docs).repartition(5), labels(spark, label_rows[:120]), **options
    )
    assert all(map(np.array_equal, network, retrained))

    unseen_texts = [
        generate_text(500, 30),
        generate_text(500, 30) + SPAM_TEXT,
        generate_text(501, 50_000),
        generate_text(501, 50_000) + SPAM_TEXT,
    ]
    eval_df = corpora.with_conflicting_columns(
        create_documents_df(spark, unseen_texts + 2 * EDGE_CASE_TEXTS)
    )
    actual = collect_sorted_by_id(score_quality(eval_df, network))
    scores = [row["score"] for row in actual]
    assert [row["predicted"] for row in actual[:2]] == [1, 0]
    assert scores[3] < scores[2] / 10
    assert scores[4:14] == pytest.approx(scores[14:]) and scores[4] == pytest.approx(
        scores[5]
    )
    corpora.assert_other_columns_untouched(actual, "score")


def test_score_is_one_half_without_training_data(spark):
    network = train_quality_network(
        create_documents_df(spark, []), labels(spark, [(1, 0)])
    )
    assert tuple(score_quality(create_documents_df(spark, ["text"]), network).first())[
        -2:
    ] == (0.5, 1)
    assert score_quality(create_documents_df(spark, []), network).collect() == []
