import random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from creditloom.llm import queries
from creditloom.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    cluster_near_duplicates,
)
from creditloom.scratch import materialise
from tests.builders import get_final_plan, settings
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, collect_sorted_by_id, generate_text


def reference_simhash(text: str | None) -> int:
    words = corpora.split_words(corpora.lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_edges(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    values = np.array(fingerprints, np.uint64)
    pair_indices = np.nonzero(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return list(zip(values[pair_indices[0]].tolist(), values[pair_indices[1]].tolist()))


def label_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the index in ``nodes`` of the first member of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    first_indices = {}
    return {
        node: first_indices.setdefault(id(components[node]), i)
        for i, node in enumerate(nodes)
    }


def test_query_matches_reference(spark, corpus_dir, tmp_path):
    texts = [row["text"] for row in corpora.read_sample_rows(corpus_dir)]
    texts += [generate_text(1, length) for length in range(600, 660, 2)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = label_connected_components(
        fingerprints, brute_force_edges(fingerprints, 2)
    )
    actual = collect_sorted_by_id(queries.near_duplicates(spark, str(tmp_path)))
    assert [(row["fingerprint"], row["component_id"]) for row in actual] == [
        (f"{fingerprint:016x}", component_ids[fingerprint])
        for fingerprint in fingerprints
    ]
    assert any(
        (fingerprint ^ fingerprints[component_ids[fingerprint]]).bit_count() > 2
        for fingerprint in fingerprints
    )


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_edges_preserve_components_in_skewed_buckets_and_across_batches(
    spark, distance
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(900):
        base_value = rng.choice(values) if rng.random() < 0.6 else values[2]
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    values = list(set(values))
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(values, np.uint64).view(np.int64)})
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = build_similarity_edges(
            fingerprints_df, distance, slice_rows=20
        ).toArrow()
    actual = list(
        zip(*(column.to_numpy().view(np.uint64).tolist() for column in edges.columns))
    )
    assert label_connected_components(values, actual) == label_connected_components(
        values, brute_force_edges(values, distance)
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    long_text = generate_text(3, 100_000)
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (1, None),
        (2, " "),
    ]
    rows += [
        (None, long_text),
        (None, long_text),
        *((doc_id, text_b) for doc_id in range(100, 400)),
    ]
    docs = create_documents_df(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    deduplicated = collect_sorted_by_id(
        drop_near_duplicates(corpora.with_conflicting_columns(docs))
    )
    assert len(deduplicated) == 4
    expected = {(1, None), (5, text_a), (5, text_b), (None, long_text)}
    assert {(row["doc_id"], row["text"]) for row in deduplicated} == expected
    corpora.assert_other_columns_untouched(deduplicated)

    clustered = collect_sorted_by_id(
        cluster_near_duplicates(corpora.with_conflicting_columns(docs)), "component_id"
    )
    assert [row["component_id"] for row in clustered] == 2 * [1] + 305 * [5] + 2 * [
        None
    ]


def test_deduplication_shuffles_texts_once(spark):
    docs = materialise(create_documents_df(spark, ["a", "a", "b"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(drop_near_duplicates(docs))
    assert "Exchange" not in plan.partition("Join")[0]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
