import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm import queries, substring_dedup
from creditloom.llm.arrays import sizes_to_offsets
from creditloom.llm.substring_dedup import remove_repeated_passages
from creditloom.llm.tally import CounterIndexCodec, DigestCodec, Tally
from creditloom.llm.words import TokenizedTexts
from tests.builders import settings, get_shuffle_row_counts
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
    split_words,
)


def reference_retained_words(texts: list[str | None], window: int) -> list[list[str]]:
    tokenized = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    retained = []
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        retained.append([word for i, word in enumerate(words) if i not in removed])
    return retained


def test_query_matches_brute_force(spark, corpus_dir):
    texts = [row["text"] for row in corpora.read_sample_rows(corpus_dir)]
    expected = [
        (
            len(split_words(text)),
            len(split_words(text)) - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for text, retained in zip(texts, reference_retained_words(texts, 35))
    ]
    actual = collect_sorted_by_id(queries.substring_dedup_stats(spark, corpus_dir))
    assert [
        (row["n_words"], row["n_removed"], row["kept_sha256"]) for row in actual
    ] == expected
    assert any(0 < n_removed < n_words for n_words, n_removed, _ in expected)


@pytest.mark.parametrize(
    ("window", "max_fan_out"), [(1, 4_096), (6, 4_096), (1, 9), (6, 4)]
)
def test_matches_brute_force_with_small_blocks_and_skewed_passages(
    spark, window, max_fan_out
):
    rng = random.Random(window)
    # The long words differ only in the middle, which the prefilter's fast hash ignores.
    vocabulary = [
        "a",
        "b",
        "c",
        "B",
        "é",
        "samestart-1-sameending",
        "samestart-2-sameending",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        f"{generate_text(seed, 9)} {generate_text(0, 20)}\t{generate_text(-seed, 9)}"
        for seed in range(1, 150)
    ]
    options = {"block_bytes": 2_000, "max_fan_out": max_fan_out}
    actual = collect_sorted_by_id(
        remove_repeated_passages(create_documents_df(spark, texts), window, **options)
    )
    assert [split_words(row["text"]) for row in actual] == reference_retained_words(
        texts, window
    )


def test_shuffle_rows_grow_at_most_8x_for_4x_input(spark):
    def count_shuffle_rows(n_texts: int) -> int:
        docs_df = create_documents_df(
            spark, [generate_text(seed, 100) for seed in range(n_texts // 2)] * 2
        )
        return sum(
            get_shuffle_row_counts(
                remove_repeated_passages(docs_df, 6, block_bytes=4_000, max_fan_out=10)
            )
        )

    assert count_shuffle_rows(480) <= 8 * count_shuffle_rows(120)


@pytest.mark.parametrize(("blocks", "levels"), [(200, 1), (4_097, 2), (25_000_000, 3)])
def test_nodes_respect_max_fan_out(blocks, levels):
    tally = Tally.spanning(DigestCodec(), blocks, 4_096)
    digests = np.sort(
        np.frombuffer(random.Random(1).randbytes(16 * 100_000), DigestCodec.dtype)
    )
    assert tally.levels == levels and blocks <= tally.fan_out**levels < 1.1 * blocks
    assert len(tally.ask(blocks - 1, digests)) == tally.fan_out <= 4_096


def test_removes_duplicate_spans_and_preserves_remaining_whitespace(spark):
    texts = [" one\n a b  c\ttwo  a b c", "a\nb c", "x x x x y", "a b", "c d", None]
    actual = collect_sorted_by_id(
        remove_repeated_passages(
            corpora.with_conflicting_columns(create_documents_df(spark, texts)), 3
        )
    )
    assert [row["text"] for row in actual] == [
        " one\n two  ",
        "",
        "y",
        "a b",
        "c d",
        "",
    ]
    spans = [
        [(span["start"], span["stop"]) for span in row["removed_spans"]]
        for row in actual
    ]
    assert spans == [[(1, 4), (5, 8)], [(0, 3)], [(0, 4)], [], [], []]
    corpora.assert_other_columns_untouched(actual, "n_words")


def test_handles_duplicate_rows_null_ids_and_long_text(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        generate_text(2, 40),
        generate_text(2, 40),
        generate_text(3, 40),
        long_text,
        long_text[-1_000:],
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, texts, doc_id=[7, 7, 7, None, None])
    )
    assert sorted(split_words(row.text) for row in result_df.collect()) == sorted(
        reference_retained_words(texts, 35)
    )


def test_skewed_duplicate_rows_are_distributed_evenly_across_blocks(spark):
    skewed_df = spark.range(4_000).selectExpr(
        "IF(id % 2 = 0, NULL, string(id)) AS id", "'same' AS text"
    )
    partitioned_df = substring_dedup._Plan.laid_out(
        window=35, blocks=10, counters=2, max_fan_out=10
    ).deal(skewed_df)
    block_sizes = Counter(row.block for row in partitioned_df.collect())
    assert block_sizes.total() == 4_000
    assert max(block_sizes.values()) < 500


def test_preserves_passthrough_columns_of_any_type(spark):
    extra_columns = [
        "timestamp_seconds(doc_id) AS seen",
        "map('a', array(1)) AS tags",
        "NULL AS blank",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        docs_df = create_documents_df(spark, ["a", "b"]).selectExpr("*", *extra_columns)
        assert collect_sorted_by_id(
            remove_repeated_passages(docs_df).select(docs_df.columns)
        ) == collect_sorted_by_id(docs_df)


def test_texts_are_shuffled_once(spark, corpus_dir):
    result_df = remove_repeated_passages(queries.read_documents(spark, corpus_dir))
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    texts = [
        generate_text(1, 20_000),
        generate_text(2, 20_000) + " " + generate_text(1, 120),
    ]
    blocks = [
        pa.table({"block": [block_id], "text": [text]})
        for block_id, text in enumerate(texts)
    ]
    plan = substring_dedup._Plan.laid_out(
        window=35, blocks=4, counters=640_000, max_fan_out=4
    )
    sketches = pa.concat_tables(map(plan.sketch, blocks))
    shards = (sketches.filter(pc.field("node") == node_id) for node_id in range(4))
    merged = pa.concat_tables(
        plan.counters.reply(shard, None, level=1) for shard in shards
    )
    candidate_mask = plan._estimated_repeated(
        TokenizedTexts(blocks[0]["text"]), merged.filter(pc.field("node") == 0)
    )
    assert candidate_mask[:86].all()
    assert candidate_mask[86:].mean() < 0.02


@given(st.lists(st.lists(st.integers(0, 2**60), min_size=1).map(sorted), min_size=1))
def test_delta_encoded_indices_round_trip(index_lists):
    indices = np.concatenate(index_lists)
    offsets = sizes_to_offsets([len(values) for values in index_lists])
    codec = CounterIndexCodec(2**60)
    decoded, decoded_offsets = codec.decode(codec.encode(indices, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        indices.tolist(),
        offsets.tolist(),
    )
