from collections import Counter

from creditloom.llm.repeats import with_duplicate_index
from tests.builders import settings
from tests.llm.corpora import create_documents_df, with_conflicting_columns


def test_indexes_duplicates_consecutively_and_preserves_other_columns(spark):
    pairs = (
        5 * [(None, None)]
        + 3 * [(None, "")]
        + 4 * [(1, "a")]
        + [(1, "b"), (2, "a"), (3, None)]
    )
    docs = create_documents_df(
        spark,
        [text for _, text in pairs],
        doc_id=[doc_id for doc_id, _ in pairs],
        n_chars=range(15),
    )
    docs = with_conflicting_columns(docs).selectExpr(
        "*", "map('a', 1) AS part", "NULL AS group", "1 AS part"
    )
    actual = with_duplicate_index(docs, "number", "doc_id", ["text"]).collect()
    expected = [
        (*pair, index)
        for pair, count in Counter(pairs).items()
        for index in range(count)
    ]
    assert Counter((row.doc_id, row.text, row.number) for row in actual) == Counter(
        expected
    )
    assert {row.n_chars: row[:-1] for row in actual} == {
        row.n_chars: row[:] for row in docs.collect()
    }


def test_skewed_key_is_spread_across_partitions(spark):
    docs = spark.range(0, 32_000, numPartitions=32).selectExpr("7 AS doc_id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = (
            with_duplicate_index(docs, "n", "doc_id")
            .selectExpr("n", "spark_partition_id()")
            .collect()
        )
    assert sorted(index for index, _ in actual) == list(range(32_000))
    assert (
        max(Counter(partition_id for _, partition_id in actual).values()) < 32_000 / 3
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_duplicate_index(
            create_documents_df(spark, []), "number", "doc_id"
        ).collect()
        == []
    )
