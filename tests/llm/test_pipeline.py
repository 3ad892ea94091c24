import math
from bisect import bisect
from itertools import accumulate
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from xxhash import xxh64_intdigest

import corpus_pipeline
from creditloom.llm import queries
from creditloom.scratch import materialise, recording_intermediates
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
)

SHARED_PASSAGE = generate_text(100, 60)
CLEAN_TEXTS = [
    *(generate_text(seed, 80) for seed in range(40)),
    generate_text(40, 20_000),
]
TEXTS_WITH_SHARED_PASSAGE = [
    f"{generate_text(seed, 24)}\n{SHARED_PASSAGE}" for seed in (50, 51)
]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].replace("\n", " "),
    f"{CLEAN_TEXTS[40]} more",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = [
        *CLEAN_TEXTS,
        *TEXTS_WITH_SHARED_PASSAGE,
        SHARED_PASSAGE,
        *DUPLICATE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    sources = [[None, "web", "web", "books"][i % 4] for i in range(len(texts))]
    docs = create_documents_df(spark, texts, source=sources, lang=sources)
    data_dir = str(tmp_path_factory.mktemp("pipeline"))
    docs_with_duplicate = docs.union(docs.filter("doc_id = 2"))
    corpora.with_conflicting_columns(docs_with_duplicate).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return data_dir


def run_stages(spark, docs, data_dir: str) -> list[list[dict]]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(
            stage(
                spark,
                corpora.with_conflicting_columns(docs.select(docs.columns[:5])),
                data_dir,
            )
        )
        results.append(collect_sorted_by_id(docs))
    return results


def test_each_stage_processes_previous_stage_output(spark, folder, tokenizer_dir):
    filtered, deduplicated, trimmed, mixed, encoded = run_stages(
        spark, queries.read_documents(spark, folder), folder
    )
    assert all(
        list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in (filtered, deduplicated, trimmed, mixed)
    )
    assert [row["doc_id"] for row in filtered] == sorted([*range(47), 2])
    assert [row["text"] for row in deduplicated] == [
        *CLEAN_TEXTS,
        *TEXTS_WITH_SHARED_PASSAGE,
        SHARED_PASSAGE,
    ]
    assert [row["text"] for row in trimmed] == [
        *CLEAN_TEXTS,
        *(text.removesuffix(SHARED_PASSAGE) for text in TEXTS_WITH_SHARED_PASSAGE),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)

    assert all(row in trimmed for row in mixed)
    assert len({row["doc_id"] for row in mixed}) < len(mixed)
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_MODEL)
    )
    assert [row["token_ids"] for row in encoded] == tokenizer.encode(
        [row["text"] for row in mixed]
    )
    assert all(row["round_trips"] for row in encoded)
    with recording_intermediates() as written_paths:
        assert collect_sorted_by_id(corpus_pipeline.run(spark, folder)) == encoded
    assert [path for path in written_paths if Path(path).exists()] == written_paths[-1:]


def count_null_row_copies(n_rows: int) -> int:
    """Sum the Poisson(1) draws for all-null rows. Hashing skips nulls, so only the seed and row index matter."""
    cdf = list(accumulate(1 / math.e / math.factorial(count) for count in range(15)))
    seed = xxh64_intdigest(bytes(4), 42)
    probabilities = [
        xxh64_intdigest(i.to_bytes(8, "little"), seed) / 2**64 for i in range(n_rows)
    ]
    return sum(bisect(cdf, probability) for probability in probabilities)


@pytest.mark.parametrize(
    ("number", "rows_kept"), list(enumerate([0, 1, 6, count_null_row_copies(6), 6]))
)
def test_each_stage_handles_all_null_rows(spark, folder, number, rows_kept):
    nulls_df = create_documents_df(
        spark, 6 * [None], doc_id=6 * [None], lang=6 * [None], source=6 * [None]
    )
    assert (
        len(corpus_pipeline.STAGES[number][1](spark, nulls_df, folder).collect())
        == rows_kept
    )


def test_each_stage_handles_empty_input(spark, folder):
    assert run_stages(spark, create_documents_df(spark, []), folder) == 5 * [[]]
