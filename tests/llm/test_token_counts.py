import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditloom.llm import queries
from creditloom.llm.token_counts import TokenCountCache, TokenizerFile, count_tokens
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, collect_sorted_by_id

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|>b <|ENDOFTEXT|> <|end oftext|>",
    "it 's it's \u0301e ΟΔΟΣ Σ",
]


def reference_token_counts(path, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return [
            len(ids)
            for ids in SentencePieceProcessor(model_file=str(path)).encode(texts)
        ]
    return [
        len(ids)
        for ids in Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.fixture(scope="module")
def word_tokenizer(spark, tokenizer_dir):
    return TokenizerFile.read(
        spark, str(tokenizer_dir / queries.COUNTING_TOKENIZER), word_by_word=True
    )


def test_query_matches_tokenizer_library(spark, corpus_dir, tokenizer_dir):
    texts = [row["text"] for row in corpora.read_sample_rows(corpus_dir)]
    expected_counts = reference_token_counts(
        tokenizer_dir / queries.COUNTING_TOKENIZER, texts
    )
    actual = collect_sorted_by_id(queries.token_counts(spark, corpus_dir))
    assert [tuple(row.values())[1:] for row in actual] == [
        (len((text or "").encode()), count, count > 2048)
        for text, count in zip(texts, expected_counts)
    ]


def test_shared_cache_is_keyed_by_tokenizer(spark, tokenizer_dir, output_dir):
    docs_df = corpora.with_conflicting_columns(create_documents_df(spark, TEXTS))
    for name in (queries.COUNTING_TOKENIZER, "byte_bpe_50k.json", queries.PIECE_MODEL):
        by_word = name == queries.COUNTING_TOKENIZER
        tokenizer = TokenizerFile.read(
            spark, str(tokenizer_dir / name), word_by_word=by_word
        )
        actual = collect_sorted_by_id(count_tokens(docs_df, tokenizer, output_dir))
        assert [row["n_tokens"] for row in actual] == reference_token_counts(
            tokenizer_dir / name, TEXTS
        )


def test_only_distinct_cache_misses_are_tokenized(spark, word_tokenizer, tmp_path):
    first_cache, second_cache = (
        TokenCountCache(spark, str(tmp_path / name), word_tokenizer)
        for name in ("first", "second")
    )
    docs_df = create_documents_df(
        spark, ["a b", " a\n\tb", "a b", "c"], doc_id=[1, None, 1, 1]
    )
    rows = count_tokens(docs_df, word_tokenizer, str(tmp_path / "first")).collect()
    assert sorted(row.n_tokens for row in rows) == [1, 2, 2, 2]
    assert first_cache.read().count() == 2

    # Offset the cached counts so cache hits can be distinguished from recomputed values.
    second_cache.append(
        first_cache.read().selectExpr(
            "tokenizer", "digest", "n_tokens + 100 AS n_tokens"
        )
    )
    for _ in range(2):
        actual_df = count_tokens(
            create_documents_df(spark, ["a  b", "d e f"]),
            word_tokenizer,
            str(tmp_path / "second"),
        )
        assert [row["n_tokens"] for row in collect_sorted_by_id(actual_df)] == [102, 3]
        assert second_cache.read().count() == 3


def test_word_by_word_mode_rejects_whitespace_sensitive_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        TokenizerFile.read(
            spark, str(tokenizer_dir / "byte_bpe_50k.json"), word_by_word=True
        )


def test_empty_input_returns_no_rows(spark, word_tokenizer, output_dir):
    assert (
        count_tokens(
            create_documents_df(spark, []), word_tokenizer, output_dir
        ).collect()
        == []
    )
