import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from creditloom.llm import pieces, queries
from creditloom.llm.piece_model import PieceType, Piece, PieceModel
from tests.llm import corpora
from tests.llm.corpora import create_documents_df, collect_sorted_by_id, generate_text


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> bytes:
    return (tokenizer_dir / queries.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def test_query_matches_sentencepiece(spark, corpus_dir, library):
    actual = collect_sorted_by_id(queries.piece_round_trip(spark, corpus_dir))
    for row, input_row in zip(
        actual, corpora.read_sample_rows(corpus_dir), strict=True
    ):
        ids = library.encode(input_row["text"] or "")
        texts = (",".join(map(str, ids)), library.decode(ids))
        digests = [sha256(text.encode()).hexdigest() for text in texts]
        assert list(row.values())[1:] == [len(ids), *digests]


def test_encoding_matches_sentencepiece_on_edge_cases(model, library):
    rng = random.Random(1)
    parsed_model = PieceModel.parse(model)
    fragments = [piece.text for piece in parsed_model.pieces]
    fragments += 900 * [" ", "  ", "\n", "\0", "🦜", "\U0010ffff", "=", "-"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    runs = [char * length for char in " -=.a" for length in range(70)]
    texts += [
        f"{prefix}{run}{suffix}"
        for run in runs
        for prefix in ("", "x")
        for suffix in ("", "the")
    ]
    assert pieces.Encoder(parsed_model)(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_decoding_matches_sentencepiece_on_random_ids(model, library):
    rng = random.Random(2)
    candidate_ids = [*range(400), *(20 * [0, 1, 2, library.piece_to_id("▁")])]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(20_000)]
    actual = pieces.Decoder(PieceModel.parse(model))(
        pa.array([[5], *sequences], pa.list_(pa.int32()))[1:]
    )
    assert actual.to_pylist() == [library.decode(ids) for ids in sequences]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-4, 0), max_size=25
    ),
    st.text("ab▁"),
)
def test_backtracking_matches_bpe_merging_for_any_scores(scores, text):
    vocabulary = tuple(
        Piece(piece, score, PieceType.NORMAL) for piece, score in scores.items()
    )
    encoder = pieces.Encoder(PieceModel(vocabulary, True, "?"))
    assert encoder.split(text) == encoder.merged(text)


def test_round_trip_with_edge_cases(spark, model):
    texts = [
        None,
        "",
        " two  spaces ",
        "🦜\0\r\n",
        generate_text(1, 30_000),
        " two  spaces ",
        "a▁b",
    ]
    docs = corpora.with_conflicting_columns(
        create_documents_df(spark, texts, token_ids=texts)
    )
    actual = collect_sorted_by_id(
        pieces.decode(pieces.encode(docs, model, verify=True), model)
    )
    assert [row["decoded"] for row in actual] == [text or "" for text in texts[:-1]] + [
        "a b"
    ]
    assert [row["round_trips"] for row in actual] == 6 * [True] + [False]
    corpora.assert_other_columns_untouched(actual)


def test_decodes_null_and_out_of_range_ids(spark, model):
    tokens_df = spark.createDataFrame(
        [(0, None), (1, [None, -1, 10**12])], "doc_id int, token_ids array<bigint>"
    )
    assert [
        row["decoded"]
        for row in collect_sorted_by_id(pieces.decode(tokens_df.coalesce(1), model))
    ] == ["", 3 * " ⁇ "]


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.parse(b"")


def test_empty_input_returns_no_rows(spark, model):
    assert (
        pieces.decode(
            pieces.encode(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )
