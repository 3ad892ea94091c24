"""Backtracking SentencePiece encoder and the matching decoder.

A BPE tokenizer repeatedly merges the highest-scoring adjacent pair. The result is the unique segmentation
in which all adjacent pieces are compatible: re-running BPE on their concatenation yields the same two
pieces. The encoder therefore scans left to right, taking the longest piece compatible with the previous
one. If there is none it backtracks, and records the position in a bitfield so that it is not retried.
This runs in linear time and produces exactly the same ids as the SentencePiece library.
"""

import re
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm.arrays import get_offsets, unpack_binary
from creditloom.llm.columns import map_chunks, named, text_of, with_struct_fields
from creditloom.llm.memo import MemoCache
from creditloom.llm.piece_model import PieceType, PieceModel

SPACE_MARK = "▁"
WORD_CACHE_SIZE = 650_000
PAIR_CACHE_SIZE = 300_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_MERGE_SCORE = float("-inf")
_INVALID_BYTES_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model: bytes, *, text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` for each text, without BOS or EOS ids. ``model`` is the content of a model file.

    Null and empty texts produce no ids. Out-of-vocabulary characters fall back to byte pieces. With
    ``verify``, the ids are also decoded and ``round_trips`` reports whether the result matches the input.
    It matches unless the text contains the space marker U+2581, which decodes to a space.
    """
    PieceModel.parse(model)
    result_type = pa.struct(
        {"token_ids": _TOKEN_IDS_TYPE} | ({"round_trips": pa.bool_()} if verify else {})
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(model)(texts)
        checks = [pc.equal(_get_decoder(model)(ids), texts)] if verify else []
        return pa.StructArray.from_arrays([ids, *checks], fields=list(result_type))

    return with_struct_fields(
        docs, map_chunks(encode_batch, text_of(text_col), result_type)
    )


def decode(
    df: DataFrame,
    model: bytes,
    *,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text for each list of token ids.

    Null and empty lists decode to an empty string, and control ids produce no output. Each byte piece that
    is not part of a valid UTF-8 sequence decodes to U+FFFD. Null and out-of-vocabulary ids are treated as
    the unknown piece.
    """
    PieceModel.parse(model)
    ids = named(ids_col).try_cast("array<int>")
    return df.withColumn(
        text_col, map_chunks(lambda lists: _get_decoder(model)(lists), ids, pa.string())
    )


class Encoder:
    """Encodes texts as lists of token ids."""

    def __init__(self, model: PieceModel):
        vocab = model.of_kind(PieceType.NORMAL)
        self._scores = {piece.text: piece.score for piece in vocab.values()}
        self._packed_ids = {
            piece.text: array("i", [token_id]).tobytes()
            for token_id, piece in vocab.items()
        }
        self._byte_ids = {
            piece.byte: token_id
            for token_id, piece in model.of_kind(PieceType.BYTE).items()
        }
        self._leading_space = b" " if model.adds_leading_space else b""

        # Only match pieces that BPE merges can produce. Single characters are always candidates.
        reachable = {
            piece
            for piece in self._scores
            if len(piece) > 1 and self.merged(piece) == [piece]
        }
        self._next_shorter = {
            piece: next(
                (
                    piece[:n]
                    for n in range(len(piece) - 1, 1, -1)
                    if piece[:n] in reachable
                ),
                piece[0],
            )
            for piece in reachable
        }
        self._matcher = ahocorasick.Automaton()
        for piece in reachable or [SPACE_MARK]:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()

        # If no piece spans a word boundary, each word is encoded and cached independently.
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in reachable)
        self._segments = re.compile(
            rb"(?s).+" if spans_words else rb" +[^ ]*|[^ ]+"
        ).findall
        self._segment_ids = MemoCache(self._encode_segment, WORD_CACHE_SIZE)
        self._compatible = MemoCache(
            lambda pair: self.merged("".join(pair)) == list(pair), PAIR_CACHE_SIZE
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        encoded, space_mark = [], SPACE_MARK.encode()
        for text in texts.cast(pa.binary()).to_pylist():
            segments = (
                self._segments(self._leading_space + text.replace(space_mark, b" "))
                if text
                else ()
            )
            encoded.append(b"".join(map(self._segment_ids.__getitem__, segments)))
        ids, offsets = unpack_binary(pa.array(encoded, pa.large_binary()), np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    def merged(self, text: str) -> list[str]:
        """Run reference BPE on a short text: repeatedly merge the highest-scoring pair, leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == _NO_MERGE_SCORE:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def split(self, text: str) -> list[str]:
        """Return the same pieces as :meth:`merged`, using backtracking."""
        longest_match = [*text, ""]
        # Matches are ordered by end position, so the longest match for each start is written last.
        for end, (end_offset, piece) in self._matcher.iter(text):
            longest_match[end - end_offset] = piece

        compatible = self._compatible
        next_shorter = self._next_shorter.get
        failed = bytearray(len(text) // 8 + 1)
        pieces, pos, piece = [], 0, longest_match[0]
        while piece:
            end = pos + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (
                not pieces or compatible[pieces[-1], piece]
            ):
                pieces.append(piece)
                pos, piece = end, longest_match[end]
            elif not (piece := next_shorter(piece)):
                failed[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
        return pieces

    def _encode_segment(self, segment: bytes) -> bytes:
        pieces = self.split(segment.decode().replace(" ", SPACE_MARK))
        get_packed_id = self._packed_ids.get
        return b"".join(
            [get_packed_id(piece) or self._spelt_in_bytes(piece) for piece in pieces]
        )

    def _spelt_in_bytes(self, character: str) -> bytes:
        return array("i", map(self._byte_ids.get, character.encode())).tobytes()


class Decoder:
    """Decodes lists of token ids into texts."""

    def __init__(self, model: PieceModel):
        piece_decoders = {
            PieceType.NORMAL: lambda piece: piece.text.replace(
                SPACE_MARK, " "
            ).encode(),
            PieceType.BYTE: lambda piece: bytes([piece.byte]),
            PieceType.UNKNOWN: lambda _: model.unknown_surface.encode(),
            PieceType.CONTROL: lambda _: b"",
        }
        kinds = [piece.kind for piece in model.pieces]
        self._surfaces = pa.array(
            [piece_decoders[piece.kind](piece) for piece in model.pieces],
            pa.large_binary(),
        )
        self._unknown = kinds.index(PieceType.UNKNOWN)
        self._is_control = np.array(kinds) == PieceType.CONTROL
        self._has_added_space = [
            model.adds_leading_space and piece.text.startswith(SPACE_MARK)
            for piece in model.pieces
        ]

    def __call__(self, lists: pa.Array) -> pa.Array:
        offsets = get_offsets(lists)
        ids = lists.values[offsets[0] : offsets[-1]].fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids >= len(self._surfaces)), self._unknown, ids)
        data, byte_offsets = unpack_binary(self._surfaces.take(ids))
        control_indices = np.flatnonzero(self._is_control[ids])

        def decode_span(start: int, stop: int) -> str:
            while start < stop and self._is_control[ids[start]]:
                start += 1
            # Control ids produce no output, but bytes on either side must not combine into one character.
            splits = byte_offsets[
                [
                    start,
                    *control_indices[
                        slice(*control_indices.searchsorted((start, stop)))
                    ],
                    stop,
                ]
            ]
            text = "".join(
                _decode_utf8(data[a:b].tobytes()) for a, b in pairwise(splits)
            )
            return (
                text[1:] if start < stop and self._has_added_space[ids[start]] else text
            )

        spans = zip(
            pairwise((offsets - offsets[0]).tolist()), lists.is_valid().to_pylist()
        )
        return pa.array(
            [decode_span(*span) if is_valid else "" for span, is_valid in spans],
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTES_PATTERN.sub("�", data.decode(errors="surrogateescape"))


@lru_cache(maxsize=1)
def _get_encoder(model: bytes) -> Encoder:
    """Return this Python worker's encoder, so that its caches are reused across tasks."""
    return Encoder(PieceModel.parse(model))


@lru_cache(maxsize=1)
def _get_decoder(model: bytes) -> Decoder:
    return Decoder(PieceModel.parse(model))
