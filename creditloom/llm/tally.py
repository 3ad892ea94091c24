"""Distributed duplicate detection: report to each block which of its keys occur at least twice globally.

Keys are range-partitioned into shards. If every block wrote to every shard, the number of shuffled rows would
be quadratic in the corpus size, so keys pass through levels of nodes with a bounded fan-out. Each node merges
the lists from a few senders, keeps at most two copies of each key, and splits them into narrower ranges for
the next level. The nodes of the last level are the shards. Responses, one bit per key, return along the same
path.

Every node handles about as many keys as one block, and each level has ``fan_out`` rows per node.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    run_length_encode,
    unpack_binary,
)

MESSAGE_SCHEMA = "node bigint, sender bigint, payload binary, is_note boolean"

_UNIT_BITS = 15


class KeyCodec(ABC):
    """Defines how sorted lists of one key type are sharded and serialised."""

    @abstractmethod
    def shard_of(self, keys: np.ndarray, n_shards: int) -> np.ndarray:
        """Return each key's shard, which must be non-decreasing in the key."""

    @abstractmethod
    def encode(self, keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Encode each key list delimited by ``bounds`` as a binary value."""

    @abstractmethod
    def decode(self, payloads: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the output of :meth:`encode` into keys and bounds."""


@dataclass(frozen=True)
class CounterIndexCodec(KeyCodec):
    """Delta-encodes indices into a sketch of ``size`` counters.

    Each delta is a varint of 16-bit units, most significant first. The top bit is a continuation flag.
    """

    size: int

    def shard_of(self, keys: np.ndarray, n_shards: int) -> np.ndarray:
        return keys // math.ceil(self.size / n_shards)

    def encode(self, keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
        deltas = np.diff(keys, prepend=0)
        flag = 1 << _UNIT_BITS
        deltas[bounds[:-1]] = keys[bounds[:-1]]
        overflow_idx = np.flatnonzero(deltas >= flag)
        high = deltas[overflow_idx, None] >> _UNIT_BITS * np.arange(4, 0, -1)
        positions = np.broadcast_to(overflow_idx[:, None], high.shape)[high > 0]
        units = np.insert(
            (deltas & (flag - 1)).astype(np.uint16),
            positions,
            high[high > 0] % flag + flag,
        )
        return pack_binary(units, bounds + np.searchsorted(positions, bounds))

    def decode(self, payloads: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        units, bounds = unpack_binary(payloads, np.uint16)
        high_idx = np.flatnonzero(units >> _UNIT_BITS)
        deltas = (units % (1 << _UNIT_BITS)).astype(np.int64)
        _, run_bounds = run_length_encode(high_idx - np.arange(len(high_idx)))
        deltas[high_idx] <<= _UNIT_BITS * (
            np.repeat(run_bounds[1:], np.diff(run_bounds)) - np.arange(len(high_idx))
        )
        prefix_sums = sizes_to_offsets(deltas)
        keys = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
        return np.delete(keys, high_idx), bounds - np.searchsorted(high_idx, bounds)


class DigestCodec(KeyCodec):
    """Encodes 128-bit digests as raw bytes."""

    dtype = np.dtype("S16")

    def shard_of(self, keys: np.ndarray, n_shards: int) -> np.ndarray:
        return keys.view(">u4")[::4].astype(np.int64) * n_shards >> 32

    def encode(self, keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pack_binary(keys, bounds)

    def decode(self, payloads: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return unpack_binary(payloads, self.dtype)


@dataclass(frozen=True)
class Tally:
    """A multi-level shuffle between the blocks (level 0) and the ``fan_out ** levels`` shards.

    A node id has one base-``fan_out`` digit per level. At level n, the last n digits identify the node's key
    range, and the remaining digits identify the group of blocks it serves.
    """

    keys: KeyCodec
    levels: int
    fan_out: int

    @classmethod
    def spanning(cls, codec: KeyCodec, n_blocks: int, max_fan_out: int) -> "Tally":
        """Create a tally with the fewest levels that serve ``n_blocks`` blocks, with at least as many shards."""
        levels = next(levels for levels in count(1) if max_fan_out**levels >= n_blocks)
        return cls(
            codec,
            levels,
            next(fan_out for fan_out in count(1) if fan_out**levels >= n_blocks),
        )

    def ask(self, sender: int, keys: np.ndarray, level: int = 0) -> pa.Table:
        """Build the request messages for sorted keys, sending at most two copies of each key."""
        keys = keys[_first_two_mask(keys)]
        range_ids, bounds = self._ranges(keys, level)
        group_size = self.fan_out ** (level + 1)
        return _build_messages(
            sender // group_size * group_size + range_ids,
            sender,
            self.keys.encode(keys, bounds),
        )

    def note(self, block_id: int, payload: bytes) -> pa.Table:
        """Build a pass-through message that is returned to its block unchanged, along with the responses."""
        return _build_messages(
            np.array([block_id]), block_id, pa.array([payload]), is_note=True
        )

    def answered(self, requests: DataFrame, level: int = 1) -> DataFrame:
        """Return the response to each request, addressed to its sender."""
        nodes = requests.repartition("node").groupBy("node")
        # Use lambdas: Spark would count a bound method's ``self`` as a parameter and pass the grouping key.
        if level == self.levels:
            return nodes.applyInArrow(
                lambda group: self.reply(group, None, level), MESSAGE_SCHEMA
            )
        forwarded = nodes.applyInArrow(
            lambda group: self._pass_on(group, level), MESSAGE_SCHEMA
        )
        cogrouped = nodes.cogroup(self.answered(forwarded, level + 1).groupBy("node"))
        return cogrouped.applyInArrow(
            lambda group, responses: self.reply(group, responses, level), MESSAGE_SCHEMA
        )

    def reply(
        self, requests: pa.Table, responses: pa.Table | None, level: int
    ) -> pa.Table:
        """Build a node's replies from its requests and, unless it is a shard, the next level's ``responses``."""
        notes, requests = split_notes(requests)
        if not len(requests):
            return notes
        keys, bounds = self.keys.decode(requests["payload"])
        order = np.argsort(keys)
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[order] = (
            _duplicate_mask(keys[order])
            if responses is None
            else self.read(keys[order], responses, level)
        )
        replies = _build_messages(
            requests["sender"].to_numpy(),
            requests["node"][0].as_py(),
            _pack_bits(is_duplicate, bounds),
        )
        return pa.concat_tables([replies, notes.cast(replies.schema)])

    def read(self, keys: np.ndarray, responses: pa.Table, level: int = 0) -> np.ndarray:
        """Decode responses into a mask of which of the sorted, requested keys occur at least twice."""
        was_sent = _first_two_mask(keys)
        _, bounds = self._ranges(keys[was_sent], level)
        data, byte_offsets = unpack_binary(responses.sort_by("sender")["payload"])
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[was_sent] = np.unpackbits(data)[
            concat_ranges(8 * byte_offsets[:-1], np.diff(bounds))
        ]
        return is_duplicate

    def _pass_on(self, requests: pa.Table, level: int) -> pa.Table:
        keys, _ = self.keys.decode(split_notes(requests)[1]["payload"])
        return self.ask(requests["node"][0].as_py(), np.sort(keys), level)

    def _ranges(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the next-level ranges that the sorted keys fall into, and the bounds of each range's keys."""
        shard_ids = self.keys.shard_of(keys, self.fan_out**self.levels)
        return run_length_encode(shard_ids // self.fan_out ** (self.levels - level - 1))


def split_notes(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split messages into pass-through notes and all other messages."""
    is_note = messages["is_note"].to_numpy()
    return messages.filter(is_note), messages.filter(~is_note)


def _build_messages(
    recipients: np.ndarray, sender: int, payloads: pa.Array, is_note: bool = False
) -> pa.Table:
    senders = np.full(len(recipients), sender, np.int64)
    note_flags = np.full(len(recipients), is_note)
    return pa.table(
        {
            "node": recipients,
            "sender": senders,
            "payload": payloads,
            "is_note": note_flags,
        }
    )


def _first_two_mask(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first two elements of each run of equal values."""
    mask = np.ones(len(sorted_keys), bool)
    mask[2:] = sorted_keys[2:] != sorted_keys[:-2]
    return mask


def _duplicate_mask(sorted_keys: np.ndarray) -> np.ndarray:
    equals_next = sorted_keys[1:] == sorted_keys[:-1]
    return np.append(equals_next, False) | np.append(False, equals_next)


def _pack_bits(bits: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each list of bits into a binary value, padded to a whole number of bytes."""
    sizes = np.diff(bounds)
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    padded = np.zeros(8 * byte_offsets[-1], bool)
    padded[concat_ranges(8 * byte_offsets[:-1], sizes)] = bits
    return pack_binary(np.packbits(padded), byte_offsets)
