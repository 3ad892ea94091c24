"""A runtime filter that drops rows with no matching join key before the shuffle.

Keys are inserted into a split-block Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). The filter is a small table with one row per block, built by an
aggregation and probed by a broadcast join, at under two bytes per key. It has no false negatives, and the
downstream join removes false positives. Spark only injects its own if the build side is a few megabytes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import Sql
from creditloom.operators.relational import aggregate
from creditloom.scratch import materialise

MAX_BYTES_SETTING = "spark.creditloom.keyFilterBytes"
DEFAULT_MAX_BYTES = 32 << 20
WORDS_PER_BLOCK = 8
# False positive rates at these loads are 1 in 300 and 1 in 3. Beyond that the filter is not worth its cost.
KEYS_PER_BLOCK, MOST_KEYS_PER_BLOCK = 40, 128


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over the values of column ``key``. If ``blocks`` is None, all rows pass."""

    key: str
    n_blocks: int
    blocks: DataFrame | None

    @classmethod
    def build(cls, rows: DataFrame, key: str, n_keys: int) -> "KeyFilter":
        """Build a filter for ``n_keys`` keys, or a no-op one if they do not fit in :data:`MAX_BYTES_SETTING`."""
        max_bytes = int(
            rows.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES))
        )
        n_blocks = min(n_keys // KEYS_PER_BLOCK + 1, max_bytes // (8 * WORDS_PER_BLOCK))
        if n_keys >= n_blocks * MOST_KEYS_PER_BLOCK:
            return cls(key, 0, None)
        word_aggregates = {
            f"_word_{n}": f"bit_or({_bit_mask(key, n)})" for n in range(WORDS_PER_BLOCK)
        }
        blocks = aggregate(
            rows, [f"{_block_index(key, n_blocks)} AS _block"], **word_aggregates
        )
        return cls(key, n_blocks, materialise(blocks))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. The key's type must match the build side's."""
        if self.blocks is None:
            return rows
        bit_checks = (
            f"(_word_{n} & {_bit_mask(self.key, n)}) <> 0"
            for n in range(WORDS_PER_BLOCK)
        )
        condition = " AND ".join(
            [f"{_block_index(self.key, self.n_blocks)} = _block", *bit_checks]
        )
        return rows.join(F.broadcast(self.blocks), F.expr(condition), "left_semi")


def _block_index(key: str, n_blocks: int) -> Sql:
    return f"pmod(xxhash64({key}, 0), {n_blocks})"


def _bit_mask(key: str, word_index: int) -> Sql:
    return f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * word_index}) & 63))"
