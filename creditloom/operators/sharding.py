"""Key salting for per-lead operations on bureau accounts that are skewed by lead.

Scoring joins accounts to their lead, ranks duplicates and computes per-lead totals. All three can
share one shuffle on ``(lead_id, shard)``:

* a regular lead has a single shard;
* a hot lead is salted across multiple shards by sanction and opening date, which keeps the
  duplicates of an account co-located;
* a hot account (one with many duplicates) is distributed in blocks of ``row_seq``, and its ranks
  are offset by the row count of the earlier blocks.

The choice of hot keys affects only partitioning, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import round_to_micros
from creditloom.functions.sql import Sql, case_when, is_in
from creditloom.operators.numbering import compute_block_offsets
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    join_lookup,
)
from creditloom.scratch import materialise
from creditloom.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.creditloom.heavyKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000
# Columns that an account shares with its duplicates under either policy.
ACCOUNT_KEYS = ("lead_id", "sanction", "opened")

_ACCOUNT_HASH = f"xxhash64({', '.join(ACCOUNT_KEYS)})"
_SAMPLES_PER_HOT_KEY = 25
# The hot key threshold and the maximum shard size, as fractions of the mean partition size.
_HEAVY_PART, _SHARD_PART = 1 / 4, 1 / 16
_BLOCK_BITS = 10
_BLOCK_ID = f"shiftright(row_seq, {_BLOCK_BITS}) + {2 ** (63 - _BLOCK_BITS)}"


@dataclass(frozen=True)
class Sharding:
    """A salting plan: hot lead IDs grouped by shard count, and the hashes of hot accounts."""

    heavy_leads: Mapping[int, Sequence[int]]
    heavy_accounts: Sequence[int]

    @classmethod
    def measure(
        cls, accounts: DataFrame, alternate_sanction: Sql = "sanction"
    ) -> "Sharding":
        """Detect hot keys by sampling the key columns. The sample is used only for statistics.

        A key is hot if its row count is high both in absolute terms and relative to a shuffle partition.
        The relative threshold bounds the number of hot keys, so all of them can be collected to the driver.
        ``alternate_sanction`` is the sanction under another policy, so one measurement can serve both.
        """
        spark = accounts.sparkSession
        hot_key_rows = int(
            spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        min_samples = min(_SAMPLES_PER_HOT_KEY, hot_key_rows)
        n_partitions = get_shuffle_partitions(spark)

        # Each sampled row counts towards its account, its lead and the table total.
        samples = accounts.sample(min_samples / hot_key_rows, seed=0).selectExpr(
            f"""stack(4,
                lead_id, {_ACCOUNT_HASH}, true,
                lead_id, xxhash64(lead_id, {alternate_sanction}, opened), {alternate_sanction} <> sanction,
                lead_id, NULL, true,
                NULL, NULL, true
            ) AS (lead_id, account, counts)"""
        )
        key_counts = aggregate(
            samples, ["lead_id", "account"], n="count_if(counts)"
        ).filter(f"n >= {min_samples}")
        top_keys = (
            key_counts.orderBy(F.expr("-n"))
            .limit(1 + 3 * int(n_partitions / _HEAVY_PART))
            .collect()
        )

        mean_partition_size = max((key.n for key in top_keys), default=0) / n_partitions
        hot_leads, hot_accounts = defaultdict(list), []
        for key in top_keys:
            if key.lead_id is None or key.n < mean_partition_size * _HEAVY_PART:
                continue
            if key.account is None:
                n_shards = 2 ** math.ceil(
                    math.log2(key.n / (mean_partition_size * _SHARD_PART))
                )
                hot_leads[n_shards].append(key.lead_id)
            else:
                hot_accounts.append(key.account)
        return cls(dict(hot_leads), hot_accounts)

    def attach_leads(
        self, accounts: DataFrame, leads: DataFrame, rank_by: Sql | None = None
    ) -> DataFrame:
        """Assign each account a shard and join it to its lead, dropping accounts with no matching lead.

        If ``rank_by`` is given, also apply :meth:`with_duplicate_rank`. It may reference only account columns.
        Ranking runs before the join, so both share one sort that does not include the lead's columns.
        """
        shard_cases = [
            (is_in("lead_id", ids), str(n_shards))
            for n_shards, ids in self.heavy_leads.items()
        ]
        n_shards = case_when(shard_cases, "1") if shard_cases else "1"
        salted_accounts = derive_columns(
            accounts,
            block=f"IF({is_in(_ACCOUNT_HASH, self.heavy_accounts)}, {_BLOCK_ID}, NULL)",
            shard=f"pmod(coalesce(block, {_ACCOUNT_HASH}), {n_shards})",
        ).repartition("lead_id", "shard")
        replicated_leads = derive_columns(
            leads, shard=f"explode(sequence(0L, {n_shards} - 1))"
        )
        if rank_by is None:
            return salted_accounts.join(replicated_leads, ["lead_id", "shard"])

        # Duplicate lead rows fan out their accounts in the join, and the extra rows rank as duplicates.
        numbered_leads = derive_columns(
            replicated_leads,
            listing="row_number() OVER (PARTITION BY lead_id, shard ORDER BY shard)",
            listings="count(*) OVER (PARTITION BY lead_id, shard ORDER BY shard)",
        )
        ranked = self.with_duplicate_rank(salted_accounts, rank_by).join(
            numbered_leads, ["lead_id", "shard"]
        )
        ranked = replace_columns(
            ranked, duplicate_rank="(duplicate_rank - 1) * listings + listing"
        )
        return ranked.drop("listing", "listings")

    def with_duplicate_rank(self, accounts: DataFrame, dedup_key: Sql) -> DataFrame:
        """Rank rows with the same lead, sanction, opening date and ``dedup_key`` in ``row_seq`` order."""
        accounts = derive_columns(accounts, likeness=dedup_key)
        # Put the shard keys first so that a subsequent per-lead total can reuse this sort.
        row_number = """row_number() OVER (
            PARTITION BY lead_id, shard, sanction, opened, likeness, block ORDER BY row_seq)"""
        ranked = derive_columns(accounts, duplicate_rank=f"bigint({row_number})")
        if not self.heavy_accounts:
            return ranked

        group_keys = [*ACCOUNT_KEYS, "likeness"]
        counts = aggregate(
            accounts.filter("block IS NOT NULL"), [*group_keys, "block"], n="count(*)"
        )
        offsets = materialise(
            compute_block_offsets(counts, group_keys, 64 - _BLOCK_BITS).filter(
                "rows_before > 0"
            )
        )
        ranked = join_lookup(
            ranked, offsets, [*group_keys, "block"], nulls_match=group_keys
        )
        return replace_columns(
            ranked, duplicate_rank="duplicate_rank + coalesce(rows_before, 0)"
        )

    def heavy_rows(self, accounts: DataFrame) -> DataFrame:
        """Return the accounts that belong to hot leads."""
        return accounts.filter(is_in("lead_id", chain(*self.heavy_leads.values())))

    def with_lead_total(
        self,
        accounts: DataFrame,
        name: str,
        amount: Sql,
        hot_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Add the per-lead sum of ``amount``, rounded to six decimal places, to each account.

        A hot lead's sum spans multiple shards. Pass ``hot_rows`` to compute it from already materialised rows.
        """
        shard_total = f"sum({amount}) OVER (PARTITION BY lead_id, shard)"
        if not self.heavy_leads:
            return derive_columns(accounts, **{name: round_to_micros(shard_total)})

        hot_rows = self.heavy_rows(accounts) if hot_rows is None else hot_rows
        hot_lead_totals = aggregate(
            hot_rows, ["lead_id"], across_shards=f"sum({amount})"
        )
        joined = derive_columns(
            accounts, in_shard="double(NULL)" if hot_rows is accounts else shard_total
        ).join(F.broadcast(hot_lead_totals), "lead_id", "left")
        total = round_to_micros("coalesce(across_shards, in_shard)")
        return joined.selectExpr(
            "* EXCEPT (in_shard, across_shards)", f"{total} AS {name}"
        )
