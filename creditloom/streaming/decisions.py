"""Streaming jobs that score leads as bureau accounts arrive and maintain the decision history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal
from creditloom.operators.history import HISTORY_TYPES
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    first_per_key,
    union_all,
)
from creditloom.operators.rollup import (
    compute_lead_totals,
    merge_subtotals,
    compute_standard_subtotals,
    with_lead_totals,
)
from creditloom.operators.sharding import ACCOUNT_KEYS, Sharding
from creditloom.plans.standard import StandardScoring
from creditloom.schemas import SCHEMAS, create_empty_table
from creditloom.scratch import temporary_intermediates
from creditloom.session import run_concurrently
from creditloom.sinks.tables import VersionedTable
from creditloom.streaming.base import StreamJob
from creditloom.streaming.tables import KeyedTable, CompactedState


class UnderwritingStreamJob(StreamJob):
    """Incrementally update each lead's decision from a stream of ``tradelines``.

    Each batch scores only its own accounts and adds their subtotals to the running subtotals. If a new
    account sorts before the one previously ranked first in its duplicate group, that account is retracted
    and recounted as a duplicate. This avoids fully rescoring leads with many accounts, and lets the state
    be compacted to the subtotals and the first account of each duplicate group.

    The other inputs of ``scoring`` are static. The first batch persists the applicants and scores all of
    them, so leads without accounts also get a decision.
    """

    REPEATS = (*ACCOUNT_KEYS, "institution")
    SUBTOTALS = """
        lead_id bigint, lender string, accounts bigint, ordinary double, shg_group double,
        shg_individual double, loss double, mfi_past_due double, base_total double,
        final_total double, adjusted_total double, lenders bigint"""
    SCHEMA = """
        lead_id bigint, decision string, reasons string, exposure double, lenders bigint,
        total_installment double, modelled_income double"""

    def __init__(self, scoring: StandardScoring, folder: str):
        spark = scoring.inputs.spark
        super().__init__(spark, folder)
        self._scoring = scoring
        filled_schema = (
            scoring.fill(create_empty_table(spark, "tradelines"))
            .schema.toNullable()
            .toDDL()
        )
        self._applicants = VersionedTable(spark, f"{folder}/applicants")
        self._firsts = CompactedState(
            spark, f"{folder}/firsts", filled_schema, self.REPEATS, self._first_repeats
        )
        self._subtotals = CompactedState(
            spark, f"{folder}/subtotals", self.SUBTOTALS, ["lead_id"], merge_subtotals
        )
        self._decisions = KeyedTable(
            spark, f"{folder}/decisions", self.SCHEMA, ["lead_id"]
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The applicants and policy are reused across batches, so load them outside the temporary scope.
        load_applicants = self._applicants.read if batch_id else self._store_applicants
        applicants, _ = run_concurrently(
            self.spark, load_applicants, lambda: self._scoring.policy
        )
        with temporary_intermediates(self.spark):
            self._decide(batch_id, self._scoring.fill(batch), applicants)

    def _decide(
        self, batch_id: int, new_accounts: DataFrame, applicants: DataFrame
    ) -> None:
        (_, prior_accounts), sharding = run_concurrently(
            self.spark,
            lambda: self._firsts.append(batch_id, new_accounts),
            lambda: Sharding.measure(new_accounts),
        )
        prior_deduped = self._first_repeats(prior_accounts)
        accounts = union_all(
            derive_columns(new_accounts, is_new="true"),
            derive_columns(prior_deduped, is_new="false"),
        )
        ranked = self._scoring.using(
            leads=applicants, filled=accounts, sharding=sharding
        ).cleaned
        deltas, prior_subtotals = self._subtotals.append(
            batch_id, self._changes(ranked)
        )
        if batch_id:
            applicants = applicants.join(deltas.select("lead_id").distinct(), "lead_id")
        totals = compute_lead_totals(
            merge_subtotals(union_all(deltas, prior_subtotals))
        )
        scored = self._scoring.using(totalled=with_lead_totals(applicants, totals))
        self._decisions.upsert(batch_id, scored.decisions)

    def _store_applicants(self) -> DataFrame:
        return self._applicants.publish(self._scoring.applicants)

    def _first_repeats(self, accounts: DataFrame) -> DataFrame:
        value_columns = [name for name in accounts.columns if name not in self.REPEATS]
        return first_per_key(accounts, self.REPEATS, value_columns)

    def _changes(self, ranked: DataFrame) -> DataFrame:
        """Compute subtotal deltas from new accounts ranked together with their previously seen duplicates."""
        weighted_accounts = ranked.selectExpr(
            "* EXCEPT (duplicate_rank)",
            """explode(CASE
                WHEN is_new THEN map(duplicate_rank, 1)
                WHEN duplicate_rank > 1 THEN map(1L, -1, 2L, 1) END) AS (duplicate_rank, weight)""",
        )
        scored = self._scoring.using(cleaned=weighted_accounts)
        return compute_standard_subtotals(
            scored.accounts, scored.policy, weight="weight"
        )

    def result(self) -> DataFrame:
        stored = self._decisions.read()
        if self._decisions.is_written():
            return stored
        empty_tradelines = create_empty_table(self.spark, "tradelines")
        return self._scoring.only(
            self._scoring.applicants, empty_tradelines
        ).decisions.to(stored.schema)


class HistoryStreamJob(StreamJob):
    """Maintain the latest decision per lead from a stream of ``decision_history``.

    The state holds one row per lead, plus the keys of all rows seen so that redelivered rows are
    deduplicated. A null ``decided_on`` defaults to ``run_date``.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, run_date: date):
        super().__init__(spark, folder)
        self._run_date = run_date
        schema = f"{SCHEMAS['decision_history']}, n_versions bigint"
        self._history = KeyedTable(spark, f"{folder}/history", schema, ["lead_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        dated = replace_columns(
            stream, decided_on=f"coalesce(decided_on, {literal(self._run_date)})"
        )
        return aggregate(
            dated.dropDuplicates(["lead_id", "row_seq"]),
            ["lead_id"],
            latest=f"max_by(struct({', '.join(HISTORY_TYPES)}), row_seq)",
            n_versions="count(*)",
        ).selectExpr("latest.*", "n_versions")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._history.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self._history.read()
