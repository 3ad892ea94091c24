"""Streaming monitors for application snapshots and identity records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.functions.text import match_key, name_or_placeholder
from creditloom.operators.applications import (
    daily_pulls,
    with_bureau_status,
    with_previous_pull,
)
from creditloom.operators.identity import (
    match_identity,
    records_that_matter,
    with_mismatches,
)
from creditloom.operators.relational import aggregate, derive_columns, union_all
from creditloom.schemas import SCHEMAS
from creditloom.streaming.base import StreamJob
from creditloom.streaming.tables import KeyedTable, CompactedState


class RepullAlerts(StreamJob):
    """Track the days on which a lead's bureau pull changed, from a stream of ``applications``.

    A changed pull invalidates the stored decision. Late rows can insert, update or delete alerts.
    """

    PULLS = "row_seq bigint, lead_id bigint, snapshot_date date, cb_date timestamp_ntz"
    SCHEMA = """
        lead_id bigint, snapshot_date date, cb_date timestamp_ntz, previous_snapshot date,
        previous_cb_date timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pulls = CompactedState(
            spark, f"{folder}/pulls", self.PULLS, ["lead_id"], daily_pulls
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", self.SCHEMA, ["lead_id", "snapshot_date"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.to(StructType.fromDDL(self.PULLS))

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        pulls = union_all(*self._pulls.record(batch_id, batch))
        self._alerts.upsert(
            batch_id, with_previous_pull(daily_pulls(pulls)), keep="repulled"
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class BureauStatusCounts(StreamJob):
    """Count rows and distinct leads per day, state and bureau comment, from a stream of ``applications``.

    Structured Streaming does not support exact distinct counts. Instead, rows are counted per group and lead,
    and a lead increments its group's lead count only in the first batch where it appears in that group.
    """

    KEYS = ("snapshot_date", "state_key", "bureau_comment")
    GROUP = "snapshot_date date, state_key string, bureau_comment string, n_rows bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        lead_keys = (*self.KEYS, "lead_id")
        sum_row_counts = partial(aggregate, n_rows="sum(n_rows)")
        self._leads = CompactedState(
            spark,
            f"{folder}/leads",
            f"{self.GROUP}, lead_id bigint",
            lead_keys,
            lambda df: sum_row_counts(df, lead_keys),
        )
        self._counts = CompactedState(
            spark,
            f"{folder}/counts",
            f"{self.GROUP}, n_leads bigint",
            self.KEYS,
            lambda df: sum_row_counts(df, self.KEYS, n_leads="sum(n_leads)"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_bureau_status(stream).selectExpr(
            "snapshot_date",
            f"{name_or_placeholder(match_key('state_name'))} AS state_key",
            "bureau_comment",
            "lead_id",
            "1L AS n_rows",
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_leads, prior_leads = self._leads.record(batch_id, batch)
        retractions = prior_leads.selectExpr(*self.KEYS, "-1L AS n_leads")
        self._counts.record(
            batch_id, union_all(derive_columns(batch_leads, n_leads="1L"), retractions)
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class IdentityFailures(StreamJob):
    """Track the applications that fail the identity check, from a stream of ``demographics``.

    A late-arriving historical record can become the reference record, which may clear or raise a failure.
    """

    SCHEMA = "row_seq bigint, lead_id bigint, cust_id bigint, reference_seq bigint, mismatches string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = CompactedState(
            spark,
            f"{folder}/records",
            SCHEMAS["demographics"],
            ["cust_id"],
            records_that_matter,
        )
        self._failures = KeyedTable(
            spark, f"{folder}/failures", self.SCHEMA, ["row_seq"]
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        customer_records = self._records.record(
            batch_id, batch.filter("cust_id IS NOT NULL")
        )
        all_records = union_all(*customer_records, batch.filter("cust_id IS NULL"))
        self._failures.upsert(
            batch_id, with_mismatches(match_identity(all_records)), keep="NOT kyc_ok"
        )

    def result(self) -> DataFrame:
        return self._failures.read()
