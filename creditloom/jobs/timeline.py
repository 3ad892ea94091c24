"""Incrementally maintain the status timeline that tracks how long each application waits."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.observing import measured
from creditloom.operators import timeline
from creditloom.operators.applications import get_snapshot
from creditloom.scratch import materialise
from creditloom.sinks.bucketed import BucketedTable
from creditloom.sinks.versions import retry_on_conflict
from creditloom.sources.inputs import Inputs


def update_timeline(inputs: Inputs, output_dir: str, run_date: date) -> DataFrame:
    """Update the stored application status intervals with the run date's snapshot.

    Snapshots may arrive out of order, and a redelivered snapshot replaces the previous one for its date.
    Only the intervals of affected leads are written, and the write is skipped if the snapshot is unchanged.
    """
    spark = inputs.spark
    inputs.check("applications")
    statuses = timeline.get_lead_statuses(
        get_snapshot(inputs["applications"], run_date)
    )
    checksum_expr = f"bit_xor(xxhash64(to_json(struct({', '.join(statuses.columns)}))))"
    statuses, snapshot_digest = measured(
        materialise, statuses, leads="count(*)", content=checksum_expr
    )

    def upsert_intervals() -> DataFrame:
        table = BucketedTable(spark, f"{output_dir}/timeline", "lead_id")
        intervals = (
            table.layers.read()
            if table.layers
            else spark.read.schema(timeline.STATUS_INTERVAL_SCHEMA).parquet()
        )
        stored_digests = table.notes.get("snapshots", {})
        digests = {
            day: digest
            for day, digest in (
                stored_digests | {str(run_date): snapshot_digest}
            ).items()
            if digest["leads"]
        }
        if digests == stored_digests:
            return intervals
        snapshot_dates = list(map(date.fromisoformat, digests))
        changes = timeline.rebuild_status_intervals(
            intervals, statuses, run_date, snapshot_dates
        )
        return table.upsert(changes, snapshots=digests).read()

    return (
        retry_on_conflict(upsert_intervals).filter("first_day IS NOT NULL").drop("days")
    )
