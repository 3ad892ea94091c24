"""Apply the next day's incremental deliveries from the bureau and the offices to the input tables."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.sql import literal
from creditloom.operators.relational import (
    replace_columns,
    derive_columns,
    union_all,
    upsert,
)
from creditloom.session import run_concurrently
from creditloom.sources.inputs import Inputs

DELIVERY_TABLES = ("next_leads", "next_tradelines", "next_applications")


def with_delivery(inputs: Inputs, day: date) -> Inputs:
    """Return the inputs with the ``next_`` tables applied as the delivery for ``day``.

    Leads are upserted on ``lead_id``. A delivered lead's report replaces all of its tradelines, even if
    that report is empty. Delivered tradelines for leads outside the delivery are ignored.
    """
    inputs.check("leads", "tradelines", "applications", *DELIVERY_TABLES)
    next_leads = inputs["next_leads"]
    next_tradelines, next_inputs = run_concurrently(
        inputs.spark,
        lambda: _offset_row_seq(inputs["next_tradelines"], inputs["tradelines"]),
        lambda: with_next_snapshot(inputs, day),
    )
    return next_inputs.replacing(
        leads=upsert(inputs["leads"], next_leads, ["lead_id"]),
        tradelines=union_all(
            inputs["tradelines"].join(next_leads, "lead_id", "left_anti"),
            next_tradelines.join(next_leads, "lead_id", "left_semi"),
        ),
    )


def with_next_snapshot(inputs: Inputs, day: date) -> Inputs:
    """Return the inputs with ``next_applications`` added as the snapshot for ``day``, replacing any existing one."""
    inputs.check("applications", "next_applications")
    other_snapshots = inputs["applications"].filter(f"snapshot_date <> {literal(day)}")
    snapshot = derive_columns(inputs["next_applications"], snapshot_date=literal(day))
    return inputs.replacing(applications=followed_by(other_snapshots, snapshot))


def followed_by(earlier: DataFrame, rows: DataFrame) -> DataFrame:
    """Union the two tables, offsetting ``row_seq`` so that ``rows`` sort after ``earlier``."""
    return union_all(earlier, _offset_row_seq(rows, earlier))


def _offset_row_seq(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Offset ``row_seq`` past the maximum in ``earlier``, unless that would overflow a 64-bit integer."""
    combined = union_all(
        rows.select("row_seq"), earlier.selectExpr("row_seq AS earlier_seq")
    )
    min_seq, max_seq, max_earlier_seq = combined.selectExpr(
        "min(row_seq)", "max(row_seq)", "max(earlier_seq)"
    ).first()
    if (
        None in (min_seq, max_earlier_seq)
        or max(max_earlier_seq, 0) + 1 + max_seq - min_seq >= 2**63
    ):
        return rows
    return replace_columns(
        rows, row_seq=f"row_seq - ({min_seq}) + {max_earlier_seq + 1}"
    )
