"""Land daily extracts in the date-partitioned tables that the daily jobs read."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal, is_in
from creditloom.operators.relational import aggregate, derive_columns, union_all, upsert
from creditloom.schemas import SCHEMAS, InputError, get_column_types
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sinks.tables import DatePartitionedTable
from creditloom.sources.exports import convert_query_result
from creditloom.sources.inputs import Inputs

log = logging.getLogger(__name__)

BUREAU_EXTRACTS = ("leads", "tradelines")
EXTRACTS = (*BUREAU_EXTRACTS, "applications", "demographics")
SEARCH_KEYS = ("lead_id", "cust_id", "report_id")


def get_landing_table(
    spark: SparkSession, landing_dir: str, extract: str
) -> DatePartitionedTable:
    """Return an extract's landing table, partitioned by date and optimised for lookups by ID."""
    keys = [key for key in SEARCH_KEYS if key in get_column_types(extract)]
    return DatePartitionedTable(
        spark, f"{landing_dir}/{extract}", SCHEMAS[extract], keys
    )


def find_landed_records(
    spark: SparkSession,
    landing_dir: str,
    key: str,
    value: int,
    start_date: date = date.min,
) -> dict[str, DataFrame]:
    """Return the landed records for one lead, customer or bureau report, by extract and with ``run_date``."""
    tables = {
        extract: get_landing_table(spark, landing_dir, extract) for extract in EXTRACTS
    }
    searchable_dfs = {
        extract: table.read(start_date)
        for extract, table in tables.items()
        if key in table.keys
    }
    return {
        extract: df.filter(f"{key} = {int(value)}")
        for extract, df in searchable_dfs.items()
    }


def land_extracts(inputs: Inputs, output_dir: str, run_date: date) -> dict[str, str]:
    """Land the bureau, application and demographic extracts, replacing only the run date's partition.

    Late-arriving applications are upserted into their snapshot date's partition. Triage can run without
    bureau data, so a failed bureau extract is non-fatal: it is logged and returned with its error message.
    Any other failure is raised after the remaining extracts have landed.
    """
    failures = {}

    def land_extract(extract: str) -> None:
        try:
            inputs.check(extract, allow_repeats=True)
            _write_extract(inputs[extract], extract, output_dir, run_date)
        except (InputError, Py4JJavaError, PySparkException) as error:
            if extract not in BUREAU_EXTRACTS:
                raise
            log.error("the %s extract of %s did not land: %s", extract, run_date, error)
            failures[extract] = str(error)

    run_concurrently(
        inputs.spark, *(partial(land_extract, extract) for extract in EXTRACTS)
    )
    return failures


def land_query_result(
    df: DataFrame, extract: str, output_dir: str, run_date: date
) -> None:
    """Land a database query result as the run date's extract, conformed to its declared schema."""
    _write_extract(
        materialise(convert_query_result(df, extract, run_date)),
        extract,
        output_dir,
        run_date,
    )


def with_landed_extracts(
    inputs: Inputs,
    landing_dir: str,
    run_date: date,
    required_extracts: Collection[str] = EXTRACTS,
) -> Inputs:
    """Return the inputs with the run date's landed extracts and all application snapshots up to that date.

    Never falls back to another date: raises ``InputError`` if any of ``required_extracts`` has not landed.
    """
    landed = {}
    for extract in filter(required_extracts.__contains__, EXTRACTS):
        table = get_landing_table(inputs.spark, landing_dir, extract)
        if run_date not in table.days():
            raise InputError(
                f"{extract}: nothing has landed for {run_date} in {landing_dir}"
            )
        start_date = date.min if extract == "applications" else run_date
        landed[extract] = table.read(start_date, run_date).drop("run_date")
    return inputs.replacing(**landed)


def build_landing_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count rows and distinct leads per extract and run date, as read back from storage."""
    extract_dfs = (
        get_landing_table(spark, landing_dir, extract)
        .read()
        .selectExpr(f"{literal(extract)} AS extract_name", "run_date", "lead_id")
        for extract in EXTRACTS
    )
    return aggregate(
        union_all(*extract_dfs),
        ["extract_name", "run_date"],
        n_rows="count(*)",
        n_leads="count(DISTINCT lead_id)",
        n_without_lead="count_if(lead_id IS NULL)",
    )


def _write_extract(
    df: DataFrame, extract: str, output_dir: str, run_date: date
) -> None:
    """Overwrite the run date's partition, and upsert into other partitions only if they have new or changed rows."""
    table = get_landing_table(df.sparkSession, output_dir, extract)
    run_date_sql = literal(run_date)
    if "snapshot_date" not in df.columns:
        table.publish(derive_columns(df, run_date=run_date_sql), run_date)
        return

    def read_matching_partitions(incoming_df: DataFrame) -> DataFrame:
        days = [day for (day,) in incoming_df.select("run_date").distinct().collect()]
        return (
            table.read(min(days, default=date.max))
            .filter(is_in("run_date", days))
            .select(dated_df.columns)
        )

    dated_df = derive_columns(df, run_date=f"coalesce(snapshot_date, {run_date_sql})")
    late_df = dated_df.filter(f"run_date <> {run_date_sql}")
    if table.days():
        changed_df = materialise(late_df.subtract(read_matching_partitions(late_df)))
        late_df = upsert(
            read_matching_partitions(changed_df), changed_df, ["run_date", "row_seq"]
        )
    table.publish(
        union_all(dated_df.filter(f"run_date = {run_date_sql}"), late_df), run_date
    )
