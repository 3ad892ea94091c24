"""Default run date and output location for queries called with only a data directory."""

from collections.abc import Callable
from datetime import date
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from creditloom.scratch import scratch_folder
from creditloom.sources.inputs import Inputs

# No decision logic reads the system clock, so results for the same input data are reproducible.
RUN_DATE = date(2026, 10, 7)

Published = TypeVar("Published")


def run_job(
    job: Callable[..., Published],
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    **options: Any,
) -> Published:
    """Run a job on the tables in ``data_dir`` and publish its output to a new scratch folder."""
    return job(Inputs(spark, data_dir), scratch_folder(spark), run_date, **options)
