"""Collect metrics while writing a table, avoiding a second pass over the data."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from creditloom.functions.sql import Sql


def measured[Written](
    write: Callable[[DataFrame], Written], rows: DataFrame, /, **metrics: Sql
) -> tuple[Written, dict[str, Any]]:
    """Write ``rows`` and return the result of ``write`` along with the observed aggregate metrics.

    Metrics are observed in the final stage of the write, where Spark counts a retried task only once.
    """
    observation = Observation()
    aggregates = (F.expr(expr).alias(name) for name, expr in metrics.items())
    return write(rows.observe(observation, *aggregates)), observation.get
