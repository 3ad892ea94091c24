"""Reading and adding columns without regard to what else a table holds."""

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from creditloom.llm.arrays import iter_chunks
from creditloom.shipping import ship_library


def named(name: str) -> Column:
    """The column of exactly this name, which may hold dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """A name for a working column that no table has."""
    return f"work_{uuid4().hex}"


def text_of(name: str) -> Column:
    """A text column as valid UTF-8, with null as the empty text."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def normalise_whitespace(text: Column) -> Column:
    """The words of a text, as ASCII white space separates them, joined by one space."""
    return F.trim(
        F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns of their names."""
    holder = temp_column_name()
    rows = rows.select("*", record.alias(holder))
    return (
        rows.drop(*rows.schema[holder].dataType.names)
        .select("*", f"{holder}.*")
        .drop(holder)
    )


def map_chunks(
    function: Callable[[pa.Array], pa.Array], values: Column, result: pa.DataType
) -> Column:
    """Apply a function of Arrow arrays to texts or lists, in chunks of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch))

    ship_library(SparkSession.active())
    # Otherwise a filter on the result would be given a second call of its own.
    return F.arrow_udf(apply, from_arrow_type(result)).asNondeterministic()(values)
