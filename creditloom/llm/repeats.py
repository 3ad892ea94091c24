"""Index duplicate rows so that they hash independently and spread evenly across partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.columns import named
from creditloom.operators.relational import aggregate, derive_columns, join_lookup
from creditloom.scratch import materialise
from creditloom.session import configure_session


def with_duplicate_index(
    docs: DataFrame, index_col: str, id_col: str, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``index_col``, a zero-based index within each group of rows matching on ``id_col`` and ``key_cols``.

    Matching is null-safe. Rows are numbered within their input partition and offset by the counts of
    earlier partitions, so no task has to hold an entire group. Only rows with duplicate ids are shuffled,
    and the numbering is deterministic across task retries.
    """
    configure_session(docs.sparkSession)
    data_cols = [f"column_{i}" for i in range(len(docs.columns))]
    group_hash = F.xxhash64(*map(named, [id_col, *key_cols]))
    keyed = docs.select(named(id_col), group_hash, "*").toDF("id", "group", *data_cols)
    duplicate_ids = aggregate(keyed, ["id"], n="count(*)").filter("n > 1").select("id")
    if duplicate_ids.isEmpty():
        return docs.select("*", F.lit(0).cast("bigint").alias(index_col))

    duplicate_ids = materialise(duplicate_ids)
    unique_rows = join_lookup(
        keyed, duplicate_ids, ["id"], "left_anti", nulls_match=["id"]
    )
    duplicate_rows = join_lookup(
        keyed, duplicate_ids, ["id"], "left_semi", nulls_match=["id"]
    )
    content_hash = f"xxhash64(string(struct({', '.join(data_cols)})))"
    duplicate_rows = materialise(
        derive_columns(
            duplicate_rows, part="spark_partition_id()", content=content_hash
        )
    )
    counts = aggregate(duplicate_rows, ["group", "part"], n="count(*)")
    offsets = derive_columns(
        counts, earlier="sum(n) OVER (PARTITION BY group ORDER BY part) - n"
    )
    index_expr = (
        "earlier + row_number() OVER (PARTITION BY group, part ORDER BY content) - 1"
    )
    indexed = duplicate_rows.join(offsets, ["group", "part"]).selectExpr(
        *data_cols, index_expr
    )
    return (
        unique_rows.selectExpr(*data_cols, "0L")
        .union(indexed)
        .toDF(*docs.columns, index_col)
    )
