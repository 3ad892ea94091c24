"""Resample sources to target weights using Poisson sampling.

A source's sampling rate is its target size divided by its available size. Each document's copy count is
drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document.
The same stateless rule handles both downsampling and upsampling, and is deterministic across task
retries. A second hash shuffles the copies into a global random order.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import literal
from creditloom.llm.arrays import run_length_encode
from creditloom.llm.columns import named, temp_column_name, with_struct_fields
from creditloom.llm.repeats import with_duplicate_index
from creditloom.operators.relational import aggregate, join_lookup
from creditloom.scratch import materialise
from creditloom.session import configure_session, get_shuffle_partitions
from creditloom.shipping import ship_library

# Sources with a sampling rate above this are replicated across tasks, in batches of this size.
COPIES_PER_BATCH = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    default_weight: float = 0.0,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Return ``target_share`` and ``rate`` per ``source`` for a mixture ``epochs`` times the corpus size.

    Shares are ``weights`` normalised over the sources present; unlisted sources use ``default_weight``.
    Without ``weights``, shares are proportional to source size raised to the power ``1 / temperature``.
    Size is the document count, or the sum of ``size_col`` with null and negative values counted as 0.
    Null is treated as a regular source. A source of size 0 gets a share and rate of 0.
    """
    values = (epochs, default_weight, *(weights or {}).values())
    if temperature <= 0 or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    size = F.lit(1) if size_col is None else F.greatest(named(size_col), F.lit(0))
    doc_sizes = docs.select(named(source_col).cast("string"), size.cast("bigint")).toDF(
        "source", "size"
    )
    source_sizes = aggregate(doc_sizes, ["source"], amount="sum(size)")
    if weights is None:
        weighted = source_sizes.withColumn(
            "weight", F.pow("amount", F.lit(1 / temperature))
        )
    else:
        arrays = [
            pa.array(weights, pa.string()),
            pa.array(weights.values(), pa.float64()),
        ]
        weights_df = docs.sparkSession.createDataFrame(
            pa.table(arrays, ["source", "weight"])
        )
        weighted = join_lookup(
            source_sizes, weights_df, ["source"], nulls_match=["source"]
        )
    weight = F.expr(
        f"IF(amount > 0, coalesce(weight, {literal(float(default_weight))}), 0)"
    )
    weighted = materialise(weighted.withColumn("weight", weight))

    corpus_size, total_weight = weighted.agg(F.sum("amount"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (corpus_size or 0)) / F.greatest("amount", F.lit(1))
    return weighted.select("source", share.alias("target_share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Poisson-sample documents at the rates from :func:`compute_sampling_rates` and shuffle the result.

    Adds ``target_share``, ``rate``, ``n_copies``, ``copy`` (zero-based) and ``shuffle_key``. The output is
    partitioned by that key and sorted by it within partitions. The rows depend only on the data and the
    seed. Sampling hashes the id, source and text, any of which may be null. Rows that match on all three
    get a duplicate index and are sampled independently; which row gets which index is unspecified.
    Sources missing from ``rates`` are dropped.

    Stored rates are broadcast if Spark finds them small enough; otherwise the join splits skewed sources.
    """
    spark = configure_session(docs.sparkSession)
    ship_library(spark)
    join_key, dup_index_col, meta_col, copy_col, batch_col = (
        temp_column_name() for _ in range(5)
    )
    row_hash = F.xxhash64(
        F.lit(seed), *map(named, [id_col, source_col, text_col, dup_index_col])
    )
    indexed = with_duplicate_index(docs, dup_index_col, id_col, [source_col, text_col])
    keyed = indexed.withColumn(join_key, named(source_col).cast("string"))
    n_copies = F.col(f"{meta_col}.n_copies")

    def sample_copy_counts(rates_df: DataFrame) -> DataFrame:
        lookup = rates_df.select(
            F.col("source").alias(join_key),
            F.struct("target_share", "rate").alias(meta_col),
        )
        joined = join_lookup(keyed, lookup, [join_key], "inner", nulls_match=[join_key])
        uniform = F.shiftrightunsigned(row_hash, 11) / float(2**53)
        count = F.arrow_udf(poisson_quantiles, "bigint").asNondeterministic()(
            uniform, F.col(f"{meta_col}.rate")
        )
        return joined.withColumn(
            meta_col, F.col(meta_col).withField("n_copies", count)
        ).filter(n_copies > 0)

    low_rates = rates.filter(f"rate <= {COPIES_PER_BATCH}")
    high_rates = rates.filter(f"rate > {COPIES_PER_BATCH}")
    copies = sample_copy_counts(low_rates).withColumn(
        copy_col, _explode_range(F.lit(0), n_copies)
    )
    if not high_rates.isEmpty():
        batches = sample_copy_counts(high_rates).withColumn(
            batch_col, _explode_range(F.lit(0), n_copies, COPIES_PER_BATCH)
        )
        batches = batches.repartition(
            get_shuffle_partitions(spark), row_hash, batch_col
        )
        stop = F.least(F.col(batch_col) + COPIES_PER_BATCH, n_copies)
        copies = copies.union(
            batches.withColumn(copy_col, _explode_range(F.col(batch_col), stop)).drop(
                batch_col
            )
        )

    metadata = (
        F.col(meta_col)
        .withField("copy", F.col(copy_col))
        .withField("shuffle_key", F.xxhash64(row_hash, copy_col))
    )
    mixture = with_struct_fields(copies, metadata).drop(
        join_key, dup_index_col, meta_col, copy_col
    )
    return mixture.repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def poisson_quantiles(levels: pa.Array, means: pa.Array) -> pa.Array:
    """Return the smallest count whose Poisson CDF exceeds each quantile level in [0, 1)."""
    levels = levels.to_numpy()
    means = means.to_numpy()
    counts = np.zeros(len(levels), np.int64)
    order = np.argsort(means)
    unique_means, offsets = run_length_encode(means[order])
    for mean, indices in zip(unique_means, np.split(order, offsets[1:-1])):
        if mean > 0:
            # Truncate the support: the tail probability beyond this radius is below double precision.
            radius = 10 * math.sqrt(mean) + 20
            support = np.arange(max(0, int(mean - radius)), int(mean + radius))
            log_pmf = np.append(0, np.cumsum(np.log(mean / support[1:])))
            cumulative = np.cumsum(np.exp(log_pmf - log_pmf.max()))
            counts[indices] = support[
                np.searchsorted(cumulative / cumulative[-1], levels[indices], "right")
            ]
    return pa.array(counts)


def _explode_range(start: Column, stop: Column, step: int = 1) -> Column:
    return F.explode(
        F.sequence(start.cast("bigint"), stop - 1, F.lit(step).cast("bigint"))
    )
