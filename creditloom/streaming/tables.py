"""Streaming sink tables with exactly-once micro-batch writes.

Each batch is committed atomically under its batch ID. If Spark replays a batch after a restart, readers
see only the latest attempt for that ID.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.files import HadoopFileSystem
from creditloom.functions.sql import Sql, null_as_false
from creditloom.operators.key_filter import KeyFilter
from creditloom.operators.relational import (
    derive_columns,
    last_per_key,
    join_lookup,
    add_optimiser_barrier,
)
from creditloom.session import get_shuffle_partitions
from creditloom.sinks.versions import Versions

BATCHES_PER_SNAPSHOT = 32
BUCKETS_SETTING = "spark.creditloom.stateBuckets"
LAYERS_PER_BUCKET = 6


class AppendOnlyTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._versions = Versions(spark, root)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write and commit a batch, and return its rows read back from storage."""
        version = self._versions.begin(batch_id)
        df.to(self.schema).write.parquet(version.folder)
        self._versions.commit(version, {"batch_id": batch_id})
        return self.scan([version.folder])

    def batches(self) -> dict[int, str]:
        """Return the directory of each committed batch, keyed and ordered by batch ID."""
        return {v.number: v.folder for v in self._versions.published()}

    def read(self, before_id: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID below ``before_id``."""
        return self.scan(
            [
                path
                for n, path in self.batches().items()
                if before_id is None or n < before_id
            ]
        )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given batch directories."""
        return self.spark.read.schema(self.schema).parquet(*paths)


class CompactedState:
    """The streaming state needed to process late-arriving rows, stored in compacted hash buckets.

    ``reduce_fn`` reduces rows to that state, and must return the same result whether or not parts of its
    input were already reduced. State is stored in a table rather than in Spark's per-key state store,
    which would process a hot key in a single task.

    A batch adds a layer (a directory of Parquet files) to the buckets of its keys and reads no other
    buckets. A bucket with more than :data:`LAYERS_PER_BUCKET` layers is compacted into one, so the number
    of layers a batch reads stays bounded as batches accumulate. The first batch fixes the bucket count:
    :data:`BUCKETS_SETTING` if set, otherwise the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._keys = keys
        self._reduce = reduce_fn
        self._schema = StructType.fromDDL(schema)
        self._versions = Versions(spark, root)

    def record(self, batch_id: int, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store a batch. Return its rows and the prior rows with matching keys, both reduced."""
        batch_df, prior_layers = self._store(batch_id, self._reduce(df))
        prior_df = self._with_keys_of(batch_df, self._scan(prior_layers))
        return batch_df, (
            self._reduce(prior_df).to(self._schema)
            if prior_layers
            else batch_df.limit(0)
        )

    def append(self, batch_id: int, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`record`, but reduce only during compaction. Use for batches that would barely shrink.

        Prior rows are selected with a Bloom filter to avoid a shuffle, so they may include a few
        false-positive keys, each with all its rows. The filter is an intermediate table that the caller
        must clean up.
        """
        batch_df, prior_layers = self._store(batch_id, df)
        if not prior_layers:
            return batch_df, batch_df.limit(0)
        key_hash = f"xxhash64({', '.join(self._keys)})"
        state_df = self._scan(prior_layers)
        key_filter = KeyFilter.build(
            derive_columns(batch_df, _key=key_hash), "_key", batch_df.count()
        )
        if key_filter.blocks is None:
            return batch_df, self._with_keys_of(batch_df, state_df)
        return batch_df, key_filter.passing(
            add_optimiser_barrier(derive_columns(state_df, _key=key_hash), "_key")
        ).drop("_key")

    def _with_keys_of(self, batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        batch_keys_df = batch_df.selectExpr(*self._keys).distinct()
        return join_lookup(
            state_df, batch_keys_df, self._keys, "left_semi", nulls_match=self._keys
        )

    def _store(self, batch_id: int, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Write a batch as new layers. Return its stored rows and the prior layers of the affected buckets."""
        num_buckets, layers = self._layout_after(batch_id - 1)
        version = self._versions.begin(batch_id)
        version_name = version.folder.rpartition("/")[2]

        def write_layers(subdir: str, layer_df: DataFrame) -> dict[str, str]:
            bucket_expr = f"pmod(xxhash64({', '.join(self._keys)}), {num_buckets})"
            bucketed_df = derive_columns(layer_df.to(self._schema), bucket=bucket_expr)
            bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
                f"{version.folder}/{subdir}"
            )
            paths = HadoopFileSystem(self._spark).glob(
                f"{version.folder}/{subdir}/bucket=*"
            )
            bucket_ids = (path.rpartition("=")[2] for path in paths)
            return {
                bucket_id: f"{version_name}/{subdir}/bucket={bucket_id}"
                for bucket_id in bucket_ids
            }

        new_layers = write_layers("added", df)
        prior_layers = [
            layer for bucket in new_layers for layer in layers.get(bucket, ())
        ]
        layers |= {
            bucket: [*layers.get(bucket, ()), layer]
            for bucket, layer in new_layers.items()
        }
        if to_compact := [
            layer
            for paths in layers.values()
            if len(paths) > LAYERS_PER_BUCKET
            for layer in paths
        ]:
            compacted_layers = write_layers(
                "compacted", self._reduce(self._scan(to_compact))
            )
            layers |= {bucket: [layer] for bucket, layer in compacted_layers.items()}
        self._versions.commit(version, {"buckets": num_buckets, "layers": layers})
        return self._scan(list(new_layers.values())), prior_layers

    def read(self) -> DataFrame:
        """Return the reduced state across all committed batches."""
        versions = self._versions.published()
        _, layers = self._layout_after(versions[-1].number if versions else -1)
        return self._reduce(
            self._scan([layer for paths in layers.values() for layer in paths])
        ).to(self._schema)

    def _layout_after(self, batch_id: int) -> tuple[int, dict[str, list[str]]]:
        """Return the bucket count and each bucket's layers after the given batch was committed."""
        if batch_id < 0:
            return (
                int(
                    self._spark.conf.get(
                        BUCKETS_SETTING, str(get_shuffle_partitions(self._spark))
                    )
                ),
                {},
            )
        manifest = self._versions.manifest(self._versions.latest(batch_id))
        return manifest["buckets"], manifest["layers"]

    def _scan(self, layers: Sequence[str]) -> DataFrame:
        paths = (f"{self._versions.root}/{layer}" for layer in layers)
        return self._spark.read.schema(self._schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    A batch writes only the rows it changes, so its cost does not grow with the table. Readers merge
    the changes into the latest snapshot. A new snapshot is written every ``snapshot_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
    ):
        storage_schema = f"{schema}, _batch bigint, _live boolean"
        self._changes = AppendOnlyTable(spark, f"{root}/changes", storage_schema)
        self._snapshots = AppendOnlyTable(spark, f"{root}/snapshots", storage_schema)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def upsert(self, batch_id: int, df: DataFrame, keep: Sql = "true") -> None:
        """Upsert the rows that satisfy ``keep``, one per key, and delete the keys of the remaining rows."""
        self._changes.append(
            batch_id,
            derive_columns(df, _batch=f"{batch_id}L", _live=null_as_false(keep)),
        )
        if (batch_id + 1) % self._snapshot_every == 0:
            self._snapshots.append(batch_id, self._merged())

    def is_written(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._changes.batches())

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._merged().drop("_batch", "_live")

    def _merged(self) -> DataFrame:
        latest_snapshot = list(self._snapshots.batches().items())[-1:]
        snapshot_batch_id = latest_snapshot[0][0] if latest_snapshot else -1
        newer_batches = [
            batch
            for batch in self._changes.batches().items()
            if batch[0] > snapshot_batch_id
        ]
        df = self._changes.scan([path for _, path in latest_snapshot + newer_batches])
        columns = self._changes.schema.names
        value_columns = [name for name in columns if name not in self._keys]
        return (
            last_per_key(df, self._keys, value_columns, "_batch")
            .filter("_live")
            .selectExpr(*columns)
        )
