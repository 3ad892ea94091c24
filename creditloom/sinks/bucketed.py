"""Large keyed tables that support cheap incremental upserts.

Data is stored as a Spark bucketed table, so joins and aggregations on the key need no shuffle. An upsert
writes only the changed rows, as a new layer with the same bucketing, and layers are merged by key on read.
Layers are periodically compacted into one, and the bucket count is increased if the table has outgrown it.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from creditloom.files import HadoopFileSystem
from creditloom.functions.sql import literal
from creditloom.operators.relational import upsert
from creditloom.session import get_shuffle_partitions
from creditloom.sinks.versions import Versions

# Once a table has this many layers, the next upsert first compacts them into one, bucket by bucket.
MAX_LAYERS = 4
BUCKET_BYTES_SETTING = "spark.creditloom.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 << 20


@dataclass(frozen=True)
class Layers:
    """A table snapshot, made up of immutable layer ``folders`` under ``root``, ordered oldest first."""

    spark: SparkSession
    root: str
    key: str
    schema: str
    buckets: int
    folders: Sequence[str]

    @classmethod
    def create(cls, df: DataFrame, key: str, root: str, folder: str) -> "Layers":
        """Write ``df`` to a folder under ``root`` as the base layer, with one bucket per shuffle partition."""
        spark = df.sparkSession
        schema = df.schema.toNullable().toDDL()
        empty_snapshot = cls(
            spark,
            root,
            key,
            schema,
            _cap_bucket_count(spark, get_shuffle_partitions(spark)),
            [],
        )
        return empty_snapshot._with_layer(df, folder)

    def description(self) -> dict[str, Any]:
        """Return the metadata that a manifest must store to reload this snapshot."""
        return {
            "key": self.key,
            "schema": self.schema,
            "buckets": self.buckets,
            "folders": self.folders,
        }

    def read(self) -> DataFrame:
        """Merge the layers and return the current rows, partitioned by the key."""
        layer_dfs = list(map(self._scan, self.folders))
        return reduce(
            lambda acc, layer_df: upsert(acc, layer_df, [self.key]), layer_dfs
        ).select(layer_dfs[0].columns)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the table, so that their union needs no further shuffle."""
        return df.repartition(self.buckets, self.key)

    def upserted(self, updates_df: DataFrame, folder: str) -> "Layers":
        """Write ``updates_df`` to a folder under the root and return the snapshot with those rows upserted."""
        if len(self.folders) >= MAX_LAYERS:
            empty_snapshot = replace(self, buckets=self._buckets_needed(), folders=[])
            return empty_snapshot._with_layer(self.read(), f"{folder}_below").upserted(
                updates_df, folder
            )
        new_snapshot = self._with_layer(updates_df, folder)
        return (
            self
            if self.spark.read.schema(self.schema).parquet(folder).isEmpty()
            else new_snapshot
        )

    def _buckets_needed(self) -> int:
        """Return the bucket count, doubled until the average bucket fits in :data:`BUCKET_BYTES_SETTING`.

        Doubling keeps rebucketing infrequent.
        """
        max_bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        total_bytes = sum(
            HadoopFileSystem(self.spark).size(f"{self.root}/{folder}")
            for folder in self.folders
        )
        doublings = math.ceil(
            math.log2(max(total_bytes / (self.buckets * max_bucket_bytes), 1))
        )
        return _cap_bucket_count(self.spark, self.buckets << doublings)

    def _with_layer(self, df: DataFrame, folder: str) -> "Layers":
        writer = (
            self.aligned(df).write.bucketBy(self.buckets, self.key).sortBy(self.key)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=HadoopFileSystem(self.spark).qualified(folder),
            )
        return replace(
            self, folders=[*self.folders, folder.removeprefix(f"{self.root}/")]
        )

    def _scan(self, folder: str) -> DataFrame:
        location = literal(
            HadoopFileSystem(self.spark).qualified(f"{self.root}/{folder}")
        )
        with self._catalog_entry() as table_name:
            self.spark.sql(f"""CREATE TABLE {table_name} ({self.schema}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS
                LOCATION {location}""")
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"spark_catalog.default.creditloom_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketedTable:
    """A versioned table of :class:`Layers`, pinned to the version that was latest when it was opened."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self._versions = Versions(spark, root)
        self._key = key
        self._base = max(self._versions.published(), default=None)
        manifest = self._versions.manifest(self._base) if self._base else {}
        self.layers = Layers(spark, root, **manifest["layers"]) if manifest else None
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def upsert(self, updates_df: DataFrame, **notes: Any) -> Layers:
        """Upsert ``updates_df`` and publish the result as the next version.

        Raises ``WriteConflictError`` if another writer has published since the table was opened.
        """
        version = self._versions.begin(self._base.number + 1 if self._base else 1)
        folder = f"{version.folder}/rows"
        if self.layers:
            layers = self.layers.upserted(updates_df, folder)
        else:
            layers = Layers.create(updates_df, self._key, self._versions.root, folder)
        self._versions.commit_exclusively(
            version, {"notes": notes, "layers": layers.description()}
        )
        return layers


def _cap_bucket_count(spark: SparkSession, num_buckets: int) -> int:
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
