"""Tables that persist state between runs."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from creditloom.sinks.versions import (
    Version,
    Versions,
    list_matching_dates,
    retry_on_conflict,
    generate_version_name,
)

ROW_GROUP_ROWS_SETTING = "spark.creditloom.rowsPerRowGroup"
DEFAULT_ROW_GROUP_ROWS = 250_000


class VersionedTable:
    """A Parquet table in which each version is a full snapshot. Earlier versions stay readable.

    Each instance is a single writer using optimistic concurrency control: it tracks the version that it
    last read or wrote, and never publishes over a newer one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = Versions(spark, root)
        self._seen: int | None = None

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions.published())

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version of the table, by default the latest."""
        if version is None:
            version = self.versions.latest()
            self._seen = version.number
        schema = StructType.fromJson(self.versions.manifest(version)["schema"])
        return self.spark.read.schema(schema).parquet(version.folder)

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata committed with the latest version."""
        return self.versions.manifest(self.versions.latest())["notes"]

    def publish(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Write ``df`` as a new version and read it back. Raises ``WriteConflictError`` on a concurrent commit."""
        return self._write(
            df, self.versions.begin(self._seen and self._seen + 1), notes
        )

    def update(
        self, transform: Callable[[DataFrame | None, int], DataFrame], **notes: Any
    ) -> DataFrame:
        """Publish the result of calling ``transform`` with the latest data (or None) and the new version number.

        On a write conflict, ``transform`` is reapplied to the version that the other writer committed.
        """

        def attempt_update() -> DataFrame:
            base = max(self.versions.published(), default=None)
            version = self.versions.begin(base.number + 1 if base else 1)
            return self._write(
                transform(self.read(base) if base else None, version.number),
                version,
                notes,
            )

        return retry_on_conflict(attempt_update)

    @property
    def version_number(self) -> int | None:
        """The number of the version that this writer last read or wrote."""
        return self._seen

    def _write(
        self, df: DataFrame, version: Version, notes: dict[str, Any]
    ) -> DataFrame:
        df.write.parquet(version.folder)
        self.versions.commit_exclusively(
            version, {"notes": notes, "schema": df.schema.jsonValue()}
        )
        self._seen = version.number
        return self.spark.read.schema(df.schema).parquet(version.folder)


class DatePartitionedTable:
    """A Parquet table partitioned by ``run_date``, in which each partition is versioned independently.

    Rows are clustered by the first of ``keys``, and every row group has a Bloom filter for each key. A point
    lookup therefore reads the matching row groups, and little more than the footers for the rest.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.root = root
        self.schema = f"{schema}, run_date date"
        self.keys = keys

    def days(self) -> list[date]:
        """Return the published partition dates in ascending order."""
        return list_matching_dates(self.spark, self.root)

    def read(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        """Read the latest version of each published partition in an inclusive date range."""
        run_dates = [day for day in self.days() if start_date <= day <= end_date]
        folders = [self._versions(day).latest().folder for day in run_dates]
        reader = self.spark.read.schema(f"{self.schema}, version string")
        if folders:
            reader = reader.option("basePath", self.root)
        return reader.parquet(*folders).drop("version")

    def publish(self, df: DataFrame, run_date: date) -> None:
        """Replace every partition present in ``df`` in one pass, plus the ``run_date`` partition even if empty."""
        version_number = max(
            (self._versions(day).next_number() for day in self.days()), default=1
        )
        version_name = generate_version_name(version_number)
        versioned_df = df.selectExpr("*", f"'{version_name}' AS version")
        self._clustered(versioned_df).partitionBy("run_date", "version").mode(
            "append"
        ).parquet(self.root)
        for day in {
            run_date,
            *list_matching_dates(self.spark, self.root, f"version={version_name}"),
        }:
            store = self._versions(day)
            store.commit(
                Version(version_number, f"{store.root}/version={version_name}"),
                {"run_date": day},
            )

    def _clustered(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that clusters rows by the first key and enables Bloom filters.

        Rebalancing evens out file sizes and splits a skewed key across several files.
        """
        row_group_rows = self.spark.conf.get(
            ROW_GROUP_ROWS_SETTING, str(DEFAULT_ROW_GROUP_ROWS)
        )
        options = {
            "parquet.block.row.count.limit": row_group_rows,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for key in self.keys:
            options[f"parquet.bloom.filter.enabled#{key}"] = True
            # Parquet omits the Bloom filter for dictionary-encoded columns.
            options[f"parquet.enable.dictionary#{key}"] = False
        rebalanced_df = df.hint("rebalance", "run_date", self.keys[0])
        return rebalanced_df.sortWithinPartitions(
            "run_date", "version", self.keys[0]
        ).write.options(**options)

    def _versions(self, run_date: date) -> Versions:
        return Versions(self.spark, f"{self.root}/run_date={run_date}")
