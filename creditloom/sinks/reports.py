"""Reports partitioned by run date, each a set of tables that is published atomically."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.functions.sql import Sql
from creditloom.session import run_concurrently
from creditloom.sinks.bucketed import Layers
from creditloom.sinks.versions import Version, Versions, list_matching_dates

# Every report version is retained, so default to a high-ratio codec unless the session configures one.
DEFAULT_CODEC = "zstd"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class ReportDraft:
    """An uncommitted report version. The contents of ``notes`` are saved in its manifest."""

    def __init__(self, spark: SparkSession, output_dir: str, folder: str):
        self.spark = spark
        self.output_dir = output_dir
        self.folder = folder
        self.layers: Layers | None = None
        self.tables: dict[str, dict[str, Any]] = {}
        self.notes: dict[str, Any] = {}

    def write(
        self,
        name: str,
        rows: DataFrame,
        hidden: bool = False,
        workings: Collection[str] = (),
    ) -> DataFrame:
        """Write a table and read it back, so that downstream tables do not recompute it.

        ``hidden`` tells viewers to hide the table by default. ``workings`` lists intermediate columns that
        are stored and returned for later steps of the job, but excluded from the published schema.
        """
        path = f"{self.folder}/{name}"
        rows.write.parquet(
            path, compression=self.spark.conf.get(_CODEC_SETTING, DEFAULT_CODEC)
        )
        self.tables[name] = {
            "hidden": hidden,
            "schema": rows.drop(*workings).schema.jsonValue(),
        }
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_all(
        self, tables: Mapping[str, DataFrame], hidden: Collection[str] = ()
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_tasks = [
            partial(self.write, name, df, name in hidden) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def write_bucketed(
        self, rows: DataFrame, key: str, base_layers: Layers | None = None
    ) -> None:
        """Write the bucketed table behind the report's views, in full or as an upsert to ``base_layers``."""
        folder = f"{self.folder}/rows"
        if base_layers:
            self.layers = base_layers.upserted(rows, folder)
        else:
            self.layers = Layers.create(rows, key, self.output_dir, folder)

    def add_view(
        self,
        name: str,
        predicate: Sql,
        without: Collection[str] = (),
        hidden: bool = False,
    ) -> None:
        """Register a filtered view of the bucketed table, without rewriting any data."""
        self.tables[name] = {
            "hidden": hidden,
            "where": predicate,
            "without": list(without),
        }


class Report:
    """The report for one run date, stored in ``output_dir/name/run_date=yyyy-MM-dd``.

    Republishing supersedes the previous version for that date and leaves other dates unchanged.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str, run_date: date):
        self.spark = spark
        self.output_dir = output_dir
        self.name = name
        self.run_date = run_date
        self.versions = Versions(spark, f"{output_dir}/{name}/run_date={run_date}")
        self._pinned: Version | None = None

    @classmethod
    def latest(
        cls, spark: SparkSession, output_dir: str, name: str, as_of_date: date
    ) -> "Report | None":
        """Return the latest published report with this name dated on or before ``as_of_date``, if any."""
        run_dates = [
            day
            for day in list_matching_dates(spark, f"{output_dir}/{name}")
            if day <= as_of_date
        ]
        return (
            cls(spark, output_dir, name, run_dates[-1]).pinned() if run_dates else None
        )

    @property
    def version(self) -> Version:
        """The pinned version if there is one, otherwise the latest."""
        return self._pinned or self.versions.latest()

    def pinned(self, version: Version | None = None) -> "Report":
        """Return a copy pinned to ``version`` (the current one by default), unaffected by later commits."""
        report = copy(self)
        report._pinned = version or self.version
        return report

    @contextmanager
    def publishing(self, after: int | None = None) -> Iterator[ReportDraft]:
        """Yield a draft and commit it if the block exits without an error.

        ``after`` is the number of the run date's version that the draft is based on, or 0 if there is none.
        When given, the commit raises ``WriteConflictError`` if that version is no longer the latest.
        """
        version = self.versions.begin(None if after is None else after + 1)
        draft = ReportDraft(self.spark, self.output_dir, version.folder)
        yield draft
        manifest = {
            "report": self.name,
            "run_date": self.run_date,
            "notes": draft.notes,
            "tables": dict(sorted(draft.tables.items())),
            "layers": draft.layers and draft.layers.description(),
        }
        (self.versions.commit if after is None else self.versions.commit_exclusively)(
            version, manifest
        )

    def publish(
        self, tables: Mapping[str, DataFrame], hidden: Collection[str] = ()
    ) -> "Report":
        """Publish independent tables as a new version of this report."""
        with self.publishing() as draft:
            draft.write_all(tables, hidden)
        return self

    def is_published(self) -> bool:
        """Return whether any version of this report has been committed."""
        return bool(self.versions.published())

    def manifest(self) -> dict[str, Any]:
        """Return the manifest, which lists the report's tables, their visibility and its notes."""
        return self.versions.manifest(self.version)

    def layers(self) -> Layers | None:
        """Return the snapshot of the bucketed table behind the report's views, if any."""
        layers_metadata = self.manifest().get("layers")
        return layers_metadata and Layers(
            self.spark, self.output_dir, **layers_metadata
        )

    def table(self, name: str) -> DataFrame:
        """Read one of the published tables."""
        return self.tables(name)[name]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables (all by default) from a single consistent version."""
        report = self.pinned()
        entries = report.manifest()["tables"]
        return {name: report._read(name, entries[name]) for name in names or entries}

    def _read(self, name: str, entry: dict[str, Any]) -> DataFrame:
        if "where" in entry:
            return self.layers().read().filter(entry["where"]).drop(*entry["without"])
        schema = StructType.fromJson(entry["schema"])
        return self.spark.read.schema(schema).parquet(f"{self.version.folder}/{name}")
