"""Scratch storage for intermediate results that must survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from creditloom.files import HadoopFileSystem
from creditloom.observing import measured
from creditloom.session import runs_locally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_intermediate_folders: list[str] = []
_active_trackers: ContextVar[tuple[list[str], ...]] = ContextVar(
    "recordings", default=()
)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the session's checkpoint directory, falling back to its warehouse directory."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    base_dir = _named_folder(spark) or f"{warehouse_dir}/creditloom-scratch"
    return f"{base_dir.rstrip('/')}/creditloom-{uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, to reuse the result or truncate its lineage.

    Unlike a checkpoint, this preserves column pruning and gives the optimiser accurate size statistics. The
    warehouse directory may be local to each node, so row counts there are compared on write and on read.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)

    def write_and_reload(df: DataFrame) -> DataFrame:
        df.write.parquet(folder)
        for tracked_folders in (_intermediate_folders, *_active_trackers.get()):
            tracked_folders.append(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    if _named_folder(spark) or runs_locally(spark):
        return write_and_reload(rows)
    materialised_df, metrics = measured(write_and_reload, rows, n_rows="count(*)")
    if materialised_df.count() != metrics["n_rows"]:
        raise OSError(
            f"the executors do not share {folder}; set {SHARED_FOLDER_SETTING} to a folder they do"
        )
    return materialised_df


@contextmanager
def recording_intermediates() -> Iterator[list[str]]:
    """Yield a list that collects the folder of every table written by :func:`materialise` within the block."""
    token = _active_trackers.set((*_active_trackers.get(), tracked_folders := []))
    try:
        yield tracked_folders
    finally:
        _active_trackers.reset(token)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialise` within the block."""
    with recording_intermediates() as tracked_folders:
        try:
            yield
        finally:
            delete_intermediates(spark, tracked_folders)


def delete_intermediates(spark: SparkSession, only: list[str] | None = None) -> None:
    """Delete the tables written by :func:`materialise` in this process, limited to ``only`` if given."""
    for folder in list(_intermediate_folders):
        if only is None or folder in only:
            _intermediate_folders.remove(folder)
            fs, path = HadoopFileSystem(spark).locate(folder)
            fs.delete(path, True)


def _named_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
