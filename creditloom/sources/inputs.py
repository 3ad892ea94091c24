"""Load a run's input tables with their declared schemas."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping
from copy import copy
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from creditloom.files import HadoopFileSystem
from creditloom.operators.relational import aggregate
from creditloom.policy import Policy
from creditloom.schemas import SCHEMAS, InputError, get_column_types, create_empty_table
from creditloom.scratch import materialise
from creditloom.session import configure_session, run_concurrently
from creditloom.sources.bureau_workbooks import BureauWorkbooks
from creditloom.sources.drop_folder import get_latest_file_per_folder, read_drop_folder
from creditloom.sources.exports import read_export
from creditloom.sources.policy_files import read_policy_files

log = logging.getLogger(__name__)

_SUBFOLDERS = {"leads": "bureau", "tradelines": "bureau", "policy_sheet": "policy"}
_OPTIONAL_TABLES = ("lead_lists", "policy_sheet", "portfolio")
# The tables that each cached result depends on.
_TABLE_DEPENDENCIES = {
    "policy": {"policy_lists", "policy_sheet"},
    "lists": {"policy_lists"},
    "terms": {"policy_sheet"},
    "portfolio": {"disbursements"},
    "sharding": {"tradelines"},
    "check repeats": {"leads"},
}


class Inputs:
    """The input tables in a folder, loaded lazily by name.

    A table is read from ``NAME.parquet``, falling back to a subfolder ``NAME`` of exported spreadsheets.
    Bureau workbooks go in ``bureau`` and manually maintained policy files in ``policy``. A table passed
    as a keyword argument overrides the stored one, so any Spark data source can feed a job.

    If missing, ``lead_lists`` and ``policy_sheet`` are empty, and ``portfolio`` is derived from the
    outstanding disbursements. Only the latest portfolio file in each folder is read.

    Spreadsheets are read from their first sheet, unless ``sheets`` maps the table to another index or
    name. Rejected rows are collected in ``set_aside``, keyed by subfolder, for a job to publish.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        sheets: Mapping[str, int | str] | None = None,
        **tables: DataFrame,
    ):
        self.spark = configure_session(spark)
        self.folder = folder
        self.set_aside: dict[str, DataFrame] = {}
        self._files = HadoopFileSystem(spark)
        self._sheets = sheets or {}
        self._given = tables
        self._done: dict[tuple, Any] = {}
        self._locks: dict[tuple, Lock] = defaultdict(Lock)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._given[name]
            if name in self._given
            else self.once(name, partial(self._open, name))
        )

    def __contains__(self, name: str) -> bool:
        return name in self._given or any(map(self._files.exists, self._places(name)))

    @property
    def policy(self) -> Policy:
        """The credit policy."""
        return self.once(
            "policy", lambda: Policy.load(self["policy_lists"], self["policy_sheet"])
        )

    @property
    def lists(self) -> Policy:
        """The policy with only its lists loaded, for jobs that do not need its terms."""
        return self.once("lists", lambda: Policy.load(self["policy_lists"]))

    @property
    def terms(self) -> Policy:
        """The policy with only its terms and aliases loaded, for jobs that do not need its lists."""
        return self.once(
            "terms", lambda: Policy.load(policy_sheet=self["policy_sheet"])
        )

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with some tables overridden. Cached results that do not depend on them stay shared."""
        updated = copy(self)
        updated._given = self._given | tables
        return updated

    def check(self, *names: str, allow_repeats: bool = False) -> None:
        """Raise :class:`InputError` on a missing table or column, a type mismatch or a duplicate lead.

        Without this validation, a column missing from Parquet would be read as nulls, and a join would
        silently fan out the accounts of a duplicate lead.
        """
        checks = {f"check {name}": partial(self._check_schema, name) for name in names}
        if "leads" in names and not allow_repeats:
            checks["check repeats"] = self._check_one_row_per_lead
        run_concurrently(
            self.spark, *(partial(self.once, *check) for check in checks.items())
        )

    def once(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the memoised result of ``compute``, which runs only once even with concurrent callers."""
        dependencies = _TABLE_DEPENDENCIES.get(name, {name.removeprefix("check ")})
        cache_key = (name, *(self._given.get(table) for table in sorted(dependencies)))
        with self._locks[cache_key]:
            if cache_key not in self._done:
                self._done[cache_key] = compute()
            return self._done[cache_key]

    def _places(self, name: str) -> tuple[str, str]:
        return (
            f"{self.folder}/{name}.parquet",
            f"{self.folder}/{_SUBFOLDERS.get(name, name)}",
        )

    def _open(self, name: str) -> DataFrame:
        parquet_path, subfolder = self._places(name)
        if self._files.exists(parquet_path):
            return self.spark.read.schema(SCHEMAS[name]).parquet(parquet_path)
        if self._files.exists(subfolder):
            return self._from_files(name, subfolder)
        if name not in _OPTIONAL_TABLES:
            raise InputError(
                f"{name}: there is no table at {parquet_path} or {subfolder}"
            )
        if name == "portfolio":
            return (
                self["disbursements"]
                .filter("in_portfolio")
                .selectExpr(*get_column_types(name))
            )
        log.warning("%s is absent and counts as empty", parquet_path)
        return create_empty_table(self.spark, name)

    def _from_files(self, name: str, subfolder: str) -> DataFrame:
        """Load a table from files. A bad file raises :class:`InputError` to prevent decisions on partial data."""
        files = self.once(subfolder, lambda: read_drop_folder(self.spark, subfolder))
        match name:
            case "report_files" | "export_files":
                return files
            case "policy_sheet":
                return read_policy_files(files)
            case "leads" | "tradelines":
                export = self.once(
                    "workbooks", lambda: BureauWorkbooks(files, exact=False)
                ).export(name)
            case _:
                selected_files = (
                    get_latest_file_per_folder(files, "**")
                    if name == "portfolio"
                    else files
                )
                export = read_export(selected_files, name, self._sheets.get(name, 1))
        for file in export.unreadable.take(1):
            raise InputError(f"{name}: {file.file_path} has {file.problem}")
        self.set_aside[_SUBFOLDERS.get(name, name)] = export.set_aside
        return materialise(export.rows.select(*get_column_types(name)))

    def _check_schema(self, name: str) -> None:
        parquet_path, _ = self._places(name)
        is_parquet = name not in self._given and self._files.exists(parquet_path)
        actual_types = dict(
            (self.spark.read.parquet(parquet_path) if is_parquet else self[name]).dtypes
        )
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
            for column, expected_type in get_column_types(name).items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise InputError(f"{name}: {'; '.join(mismatches)}")

    def _check_one_row_per_lead(self) -> None:
        for duplicate in (
            aggregate(self["leads"], ["lead_id"], n="count(*)").filter("n > 1").take(1)
        ):
            raise InputError(f"leads: lead {duplicate.lead_id} is repeated")
