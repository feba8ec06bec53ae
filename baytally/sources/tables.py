"""Versioned tables backed by immutable Parquet files and a commit log.

Overwriting Parquet in place deletes the old files before the new ones exist. Instead, each write goes to a new
directory and is committed with a small JSON file recording only that directory and what it replaces. A failed write
therefore leaves the table unchanged, earlier versions stay readable, and applied loads are recorded atomically with
their rows. Only one application may write to a table at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from baytally.session import table_write_settings
from baytally.sources.files import Folder, escape_glob

UNPARTITIONED = ""
# Spark's partition name for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARTITION_COLUMN = "part"


class Load(NamedTuple):
    """Idempotency key for a write. Once a batch is applied, earlier batches of the same name also count as applied."""

    name: str
    batch: int = 0


class StagedWrite(NamedTuple):
    """Data that is written but not yet committed, with the directory of each partition."""

    schema: StructType
    folders: dict[str, str]
    row_count: int
    partition_column: str | None = None


@dataclass(frozen=True)
class Version:
    """A commit log entry: the ``folders`` added and the partitions overwritten (``emptied``, or None for all)."""

    number: int
    written_at: str
    rows_written: int
    schema: dict
    partition_column: str | None
    folders: dict[str, str]
    emptied: list[str] | None
    loads: dict[str, int]

    @property
    def operation(self) -> str:
        """The write operation: ``replace``, ``rewrite`` or ``append``."""
        return (
            "replace"
            if self.emptied is None
            else "rewrite" if self.emptied else "append"
        )


def month_partition(month_label: Column) -> Column:
    """Return the partition value for a ``yyyy-MM`` month, or ``undated`` if it is null."""
    return F.coalesce(month_label, F.lit("undated"))


class Table:
    """A versioned table in a single directory, created by its first commit."""

    def __init__(self, spark: SparkSession, path: str, view: str | None = None):
        """If given, ``view`` names a catalog view that tracks the latest version."""
        self.spark = spark
        self.path = str(path)
        self._view = view
        self._versions = Folder(spark, f"{path}/versions")
        self._known: dict[int, Version] = {}
        self._committing = threading.Lock()

    def latest(self) -> Version | None:
        """Return the latest version, or None before the first commit."""
        # Version numbers are contiguous, so exponential search finds the latest without listing the directory.
        highest, step = -1, 1
        while step:
            if self._versions.holds(_version_file(highest + step)):
                highest, step = highest + step, step * 2
            else:
                step //= 2
        return self.version(highest) if highest >= 0 else None

    def version(self, number: int) -> Version:
        """Return the version with the given number. Numbering starts at 0."""
        if number not in self._known:
            if not self._versions.holds(_version_file(number)):
                raise LookupError(f"{self.path} has no version {number}")
            self._known[number] = Version(
                **json.loads(self._versions.read_text(_version_file(number)))
            )
        return self._known[number]

    def holds(self, load: Load | None) -> bool:
        """Return whether the load has already been applied."""
        latest = load and self.latest()
        return bool(latest) and latest.loads.get(load.name, -1) >= load.batch

    def folders(self, version: Version | None) -> dict[str, list[str]]:
        """Return each partition's active directories as of a version, going back to its last overwrite."""
        folders: dict[str, list[str]] = {}
        overwritten: set[str] = set()
        while version:
            for partition in version.folders.keys() - overwritten:
                folders.setdefault(partition, []).append(version.folders[partition])
            overwritten.update(version.emptied or ())
            version = (
                self.version(version.number - 1)
                if version.number and version.emptied is not None
                else None
            )
        return folders

    def partitions(self) -> set[str]:
        """Return the partitions that currently contain data."""
        return set(self.folders(self.latest()))

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given version, or the latest by default, scanning only ``partitions`` if specified."""
        snapshot = self.latest() if version is None else self.version(version)
        if snapshot is None:
            raise LookupError(f"nothing has been written to {self.path}")
        active = self.folders(snapshot)
        folders = [
            folder
            for name in sorted(active)
            if partitions is None or name in partitions
            for folder in active[name]
        ]
        return self._scan(
            StructType.fromJson(snapshot.schema), folders, snapshot.partition_column
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write so it can be validated before it is visible to other readers."""
        return self._scan(
            staged.schema, staged.folders.values(), staged.partition_column
        )

    def history(self) -> DataFrame:
        """Return one row per commit with its version, timestamp, operation and number of rows written."""
        latest = self.latest()
        commits = [
            (
                entry.number,
                datetime.fromisoformat(entry.written_at),
                entry.operation,
                entry.rows_written,
            )
            for entry in map(self.version, range(latest.number + 1 if latest else 0))
        ]
        return self.spark.createDataFrame(
            commits,
            "version int, written_at timestamp, operation string, row_count long",
        )

    def create(self, schema: StructType, partition_column: str | None = None) -> None:
        """Create an empty table if it does not exist."""
        if self.latest() is None:
            self.commit(StagedWrite(schema, {}, 0, partition_column), None)

    def replace(
        self,
        rows: DataFrame,
        partition_by: Column | str | None = None,
        load: Load | None = None,
    ) -> None:
        """Replace the table's rows and schema."""
        self.commit(self.draft(rows, partition_by), None, load)

    def append(
        self,
        rows: DataFrame,
        partition_by: Column | str | None = None,
        load: Load | None = None,
    ) -> None:
        """Append rows unless the load has already been applied."""
        self.rewrite((), rows, partition_by, load)

    def rewrite(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        partition_by: Column | str | None,
        load: Load | None = None,
    ) -> None:
        """Truncate ``partitions`` and append rows to any partition, unless the load has already been applied."""
        if not self.holds(load):
            self.commit(self.draft(rows, partition_by), partitions, load)

    def draft(
        self,
        rows: DataFrame,
        partition_by: Column | str | None = None,
        regroup: bool = True,
    ) -> StagedWrite:
        """Stage rows in a new directory without committing them.

        ``partition_by`` is either the name of a string column, which enables partition pruning, or an expression that
        yields non-empty strings. With an expression, rows are rebalanced into evenly sized files. With a column name,
        or with ``regroup`` disabled, they are written without a shuffle.
        """
        folder = f"data/write={uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        observation = Observation()
        column = partition_by if isinstance(partition_by, str) else None

        def write_parquet(df: DataFrame, *partition_columns: str) -> None:
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            with table_write_settings(rows.sparkSession):
                observed_df.write.partitionBy(*partition_columns).parquet(
                    path, compression="zstd"
                )

        if partition_by is None:
            write_parquet(rows)
            return StagedWrite(
                rows.schema, {UNPARTITIONED: folder}, observation.get["rows"]
            )
        keyed_df = rows.withColumn(
            _PARTITION_COLUMN, F.col(column) if column else partition_by
        )
        write_parquet(
            (
                keyed_df.hint("rebalance", _PARTITION_COLUMN)
                if regroup and not column
                else keyed_df
            ),
            _PARTITION_COLUMN,
        )
        prefix = f"{_PARTITION_COLUMN}="
        partition_dirs = (
            name for name in Folder(self.spark, path).names() if name.startswith(prefix)
        )
        folders = {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}"
            for name in partition_dirs
        }
        return StagedWrite(rows.schema, folders, observation.get["rows"], column)

    def commit(
        self,
        staged: StagedWrite,
        overwrite_partitions: Collection[str] | None,
        load: Load | None = None,
    ) -> None:
        """Commit a staged write, overwriting the given partitions, or the whole table if None."""
        with self._committing:
            previous = self.latest()
            base = previous if overwrite_partitions is not None else None
            layout = staged.schema.simpleString(), staged.partition_column
            if (
                base
                and (
                    StructType.fromJson(base.schema).simpleString(),
                    base.partition_column,
                )
                != layout
            ):
                raise ValueError(f"the rows do not have the columns of {self.path}")
            new_version = Version(
                number=previous.number + 1 if previous else 0,
                written_at=datetime.now(UTC).isoformat(),
                rows_written=staged.row_count,
                schema=staged.schema.jsonValue(),
                partition_column=staged.partition_column,
                folders=staged.folders,
                emptied=(
                    None
                    if overwrite_partitions is None
                    else sorted(overwrite_partitions)
                ),
                loads=(base.loads if base else {})
                | ({load.name: load.batch} if load else {}),
            )
            self._versions.add_text(
                _version_file(new_version.number), json.dumps(asdict(new_version))
            )
            self.publish()

    def publish(self) -> None:
        """Point the table's catalog view, if any, at the latest version."""
        latest = self._view and self.latest()
        if latest:
            folders = [
                folder
                for partition_dirs in self.folders(latest).values()
                for folder in partition_dirs
            ]
            query = _build_select_sql(
                Folder(self.spark, self.path).absolute(),
                folders,
                StructType.fromJson(latest.schema),
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._view} AS {query}")

    def _scan(
        self, schema: StructType, folders: Collection[str], partition_column: str | None
    ) -> DataFrame:
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        if not (partition_column and paths):
            return self.spark.read.schema(schema).parquet(*paths)
        read_schema = (
            StructType([*schema])
            .add("write", "string")
            .add(_PARTITION_COLUMN, "string")
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
        )
        return df.withColumn(partition_column, F.col(_PARTITION_COLUMN)).drop(
            "write", _PARTITION_COLUMN
        )


def _build_select_sql(root: str, folders: list[str], schema: StructType) -> str:
    """Build a SELECT statement over the Parquet files in the given directories."""
    if not folders:
        nulls = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
        return f"SELECT {nulls} WHERE false"
    columns = ", ".join(f"`{name}`" for name in schema.names)
    folder_glob = ",".join(
        escape_glob(folder).replace(",", r"\,") for folder in folders
    )
    return f"SELECT {columns} FROM parquet.`{escape_glob(root)}/{{{folder_glob}}}`"


def _version_file(number: int) -> str:
    return f"{number:010d}.json"
