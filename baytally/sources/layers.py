"""Warehouse layers: groups of raw, cleansed or reporting tables that are rebuilt together."""

import logging
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baytally.session import run_concurrently
from baytally.sources.feeds import CURRENT, Generation
from baytally.sources.files import Folder
from baytally.sources.scratch import Scratch
from baytally.sources.tables import StagedWrite, Load, Table

log = logging.getLogger(__name__)

TableBuilders = Mapping[str, Callable[[], DataFrame]]


class VerificationError(RuntimeError):
    """Raised when written tables do not contain the expected data."""


class LayerNames(NamedTuple):
    """The directory and database names of the three layers."""

    raw: str = "bronze"
    cleansed: str = "silver"
    reports: str = "gold"


def default_layer_names(generation: Generation) -> LayerNames:
    """Return layer names that let generations share a warehouse, e.g. ``bronze`` and ``legacy_bronze``."""
    prefix = "" if generation.name == CURRENT.name else f"{generation.name}_"
    return LayerNames(*(prefix + name for name in LayerNames()))


class Layer:
    """The tables under ``<warehouse>/<name>``.

    With ``publish``, the layer is also registered as a database of the same name in the Spark catalog, so
    ``spark.table("gold.gold_monthly_summary")`` and plain SQL read the latest table versions.
    """

    def __init__(
        self, spark: SparkSession, warehouse: str, name: str, publish: bool = False
    ):
        self.spark = spark
        self.name = name
        self.path = f"{warehouse}/{name}"
        self._publish = publish

    def create(self) -> None:
        """Create the layer if it does not exist."""
        Folder(self.spark, self.path).create()
        if self._publish:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}`")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark,
            f"{self.path}/{name}",
            f"`{self.name}`.`{name}`" if self._publish else None,
        )

    def draft_tables(
        self,
        builders: TableBuilders,
        load: Load | None = None,
        partition_by: str | None = None,
        count_back: bool = True,
    ) -> dict[str, StagedWrite]:
        """Stage each builder's output, skipping tables to which ``load`` has already been applied.

        Writes run concurrently and row counts are verified against the files. Nothing is committed. A caller that
        reads the staged data anyway can disable ``count_back``, but must then call :meth:`verify` before committing.
        """

        def stage_table(name: str) -> StagedWrite:
            staged = tables[name].draft(builders[name](), partition_by)
            if count_back:
                self.verify({name: staged}, {})
            return staged

        self.create()
        tables = {name: self.table(name) for name in builders}
        pending = [name for name, table in tables.items() if not table.holds(load)]
        for name in tables.keys() - pending:
            tables[name].publish()
        futures = run_concurrently(
            self.spark, (partial(stage_table, name) for name in pending)
        )
        return {name: future.result() for name, future in zip(pending, futures)}

    def verify(
        self, staged_writes: Mapping[str, StagedWrite], known_counts: Mapping[str, int]
    ) -> None:
        """Raise if staged files have the wrong row count. Skip the read where ``known_counts`` already matches."""
        for name, staged in staged_writes.items():
            if known_counts.get(name) == staged.row_count:
                continue
            actual = self.table(name).read_draft(staged).count()
            if actual != staged.row_count:
                raise VerificationError(
                    f"{self.name}.{name}: wrote {staged.row_count} rows but read back {actual}"
                )

    def read_with(
        self, staged_writes: Mapping[str, StagedWrite], name: str
    ) -> DataFrame:
        """Read a table's staged write if it has one, otherwise its latest committed version."""
        return (
            self.table(name).read_draft(staged_writes[name])
            if name in staged_writes
            else self.table(name).read()
        )

    def commit(
        self, staged_writes: Mapping[str, StagedWrite], load: Load | None = None
    ) -> None:
        """Commit the staged writes, replacing each table's contents."""
        for name, staged in staged_writes.items():
            self.table(name).commit(staged, None, load)
            log.info("%s.%s: %d rows", self.name, name, staged.row_count)

    def replace_tables(
        self,
        builders: TableBuilders,
        load: Load | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Stage and commit several tables. If any staged write fails, all tables keep their previous version."""
        self.commit(self.draft_tables(builders, load, partition_by), load)

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return ``layer``, ``table_name`` and ``row_count`` for each table, counted from its data files."""
        counts = (
            self.table(name)
            .read()
            .agg(
                F.lit(self.name).alias("layer"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for name in names
        )
        return reduce(DataFrame.union, counts)


class Warehouse(NamedTuple):
    """The raw, cleansed and reporting layers."""

    bronze: Layer
    silver: Layer
    gold: Layer


def open_warehouse(
    spark: SparkSession,
    path: str,
    names: LayerNames = LayerNames(),
    publish: bool = False,
) -> Warehouse:
    """Return handles to the layers under ``path``, which may not exist yet."""
    return Warehouse(*(Layer(spark, path, name, publish) for name in names))


def scratch_layer(spark: SparkSession, name: str) -> Layer:
    """Return an empty layer in the cluster's scratch storage, for tables private to one job."""
    return Layer(spark, Scratch(spark, "warehouse").path, name)
