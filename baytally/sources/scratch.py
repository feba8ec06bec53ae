"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from baytally.sources.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback for local sessions with no checkpoint directory. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="baytally-", ignore_cleanup_errors=True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{_local_root().name}"


class Scratch(Folder):
    """A new folder of its own under ``spark.checkpoint.dir``, or ``within`` another folder that executors share.

    Used in a ``with`` block, it removes itself at the end. Otherwise it stays, for results that are read later.
    """

    def __init__(self, spark: SparkSession, purpose: str, within: str | None = None):
        super().__init__(
            spark,
            f"{(within or _shared_root(spark)).rstrip('/')}/baytally-{purpose}-{uuid.uuid4().hex}",
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._location, True)

    def materialise(self, df: DataFrame) -> DataFrame:
        """Write to Parquet and read back, truncating lineage and giving Spark accurate size statistics."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def materialise_measuring(
        self, df: DataFrame, metric: Column
    ) -> tuple[DataFrame, object]:
        """Like :meth:`materialise`, but also return one small aggregate metric observed during the write."""
        observation = Observation()
        materialised_df = self.materialise(
            df.observe(observation, metric.alias("value"))
        )
        return materialised_df, observation.get["value"]
