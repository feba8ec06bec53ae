"""SparkSession setup and helpers for running independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# None of these settings affect results. Adaptive query execution handles joins on skewed keys.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE choose the partition count by data size for the cached aggregates that reports share.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One job generates more classes than the default cache size of 100, which would force recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_WRITE_SETTINGS = {
    # Without concurrent writers, each task first sorts its rows by partition, which spills on large inputs.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_active_writes: Counter[str] = Counter()
_saved_settings: dict[str, dict[str, str | None]] = {}
_settings_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("baytally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def table_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply session-only writer settings, restoring the previous values when the last concurrent write finishes."""
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        if not _active_writes[session_id]:
            _saved_settings[session_id] = {
                name: spark.conf.get(name, None) for name in _WRITE_SETTINGS
            }
            for name, value in _WRITE_SETTINGS.items():
                spark.conf.set(name, value)
        _active_writes[session_id] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_writes[session_id] -= 1
            if not _active_writes[session_id]:
                del _active_writes[session_id]
                for name, value in _saved_settings.pop(session_id).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Future[Result]]:
    """Run Spark actions concurrently in the caller's job group and return their futures once all have finished.

    Overlapping the last tasks of one job with the first tasks of another avoids leaving the cluster idle.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_all(spark: SparkSession, actions: Iterable[Callable[[], object]]) -> None:
    """Run Spark actions concurrently. If any fail, raise the first error in submission order."""
    for future in run_concurrently(spark, actions):
        future.result()
