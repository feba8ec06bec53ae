"""Generic DataFrame helpers shared across operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.sources.scratch import Scratch

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_KEY = 64
_NUM_SALT_BUCKETS = 4096
_COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def shared(*sums: DataFrame) -> Iterator[None]:
    """Persist aggregated DataFrames to executor disk within a ``with`` block, so its jobs share one input scan.

    The first job to read them materialises the cache. Other jobs should wait for it, or they recompute its last stage.
    """
    try:
        for df in sums:
            df.persist(StorageLevel.DISK_ONLY)
        yield
    finally:
        for df in sums:
            df.unpersist()


def explode_by_conditions(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``label_col``."""
    matches = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.withColumn(label_col, F.explode(matches)).filter(
        F.col(label_col).isNotNull()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with payment volume.

    Spark would otherwise rely on a size estimate from compressed files, which is far too low.
    """
    return df.hint("merge")


def build_key_filter(
    keys: DataFrame, scratch: Scratch
) -> Callable[[DataFrame, Column, str], DataFrame]:
    """Return a function that filters on a string ``key`` with a null-safe ``semi`` or ``anti`` join against ``keys``.

    The keys are materialised and sized. Up to 64 MB are broadcast to avoid a shuffle; larger sets use a sort-merge join.
    """
    size_expr = F.sum(F.zeroifnull(F.octet_length("_key")) + _BYTES_PER_KEY)
    distinct_keys, key_bytes = scratch.materialise_measuring(
        keys.toDF("_key").distinct(), F.zeroifnull(size_expr)
    )
    key_lookup = (
        F.broadcast(distinct_keys)
        if key_bytes <= _MAX_BROADCAST_BYTES
        else disable_broadcast(distinct_keys)
    )
    return lambda df, key, how: df.join(key_lookup, key.eqNullSafe(F.col("_key")), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal. ``right`` is expected to have one row per join key.

    Null-safe equality also makes Spark reshuffle both sides, even one that was just aggregated. This gives the
    plan shape that adaptive query execution needs to split a skewed key across tasks.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.equal_null(key, right_key) for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salt(*columns: str) -> Column:
    """Hash ``columns`` into a deterministic salt bucket that is stable across task retries."""
    return F.pmod(F.hash(*columns), F.lit(_NUM_SALT_BUCKETS))


def salted_join(
    left: DataFrame, right: DataFrame, key: str, row_salt: Column, how: str = "inner"
) -> DataFrame:
    """Apply :func:`null_safe_join` with salting to spread skewed keys. ``right`` is replicated only for salts in use."""
    salted = left.withColumn("_salt", row_salt)
    replicated = null_safe_join(salted.select(key, "_salt").distinct(), right, [key])
    return null_safe_join(salted, replicated, [key, "_salt"], how).drop("_salt")


def repeat_rows(
    df: DataFrame, count_col: str, per_chunk: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row by the count in ``count_col``, replacing that column with a zero-based ``copy`` index.

    Large counts are split into chunks and distributed across tasks. The partition count is explicit, because adaptive
    query execution would otherwise see only a few small rows and coalesce the partitions.
    """
    last_index = F.col(count_col) - 1
    chunks = df.filter(last_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(per_chunk)))
    )
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + (per_chunk - 1), last_index)
    )
    return repartitioned.withColumn("copy", F.explode(copy_indices)).drop(
        count_col, "_first"
    )


def aggregate_at_grains(
    df: DataFrame,
    grains: Mapping[str, Sequence[str]],
    label_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate over several named grouping sets in one pass. Keys outside a row's grouping set are null."""
    keys = list(
        dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    )
    grain_labels = (
        F.when(
            F.grouping_id()
            == int("".join("0" if key in grain_keys else "1" for key in keys), 2),
            name,
        )
        for name, grain_keys in grains.items()
    )
    grouped = df.groupingSets(
        [list(grain_keys) for grain_keys in grains.values()], *keys
    )
    totals = grouped.agg(F.coalesce(*grain_labels).alias(label_col), *aggregates)
    return totals.select(
        label_col, *(column for column in totals.columns if column != label_col)
    )
