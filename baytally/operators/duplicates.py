"""Deduplicate raw feed rows by transaction id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.sources.feeds import Feed
from baytally.sources.scratch import Scratch

_LINEAGE_COLUMNS = ("_source_file", "_ingested_at")
_MOST_BROADCAST_HASHES = 2_000_000


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value.

    Spark applies a ``row_number() = 1`` filter within each input partition before the shuffle, so even a
    heavily skewed key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def _keep_first_low_shuffle(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, shuffling only the key hashes and the rows with a duplicate hash.

    Those rows are deduplicated on the actual keys, so hash collisions cannot lose data. Falls back to a full
    shuffle if there are too many duplicate hashes to broadcast.
    """
    key_hash = F.xxhash64(*keys)
    counts = rows.groupBy(key_hash.alias("_hash")).count()
    dup_hashes, dup_count = scratch.materialise_measuring(
        counts.filter("count > 1").select("_hash"), F.count("*")
    )
    if not dup_count:
        return rows
    if dup_count > _MOST_BROADCAST_HASHES:
        return keep_first(rows, keys, order)
    unique, candidates = (
        rows.join(F.broadcast(dup_hashes), key_hash == F.col("_hash"), how)
        for how in ("anti", "semi")
    )
    return unique.unionByName(scratch.materialise(keep_first(candidates, keys, order)))


def _dedup_order_columns(feed: Feed) -> list[str]:
    """Return the sort columns: the raw entry timestamp string, then the rest as deterministic tie-breakers."""
    entry_column = feed.column_for("entry_timestamp")
    return sorted(feed.columns, key=lambda column: column != entry_column)


def deduplicate(
    raw: DataFrame, feed: Feed, scratch: Scratch | None = None
) -> DataFrame:
    """Keep the row with the earliest entry per id, or return ``raw`` unchanged if the feed allows repeated ids.

    With ``scratch``, duplicate ids are resolved eagerly and the other rows are not shuffled. ``raw`` is then read
    more than once, and must return the same rows each time.
    """
    if not feed.unique_ids:
        return raw
    id_column = feed.column_for("transaction_id")
    passthrough = [
        f"`{column}`" for column in raw.columns if column not in feed.columns
    ]
    rows = raw.selectExpr(
        *(f"nullif(`{column}`, '') AS `{column}`" for column in feed.columns),
        *passthrough,
    )
    order = [
        *(column for column in _dedup_order_columns(feed) if column != id_column),
        *_LINEAGE_COLUMNS,
    ]
    if scratch is None:
        return keep_first(rows, [id_column], order)
    return _keep_first_low_shuffle(rows, [id_column], order, scratch)


def _row_sort_key(feed: Feed) -> Column:
    """Encode the feed columns as one string that preserves their sort order, treating empty and null as equal.

    Values are separated by two NULs. An embedded NUL is escaped by appending 0x01, so the separator sorts first.
    """
    values = F.transform(
        F.array(*_dedup_order_columns(feed)),
        lambda value: F.replace(value, F.lit("\0"), F.lit("\0\1")),
    )
    return F.array_join(values, "\0\0", null_replacement="")


def precedence(feed: Feed) -> Column:
    """Return a struct that sorts raw rows in :func:`deduplicate` order, where the row with the lowest value is kept.

    Its ``sent`` field is equal for exact duplicates, regardless of source file or ingestion time.
    """
    return F.struct(_row_sort_key(feed).alias("sent"), *_LINEAGE_COLUMNS)


def fingerprint(feed: Feed) -> Column:
    """Return a 32-byte SHA-256 hash that is equal for exact duplicates of a raw row."""
    return F.unhex(F.sha2(_row_sort_key(feed), 256))
