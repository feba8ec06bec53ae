"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.operators.rows import disable_broadcast
from baytally.sources.scratch import Scratch

_MAX_BROADCAST_KEYS = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_key() -> Column:
    """Hash ``text``. Combined with ``doc_id``, the hash distinguishes rows with null or duplicate ids."""
    return F.xxhash64("text")


def filter_documents_by_keys(
    docs: DataFrame, keys: DataFrame, how: str, scratch: Scratch
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against ``keys`` on ``doc_id`` and ``text_key``.

    The keys are materialised and counted. Up to a million are broadcast to avoid shuffling the text; larger key sets
    use a shuffle join.
    """
    right_id = unique_column_name(docs, "picked_id")
    right_key = unique_column_name(docs, "picked_key")
    renamed = keys.select(
        F.col("doc_id").alias(right_id), F.col("text_key").alias(right_key)
    )
    stored_keys, key_count = scratch.materialise_measuring(renamed, F.count("*"))
    right = (
        F.broadcast(stored_keys)
        if key_count <= _MAX_BROADCAST_KEYS
        else disable_broadcast(stored_keys)
    )
    return docs.join(
        right, F.equal_null("doc_id", right_id) & (text_key() == F.col(right_key)), how
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows with the lowest hashes. The result is independent of partitioning."""
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *df.columns), 11) / 2.0**53
    )
    candidates = df.select(sample_key.alias("draw")).filter(
        F.col("draw") < 4 * max_rows / max(df.count(), 1)
    )
    threshold = (
        candidates.distinct()
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return df.filter(sample_key <= F.lit(threshold)).distinct()


def _range_bucket(df: DataFrame, value: Column) -> Column:
    """Assign a numeric value to an approximate quantile bucket by binary search. Nulls go in the first bucket."""
    num_buckets = max(get_shuffle_partitions(df), 2)
    probabilities = [step / num_buckets for step in range(1, num_buckets)]
    quantiles = df.select(value.cast("double").alias("value")).approxQuantile(
        "value", probabilities, 0.25 / num_buckets
    )
    bounds = F.split(
        F.lit(" ".join(map(repr, sorted(set(quantiles)) or [0.0]))), " "
    ).cast("array<double>")
    steps = F.lit([1 << bit for bit in reversed(range(num_buckets.bit_length()))])

    def advance(bucket: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, bucket + step - 1) < value, bucket + step
        ).otherwise(bucket)

    return F.aggregate(steps, F.lit(0), advance)


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[Column],
    group: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the exclusive prefix sum of ``amount`` within each group.

    The first ``order_by`` expression must be numeric. Each group is range-partitioned on it, with one bucket per
    shuffle partition. Only the bucket totals are combined in a single task, so groups can be of any size. ``df`` is
    scanned three times, twice for only the columns used here.
    """
    bucket_col, right_bucket_col, offset_col = (
        unique_column_name(df, name) for name in ("part", "their_part", "carried")
    )
    group_key = F.col(group) if group else F.lit(0)
    bucketed = df.withColumn(
        bucket_col,
        F.struct(
            group_key.alias("group"), _range_bucket(df, order_by[0]).alias("range")
        ),
    )

    totals = bucketed.groupBy(F.col(bucket_col).alias(right_bucket_col)).agg(
        F.sum(amount).alias("total")
    )
    running_total = F.sum("total").over(
        Window.partitionBy(f"{right_bucket_col}.group").orderBy(
            f"{right_bucket_col}.range"
        )
    )
    bucket_offsets = totals.select(
        right_bucket_col, (running_total - F.col("total")).alias(offset_col)
    )

    window = (
        Window.partitionBy(bucket_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = bucketed.join(
        bucket_offsets.hint("shuffle_hash"),
        F.col(bucket_col) == F.col(right_bucket_col),
    )
    return joined.withColumn(
        output_col, F.col(offset_col) + F.sum(amount).over(window) - amount
    ).drop(bucket_col, right_bucket_col, offset_col)
