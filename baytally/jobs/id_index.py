"""Deduplication index of the payment IDs merged into a table, with the precedence values used to resolve conflicts.

The index is a Spark table bucketed by ID, so a join shuffles only the incoming load and scans only the historical IDs.
The wide ``precedence`` column is read only for partitions that contain a conflicting ID.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.sources.files import Folder
from baytally.sources.tables import Load, Table

_FOLDER_PREFIX = "ids-"
_INDEX_SCHEMA = """
    payment_key string, `partition` string,
    precedence struct<sent: string, _source_file: string, _ingested_at: timestamp>,
    load_name string, load_batch long
"""


def payment_key() -> Column:
    """Build a non-null composite key from the provider and transaction ID."""
    return F.concat_ws(":", "provider", "transaction_id")


class IdIndex:
    """Tracks the ``payment_key``, ``precedence`` and ``partition`` of each row that survived deduplication on load."""

    def __init__(self, payments: Table, name: str, buckets: int):
        self._payments = payments
        self._name = name
        self._buckets = buckets

    def _of_loads(self, loads: Mapping[str, int]) -> DataFrame:
        last_batches = F.create_map(*map(F.lit, chain.from_iterable(loads.items())))
        return self._payments.spark.table(self._name).filter(
            F.col("load_batch") <= last_batches[F.col("load_name")]
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Inner-join the index to ``keys`` on ``payment_key``, which must be unique in ``keys``.

        Only loads committed to the payments table are included, so entries from an interrupted merge are ignored.
        """
        repartitioned_keys = keys.repartition(self._buckets, "payment_key").hint(
            "shuffle_hash"
        )
        return self._of_loads(self._payments.latest().loads).join(
            repartitioned_keys, "payment_key"
        )

    def add(self, entries: DataFrame, load: Load) -> None:
        """Append a load's entries to the index. Call this before committing the load."""
        rows = entries.select(
            "payment_key",
            "partition",
            "precedence",
            F.lit(load.name),
            F.lit(load.batch),
        )
        rows.repartition(self._buckets, "payment_key").write.insertInto(self._name)


@contextmanager
def open_id_index(payments: Table, buckets: int) -> Iterator[IdIndex]:
    """Open or create the ID index in a table's directory.

    ``buckets`` applies only to a new index; an existing index takes its bucket count from its directory name.
    Spark supports bucketing only for catalog tables, so the index is registered as an external table while open.
    """
    folder = Folder(payments.spark, payments.path)
    existing = (
        int(name.removeprefix(_FOLDER_PREFIX))
        for name in folder.names()
        if name.startswith(_FOLDER_PREFIX)
    )
    buckets = next(existing, buckets)
    name = f"baytally_ids_{uuid.uuid4().hex}"
    location = Folder(payments.spark, f"{payments.path}/{_FOLDER_PREFIX}{buckets}")
    location.create()
    escaped_path = location.absolute().replace("\\", "\\\\").replace("'", "\\'")
    payments.spark.sql(
        f"""CREATE TABLE {name} ({_INDEX_SCHEMA}) USING parquet OPTIONS (compression 'zstd')
        CLUSTERED BY (payment_key) SORTED BY (`partition`) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"""
    )
    try:
        yield IdIndex(payments, name, buckets)
    finally:
        payments.spark.sql(f"DROP TABLE {name}")
