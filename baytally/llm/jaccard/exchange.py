"""Skew-aware shuffle that groups entries by signature.

There is about one signature for every three words, far too many to shuffle as individual rows. Tasks emit packed
arrays instead, one row per bucket of signatures. A signature that is frequent in one input slice is a hot key, flagged
``CROWDED``. It is already known to be shared, so only one entry goes to its hash bucket and the rest are redirected
with a per-slice salt. A signature's hash bucket therefore receives only a few of its entries from each slice.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from baytally.llm.batches import to_binary_array, mix, run_offsets, concat_ranges
from baytally.llm.frames import get_shuffle_partitions

# An entry's tag is its text ID shifted left by FLAG_BITS, with these flags in the low bits.
CROWDED, LISTED, DELETION = 1, 2, 4
FLAG_BITS = 3

_CROWD = 4
_ENTRIES_PER_BUCKET = 500_000

EntryBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def _pack_entries(
    signatures: np.ndarray, tags: np.ndarray, num_buckets: int, entry_dtype: np.dtype
) -> pa.RecordBatch:
    hashes = mix(signatures)
    bucket = (hashes >> 32) * num_buckets >> 32
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    is_hot = np.diff(runs) >= _CROWD
    hot_starts = runs[:-1][is_hot]
    hot_lengths = np.diff(runs)[is_hot]
    salted_idx = order[concat_ranges(hot_starts + 1, hot_lengths - 1)]
    bucket[salted_idx] = mix(hashes[salted_idx] ^ mix(tags[:1])) % num_buckets

    entries = np.empty(len(tags), entry_dtype)
    entries["signature"] = (
        signatures if entry_dtype["signature"] == signatures.dtype else hashes
    )
    entries["tag"] = tags
    entries["tag"][order[concat_ranges(hot_starts, hot_lengths)]] |= CROWDED
    by_bucket = np.argsort(
        bucket.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    offsets = run_offsets(bucket[by_bucket])
    columns = {
        "bucket": bucket[by_bucket[offsets[:-1]]].astype(np.int64),
        "entries": to_binary_array(entries[by_bucket], offsets),
    }
    return pa.record_batch(columns)


def shuffle_by_signature(
    texts: DataFrame,
    mapper: Callable[[Iterator[pa.RecordBatch]], EntryBatches],
    reducer: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    expected_entries: int,
    signature_bytes: int = 8,
) -> DataFrame:
    """Bucket the signatures and tags that ``mapper`` emits from ``texts``, and apply ``reducer`` to each bucket.

    ``reducer`` receives a bucket's sorted signatures, their tags, and the offsets of the runs of equal signatures.
    With ``signature_bytes=4``, about one signature in 10,000 collides with another.
    """
    num_buckets = max(
        get_shuffle_partitions(texts), expected_entries // _ENTRIES_PER_BUCKET
    )
    entry_dtype = np.dtype([("signature", f"<u{signature_bytes}"), ("tag", "<i8")])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for signatures, tags in mapper(batches):
            if len(tags):
                yield _pack_entries(signatures, tags, num_buckets, entry_dtype)

    def reduce_bucket(rows: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(rows["entries"].to_pylist()), entry_dtype)
        order = np.argsort(entries["signature"])
        signatures = entries["signature"][order]
        return reducer(signatures, entries["tag"][order], run_offsets(signatures))

    return (
        texts.mapInArrow(pack_batches, "bucket long, entries binary")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )
