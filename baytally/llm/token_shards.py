"""Store a tokenised corpus as wavelet matrices, with one compressed file per shard.

Each file serves as both document storage and index. It is a single-row, zstd-compressed Parquet file containing:

- ``shard``: a monotonically increasing, non-consecutive shard id;
- ``n_tokens``, ``doc_ids`` and ``doc_ends``: the token count, document ids and document end offsets;
- ``alphabet`` and ``planes``: the wavelet matrix, with ``bits`` and ``ranks`` for each bit plane.

Spark writes and commits the files, so any storage backend works and task retries do not leave duplicates.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baytally.llm.batches import to_binary_array
from baytally.llm.frames import with_prefix_sum
from baytally.llm.tokens import ID_TYPE, EncodedDocuments, Encoder
from baytally.llm.wavelet_matrix import BitPlane, WaveletMatrix
from baytally.operators.rows import disable_broadcast

_CONTENT_SCHEMA = """
    n_tokens long, doc_ids array<long>, doc_ends array<long>,
    alphabet binary, planes array<struct<bits: binary, ranks: binary>>
"""
_PLANES_TYPE = pa.list_(pa.struct({"bits": pa.binary(), "ranks": pa.binary()}))
_MAX_BROADCAST_SHARDS = 4_000_000
_OCCURRENCES_PER_BATCH = 1 << 16


def _build_shard_row(chunks: list[EncodedDocuments]) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate([chunk.ids for chunk in chunks]))
    doc_ends = np.concatenate([np.diff(chunk.offsets) for chunk in chunks]).cumsum()
    list_offsets = [0, len(doc_ends)]
    return pa.record_batch(
        {
            "n_tokens": [matrix.length],
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.concat_arrays([chunk.doc_ids for chunk in chunks])
            ),
            "doc_ends": pa.ListArray.from_arrays(list_offsets, doc_ends),
            "alphabet": [matrix.alphabet.tobytes()],
            "planes": pa.array(
                [[plane.to_bytes() for plane in matrix.planes]], _PLANES_TYPE
            ),
        }
    )


def write_token_shards(
    docs: DataFrame, path: str, encoder: Encoder, shard_tokens: int = 1 << 22
) -> None:
    """Tokenise all documents and write them as shards to a new directory, in ascending ``doc_id`` order.

    A shard is flushed soon after it reaches ``shard_tokens``; documents are never split across shards. Only
    ``doc_id`` and ``text`` are read. Null or empty text is encoded as just the end-of-document token. Null ids sort
    first, and rows with duplicate ids are all kept, ordered by text. Empty input produces a directory with no shards.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in encoder.encode(batches):
            buffer.append(chunk)
            if sum(len(buffered.ids) for buffered in buffer) >= shard_tokens:
                yield _build_shard_row(buffer)
                buffer = []
        if buffer:
            yield _build_shard_row(buffer)

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = sorted_texts.mapInArrow(build_shards, _CONTENT_SCHEMA).select(
        F.monotonically_increasing_id().alias("shard"), "*"
    )
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(path)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"shard long, {_CONTENT_SCHEMA}").parquet(path)


def _compute_shard_ranges(shards: DataFrame) -> DataFrame:
    """Return each shard's corpus token range, ``[shard_start, shard_end)``, with a broadcast hint if small enough."""
    sizes = shards.select("shard", "n_tokens")
    with_starts = with_prefix_sum(
        sizes, "shard_start", F.col("n_tokens"), [F.col("shard")]
    )
    ranges = with_starts.select(
        "shard",
        "shard_start",
        (F.col("shard_start") + F.col("n_tokens")).alias("shard_end"),
    )
    return (
        F.broadcast(ranges)
        if sizes.count() <= _MAX_BROADCAST_SHARDS
        else disable_broadcast(ranges)
    )


def _deserialize_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, WaveletMatrix]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            planes = [BitPlane.from_bytes(**plane) for plane in shard["planes"].as_py()]
            alphabet = np.frombuffer(shard["alphabet"].as_py(), ID_TYPE)
            yield shard, WaveletMatrix(shard["n_tokens"].as_py(), alphabet, planes)


def _doc_offsets(shard: pa.StructScalar) -> np.ndarray:
    return np.concatenate([[0], shard["doc_ends"].values.to_numpy()])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``."""

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _deserialize_shards(batches):
            offsets = _doc_offsets(shard)
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["shard_start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(matrix.decode(), offsets),
                }
            )

    shards = _read_shards(spark, path)
    shards_with_ranges = shards.join(_compute_shard_ranges(shards), "shard")
    return shards_with_ranges.mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """Count the ``occurrences`` of each requested ``token`` in the corpus using only rank queries."""
    unique_tokens = pa.array(sorted(set(tokens)), pa.int64())

    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, matrix in _deserialize_shards(batches):
            counts = [
                matrix.rank(token, matrix.length) for token in unique_tokens.to_pylist()
            ]
            yield pa.record_batch(
                {"token": unique_tokens, "occurrences": pa.array(counts, pa.int64())}
            )

    shard_counts = _read_shards(spark, path).mapInArrow(
        count_per_shard, "token long, occurrences long"
    )
    return shard_counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Return the ``doc_id`` and in-document ``position`` of each token occurrence using wavelet select queries."""

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _deserialize_shards(batches):
            offsets = _doc_offsets(shard)
            total = matrix.rank(token, matrix.length)
            for batch_start in range(0, total, _OCCURRENCES_PER_BATCH):
                positions = matrix.select(
                    token,
                    np.arange(
                        batch_start, min(batch_start + _OCCURRENCES_PER_BATCH, total)
                    ),
                )
                doc_idx = np.searchsorted(offsets, positions, side="right") - 1
                yield pa.record_batch(
                    {
                        "doc_id": shard["doc_ids"].values.take(doc_idx),
                        "position": positions - offsets[doc_idx],
                    }
                )

    return _read_shards(spark, path).mapInArrow(
        find_occurrences, "doc_id long, position long"
    )


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the ``token`` at each corpus ``position`` in ``[start, end)`` without decoding entire shards."""

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _deserialize_shards(batches):
            shard_start = shard["shard_start"].as_py()
            stop = min(end, shard["shard_end"].as_py())
            for batch_start in range(
                max(start, shard_start), stop, _OCCURRENCES_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + _OCCURRENCES_PER_BATCH, stop)
                )
                tokens = matrix.access(positions - shard_start).astype(np.int64)
                yield pa.record_batch({"position": positions, "token": tokens})

    shards = _read_shards(spark, path)
    overlapping = _compute_shard_ranges(shards).filter(
        (F.col("shard_start") < end) & (F.col("shard_end") > start)
    )
    return shards.join(overlapping, "shard").mapInArrow(
        read_tokens, "position long, token long"
    )
