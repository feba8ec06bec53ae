"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split according to the binary representation of its token count, and the pieces are bucketed by
length. Each piece is a full sequence, so no sequence spans documents, no padding is needed and no token is dropped.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.llm.batches import to_binary_array, lengths_to_offsets
from baytally.llm.frames import with_prefix_sum
from baytally.llm.tokens import Encoder
from baytally.sources.scratch import Scratch

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, max_length: int = 4096
) -> DataFrame:
    """Split each document's tokens into as many ``max_length`` pieces as fit, then decreasing powers of two.

    Each output row has the ``doc_id``, the piece's ``start`` and ``length`` within the document, the document's token
    count ``doc_tokens`` and the piece's token ``ids``. No shuffle is required.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in encoder.encode(batches):
            doc_tokens = np.diff(doc_offsets)
            piece_counts = doc_tokens[:, None] // bucket_lengths
            piece_counts[:, 1:] %= 2
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts.sum(axis=1))
            lengths = np.repeat(
                np.tile(bucket_lengths, len(piece_counts)), piece_counts.ravel()
            )
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_idx),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split_partition, _PIECE_SCHEMA
    )


def bucket_pieces(pieces: DataFrame, batch_tokens: int = 1 << 19) -> DataFrame:
    """Bucket pieces by length and add ``sequence_id`` and ``batch`` columns.

    ``sequence_id`` is contiguous from 0, ordered by descending length, then by document and start. ``batch`` restarts
    at 0 in each bucket, and every batch except a bucket's last holds ``batch_tokens`` tokens.
    """
    materialised = Scratch(pieces.sparkSession, "pieces").materialise(pieces)
    bucket_sizes = sorted(
        materialised.groupBy("length").count().collect(), reverse=True
    )
    offsets = accumulate((count for _, count in bucket_sizes), initial=0)
    offset_cases = (
        F.when(F.col("length") == row.length, offset)
        for row, offset in zip(bucket_sizes, offsets)
    )
    bucket_offset = F.coalesce(*offset_cases, F.lit(0))

    indexed = with_prefix_sum(
        materialised,
        "sequence_id",
        F.lit(1),
        [F.col("doc_id"), F.col("start")],
        group="length",
    )
    batch = F.expr(f"sequence_id * length div {batch_tokens:d}")
    return indexed.withColumns(
        {"sequence_id": bucket_offset + F.col("sequence_id"), "batch": batch}
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, max_length: int = 4096
) -> DataFrame:
    """Pack documents into sequences, with the columns of :func:`split_into_pieces` and :func:`bucket_pieces`.

    Only ``doc_id`` and ``text`` are read. Null or empty text yields one sequence with just the end token, and text is
    never truncated. Duplicate rows are packed separately, null ids sort first, and empty input gives empty output.
    """
    return bucket_pieces(split_into_pieces(docs, encoder, max_length))
