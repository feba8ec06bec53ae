"""Utilities for processing Arrow text batches in size-bounded slices within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
_ROW_BYTES = 64


def release_memory() -> None:
    """Release unused Arrow memory. Workers outlive their tasks and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``max_bytes`` of text. An oversized text gets its own slice."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    )
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`text_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]
        release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_element_indices(offsets: np.ndarray, list_indices: np.ndarray) -> np.ndarray:
    """Return the flat indices of all elements in the selected lists."""
    return concat_ranges(
        offsets[list_indices], offsets[list_indices + 1] - offsets[list_indices]
    )


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values in a sorted array."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def sort_lists(
    values: np.ndarray, offsets: np.ndarray, ignored_bits: int = 0
) -> np.ndarray:
    """Sort each list in place and return a mask of the elements equal to their predecessor.

    The comparison excludes the lowest ``ignored_bits`` bits.
    """
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = (values[1:] ^ values[:-1]) >> ignored_bits == 0
    is_duplicate[offsets] = False
    return is_duplicate[:-1]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row ``i`` contains the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.view("u1"))],
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format.

    Vector ``i`` occupies ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``weights``, in ascending term order.
    """

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[row_slice], self.weights[row_slice]

    def take(self, indices: np.ndarray) -> SparseVectors:
        flat_indices = get_element_indices(self.offsets, indices)
        return SparseVectors(
            self.terms[flat_indices],
            self.weights[flat_indices],
            lengths_to_offsets(np.diff(self.offsets)[indices]),
        )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Per-word values are computed once over the vocabulary and looked up through ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Encode string lists as :class:`EncodedWords`. Empty strings are dropped, but may remain in the vocabulary."""
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    encoded = pc.dictionary_encode(words)
    num_empty_before = np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        offsets - num_empty_before,
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    return encode_words(pc.ascii_split_whitespace(texts.fill_null("")))


def split_words_by_slice(texts: pa.Array) -> list[EncodedWords]:
    """Split each slice from :func:`text_slices` into words, encoded with a shared vocabulary."""
    slices = [split_words(texts[row_slice]) for row_slice in text_slices(texts)]
    merged = (
        pa.chunked_array([words.vocabulary for words in slices])
        .combine_chunks()
        .dictionary_encode()
    )
    vocabulary = merged.dictionary
    new_codes = merged.indices.to_numpy()
    for i, start in enumerate(
        lengths_to_offsets([len(words.vocabulary) for words in slices])[:-1]
    ):
        slices[i] = EncodedWords(
            vocabulary, new_codes[start:][slices[i].codes], slices[i].offsets
        )
    release_memory()
    return slices
