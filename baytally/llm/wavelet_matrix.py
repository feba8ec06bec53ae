"""A wavelet matrix over one shard's token ids (Claude, Navarro and Ordóñez, 2015).

The matrix stores one bit plane per bit of the token codes, most significant first. Between planes, the sequence
is stably sorted by the bit just stored. Rank and select on the planes support random access, token counts and
occurrence lookups in one step per plane, without decoding the whole sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from baytally.llm.batches import lengths_to_offsets
from baytally.llm.tokens import ID_TYPE

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SORT_CHUNK_SIZE = 1 << 16


def _chunk_slices(length: int) -> list[slice]:
    """Return block-aligned slices small enough to sort within the CPU cache."""
    return [
        slice(start, start + _SORT_CHUNK_SIZE)
        for start in range(0, length, _SORT_CHUNK_SIZE)
    ]


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with a rank index of the ones before each block (1/16 space overhead)."""

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        return cls(
            blocks,
            lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1)).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, bits: bytes, ranks: bytes) -> BitPlane:
        return cls(
            np.frombuffer(bits, "<u8").reshape(-1, _BLOCK_WORDS),
            np.frombuffer(ranks, "<u4"),
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {"bits": self.blocks.tobytes(), "ranks": self.ones_before.tobytes()}

    def unpack(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks.ravel()[positions // 64] >> (positions % 64).astype(np.uint64)
            & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.blocks[block_idx]
        popcounts = np.bitwise_count(words) - np.bitwise_count(words >> prefix_lengths)
        return self.ones_before[block_idx] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ``ranks``."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block_idx]
        skip_mask = popcounts.cumsum(axis=1) <= remaining[:, None]
        word_idx = skip_mask.sum(axis=1)
        remaining = remaining - (popcounts * skip_mask).sum(axis=1)
        bits = np.unpackbits(
            np.take_along_axis(words, word_idx[:, None], 1).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        return (
            block_idx * _BLOCK_BITS
            + word_idx * 64
            + (bits.cumsum(axis=1, dtype=np.uint8) <= remaining[:, None]).sum(axis=1)
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """An encoded sequence of token ids. A token's code is its index in ``alphabet``, sorted by descending frequency.

    This ordering keeps the high-order planes sparse, so they compress well.
    """

    length: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, token_ids: np.ndarray) -> WaveletMatrix:
        counts = np.zeros(int(token_ids.max(initial=0)) + 1, np.int64)
        np.add.at(counts, token_ids, 1)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(ID_TYPE)
        max_code = max(len(alphabet) - 1, 0)
        token_to_code = np.zeros(len(counts), np.min_scalar_type(max_code))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes, chunks = (
            token_to_code[token_ids],
            [],
            _chunk_slices(len(token_ids)),
        )
        for shift in reversed(range(max_code.bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate(
                [
                    codes[chunk].compress(bits[chunk] == bit)
                    for bit in (False, True)
                    for chunk in chunks
                ]
            )
        return cls(len(token_ids), alphabet, planes)

    def _zeros(self, plane: BitPlane) -> int:
        return self.length - int(plane.ones_before[-1])

    def _descend(
        self, plane: BitPlane, positions: np.ndarray, bits: np.ndarray | bool
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ones_before, positions - ones_before)

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.argmax(self.alphabet == token))
        return [
            (plane, bool(code >> shift & 1))
            for shift, plane in enumerate(reversed(self.planes))
        ][::-1]

    def _below_last_plane(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = self._descend(plane, positions, bit)
        return positions

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = self._descend(plane, positions, bits)
        return self.alphabet[codes]

    def rank(self, token: int, end: int) -> int:
        """Count the occurrences of ``token`` before position ``end``."""
        if token not in self.alphabet:
            return 0
        range_start, range_end = self._below_last_plane(token, np.array([0, end]))
        return int(range_end - range_start)

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``token`` with the given zero-based ``ranks``."""
        positions = self._below_last_plane(token, np.array([0])) + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * self._zeros(plane))
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence. Inverting each sort in one pass is much faster than accessing every position."""
        codes = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack(self.length)
            num_zeros = self._zeros(plane)
            unsorted_codes = np.empty_like(codes)
            codes[num_zeros:] |= 1 << shift
            for chunk in _chunk_slices(self.length):
                ones_before = int(plane.ones_before[chunk.start // _BLOCK_BITS])
                for start, mask in (
                    (chunk.start - ones_before, ~bits[chunk]),
                    (num_zeros + ones_before, bits[chunk]),
                ):
                    indices = np.flatnonzero(mask)
                    unsorted_codes[chunk][indices] = codes[start : start + len(indices)]
            codes = unsorted_codes
        return self.alphabet[codes]
