"""Exact Jaccard verification of candidate document pairs, with one task per pair of tiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from baytally.llm.batches import get_element_indices, lengths_to_offsets, concat_ranges
from baytally.llm.jaccard.segments import JaccardSettings
from baytally.llm.jaccard.shingles import encode_shingles


class _TilePairVerifier:
    """Finds matches among rows of ``text``, ``probes`` and ``postings``. Documents are identified by row index."""

    def __init__(self, rows: pa.Table, similarity: JaccardSettings):
        self.rows = rows.combine_chunks().to_batches()[0]
        self._similarity = similarity
        self._sets = encode_shingles(self.rows["text"], similarity.shingle_words)
        self.sizes = self._sets.sizes
        self._last_holder = np.full(self._sets.values.max() + 1, -1, np.int32)

    def candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probing document with the candidates from its posting lists that pass the size filter."""
        postings = self.rows["postings"]
        probes = self.rows["probes"]
        sizes = self.sizes
        posting_keys = postings.flatten().to_numpy()
        probe_keys = probes.flatten().to_numpy()
        order = np.argsort(posting_keys)
        posting_keys = posting_keys[order]
        posting_docs = postings.value_parent_indices().to_numpy()[order]
        list_starts = np.searchsorted(posting_keys, probe_keys)
        list_lengths = (
            np.searchsorted(posting_keys, probe_keys, side="right") - list_starts
        )
        probe_offsets = lengths_to_offsets(
            probes.value_lengths().fill_null(0).to_numpy()
        )

        for doc in np.flatnonzero(np.diff(probe_offsets)):
            span = slice(probe_offsets[doc], probe_offsets[doc + 1])
            candidates = np.flatnonzero(
                np.bincount(
                    posting_docs[concat_ranges(list_starts[span], list_lengths[span])]
                )
            )
            max_overlap = np.minimum(sizes[candidates], sizes[doc])
            yield doc, candidates[
                self._similarity.links(max_overlap, sizes[candidates], sizes[doc])
            ]

    def partners(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``doc`` meets the threshold."""
        if not len(candidates):
            return candidates
        values, offsets = self._sets
        self._last_holder[values[offsets[doc] : offsets[doc + 1]]] = doc
        is_shared = (
            self._last_holder[values[get_element_indices(offsets, candidates)]] == doc
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            self._similarity.links(overlap, self.sizes[candidates], self.sizes[doc])
        ]


def find_spanning_edges(rows: pa.Table, similarity: JaccardSettings) -> pa.Table:
    """Return edges (``a``, ``b``) of a spanning forest that connects components with matching documents."""
    verifier = _TilePairVerifier(rows, similarity)
    components, component_idx = np.unique(
        verifier.rows["component"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(components))
    for doc, candidates in verifier.candidates():
        root = roots[component_idx[doc]]
        matches = verifier.partners(
            doc, candidates[roots[component_idx[candidates]] != root]
        )
        if len(matches):
            should_merge = (
                np.bincount(roots[component_idx[matches]], minlength=len(components))
                > 0
            )
            roots[should_merge[roots]] = root

    is_merged = roots != np.arange(len(components))
    return pa.table({"a": components[is_merged], "b": components[roots[is_merged]]})


def count_matches(rows: pa.Table, similarity: JaccardSettings) -> pa.Table:
    """Return each ``number`` that has matches in this task, with the sum of their ``copies`` as ``links``.

    A pair is counted only when the probing document is the larger one, with ties going to the higher ``number``.
    This ensures each pair is counted exactly once across all tasks.
    """
    verifier = _TilePairVerifier(rows, similarity)
    doc_numbers, copies = (
        verifier.rows[name].to_numpy() for name in ("number", "copies")
    )
    ranks = np.argsort(np.lexsort((doc_numbers, verifier.sizes)))
    match_counts = np.zeros(len(doc_numbers), np.int64)
    for doc, candidates in verifier.candidates():
        matches = verifier.partners(doc, candidates[ranks[candidates] < ranks[doc]])
        match_counts[doc] += copies[matches].sum()
        match_counts[matches] += copies[doc]
    return pa.table({"number": doc_numbers, "links": match_counts}).filter(
        match_counts > 0
    )
