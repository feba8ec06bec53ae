"""Exact top-k cosine search in a block-max inverted index (Ding and Suel, 2011).

Examples are partitioned into blocks. Each term's postings are split into one run per block, and each run stores its
maximum weight. These maxima give an upper bound on the score of any example in a block, so blocks are scored in
descending order of upper bound and the search stops when no remaining block can improve the top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from baytally.llm.batches import (
    SparseVectors,
    get_element_indices,
    offsets_to_parent_indices,
    run_offsets,
)


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index with postings stored in ``examples`` and ``weights``.

    ``run_offsets`` groups the postings into runs, and ``term_offsets`` groups the runs by term.
    """

    examples: np.ndarray
    weights: np.ndarray
    run_offsets: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    term_offsets: np.ndarray

    @classmethod
    def build(
        cls, vectors: SparseVectors, vocabulary_size: int, block_size: int = 64
    ) -> BlockMaxIndex:
        """Index vectors with positive weights, clustering them by highest-weighted term to tighten block bounds."""
        example_ids = offsets_to_parent_indices(vectors.offsets)
        top_terms = np.full(len(vectors.offsets) - 1, vocabulary_size)
        non_empty = np.diff(vectors.offsets) > 0
        top_terms[non_empty] = vectors.terms[
            np.lexsort((vectors.weights, example_ids))[
                vectors.offsets[1:][non_empty] - 1
            ]
        ]
        block_ids = (np.argsort(np.argsort(top_terms, kind="stable")) // block_size)[
            example_ids
        ]

        order = np.lexsort((block_ids, vectors.terms))
        terms = vectors.terms[order].astype(np.int64)
        block_ids = block_ids[order]
        weights = vectors.weights[order]
        offsets = run_offsets(terms << 32 | block_ids)
        term_offsets = np.searchsorted(
            terms[offsets[:-1]], np.arange(vocabulary_size + 1)
        )
        maxima = np.maximum.reduceat(weights, offsets[:-1])
        return cls(
            example_ids[order],
            weights,
            offsets,
            block_ids[offsets[:-1]],
            maxima,
            term_offsets,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` examples by positive dot product, breaking ties by lowest id."""
        runs = get_element_indices(self.term_offsets, terms)
        query_weights = np.repeat(
            weights, self.term_offsets[terms + 1] - self.term_offsets[terms]
        )
        run_blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(run_blocks, query_weights * self.run_maxima[runs])

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 2
        while len(pending_blocks):
            in_batch = (
                np.bincount(pending_blocks[:batch_size], minlength=len(upper_bounds))[
                    run_blocks
                ]
                > 0
            )
            postings = get_element_indices(self.run_offsets, runs[in_batch])
            lengths = (
                self.run_offsets[runs[in_batch] + 1] - self.run_offsets[runs[in_batch]]
            )
            candidate_ids, inverse = np.unique(
                self.examples[postings], return_inverse=True
            )
            dot_products = np.bincount(
                inverse,
                np.repeat(query_weights[in_batch], lengths) * self.weights[postings],
            )

            top_ids = np.concatenate([top_ids, candidate_ids])
            scores = np.concatenate([scores, dot_products])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return top_ids, scores
