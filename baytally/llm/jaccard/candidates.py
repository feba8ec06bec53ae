"""Candidate generation: select the posting lists that each text must probe for matches.

Most texts can allocate their entire probe budget to subsets that no other text has, which costs nothing and proves
that they have no match. A first shuffle, of full subsets only, prunes these texts. Only the remaining *candidates* are
indexed with their one-deletion neighbourhoods, and their probes are then selected by posting list length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.llm.batches import slice_batches, mix, lengths_to_offsets
from baytally.llm.frames import text_key
from baytally.llm.jaccard.exchange import (
    CROWDED,
    DELETION,
    FLAG_BITS,
    LISTED,
    EntryBatches,
    shuffle_by_signature,
)
from baytally.llm.jaccard.segments import JaccardSettings
from baytally.llm.jaccard.shingles import hash_shingles
from baytally.operators.rows import disable_broadcast

# A hot signature's posting list spans buckets, so its cost is estimated well above the count in any one bucket.
_CROWDED_COST_FACTOR = 50
# Penalise subsets of 0, 1 or 2 shingles: unrelated texts share them too, and fetching those adds shuffle traffic.
_COST_FACTORS_BY_SIZE = np.array([4096, 256, 16, 1])
_NUM_ANCHORS = 16


def digest() -> Column:
    """Return the SHA-256 digest of ``text``, which makes collisions negligible at any corpus size."""
    return F.unhex(F.sha2("text", 256))


def compute_text_stats(docs: DataFrame, similarity: JaccardSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``digest``, ``n_shingles`` and minimum shared subset counts.

    ``least_listed`` is the number of shared subsets required for a match in the text's own band, and ``least_below``
    is the number required in the band of its smallest possible match.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sizes = hash_shingles(batch["text"], similarity.shingle_words).sizes
            min_own, min_lower = (
                similarity.least_shared(sizes, bands)
                for bands in similarity.bands(sizes)
            )
            keys = {name: batch[name] for name in ("doc_id", "text_key", "digest")}
            yield pa.record_batch(
                keys
                | {
                    "n_shingles": sizes,
                    "least_listed": min_own,
                    "least_below": min_lower,
                }
            )

    keyed = docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        digest().alias("digest"),
        "text",
    )
    schema = "doc_id long, text_key long, digest binary, n_shingles long, least_listed long, least_below long"
    return keyed.mapInArrow(compute_batch_stats, schema)


def _count_shared_subsets(
    _: np.ndarray, tags: np.ndarray, runs: np.ndarray
) -> pa.Table:
    has_multiple_tags = np.minimum.reduceat(tags, runs[:-1]) != np.maximum.reduceat(
        tags, runs[:-1]
    )
    is_shared = np.repeat(has_multiple_tags, np.diff(runs)) | (tags & CROWDED != 0)
    shared_tags, counts = np.unique(tags[is_shared] & ~CROWDED, return_counts=True)
    return pa.table(
        {
            "short_key": shared_tags >> FLAG_BITS,
            "listed": shared_tags & LISTED != 0,
            "shared": counts,
        }
    )


def find_candidate_docs(
    docs: DataFrame, stats: DataFrame, total_shingles: int, similarity: JaccardSettings
) -> DataFrame:
    """Return the minimum ``doc_id`` and the ``text_key`` of each distinct text sharing enough subsets for a match."""

    def emit_subset_entries(batches: Iterator[pa.RecordBatch]) -> EntryBatches:
        seen = np.empty(0, np.int64)
        for batch in slice_batches(batches):
            keys, row_idx = np.unique(batch["short_key"].to_numpy(), return_index=True)
            is_new = ~np.isin(keys, seen, assume_unique=True)
            seen = np.concatenate([seen, keys[is_new]])
            subsets = similarity.cut(
                hash_shingles(
                    batch["text"].take(row_idx[is_new]), similarity.shingle_words
                )
            )
            yield subsets.signatures, keys[is_new][
                subsets.text
            ] << FLAG_BITS | subsets.listed * LISTED

    texts = docs.select(F.shiftright(text_key(), FLAG_BITS).alias("short_key"), "text")
    schema = "short_key long, listed boolean, shared long"
    counts = shuffle_by_signature(
        texts,
        emit_subset_entries,
        _count_shared_subsets,
        schema,
        total_shingles // 2,
        signature_bytes=4,
    )
    is_indexed = F.col("listed")
    shared_count = F.col("shared")
    totals = counts.groupBy("short_key").agg(
        F.sum(F.when(is_indexed, shared_count)).alias("shared_listed"),
        F.sum(F.when(~is_indexed, shared_count)).alias("shared_below"),
    )
    by_text = stats.groupBy("digest", "text_key", "least_listed", "least_below")
    deduplicated = by_text.agg(F.min("doc_id").alias("doc_id"))
    with_totals = deduplicated.join(
        disable_broadcast(totals),
        F.shiftright("text_key", FLAG_BITS) == F.col("short_key"),
    )
    return with_totals.filter(
        "shared_listed >= least_listed or shared_below >= least_below"
    ).select("doc_id", "text_key")


def _count_postings(
    signatures: np.ndarray, tags: np.ndarray, runs: np.ndarray
) -> pa.Table:
    """For each entry that may match another, count the other full-subset and deletion postings for its signature."""

    def aggregate_over_run(
        values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        return np.repeat(
            reducer.reduceat(values, runs[:-1], dtype=np.int64), np.diff(runs)
        )

    text_ids = tags >> FLAG_BITS
    is_indexed = tags & LISTED != 0
    is_full = tags & DELETION == 0
    is_hot = aggregate_over_run(tags & CROWDED) > 0
    can_match = is_hot | (np.repeat(np.diff(runs), np.diff(runs)) > 1) & (
        aggregate_over_run(is_full) > 0
    ) & (aggregate_over_run(is_indexed) > 0)

    def count_others(mask: np.ndarray) -> np.ndarray:
        total = aggregate_over_run(mask)
        return np.where(is_hot, 1 + _CROWDED_COST_FACTOR * total, total - mask)

    lengths = {
        "wholes": count_others(is_indexed & is_full),
        "deletions": count_others(is_indexed & ~is_full),
    }
    return pa.table(
        {"number": text_ids, "signature": signatures.view(np.int64)} | lengths
    ).filter(can_match)


def _group_lists_by_text(
    keys: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> pa.ListArray:
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=num_texts)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, keys.view(np.int64)[np.argsort(text_idx, kind="stable")]
    )


def _lookup_list_stats(
    batch: pa.RecordBatch, signatures: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the indices of the signatures found in their text's ``lists``, and the matching posting list stats."""
    list_stats = batch["lists"].flatten()
    parent_idx = batch["lists"].value_parent_indices().to_numpy()
    lookup_keys = list_stats.field("signature").to_numpy().view(np.uint64) ^ mix(
        parent_idx
    )
    stats_idx = pc.index_in(pa.array(signatures ^ mix(text_idx)), pa.array(lookup_keys))
    return np.flatnonzero(
        stats_idx.is_valid().to_numpy(zero_copy_only=False)
    ), list_stats.take(stats_idx.drop_null())


def _select_anchors(
    signatures: np.ndarray, sizes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Return the signatures of each text's largest subsets."""
    order = np.lexsort((signatures, -sizes, text_idx))
    largest = order[
        np.arange(len(order)) - np.searchsorted(text_idx[order], text_idx[order])
        < _NUM_ANCHORS
    ]
    return _group_lists_by_text(signatures[largest], text_idx[largest], num_texts)


def _select_posting_lists(
    batch: pa.RecordBatch, similarity: JaccardSettings
) -> pa.RecordBatch:
    """Select the posting lists that each text probes and is indexed in.

    Full-subset lists are keyed by signature, and deletion lists by its bitwise complement. A subset's first unit of
    budget probes the full subsets equal to it. The second also probes the deletions equal to it, and the full subsets
    equal to one of its own deletions.
    """
    sets = hash_shingles(batch["text"], similarity.shingle_words)
    subsets = similarity.cut(sets)
    subset_idx = np.concatenate([np.arange(len(subsets.text)), subsets.holder])
    signatures = np.concatenate([subsets.signatures, subsets.deletions()])
    matched_idx, list_stats = _lookup_list_stats(
        batch, signatures, subsets.text[subset_idx]
    )
    subset_idx = subset_idx[matched_idx]
    signatures = signatures[matched_idx]
    is_full = matched_idx < len(subsets.text)
    text_idx = subsets.text[subset_idx]
    is_indexed = subsets.listed[subset_idx]
    sizes = (
        np.bincount(subsets.holder, minlength=len(subsets.text))[subset_idx] - ~is_full
    )

    def concat_probes(
        full_values: np.ndarray, deletion_values: np.ndarray
    ) -> np.ndarray:
        return np.concatenate([full_values, deletion_values[is_full]])

    lengths = concat_probes(
        list_stats.field("wholes").to_numpy(), list_stats.field("deletions").to_numpy()
    )
    cost = lengths * _COST_FACTORS_BY_SIZE.take(
        concat_probes(sizes, sizes), mode="clip"
    )
    min_budget = concat_probes(np.where(is_full, 1, 2), np.full(len(matched_idx), 2))
    probe_subset = concat_probes(subset_idx, subset_idx)
    one_unit_cost, two_unit_cost = (
        np.bincount(probe_subset, cost * (min_budget <= budget), len(subsets.text))
        for budget in (1, 2)
    )
    is_probed = (cost > 0) & (
        min_budget
        <= similarity.allocate(subsets, sets.sizes, one_unit_cost, two_unit_cost)[
            probe_subset
        ]
    )
    probes = concat_probes(signatures, ~signatures)[is_probed]
    return pa.record_batch(
        {
            "number": batch["number"],
            "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "anchors": _select_anchors(
                signatures[is_full], sizes[is_full], text_idx[is_full], len(batch)
            ),
            "probes": _group_lists_by_text(
                probes, subsets.text[probe_subset[is_probed]], len(batch)
            ),
            "postings": _group_lists_by_text(
                np.where(is_full, signatures, ~signatures)[is_indexed],
                text_idx[is_indexed],
                len(batch),
            ),
            "text": batch["text"],
        }
    )


def with_posting_lists(
    texts: DataFrame, text_bytes: int, similarity: JaccardSettings
) -> DataFrame:
    """Return each text with the keys of the posting lists it searches (``probes``) and is indexed in (``postings``).

    The texts must be distinct and identified by ``number``. For any matching pair, the larger text probes a list that
    contains the smaller. A text's ``anchors`` are its largest shared subsets, which only very similar texts also have.
    """

    def emit_neighbourhood_entries(batches: Iterator[pa.RecordBatch]) -> EntryBatches:
        for batch in slice_batches(batches):
            subsets = similarity.cut(
                hash_shingles(batch["text"], similarity.shingle_words)
            )
            tags = (
                batch["number"].to_numpy()[subsets.text] << FLAG_BITS
                | subsets.listed * LISTED
            )
            signatures = np.concatenate([subsets.signatures, subsets.deletions()])
            yield signatures, np.concatenate([tags, tags[subsets.holder] | DELETION])

    def select_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _select_posting_lists(batch, similarity) for batch in slice_batches(batches)
        )

    schema = "number long, signature long, wholes long, deletions long"
    lengths = shuffle_by_signature(
        texts.select("number", "text"),
        emit_neighbourhood_entries,
        _count_postings,
        schema,
        text_bytes // 3,
    )
    list_stats = lengths.groupBy("number").agg(
        F.collect_list(F.struct(*lengths.columns[1:])).alias("lists")
    )
    with_stats = texts.select("number", "text").join(
        disable_broadcast(list_stats), "number"
    )
    output_schema = "number long, bytes long, anchors array<long>, probes array<long>, postings array<long>, text string"
    return with_stats.mapInArrow(select_lists, output_schema)
