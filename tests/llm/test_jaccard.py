"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from importlib.resources import files
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from baytally.llm import jaccard, queries
from baytally.llm.batches import mix
from baytally.llm.jaccard.candidates import with_posting_lists
from baytally.llm.jaccard.exchange import FLAG_BITS, shuffle_by_signature
from baytally.llm.jaccard.join import (
    count_links,
    keep_one_of_each_group,
    near_duplicate_components,
)
from baytally.llm.jaccard.segments import JaccardSettings
from baytally.llm.jaccard.shingles import ShingleSets
from tests.llm.corpus import (
    documents,
    prose,
    run_duckdb_sql,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def links(texts, config):
    sets = [shingles(text, config.shingle_words) for text in texts]
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= config.percent * len(sets[a] | sets[b])
    ]


def expected_components(texts, config):
    labels = list(range(len(texts)))
    for pair in links(texts, config):
        low, high = sorted(labels[node] for node in pair)
        labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingles(text, config.shingle_words)), labels[n])
        for n, text in enumerate(texts)
    ]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return tokens


def build_adversarial_corpus():
    """Build near-threshold groups, a chain of edits, a large near-duplicate cluster and boilerplate-heavy texts."""
    rng, texts = Random(3), []
    for length in (1, 3, 5, 8, 13, 20, 30, 44, 66, 100, 150, 400):
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 25 + 2))
            for _ in range(5)
        ]
        texts += [
            original[: round(length * fraction)] for fraction in (0.72, 0.8, 0.86, 0.93)
        ]
    chain_tokens, cluster_base, boilerplate = (
        words(rng, 90),
        words(rng, 120),
        words(rng, 50),
    )
    texts += [
        chain_tokens := apply_random_edits(rng, chain_tokens, 1) for _ in range(50)
    ]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(7)) for _ in range(150)
    ]
    texts += [boilerplate + words(rng, rng.randrange(16)) for _ in range(80)]
    rng.shuffle(texts)
    return [" ".join(tokens) for tokens in texts]


@pytest.mark.parametrize(
    ("similarity", "tile_bytes"),
    [(JaccardSettings(4, 85), 8000), (JaccardSettings(2, 60), 1 << 20)],
)
def test_components_match_brute_force(spark, similarity, tile_bytes):
    texts = build_adversarial_corpus()
    components_df = near_duplicate_components(
        documents(spark, texts), similarity, tile_bytes
    )
    assert sorted(map(tuple, components_df.collect())) == expected_components(
        texts, similarity
    )


@pytest.mark.parametrize("partitions", [1, 24])
def test_every_similar_pair_shares_a_posting_list(spark, partitions):
    texts = sorted(set(build_adversarial_corpus()))
    config = JaccardSettings(5, 80)
    numbered_df = documents(spark, texts, partitions).withColumnRenamed(
        "doc_id", "number"
    )
    rows_by_number = {
        row.number: row
        for row in with_posting_lists(numbered_df, 1000, config).collect()
    }
    for pair in links(texts, config):
        smaller, larger = sorted(
            pair, key=lambda number: len(shingles(texts[number], 5))
        )
        assert set(rows_by_number[larger].probes) & set(
            rows_by_number[smaller].postings
        )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400), st.integers(30, 100), st.floats(0, 0.5), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_a_signature_for_any_allocation(
    overlap, percent, split, seed
):
    config = JaccardSettings(1, percent)
    rng = np.random.default_rng(seed)
    num_differences = overlap * 100 // percent - overlap
    values = mix(seed + np.arange(overlap + num_differences))
    num_smaller_only = int(num_differences * split)
    smaller = values[: overlap + num_smaller_only]
    larger = values[num_smaller_only:]
    sets = ShingleSets(
        np.concatenate([smaller, larger]),
        np.array([0, len(smaller), len(smaller) + len(larger)]),
    )
    subsets = config.cut(sets)
    costs = rng.random((2, len(subsets.text)))
    allocation = config.allocate(subsets, sets.sizes, costs[0], costs.sum(axis=0)) * (
        subsets.text == 1
    )

    is_indexed = subsets.listed & (subsets.text == 0)
    deletions = subsets.deletions()
    probes = {
        *subsets.signatures[allocation >= 1],
        *deletions[allocation[subsets.holder] == 2],
    }
    deletion_matches = set(subsets.signatures[allocation == 2]) & set(
        deletions[is_indexed[subsets.holder]]
    )
    assert probes & set(subsets.signatures[is_indexed]) or deletion_matches


def test_hot_signature_does_not_skew_buckets(spark):
    def generate_entries(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield np.where(ids % 3, ids, 0).astype(np.uint64), ids << FLAG_BITS

    def count_entries(signatures, tags, runs):
        return pa.table({"entries": [len(tags)]})

    buckets_df = shuffle_by_signature(
        spark.range(90_000, numPartitions=30),
        generate_entries,
        count_entries,
        "entries long",
        expected_entries=10**8,
    )
    total, largest = buckets_df.agg(F.sum("entries"), F.max("entries")).first()
    assert total == 90_000 and largest < 90_000 / 20


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two words"),
    (5, "\x0btwo\r\nWORDS "),
    (6, "two\xa0words"),
    (7, "É"),
    (8, "é"),
    (9, prose(1, 60_000)),
    (-9, prose(1, 60_000) + " and more"),
    (10, prose(2)),
    (10, prose(2)),
    (None, prose(2)),
    (None, prose(3)),
]


def test_assigns_components_to_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS),
        "n_shingles component_id digest number text_key",
    )
    representatives = [
        (doc_id, doc_id) for doc_id in (1, 2, 3, 4, 6, 7, 8, -9, 10, 10, None)
    ]
    duplicates = [(5, 4), (9, -9), (None, 10)]
    assert collect_multiset(
        near_duplicate_components(docs_df), "doc_id", "component_id"
    ) == Counter(representatives + duplicates)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "copy picked_id text_key senior"
    )
    deduplicated_df = keep_one_of_each_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "copy") == {
        (doc_id, "mine"): 1 for doc_id in (1, 2, 3, 4, 6, 7, 8, -9, 10, None)
    }


def test_link_counts_match_brute_force_with_duplicates_and_edge_cases(spark):
    config = JaccardSettings(4, 85)
    texts = build_adversarial_corpus()
    rows = [*enumerate(texts + texts[:60] * 2, start=100), *EDGE_CASE_ROWS]
    degrees = Counter(
        node for pair in links([text for _, text in rows], config) for node in pair
    )
    counts_df = count_links(
        with_conflicting_columns(documents(spark, rows), "links copies number"),
        config,
        tile_bytes=30_000,
    )
    assert collect_multiset(counts_df, "doc_id", "n_links") == Counter(
        (doc_id, degrees[index]) for index, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize("operator", [near_duplicate_components, count_links])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    groups_df = queries.similar_document_groups(spark, sample_dir)
    assert collect_multiset(groups_df) == Counter(
        run_duckdb_sql(
            files(jaccard) / "similar_document_groups.sql", sample_dir, "documents"
        )
    )
    assert not groups_df.filter(F.col("doc_id") != F.col("component_id")).isEmpty()
