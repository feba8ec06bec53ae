"""Tests for rendezvous hashing: weighted distribution, rebalancing and slot assignment."""

import pytest
from pyspark.sql import functions as F

from baytally.llm import queries
from baytally.llm.sharding import assign_shards, uniform_shard_weights, find_moved_keys
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_multiset


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def slots_are_contiguous(sharded_df):
    slots_by_shard = {}
    for row in sharded_df.select("shard", "slot").collect():
        slots_by_shard.setdefault(row.shard, []).append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_follow_weights_regardless_of_partitioning_or_key_type(keys):
    weights = {3: 1, 7: 2, 50: 5}
    sharded_df = assign_shards(keys, weights)
    assert collect_multiset(sharded_df, "shard") == pytest.approx(
        {(3,): 5000, (7,): 10_000, (50,): 25_000}, rel=0.04
    )
    assert slots_are_contiguous(sharded_df)
    assert collect_multiset(sharded_df) == collect_multiset(
        assign_shards(keys.select(F.col("doc_id").cast("int")).repartition(5), weights)
    )


def test_rebalancing_only_moves_keys_to_or_from_changed_shard(keys):
    base_weights = uniform_shard_weights(16)
    assert collect_multiset(
        find_moved_keys(keys, base_weights, uniform_shard_weights(17)), "to_shard"
    ) == pytest.approx({(16,): 40_000 / 17}, rel=0.06)
    assert collect_multiset(
        find_moved_keys(keys, base_weights, uniform_shard_weights(15)), "from_shard"
    ).keys() == {(15,)}
    assert collect_multiset(
        find_moved_keys(keys, base_weights, base_weights | {4: 2.0}), "to_shard"
    ).keys() == {(4,)}


def test_null_and_duplicate_keys_are_colocated_with_distinct_slots(spark):
    docs_df = documents(
        spark, [(None, None), (None, ""), (1, "x" * 3_000_000), (1, "y"), (1, "y")]
    )
    sharded_df = assign_shards(
        with_conflicting_columns(docs_df, "shard slot part carried total"),
        uniform_shard_weights(4),
    )
    assert sorted(collect_multiset(sharded_df, "doc_id", "shard").values()) == [
        2,
        3,
    ] and slots_are_contiguous(sharded_df)
    assert collect_multiset(sharded_df, "part", "carried", "total") == {
        ("mine",) * 3: 5
    }
    assert assign_shards(documents(spark, []), uniform_shard_weights(4)).collect() == []


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: -1}, {0: float("nan")}])
def test_weights_must_be_positive(keys, weights):
    with pytest.raises(ValueError):
        assign_shards(keys, weights)


def test_query_assigns_every_document_and_only_moves_rows_to_new_shard(
    spark, sample_dir
):
    sharded_df = queries.document_shards(spark, sample_dir)
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert dict(sharded_df.select("doc_id", "size").collect()) == {
        doc.doc_id: len(doc.text.encode()) + 1 for doc in docs
    }
    assert collect_multiset(
        sharded_df.filter("shard != grown_shard"), "grown_shard"
    ).keys() == {(16,)} and slots_are_contiguous(sharded_df)
