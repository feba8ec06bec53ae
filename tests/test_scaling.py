"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from baytally.operators.components import connected_components
from baytally.operators.rows import null_safe_join, repeat_rows, salt, salted_join
from baytally.plans.catalogue import named_queries
from baytally.sources.scratch import Scratch
from tests.support import collect_multiset, get_executed_plan

QUERIES = named_queries()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "5000")


def get_shuffle_keys(plan):
    """Return the first partitioning key of each hash shuffle in the plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_lookups_are_broadcast_and_only_deduplication_shuffles_payments(
    spark, sample_dir
):
    plan = get_executed_plan(QUERIES["silver_rule_violations"](spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert [
        key for key in get_shuffle_keys(plan) if key not in ("provider", "site_key")
    ] == ["transaction_id"]


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES["silver_parktech"](spark, sample_dir)),
    )


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(QUERIES["vendpark_before_after"](spark, sample_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "net_charge:string,discounted_net:string,vat_amount:string,amount_paid:string"
    ]


@pytest.mark.parametrize(
    "name",
    ["silver_parktech", "silver_vendpark", "silver_easyentry", "gold_revenue_by_site"],
)
def test_codegen_methods_stay_below_8000_byte_jit_limit(
    spark, sample_dir, configure, capsys, name
):
    configure("spark.sql.adaptive.enabled", "false")
    QUERIES[name](spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7500
    )


def test_lookups_over_broadcast_threshold_use_shuffle_join_with_same_result(
    spark, sample_dir, configure
):
    expected = collect_multiset(QUERIES["price_gross_stays"](spark, sample_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    priced_df = QUERIES["price_gross_stays"](spark, sample_dir)
    assert "Broadcast" not in get_executed_plan(priced_df)
    assert collect_multiset(priced_df) == expected


def test_aqe_splits_skewed_partition_when_joining_group_aggregates(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "40")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert collect_multiset(joined_df, "count") == {(1,): 20_000, (10_000,): 10_000}


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.sql("SELECT 200000 AS copies"), "copies", per_chunk=1000
    )
    counts_by_partition = dict(
        repeated_df.groupBy(F.spark_partition_id().alias("task")).count().collect()
    )
    assert sum(counts_by_partition.values()) == 200_000
    assert len(counts_by_partition) >= min(spark.sparkContext.defaultParallelism, 4)


def test_salting_distributes_hot_key_without_aqe(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", salt("id")
    )
    assert collect_multiset(joined_df, "count") == {(1,): 20_000, (10_000,): 10_000}
    assert (
        max(collect_multiset(joined_df, F.spark_partition_id()).values()) < 30_000 / 7
    )


@pytest.mark.parametrize(
    "name", ["gold_revenue_by_site", "dropped_duplicates", "cash_reconciliation"]
)
def test_results_do_not_depend_on_session_settings(spark, awkward_dir, configure, name):
    expected = collect_multiset(QUERIES[name](spark, awkward_dir))
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.ansi.enabled", "false")
    configure("spark.sql.session.timeZone", "America/St_Johns")
    assert collect_multiset(QUERIES[name](spark, awkward_dir)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_large_star_graph_is_one_component_with_salted_or_broadcast_join(
    spark, broadcast_bytes
):
    edges_df = spark.range(1, 30_000, numPartitions=8).selectExpr("0L AS a", "id AS b")
    with Scratch(spark, "test") as scratch:
        assert list(
            collect_multiset(
                connected_components(edges_df, scratch, broadcast_bytes), "component"
            ).values()
        ) == [30_000]
