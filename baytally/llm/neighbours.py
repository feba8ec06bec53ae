"""Nearest-neighbour search by inner product, with one vantage-point tree per shard.

Vectors are hash-partitioned by id, so duplicate embeddings do not cause skew. Each tree is built once and
materialised. Every block of queries is then searched against every tree, and the per-shard top results are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baytally.llm.batches import run_offsets
from baytally.llm.frames import get_shuffle_partitions
from baytally.llm.vantage_tree import VantageTree
from baytally.operators.rows import disable_broadcast
from baytally.sources.scratch import Scratch


@dataclass(frozen=True)
class VantageForest:
    """A sharded index. ``trees`` has one serialised ``tree`` per ``dimension`` and ``shard`` in ``range(shards)``."""

    trees: DataFrame
    shards: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimension`` for finite, non-zero vectors with a non-null id."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimension"),
    )


def _partition_vectors(
    vectors: DataFrame, col_name: str, target_size: int
) -> tuple[DataFrame, int]:
    """Hash distinct valid vectors into partitions of about ``target_size`` scalar values each.

    Return the vectors with their partition id in ``col_name``, and the number of partitions.
    """
    valid = _filter_valid_vectors(vectors)
    num_parts = (valid.agg(F.sum("dimension")).first()[0] or 0) // target_size + 1
    return (
        valid.distinct().withColumn(
            col_name, F.pmod(F.xxhash64("vec_id"), F.lit(num_parts)).cast("int")
        ),
        num_parts,
    )


def _to_matrix(vectors: pa.Table) -> np.ndarray:
    return (
        vectors["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def build_forest(
    vectors: DataFrame, shard_values: int = 1 << 20, leaf_size: int = 128
) -> VantageForest:
    """Index all valid (``vec_id``, ``embedding``) rows, in shards of about ``shard_values`` scalar values.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
    Rows are deduplicated, and other columns are ignored.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = VantageTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard), leaf_size
        )
        return (
            shard.select(["dimension", "shard"])
            .slice(0, 1)
            .append_column("tree", [[tree.to_bytes()]])
        )

    sharded, num_shards = _partition_vectors(vectors, "shard", shard_values)
    trees = sharded.groupBy("dimension", "shard").applyInArrow(
        build_tree, "dimension int, shard int, tree binary"
    )
    return VantageForest(
        Scratch(vectors.sparkSession, "vantage-trees").materialise(trees), num_shards
    )


def search(
    forest: VantageForest,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each valid query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the inner product).

    The search is exact when ``relaxation`` is 1. Larger values prune more, and any missed neighbour is at least
    1 / ``relaxation`` times as far away as the last one found in its shard. Vectors with the query's id or a different
    dimension are excluded. Ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    neighbours_type = pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.float64()}))

    def search_shard(block: pa.Table, trees: pa.Table) -> pa.Table:
        if not (len(block) and len(trees)):
            return pa.schema(
                {"query_id": pa.int64(), "found": neighbours_type}
            ).empty_table()
        tree = VantageTree.from_bytes(trees["tree"][0].as_py())
        max_self_matches = int(np.unique(tree.ids, return_counts=True)[1].max())
        query_idx, ids, scores = tree.search(
            _to_matrix(block), k + max_self_matches, relaxation
        )
        offsets = run_offsets(query_idx)
        scored = pa.StructArray.from_arrays([ids, scores], ["vec_id", "score"])
        neighbours = pa.ListArray.from_arrays(offsets.astype(np.int32), scored)
        return pa.table(
            {
                "query_id": block["vec_id"].take(query_idx[offsets[:-1]]),
                "found": neighbours,
            }
        )

    query_blocks, num_blocks = _partition_vectors(queries, "block", block_values)
    keys = ["dimension", "shard", "block"]
    num_tasks = min(4 * forest.shards * num_blocks, get_shuffle_partitions(queries))

    def replicate(df: DataFrame, col_name: str, copies: int) -> DataFrame:
        return df.withColumn(
            col_name, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        ).repartition(num_tasks, *keys)

    grouped = replicate(query_blocks, "shard", forest.shards).groupBy(*keys)
    grouped = grouped.cogroup(
        replicate(forest.trees, "block", num_blocks).groupBy(*keys)
    )
    by_shard = grouped.applyInArrow(
        search_shard, "query_id long, found array<struct<vec_id: long, score: double>>"
    )
    candidates = by_shard.select("query_id", F.inline("found")).filter(
        "vec_id != query_id"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the recall of ``retrieved`` against ``exact``, or None if ``exact`` is empty. Used to tune relaxation."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(disable_broadcast(hits), ["query_id", "vec_id"], "left")
    return joined.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]
