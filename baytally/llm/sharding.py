"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each shard is scored independently from a hash of the record key and shard id, and the record goes to the shard with
the best score. Adding or removing a shard therefore only moves records into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.llm.frames import with_prefix_sum


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard id for ``key``. Each shard's expected fraction of the keys is proportional to its weight.

    Keys are hashed as strings, so widening an integer key type preserves assignments. All null keys go to one shard.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "at least one shard is needed, and every weight must be positive and finite"
        )
    key_hash = F.xxhash64(key.cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((-F.log(uniform) / weight).alias("time"), shard.alias("shard"))

    shard_ids = F.lit(list(weights))
    shard_weights = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous 0-based position within the shard.

    Slots are ordered by a hash of the key, so reading a shard in slot order gives a pseudorandom order. Rows with the
    same key, including null, get the same shard and adjacent slots. Existing ``shard`` and ``slot`` columns are
    overwritten, and empty input gives empty output.
    """
    sharded = df.withColumn("shard", shard_for_key(F.col(key), weights))
    sort_keys = [F.xxhash64(F.lit("slot"), F.col(key).cast("string")), F.col(key)]
    return with_prefix_sum(sharded, "slot", F.lit(1), sort_keys, group="shard")


def find_moved_keys(
    df: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the keys reassigned by a change of shards or weights, with their ``from_shard`` and ``to_shard``."""
    old_shard = shard_for_key(F.col(key), old_weights)
    new_shard = shard_for_key(F.col(key), new_weights)
    return df.select(
        key, old_shard.alias("from_shard"), new_shard.alias("to_shard")
    ).filter("from_shard != to_shard")
