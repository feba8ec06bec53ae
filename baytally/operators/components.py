"""Connected components of a large graph by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baytally.operators.rows import salt, salted_join
from baytally.sources.scratch import Scratch

_BYTES_PER_TASK = 32 << 20
_EDGE_OVERHEAD_BYTES = 128


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``leader``): itself or a neighbour, whichever has the lowest hash."""

    def hash_node(node: Column) -> Column:
        return F.xxhash64(F.lit(seed), node)

    a, b = F.col("a"), F.col("b")
    representative = F.when(hash_node(a) <= hash_node(b), a).otherwise(b)
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"), representative.alias("leader")
    )
    min_candidate = F.min(F.struct(hash_node(F.col("leader")), "leader"))
    return candidates.groupBy("node").agg(min_candidate["leader"].alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, representatives: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one.

    Broadcast the mapping if ``use_broadcast`` is set. Otherwise, salt the join to avoid skew from high-degree nodes.
    """
    mapping = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    )
    if use_broadcast:
        joined = df.join(F.broadcast(mapping), column, "left")
    else:
        joined = salted_join(df, mapping, column, salt(*df.columns), "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def connected_components(
    edges: DataFrame, scratch: Scratch, max_broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edge list with its ``component``, identified by a member node.

    Each iteration merges nodes into their representatives and drops the resulting self-loops. The graph shrinks
    by a constant factor, so even a long chain takes a logarithmic number of iterations. Each iteration's output
    is materialised in ``scratch`` and measured to size the next one. The result reads from ``scratch``.
    """
    edge_bytes = F.zeroifnull(
        F.sum(F.octet_length(F.concat_ws("", "a", "b")) + _EDGE_OVERHEAD_BYTES)
    )
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    iterations = []
    edges, size_bytes = scratch.materialise_measuring(
        _normalise_edges(edges), edge_bytes
    )
    while size_bytes or not iterations:
        num_partitions = max(parallelism, size_bytes // _BYTES_PER_TASK)
        use_broadcast = size_bytes <= max_broadcast_bytes
        representatives = scratch.materialise(
            _select_representatives(edges, seed=len(iterations)).coalesce(
                num_partitions
            )
        )
        iterations.append((representatives, use_broadcast))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives, use_broadcast),
            "b",
            representatives,
            use_broadcast,
        )
        edges, size_bytes = scratch.materialise_measuring(
            _normalise_edges(contracted).coalesce(num_partitions), edge_bytes
        )

    resolved, broadcast_resolved = iterations.pop()
    for representatives, use_broadcast in reversed(iterations):
        relabelled = _relabel_nodes(
            representatives, "leader", resolved, broadcast_resolved
        )
        resolved = relabelled if use_broadcast else scratch.materialise(relabelled)
        broadcast_resolved = use_broadcast
    return resolved.select("node", F.col("leader").alias("component"))
