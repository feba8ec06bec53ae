"""Verify candidates and build connected components without materialising a row per pair.

Texts are partitioned into tiles of bounded size, with likely matches co-located. Each task receives the texts from
two tiles that share a posting list, compares their actual words, skips pairs that it has already connected, and emits
one edge per text. The first pass compares a text only against the largest tile of each of its lists, which covers the
entire list for small clusters and connects most of a very large one. The second pass covers the rest, skipping pairs
that are already in a list's largest component. No edge that could change a component is missed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from baytally.llm.jaccard.segments import JaccardSettings
from baytally.llm.jaccard.verification import find_spanning_edges, count_matches
from baytally.operators.components import connected_components
from baytally.operators.rows import null_safe_join, disable_broadcast
from baytally.sources.scratch import Scratch

_TEXT_OVERHEAD_BYTES = 512


def _assign_anchor_groups(texts: DataFrame) -> DataFrame:
    """Return each text's ``number``, ``bytes`` and anchor group (``home``).

    The group is the smallest ``number`` among the texts that have one of its anchors.
    """
    anchors = texts.select(
        "number", "bytes", F.explode_outer("anchors").alias("anchor")
    )
    min_ids = anchors.dropna().groupBy("anchor").agg(F.min("number").alias("first"))
    by_text = null_safe_join(anchors, min_ids, ["anchor"], "left").groupBy(
        "number", "bytes"
    )
    return by_text.agg(F.min(F.coalesce("first", "number")).alias("home"))


def _fractional_tile_count(tile_bytes: int) -> Column:
    return F.sum(F.col("bytes") + _TEXT_OVERHEAD_BYTES) / tile_bytes


def _group_salt() -> Column:
    return F.pmod(F.xxhash64("number"), F.ceil("filled"))


def _assign_tiles_by_anchor(texts: DataFrame, tile_bytes: int) -> DataFrame:
    """Map each ``number`` to a ``tile``. Small anchor groups share a tile; large ones are salted across several."""
    num_tiles = texts.agg(F.ceil(_fractional_tile_count(tile_bytes))).first()[0] or 1
    group_sizes = texts.groupBy("home").agg(
        _fractional_tile_count(tile_bytes).alias("filled")
    )
    tile = (F.pmod(F.xxhash64("home"), F.lit(num_tiles)) + _group_salt()) % num_tiles
    return null_safe_join(texts, group_sizes, ["home"]).select(
        "number", tile.alias("tile")
    )


def _assign_tiles_by_component(texts: DataFrame, tile_bytes: int) -> DataFrame:
    """Like :func:`_assign_tiles_by_anchor`, but give dedicated tiles to components that fill at least half a tile."""
    large_components = (
        texts.groupBy("component")
        .agg(_fractional_tile_count(tile_bytes).alias("filled"))
        .filter("filled >= 0.5")
    )
    dedicated_tile = F.xxhash64("component", _group_salt())
    dedicated = null_safe_join(texts, large_components, ["component"]).select(
        "number", dedicated_tile.alias("tile")
    )
    return dedicated.unionByName(
        _assign_tiles_by_anchor(
            null_safe_join(texts, large_components, ["component"], "anti"), tile_bytes
        )
    )


def _build_cells(texts: DataFrame, tiles: DataFrame) -> DataFrame:
    """Build one cell per ``list`` and ``tile``, with the IDs of its ``probing`` and indexed (``posted``) texts.

    ``component`` is null unless all the texts in the cell belong to the same component.
    """
    tiled = texts.join(disable_broadcast(tiles), "number").repartition("tile")
    sides = F.posexplode(F.array("probes", "postings")).alias("side", "keys")
    entries = tiled.select("number", "tile", "component", sides).withColumn(
        "list", F.explode("keys")
    )
    return entries.groupBy("tile", "list").agg(
        F.collect_list(F.when(F.col("side") == 0, F.col("number"))).alias("probing"),
        F.collect_list(F.when(F.col("side") == 1, F.col("number"))).alias("posted"),
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "component"
        ),
    )


def _explode_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Explode cells into one row per ``number``, with ``side`` 0 for the probe side and 1 for the index side."""
    sides = cells.select(
        *keys, F.posexplode(F.array("probing", "posted")).alias("side", "numbers")
    )
    return sides.select(*keys, "side", F.explode("numbers").alias("number"))


def _group_by_tile_pair(
    probe_cells: DataFrame,
    index_cells: DataFrame,
    join_keys: list[str],
    texts: DataFrame,
    *extra_cols: str
) -> GroupedData:
    """Join probe cells to index cells on ``join_keys``, and group their probing and indexed texts by tile pair."""
    index_cells = index_cells.select(
        *join_keys, F.col("tile").alias("host_tile"), "posted"
    ).filter("size(posted) > 0")
    cell_pairs = null_safe_join(
        probe_cells.select(*join_keys, "tile", "probing").filter("size(probing) > 0"),
        index_cells,
        join_keys,
    )
    grouped = _explode_cells(cell_pairs, "tile", "host_tile").groupBy(
        "number", "tile", "host_tile"
    )
    side_flags = grouped.agg(
        (F.min("side") == 0).alias("guest"), (F.max("side") == 1).alias("host")
    )
    enriched = side_flags.join(disable_broadcast(texts), "number").select(
        "tile",
        "host_tile",
        *extra_cols,
        "text",
        F.when(F.col("guest"), F.col("probes")).alias("probes"),
        F.when(F.col("host"), F.col("postings")).alias("postings"),
    )
    return enriched.groupBy("tile", "host_tile")


def _find_component_edges(
    probe_cells: DataFrame,
    index_cells: DataFrame,
    join_keys: list[str],
    texts: DataFrame,
    similarity: JaccardSettings,
) -> DataFrame:
    """Find the edges between the components of the texts grouped by :func:`_group_by_tile_pair`."""

    def find_group_edges(group: pa.Table) -> pa.Table:
        return find_spanning_edges(group, similarity)

    return _group_by_tile_pair(
        probe_cells, index_cells, join_keys, texts, "component"
    ).applyInArrow(find_group_edges, "a long, b long")


def _merge_components(
    labels: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge the components connected by ``edges`` and update each row's ``component`` label."""
    merged = connected_components(edges, scratch).toDF("component", "merged")
    relabelled = null_safe_join(labels, merged, ["component"], "left")
    return scratch.materialise(
        relabelled.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        )
    )


def _run_first_pass(
    texts: DataFrame, tiles: DataFrame, similarity: JaccardSettings, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the edges into each posting list's largest tile, and the cells of lists whose postings span tiles."""
    cells = scratch.materialise(_build_cells(texts, tiles).drop("component"))
    largest_cell = F.max(F.struct(F.size("posted"), "tile", "posted"))
    lists = (
        cells.filter("size(posted) > 0")
        .groupBy("list")
        .agg(largest_cell.alias("first"), F.count("*").alias("tiles"))
    )
    edges = _find_component_edges(
        cells,
        lists.select("list", "first.tile", "first.posted"),
        ["list"],
        texts,
        similarity,
    )
    return edges, null_safe_join(
        cells, lists.filter("tiles > 1").select("list"), ["list"], "semi"
    )


def _find_unresolved_texts(
    texts: DataFrame, cells: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the texts in probed posting lists that still span multiple components, keeping only those lists."""
    entries = _explode_cells(cells, "list").join(
        disable_broadcast(labels.drop("bytes")), "number"
    )
    is_unresolved = (F.min("component") != F.max("component")) & (F.min("side") == 0)
    unresolved_lists = (
        entries.groupBy("list")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
    )
    by_text = null_safe_join(entries, unresolved_lists, ["list"], "semi").groupBy(
        "number"
    )
    remaining = by_text.agg(
        *(F.min(label).alias(label) for label in ("component", "home")),
        F.collect_list(F.when(F.col("side") == 0, F.col("list"))).alias("probes"),
        F.collect_list(F.when(F.col("side") == 1, F.col("list"))).alias("postings"),
    )
    return remaining.join(
        disable_broadcast(texts.select("number", "bytes", "text")), "number"
    )


def _run_second_pass(
    texts: DataFrame, similarity: JaccardSettings, tile_bytes: int, scratch: Scratch
) -> DataFrame:
    """Find edges between all cells of each posting list, skipping cell pairs entirely within its largest component."""
    cells = scratch.materialise(
        _build_cells(texts, _assign_tiles_by_component(texts, tile_bytes))
    )
    sizes = (
        cells.dropna(subset="component")
        .groupBy("list", "component")
        .agg(F.sum(F.size("posted")).alias("size"))
    )
    largest = sizes.groupBy("list").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest")
    )
    in_largest = F.coalesce(F.col("component") == F.col("largest"), F.lit(False))
    with_largest = null_safe_join(cells, largest, ["list"], "left")
    probe_cells = with_largest.withColumn(
        "inside",
        F.explode(F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))),
    )
    return _find_component_edges(
        probe_cells,
        with_largest.withColumn("inside", in_largest),
        ["list", "inside"],
        texts,
        similarity,
    )


def find_components(
    texts: DataFrame, similarity: JaccardSettings, tile_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each text's ``number`` and ``component`` ID. The texts must already have their posting lists selected."""
    anchor_groups = scratch.materialise(_assign_anchor_groups(texts))
    initial_labels = {"component": F.col("number")}
    edges, multi_tile_cells = _run_first_pass(
        texts.withColumns(initial_labels),
        _assign_tiles_by_anchor(anchor_groups, tile_bytes),
        similarity,
        scratch,
    )
    labels = _merge_components(
        anchor_groups.withColumns(initial_labels), edges, scratch
    )
    unresolved, num_unresolved = scratch.materialise_measuring(
        _find_unresolved_texts(texts, multi_tile_cells, labels), F.count("*")
    )
    if num_unresolved:
        labels = _merge_components(
            labels,
            _run_second_pass(unresolved, similarity, tile_bytes, scratch),
            scratch,
        )
    return labels.select("number", "component")


def link_totals(
    texts: DataFrame, similarity: JaccardSettings, tile_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each matched text's ``number`` and ``links``, the sum of ``copies`` over all its matches.

    No pair can be skipped, so all tile pairs of a posting list are compared, but each task still emits one row per text.
    """

    def count_group_matches(group: pa.Table) -> pa.Table:
        return count_matches(group, similarity)

    tiles = _assign_tiles_by_anchor(
        scratch.materialise(_assign_anchor_groups(texts)), tile_bytes
    )
    cells = scratch.materialise(
        _build_cells(texts.withColumn("component", F.col("number")), tiles).drop(
            "component"
        )
    )
    partial_counts = _group_by_tile_pair(
        cells, cells, ["list"], texts, "number", "copies"
    ).applyInArrow(count_group_matches, "number long, links long")
    return partial_counts.groupBy("number").agg(F.sum("links").alias("links"))
