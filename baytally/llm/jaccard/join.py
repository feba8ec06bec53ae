"""Near-duplicate detection: connected components and match counts from an exact Jaccard self-join of a corpus.

The input is scanned several times and must be deterministic, so pass a materialised table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.llm.frames import filter_documents_by_keys, text_key, unique_column_name
from baytally.llm.jaccard import candidates, tiles
from baytally.llm.jaccard.segments import JaccardSettings
from baytally.operators.rows import null_safe_join, disable_broadcast, salt, salted_join
from baytally.sources.scratch import Scratch

TILE_BYTES = 1 << 20


def _canonical_order() -> Column:
    """Return a sort key that orders rows by ``doc_id``, nulls last, and breaks ties by ``text_key``."""
    return F.struct(
        F.isnull("doc_id").alias("nameless"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text_key",
    )


def _get_candidate_texts(
    docs: DataFrame,
    stats: DataFrame,
    total_shingles: int,
    similarity: JaccardSettings,
    scratch: Scratch,
) -> tuple[DataFrame, int | None]:
    """Return the distinct candidate texts, each with its canonical ``row`` and a ``number``, and their total bytes."""
    candidate_docs = filter_documents_by_keys(
        docs,
        candidates.find_candidate_docs(docs, stats, total_shingles, similarity),
        "semi",
        scratch,
    )
    keyed = candidate_docs.withColumns(
        {"text_key": text_key(), "digest": candidates.digest()}
    )
    deduplicated = keyed.dropDuplicates(["doc_id", "digest"]).select(
        _canonical_order().alias("row"), "digest", "text"
    )
    numbered = deduplicated.withColumn("number", F.monotonically_increasing_id())
    return scratch.materialise_measuring(numbered, F.sum(F.octet_length("text")))


def _cluster_texts(
    docs: DataFrame,
    stats: DataFrame,
    total_shingles: int,
    similarity: JaccardSettings,
    tile_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Map each candidate text's ``digest`` to the canonical row (``senior``) of its component."""
    texts, text_bytes = _get_candidate_texts(
        docs, stats, total_shingles, similarity, scratch
    )
    if not text_bytes:
        return texts.select("digest", F.col("row").alias("senior"))

    indexed = scratch.materialise(
        candidates.with_posting_lists(texts, text_bytes, similarity)
    )
    labelled = texts.join(
        disable_broadcast(
            tiles.find_components(indexed, similarity, tile_bytes, scratch)
        ),
        "number",
    )
    canonical_rows = labelled.groupBy("component").agg(F.min("row").alias("senior"))
    return null_safe_join(labelled, canonical_rows, ["component"]).select(
        "digest", "senior"
    )


def _with_canonical_rows(
    docs: DataFrame, similarity: JaccardSettings, tile_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``n_shingles`` and its component's canonical row (``senior``)."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    with Scratch(spark, "jaccard-join") as scratch:
        stats, total_shingles = scratch.materialise_measuring(
            candidates.compute_text_stats(texts, similarity), F.sum("n_shingles")
        )
        clustered = _cluster_texts(
            texts, stats, total_shingles or 0, similarity, tile_bytes, scratch
        )
        non_empty = stats.filter("n_shingles > 0").select(
            "digest", _canonical_order().alias("senior")
        )
        canonical_rows = (
            non_empty.unionByName(clustered)
            .groupBy("digest")
            .agg(F.min("senior").alias("senior"))
        )
        rows = salted_join(stats, canonical_rows, "digest", salt("doc_id"), "left")
        result = rows.select(
            "doc_id",
            "text_key",
            "n_shingles",
            F.coalesce("senior", _canonical_order()).alias("senior"),
        )
        return Scratch(spark, "near-duplicates").materialise(result)


def near_duplicate_components(
    docs: DataFrame,
    similarity: JaccardSettings = JaccardSettings(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Texts are compared in full regardless of length, and the similarity threshold is inclusive. A text that is null or
    has no words matches nothing. Duplicate rows are treated like any other exact copy and each produce an output row.
    A row with a null ID can connect other rows but never supplies the ``component_id``, which is null if the component
    has no IDs. Other columns are ignored, and empty input gives empty output. ``tile_bytes`` sizes the verification
    tasks and does not affect results.
    """
    rows = _with_canonical_rows(docs, similarity, tile_bytes)
    return rows.select(
        "doc_id", "n_shingles", F.col("senior.doc_id").alias("component_id")
    )


def count_links(
    docs: DataFrame,
    similarity: JaccardSettings = JaccardSettings(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``n_links``, the number of other rows that it matches.

    Exact duplicates are compared once, and pairs are never materialised as rows. Unlike connected components, exact
    counts require comparing every pair of near duplicates, so the cost is quadratic in cluster size. The work is
    split into tasks sized by ``tile_bytes``.

    A text that is null or has no words has no matches. Duplicate rows match each other, and rows with a null ID are
    counted like any other. Otherwise, the behaviour is the same as :func:`near_duplicate_components`.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    with Scratch(spark, "jaccard-join") as scratch:
        stats, total_shingles = scratch.materialise_measuring(
            candidates.compute_text_stats(docs, similarity), F.sum("n_shingles")
        )
        copy_counts = (
            stats.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.count("*").alias("copies"))
        )
        link_counts = copy_counts.select("digest", (F.col("copies") - 1).alias("links"))
        texts, text_bytes = _get_candidate_texts(
            docs, stats, total_shingles or 0, similarity, scratch
        )
        if text_bytes:
            weights = disable_broadcast(
                texts.select("number", "digest").join(
                    disable_broadcast(copy_counts), "digest"
                )
            )
            indexed = scratch.materialise(
                candidates.with_posting_lists(texts, text_bytes, similarity).join(
                    weights, "number"
                )
            )
            totals = disable_broadcast(
                tiles.link_totals(indexed, similarity, tile_bytes, scratch)
            )
            link_counts = link_counts.union(
                texts.join(totals, "number").select("digest", "links")
            )
        by_text = link_counts.groupBy("digest").agg(F.sum("links").alias("links"))
        rows = salted_join(stats, by_text, "digest", salt("doc_id"), "left")
        result = rows.select(
            "doc_id", "n_shingles", F.zeroifnull("links").alias("n_links")
        )
        return Scratch(spark, "link-counts").materialise(result)


def keep_one_of_each_group(
    docs: DataFrame,
    similarity: JaccardSettings = JaccardSettings(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID (nulls last) in each component.

    Retained rows are unchanged. Texts without words are all kept, but only once per ID.
    """
    is_canonical = (F.col("senior") == _canonical_order()).alias("is_senior")
    key_counts = (
        _with_canonical_rows(docs, similarity, tile_bytes)
        .groupBy("doc_id", "text_key", is_canonical)
        .count()
    )
    scratch = Scratch(docs.sparkSession, "duplicate-rows")
    unique_docs = filter_documents_by_keys(
        docs, key_counts.filter("not is_senior or count > 1"), "anti", scratch
    )
    duplicate_docs = filter_documents_by_keys(
        docs, key_counts.filter("is_senior and count > 1"), "semi", scratch
    )
    row_num_col = unique_column_name(docs, "copy")
    window = Window.partitionBy("doc_id", text_key()).orderBy(F.to_json(F.struct("*")))
    return unique_docs.union(
        duplicate_docs.withColumn(row_num_col, F.row_number().over(window))
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )
