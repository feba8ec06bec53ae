"""Detect benchmark contamination in documents using only built-in Spark expressions.

Each document is fingerprinted with SimHash over a sliding window with a one-word stride. A multi-index over the
fingerprints of the items' anchors yields every pair within a Hamming radius. Around each candidate pair, every
passage of the item's exact length is verified by weighted shingle containment.

An item's anchors are a subset of its shingles large enough that a passage with none of them cannot reach the
similarity threshold. Windows are no wider than a shingle, since edits can move a wider window's fingerprint beyond
the radius. The result is therefore identical to an exhaustive search. Case, punctuation and spacing are ignored.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.llm import simhash
from baytally.llm.frames import filter_documents_by_keys, text_key, with_prefix_sum
from baytally.operators.rows import null_safe_join
from baytally.sources.scratch import Scratch

# Wider windows would make the generated method too long for the JVM to compile.
_MAX_WINDOW_WIDTH = 27
_MATCH_SCHEMA = "doc_id long, text_key long, item_id long, start int, similarity double"


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    ``radius``: maximum Hamming distance between two 64-bit window fingerprints. Does not affect the final matches.
    ``shingle_words``: number of words per shingle.
    ``min_similarity``: minimum weighted fraction of the item's shingles that a passage must contain.
    ``min_words``: minimum item length. Shorter items are ignored, as common phrases are not evidence of contamination.
    ``index_rows``: size of the broadcast index. Larger benchmarks require multiple passes over the corpus.
    """

    radius: int = 7
    shingle_words: int = 3
    min_similarity: float = 0.6
    min_words: int = 6
    index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.min_words < self.shingle_words:
            raise ValueError("min_words must be at least shingle_words")


def _extract_words(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_shingles(words_column: str, width: int) -> Column:
    """Return the shingles of a word array in order. Arrays shorter than ``width`` produce a single shingle."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words_column) - width + 1, F.lit(1))
    )
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words_column, start, width), " ")
    )


def _prepare_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the distinct items with their ``words``, ``length``, surrogate key ``item`` and ``corpus_pass``."""
    tokenised = benchmark.select(
        F.col("item_id").cast("long"), _extract_words("text").alias("words")
    )
    items = (
        tokenised.filter(F.size("words") >= settings.min_words)
        .distinct()
        .withColumn("length", F.size("words"))
    )
    max_anchors = F.col("length").cast("long") - settings.shingle_words + 1
    index_rows = (
        max_anchors
        * simhash.NUM_BLOCKS
        * len(simhash.block_error_masks(settings.radius))
    )
    numbered = with_prefix_sum(
        items, "item", index_rows, [F.xxhash64("words"), F.col("item_id")]
    )
    return numbered.withColumn(
        "corpus_pass", F.expr(f"item div {settings.index_rows:d}")
    )


def _compute_shingle_weights(
    items: DataFrame, item_count: int, width: int
) -> DataFrame:
    """Return each item's shingles with their inverse document frequency ``weight`` and the item's ``total``.

    Weights are scaled by 1000 and rounded to integers so that sums do not depend on summation order.
    """
    shingle = F.explode(F.array_distinct(_build_shingles("words", width))).alias(
        "shingle"
    )
    shingles = items.select("item", "length", "corpus_pass", shingle)
    idf = F.round(1000 * F.log1p(item_count / F.count("*"))).cast("long")
    weighted = null_safe_join(
        shingles, shingles.groupBy("shingle").agg(idf.alias("weight")), ["shingle"]
    )
    return weighted.join(
        weighted.groupBy("item").agg(F.sum("weight").alias("total")), "item"
    )


def _select_anchors(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Select anchors by dropping each item's shingles while their cumulative weight share is below ``min_similarity``.

    Any drop order finds all matches. Shingles of short or repeated words are dropped first because they are common.
    """
    char_count = F.length(F.array_join(F.array_distinct(F.split("shingle", " ")), ""))
    running_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy(char_count, "shingle")
    )
    return weights.withColumn("share", running_weight / F.col("total")).filter(
        F.col("share") >= min_similarity
    )


def _fingerprint_windows(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute a fingerprint at each shingle ``position``, using an odd number of words to avoid SimHash bit ties."""
    last_position = F.greatest(F.size("words") - shingle_words, F.lit(0))
    positions = texts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), last_position))
    )
    return simhash.with_fingerprints(
        positions, [min(shingle_words - 1 + shingle_words % 2, _MAX_WINDOW_WIDTH)]
    )


def _build_index(weights: DataFrame, settings: MatchSettings) -> DataFrame:
    anchors = _select_anchors(weights, settings.min_similarity).withColumn(
        "words", F.split("shingle", " ")
    )
    index = simhash.build_hamming_index(
        _fingerprint_windows(anchors, settings.shingle_words), settings.radius
    )
    return index.select(
        "key", "item", "length", F.col("fingerprint").alias("item_fingerprint")
    )


def _find_candidates(
    docs: DataFrame, index: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return candidate spans (``stretch``, from word ``origin``) covering the passages around an item's anchors.

    Spans start at multiples of the item's length, so the anchors of one occurrence deduplicate to one or two spans.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        _extract_words("text").alias("words"),
    )
    probes = simhash.with_block_keys(
        _fingerprint_windows(texts, settings.shingle_words)
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    hits = probes.join(F.broadcast(index), "key").filter(distance <= settings.radius)
    position = F.col("position")
    length = F.col("length")
    span_start = F.greatest(position - position % length - length, F.lit(0))
    span = F.slice("words", span_start + 1, 3 * length)
    return hits.select(
        "doc_id", "text_key", "item", span_start.alias("origin"), span.alias("stretch")
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, weights: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the best passage per document and item, if it meets the similarity threshold.

    Passages are scored with a running sum over the span: a shingle's weight is added when it enters the sliding
    window and subtracted when it exits. To avoid double counting, a repeat enters only after the previous one exits.
    """
    span_keys = ["doc_id", "text_key", "item", "origin"]
    exploded_shingles = F.posexplode(
        _build_shingles("stretch", settings.shingle_words)
    ).alias("place", "shingle")
    shared_shingles = candidates.select(*span_keys, exploded_shingles).join(
        F.broadcast(weights), ["item", "shingle"]
    )
    exit_offset = F.col("place") + 1
    previous_exit = F.lag(exit_offset, 1, 0).over(
        Window.partitionBy(*span_keys, "shingle").orderBy("place")
    )
    entry_offset = F.greatest(
        F.col("place") + settings.shingle_words - F.col("length"), previous_exit
    )
    delta = F.stack(F.lit(2), "enters", "weight", exit_offset, -F.col("weight")).alias(
        "offset", "change"
    )
    deltas = shared_shingles.withColumn("enters", entry_offset).select(
        *span_keys, "total", delta
    )
    running_weight = F.sum("change").over(
        Window.partitionBy(*span_keys).orderBy("offset")
    )
    passages = deltas.withColumns(
        {
            "start": F.col("origin") + F.col("offset"),
            "similarity": running_weight / F.col("total"),
        }
    )
    matches = passages.filter(F.col("similarity") >= settings.min_similarity)
    best_start = F.min_by("start", F.struct(-F.col("similarity"), "start"))
    return matches.groupBy("doc_id", "text_key", "item").agg(
        best_start.alias("start"), F.max("similarity").alias("similarity")
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``item_id``, word offset ``start`` and ``similarity`` per document-item match.

    Similarity is the weighted fraction of the item's shingles found in the passage. Ties go to the earliest passage.
    Texts are searched in full regardless of length. Null or empty texts and items never match, null ids are
    preserved, duplicate rows count once, and other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark-matches")
    summary = F.struct(F.count("*"), F.collect_set("corpus_pass"))
    items, (item_count, passes) = scratch.materialise_measuring(
        _prepare_items(benchmark, settings), summary
    )
    if not item_count:
        return spark.read.schema(_MATCH_SCHEMA).parquet()

    pass_results = []
    weights = scratch.materialise(
        _compute_shingle_weights(items, item_count, settings.shingle_words)
    )
    for corpus_pass in sorted(passes):
        in_pass = F.col("corpus_pass") == corpus_pass
        index = scratch.materialise(_build_index(weights.filter(in_pass), settings))
        candidates = _find_candidates(docs, index, settings)
        matches = _verify_candidates(candidates, weights.filter(in_pass), settings)
        with_item_ids = matches.join(
            F.broadcast(items.filter(in_pass).select("item", "item_id")), "item"
        )
        pass_results.append(
            scratch.materialise(
                with_item_ids.select(
                    "doc_id", "text_key", "item_id", "start", "similarity"
                )
            )
        )
    return reduce(DataFrame.union, pass_results)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the best match, if any, for every input row.

    The best match is given by ``item_id``, ``start`` and ``similarity``, with ties broken by lowest ``item_id``.
    See :func:`find_benchmark_matches`.
    """
    best_match = F.min_by(
        F.struct("item_id", "start", "similarity"),
        F.struct(-F.col("similarity"), "item_id", "start"),
    )
    by_document = find_benchmark_matches(docs, benchmark, settings).groupBy(
        "doc_id", "text_key"
    )
    matches = by_document.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    joined = null_safe_join(
        docs.select("doc_id", text_key().alias("text_key")),
        matches,
        ["doc_id", "text_key"],
        "left",
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_matches`. An empty benchmark keeps all documents."""
    keys = (
        find_benchmark_matches(docs, benchmark, settings)
        .select("doc_id", "text_key")
        .distinct()
    )
    return filter_documents_by_keys(
        docs, keys, "anti", Scratch(docs.sparkSession, "contaminated-rows")
    )
