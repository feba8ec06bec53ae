"""Named queries that run each corpus operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baytally.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    quality,
    sharding,
    token_shards,
    toxicity,
    url_filter,
)
from baytally.llm.jaccard.join import near_duplicate_components
from baytally.llm.jaccard.segments import JaccardSettings
from baytally.llm.tokens import Encoder
from baytally.llm.url_filter import ALLOW, BLOCK, Rule
from baytally.sources.scratch import Scratch

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SHARDS = 16
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_production_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level BPE tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Encoder.from_file(path, END_ID, by_word=True)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting examples, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), load_production_encoder(tokenizer_dir)
    )
    checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    offset = F.lit(0).cast("long").alias("offset")
    return packing.bucket_pieces(checksums).select(
        *checksums.columns, "sequence_id", offset, "batch"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 85% Jaccard similarity over four-word shingles."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"),
        JaccardSettings(shingle_words=4, percent=85),
    )


def stored_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read it back to return each document's position and checksum."""
    path = f"{Scratch(spark, 'tokens').path}/shards"
    token_shards.write_token_shards(
        read_table(spark, data_dir, "documents"),
        path,
        load_production_encoder(tokenizer_dir),
    )
    stored_docs = token_shards.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's closest match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted on a 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    profiles = language.fit_profiles(docs.filter(~held_out))
    predictions = language.identify_languages(docs, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_forest(vectors), queries, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag, using a model trained without manual labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("keep"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Spam words in the URL or title provide the labels for URL templates."""
    title = F.regexp_extract("html", "(?i)<title[^<>]*>([^<]*)", 1)
    is_spam = url_filter.mentions_spam(F.concat_ws(" ", "url", title))
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), is_spam, URL_RULES
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned if one more were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(docs, sharding.uniform_shard_weights(SHARDS))
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_for_key(
            F.col("doc_id"), sharding.uniform_shard_weights(SHARDS + 1)
        ),
    )
