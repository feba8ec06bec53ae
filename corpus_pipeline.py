"""Build training sequences from raw documents: language ID, quality filtering, deduplication, decontamination, packing.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables. Filter stages
return the retained rows with all columns unchanged. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from baytally.llm import decontamination, language, packing, quality
from baytally.llm.jaccard.join import keep_one_of_each_group
from baytally.llm.jaccard.segments import JaccardSettings
from baytally.llm.queries import load_production_encoder, read_table
from baytally.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the language profiles fitted on the ``lang`` labels.

    A document's own label, null or not, does not determine whether it is kept.
    """
    return language.keep_known_languages(docs, language.fit_profiles(docs))


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely junk than prose, including those with null or empty text."""
    return quality.filter_by_quality(docs, quality.fit_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked at 80% Jaccard similarity on five-word shingles."""
    return keep_one_of_each_group(docs, JaccardSettings(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 4096 token IDs, bucketed by length."""
    return packing.pack_documents(docs, load_production_encoder())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_prose),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the training sequences.

    Each stage is materialised as Parquet under ``spark.checkpoint.dir``, so losing an executor only reruns its
    in-flight tasks. The final stage's files are not cleaned up, because the returned DataFrame reads from them.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            docs = scratch.materialise(stage(spark, docs, sf_dir))
        return Scratch(spark, "corpus").materialise(last_stage(spark, docs, sf_dir))
