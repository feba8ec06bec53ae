"""End-to-end tests for the corpus pipeline."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import collect_multiset

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers"
)

BENCHMARK_ITEM = prose(999, 30)


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [BENCHMARK_ITEM]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    clean_rows = [
        *((doc_id, prose(doc_id)) for doc_id in range(60)),
        (None, prose(60)),
        (61, prose(61, 3000)),
    ]
    dropped_by_stage = {
        "language_id": [
            (100, None),
            (101, ""),
            (102, "12 345"),
            (103, "Совсем другой язык"),
        ],
        "quality": [
            (doc_id, prose(doc_id).upper().replace(" ", "!!! "))
            for doc_id in range(110, 118)
        ],
        "near_duplicates": [
            (120, prose(1)),
            (121, prose(2) + " The end."),
            clean_rows[3],
        ],
        "decontamination": [(130, f"{prose(130)} {BENCHMARK_ITEM} {prose(131)}")],
    }
    remaining_rows = clean_rows + [
        row for rows in dropped_by_stage.values() for row in rows
    ]
    labelled_df = documents(spark, remaining_rows).withColumn(
        "lang", F.when(F.col("doc_id") < 50, "en")
    )
    docs_df = with_conflicting_columns(
        labelled_df, "score component_id words ids start"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        filtered_df = spark.read.parquet(f"{folder}/{name}")
        for row in dropped_by_stage[name]:
            remaining_rows.remove(row)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(
            collect_multiset(filtered_df, "doc_id", "text").elements(), key=str
        ) == sorted(remaining_rows, key=str)
        docs_df = filtered_df
    assert collect_multiset(
        pack(spark, docs_df, folder).filter("start = 0"), "doc_id"
    ) == {(doc_id,): 1 for doc_id, _ in clean_rows}


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, []).withColumn("lang", F.lit("en")).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder).collect() == []
