"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from baytally.sources.files import Folder
from baytally.sources.layers import Layer
from baytally.sources.scratch import Scratch
from baytally.sources.tables import Load, Table


def ids(df):
    return sorted(row.id for row in df.collect())


def parity_label():
    return F.when(F.col("id") % 2 == 0, "even, 100%").otherwise("odd")


@pytest.fixture
def stored(spark, tmp_path):
    return Table(spark, str(tmp_path / "table [1]"))


def test_replace_overwrites_rows_and_schema_and_retains_previous_versions(
    spark, stored
):
    stored.replace(spark.range(3))
    stored.replace(spark.range(1).withColumn("note", F.lit("new")))
    assert stored.read().columns == ["id", "note"]
    assert (ids(stored.read()), ids(stored.read(version=0))) == ([0], [0, 1, 2])
    with pytest.raises(LookupError):
        stored.read(version=2)


def test_failed_write_leaves_table_unchanged(spark, stored):
    stored.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        stored.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id")
        )
    assert (ids(stored.read()), stored.latest().number) == ([0, 1, 2], 0)


def test_retried_tasks_write_and_count_each_row_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    layer = Layer(spark, str(tmp_path), "retried")
    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    layer.replace_tables({"numbers": lambda: df})
    assert ids(layer.table("numbers").read()) == list(range(100_000))
    assert layer.table("numbers").latest().rows_written == 100_000


def test_append_is_idempotent_per_load(spark, stored):
    for load in (
        Load("stream", 0),
        Load("stream", 1),
        Load("stream", 1),
        Load("stream", 0),
        Load("other"),
    ):
        stored.append(spark.range(load.batch, load.batch + 1), load=load)
    assert ids(Table(spark, stored.path).read()) == [0, 0, 1]


def test_partition_rewrite_preserves_files_in_other_partitions(spark, stored):
    stored.replace(spark.range(4), parity_label())
    odd_files = stored.read(partitions=["odd"]).inputFiles()
    stored.rewrite(["even, 100%"], spark.range(10, 11), parity_label())
    assert ids(stored.read()) == [1, 3, 10]
    stored.rewrite(["even, 100%"], spark.range(0), parity_label())
    assert (stored.partitions(), stored.read().inputFiles()) == ({"odd"}, odd_files)
    history = stored.history().orderBy("written_at").collect()
    assert [(row.version, row.operation, row.row_count) for row in history] == [
        (0, "replace", 4),
        (1, "rewrite", 1),
        (2, "rewrite", 0),
    ]


def test_commit_file_size_does_not_grow_with_batch_count(spark, stored):
    for batch_id in range(6):
        stored.append(
            spark.range(2 * batch_id, 2 * batch_id + 2),
            parity_label(),
            Load("stream", batch_id),
        )
    sizes = [
        file.stat().st_size for file in Path(stored.path, "versions").glob("*.json")
    ]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 10
    assert ids(Table(spark, stored.path).read()) == list(range(12))


def test_partition_column_preserves_values_and_nulls(spark, stored):
    df = spark.range(3).withColumn(
        "name", F.get(F.lit(["007", "a/b=c%"]), F.col("id").cast("int"))
    )
    stored.replace(df, "name")
    stored.append(df, "name")
    assert sorted(stored.read().collect()) == sorted(df.collect() * 2)


def test_append_rejects_mismatched_columns(spark, stored):
    stored.replace(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        stored.append(spark.range(1).toDF("other"))


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("0.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("0.json", "second")
    assert folder.read_text("0.json") == "first"


def test_published_layer_reflects_every_write_in_the_catalog(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), "published", publish=True)
    layer.replace_tables({"numbers": lambda: spark.range(2)})
    assert ids(spark.sql("SELECT * FROM published.numbers")) == [0, 1]
    layer.table("numbers").append(spark.range(5, 7), parity_label())
    assert ids(spark.table("published.numbers")) == [0, 1, 5, 6]
    for start in range(7, 15, 2):
        layer.table("numbers").append(spark.range(start, start + 2), parity_label())
    assert ids(spark.table("published.numbers")) == [0, 1, *range(5, 15)]
    layer.table("numbers").replace(spark.range(0), parity_label())
    assert ids(spark.table("published.numbers")) == []


def test_replace_tables_commits_nothing_if_any_write_fails(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), "together")
    with pytest.raises(Exception, match="disk full"):
        failing_df = spark.range(1).selectExpr(
            "if(id < 0, id, raise_error('disk full')) AS id"
        )
        layer.replace_tables(
            {"sound": lambda: spark.range(2), "failing": lambda: failing_df}
        )
    assert layer.table("sound").latest() is None


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    other_scratch = Scratch(spark, "test")
    other_df = other_scratch.materialise(spark.range(2))
    with Scratch(spark, "test") as scratch:
        materialised_df, total = scratch.materialise_measuring(
            spark.range(4), F.sum("id")
        )
        assert (ids(materialised_df), total) == ([0, 1, 2, 3], 6)
    assert Path(scratch.path).parent == Path(other_scratch.path).parent
    assert (scratch.names(), ids(other_df)) == ([], [0, 1])


def test_scratch_works_in_local_mode_without_setting_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", None)
    with Scratch(
        SimpleNamespace(sparkContext=spark.sparkContext, conf={}), "test"
    ) as scratch:
        assert ids(scratch.materialise(spark.range(2))) == [0, 1]


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
