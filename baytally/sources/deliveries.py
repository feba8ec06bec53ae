"""Read and validate the CSV files that providers deliver.

A delivery is a single file, or a folder of part files that each start with the header. For the ``parktech``
layout, the deliveries are ``parktech.csv`` and ``parktech_*.csv`` in the source folder, plus everything in the
``parktech`` subfolder. Quoting follows RFC 4180, but each row is a single line, so large files are splittable.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from baytally.sources.feeds import Feed, Layout
from baytally.sources.files import Folder, escape_glob

# With enforceSchema enabled, Spark would bind columns by position and accept a header in the wrong order.
_STRICT_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
    "recursiveFileLookup": "true",
}
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"?'


class DeliveryError(ValueError):
    """Raised when a delivery is empty, has an invalid header or has a row with the wrong number of fields."""


def _delivery_name(
    spark: SparkSession, source_dir: str, layout: Layout, file_uri: Column
) -> Column:
    """Extract the delivery's base name from a file URI."""
    source_dir_pattern = (
        rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{Folder(spark, source_dir).depth()}}}"
    )
    encoded_name = F.regexp_extract(
        file_uri, rf"{source_dir_pattern}(?:/{re.escape(layout.name)}(?=/))?/([^/]+)", 1
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def _list_layout_entries(
    spark: SparkSession, source_dir: str, layout: Layout
) -> list[str]:
    """List the source folder entries that match a layout: its subfolder and its top-level deliveries."""
    name_pattern = re.compile(rf"{re.escape(layout.name)}((_.*)?\.csv)?")
    return [
        name
        for name in Folder(spark, source_dir).names()
        if name_pattern.fullmatch(name)
    ]


def _list_input_paths(
    spark: SparkSession, source_dir: str, layout: Layout
) -> list[str]:
    entries = _list_layout_entries(spark, source_dir, layout)
    if not entries:
        raise FileNotFoundError(
            f"{source_dir} has no {layout.name}.csv, {layout.name}_*.csv or folder {layout.name}"
        )
    return [escape_glob(f"{source_dir}/{name}") for name in entries]


def list_deliveries(spark: SparkSession, source_dir: str, layout: Layout) -> list[str]:
    """List a layout's deliveries relative to the source folder, skipping in-progress ones (``.`` or ``_`` prefix)."""
    top_level_names = (
        name
        for name in _list_layout_entries(spark, source_dir, layout)
        if name != layout.name
    )
    nested_names = (
        name
        for name in Folder(spark, f"{source_dir}/{layout.name}").names()
        if name[0] not in "._"
    )
    return [*top_level_names, *(f"{layout.name}/{name}" for name in nested_names)]


def read_deliveries(
    spark: SparkSession, source_dir: str, layout: Layout, files: Sequence[str] = ()
) -> DataFrame:
    """Read a layout's deliveries, or only ``files``, as raw strings and add ``_source_file``. Empty fields are null."""
    raw_df = (
        spark.read.schema(layout.schema)
        .options(**_STRICT_CSV_OPTIONS)
        .csv(list(files) or _list_input_paths(spark, source_dir, layout))
    )
    return raw_df.withColumn(
        "_source_file",
        _delivery_name(spark, source_dir, layout, F.col("_metadata.file_path")),
    )


def _flag_lines(text_df: DataFrame, layout: Layout) -> DataFrame:
    """Flag whether each line is non-blank, matches the layout's header or has the wrong number of fields."""
    line = F.col("value")
    header_pattern = ",".join(
        f'(?:{re.escape(name)}|"{re.escape(name)}")' for name in layout.columns
    )
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    delimiter_count = F.octet_length("unquoted") - F.octet_length(
        F.replace("unquoted", F.lit(","))
    )
    lines = text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        line,
        unquoted.alias("unquoted"),
    )
    return lines.select(
        "file_path",
        "file_block_start",
        (F.trim(line) != "").alias("filled"),
        (line.contains(layout.columns[0]) & line.rlike(rf"^{header_pattern}\z")).alias(
            "is_header"
        ),
        (delimiter_count != len(layout.columns) - 1).alias("misshapen"),
    )


def _inspect_files(lines: DataFrame) -> DataFrame:
    """Check that each file's first non-blank line is the header, and count its data rows and malformed rows."""
    is_non_blank = F.col("filled")
    # IDs increase monotonically within a task, so the minimum in a file's first split marks its first non-blank line.
    line_id = F.when(
        is_non_blank & (F.col("file_block_start") == 0), F.monotonically_increasing_id()
    )
    indexed_lines = lines.withColumn("place", line_id)
    return indexed_lines.groupBy("file_path").agg(
        F.min_by("is_header", "place").alias("header_ok"),
        F.greatest(F.count_if(is_non_blank) - 1, F.lit(0)).alias("row_count"),
        (
            F.count_if(is_non_blank & F.col("misshapen"))
            - F.min_by("misshapen", "place").cast("long")
        ).alias("malformed_rows"),
    )


def _validate_lines(
    lines: DataFrame, deliveries: Iterable[str], source_dir: str, layout: Layout
) -> DataFrame:
    """Return the validation result and ``files`` for each delivery found in ``lines`` or listed in ``deliveries``."""
    spark = lines.sparkSession
    names = F.lit([delivery.rpartition("/")[2] for delivery in deliveries]).cast(
        "array<string>"
    )
    listed_deliveries = spark.range(1, numPartitions=1).select(
        F.explode(names).alias("source_file")
    )
    delivery_name = _delivery_name(spark, source_dir, layout, F.col("file_path"))
    file_stats = _inspect_files(lines).withColumn("source_file", delivery_name)
    by_delivery = file_stats.unionByName(
        listed_deliveries, allowMissingColumns=True
    ).groupBy("source_file")
    results = by_delivery.agg(
        F.coalesce(F.bool_and("header_ok"), F.lit(False)).alias("header_ok"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.zeroifnull(F.sum("malformed_rows")).alias("malformed_rows"),
        F.collect_list("file_path").alias("files"),
    )
    return results.withColumn(
        "accepted", F.col("header_ok") & (F.col("malformed_rows") == 0)
    )


def _validate_layout_deliveries(
    spark: SparkSession, source_dir: str, layout: Layout
) -> DataFrame:
    lines = _flag_lines(
        spark.read.text(
            _list_input_paths(spark, source_dir, layout), recursiveFileLookup=True
        ),
        layout,
    )
    return _validate_lines(
        lines, list_deliveries(spark, source_dir, layout), source_dir, layout
    )


def complaint(result: Row) -> str:
    """Format a delivery's validation result as a message."""
    header_status = "right" if result.header_ok else "wrong"
    return f"{result.source_file}: {header_status} header, {result.malformed_rows} malformed rows"


def _raise_if_rejected(results: Iterable[Row]) -> None:
    if errors := sorted(complaint(result) for result in results if not result.accepted):
        raise DeliveryError("; ".join(errors))


def validate_deliveries(
    spark: SparkSession, source_dir: str, feeds: Iterable[Feed]
) -> DataFrame:
    """Return a validation result per delivery, so all invalid files are known before a load fails on the first.

    A delivery is ``accepted`` if its header has exactly the declared columns in order and each row has that
    many fields. An empty delivery has no header and is rejected. Ingestion applies the same rule.
    """
    results = (
        _validate_layout_deliveries(spark, source_dir, feed).select(
            F.lit(feed.provider).alias("provider"), "*"
        )
        for feed in feeds
    )
    return reduce(DataFrame.unionByName, results).drop("files")


def require_valid_deliveries(
    spark: SparkSession, source_dir: str, layout: Layout
) -> None:
    """Raise :class:`DeliveryError` if any of a layout's deliveries fails validation."""
    _raise_if_rejected(
        _validate_layout_deliveries(spark, source_dir, layout)
        .drop("files")
        .filter("NOT accepted")
        .collect()
    )


def stream_delivered_lines(
    reader: DataStreamReader, source_dir: str, layout: Layout
) -> DataFrame:
    """Stream flagged lines from a layout's files as they arrive. Pass each batch to :func:`validate_batch_files`."""
    pattern = f"{escape_glob(source_dir)}/{layout.name}{{,.csv,_*.csv}}"
    return _flag_lines(reader.text(pattern, recursiveFileLookup=True), layout)


def validate_batch_files(
    batch: DataFrame, source_dir: str, layout: Layout, ingested_names: Collection[str]
) -> list[str]:
    """Validate a micro-batch and return its file paths. Raise if a file is invalid or a new delivery is empty."""
    source_folder = Folder(batch.sparkSession, source_dir)
    deliveries = list_deliveries(batch.sparkSession, source_dir, layout)
    new_deliveries = (
        name for name in deliveries if name.rpartition("/")[2] not in ingested_names
    )
    results = _validate_lines(
        batch,
        [name for name in new_deliveries if not source_folder.size(name)],
        source_dir,
        layout,
    ).collect()
    _raise_if_rejected(results)
    return [
        escape_glob(unquote(file_uri))
        for result in results
        for file_uri in result.files
    ]
