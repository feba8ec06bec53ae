"""Helpers for building small test corpora. All texts, insults, addresses and corruptions in these tests are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ch ung ie ge be ver keit ü ß tz".split(),
    "es": "ción os as que ñ ado ez rr ll í ja mente".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to a".split(),
    "de": "der die und zu im".split(),
    "es": "de la el y los".split(),
}


def words(rng, count, lang="en"):
    """Generate synthetic words, about a third of which are function words."""
    return [
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES[lang], k=3))
        )
        for _ in range(count)
    ]


def prose(seed, count=80, lang="en"):
    """Generate a text of ``count`` synthetic words, split into ten-word sentences."""
    tokens = words(Random(seed), count, lang)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or from plain texts, which get IDs starting at 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.table(
        list(map(list, zip(*pairs))) or [[], []],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df, column_names):
    """Add the space-separated ``column_names``, plus ``a.b``, to test for collisions with an operator's own columns."""
    return df.withColumns(dict.fromkeys([*column_names.split(), "a.b"], F.lit("mine")))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def run_duckdb_sql(sql_path, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return connection.execute(sql_path.read_text(encoding="utf-8")).fetchall()
