"""Helpers for building small corpus tables in tests. All text is synthetic."""

from random import Random

import pyarrow.parquet as pq

from cardwatch.llm.corpus import TEXT_SCHEMA
from cardwatch.schemas import to_ddl
from tests.support import arrow_table

LONG_TEXT = " ".join(f"word{i % 7919}." if i % 13 else "end.\n" for i in range(150_000))

# Covers null, empty, blank, multibyte and very long texts, a duplicate row, an ID with two texts, and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Grüße, 世界 🦔"),
    (4, "Grüße, 世界 🦔"),
    (5, "a lesser text"),
    (5, "the greater text"),
    (None, "no id"),
    (-7, LONG_TEXT),
]
EDGE_CASE_DOCUMENTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "bucket",
    "count",
    "digest",
    "kind",
    "length",
    "part",
    "row",
    "score",
    "shard",
    "start",
    "_0",
]


def make_text_df(spark, rows, partitions=3):
    return table(spark, TEXT_SCHEMA, rows, partitions)


def table(spark, schema, rows, partitions=3):
    """Create a repartitioned DataFrame with extra columns that collide with internal column names."""
    df = spark.createDataFrame(arrow_table(schema, rows), to_ddl(schema)).repartition(
        partitions
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def as_dicts(df):
    return df.toArrow().to_pylist()


def generate_prose(
    seed, n_words, syllables=("ka", "lo", "mi", "ten", "sur", "a", "on")
):
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", ",", "."]) for word in words
    ).capitalize()
