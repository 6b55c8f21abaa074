"""Corpus table schemas and the input cleaning rules shared by all operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cardwatch.operators.skew import skew_join
from cardwatch.schemas import Columns, to_ddl
from cardwatch.storage.scratch import stage_and_measure

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}
DOCUMENT_SCHEMA = TEXT_SCHEMA | {
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}

CORPUS_TABLES = {
    "documents": DOCUMENT_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "pages": PAGE_SCHEMA,
    "conversations": TURN_SCHEMA,
}

# Selects the 20% of documents held out from all model training and used to evaluate accuracy.
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 = 0"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `table_name`.parquet, a file or directory in `data_dir`, using its declared schema."""
    return spark.read.schema(to_ddl(CORPUS_TABLES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast the columns in `schema`, dropping the rest to avoid name collisions.

    If several input columns have the same name, the first is used.
    """
    if missing := [name for name in schema if name not in df.columns]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    cast_exprs = (
        f"CAST(_{df.columns.index(name)} AS {data_type}) AS {name}"
        for name, data_type in schema.items()
    )
    return positional_df.selectExpr(*cast_exprs)


def deduplicate_by_id(df: DataFrame, schema: Columns) -> DataFrame:
    """Apply `conform_to_schema` and deduplicate, using the first column of `schema` as the key.

    Rows with a null key are dropped. For each duplicate key, the row that sorts highest by the other columns is kept.
    Only the keys are shuffled to detect duplicates, so a table without any skips the full shuffle.
    """
    key, *value_cols = schema
    df = conform_to_schema(df, schema).where(f"{key} IS NOT NULL")
    duplicate_keys_df, n_duplicate_keys = stage_and_measure(
        df.groupBy(key).count().where("count > 1").select(key), "count(*)"
    )
    if not n_duplicate_keys:
        return df
    unique_df, duplicates_df = (
        skew_join(df, duplicate_keys_df, [key], how, salt_by=value_cols)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(
        duplicates_df.groupBy(key)
        .agg(F.max(struct(*value_cols)).alias("row"))
        .select(key, "row.*")
    )
