"""Input tables stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import INPUT_TABLES, to_ddl


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `name`.parquet, a file or directory in `data_dir`, with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
