"""Helpers for running warehouse jobs on streaming micro-batches.

Rows may arrive days late or be dated a year ahead, and none may be dropped, so no watermark is safe. State is
therefore kept in the warehouse tables rather than in Spark's state store. Spark replays an interrupted batch
on restart; every job keys its writes by batch name, which makes the replay idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardwatch.schemas import INPUT_TABLES, to_ddl
from cardwatch.storage.scratch import own_scratch
from cardwatch.storage.warehouse import Warehouse


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the input table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
        .options(**options)
        .parquet(input_dir)
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call `job` with each micro-batch and its unique name, resuming from the checkpoint in the warehouse.

    `every` is the trigger interval, such as '1 minute'. If set, the query runs until stopped; otherwise it
    processes the available data and terminates. Data staged by the job is cleaned up after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also gets a new query ID, so the combination stays unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with own_scratch(warehouse.spark):
            job(batch_df, f"{name}-{query_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.path(f"checkpoints/{name}")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
