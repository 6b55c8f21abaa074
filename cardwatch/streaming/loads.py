"""Streaming ingestion of transactions, snapshots and drop folder files. See `batches.start` for `every`."""

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from cardwatch.facts.load import read_batch_changes, merge_deliveries
from cardwatch.history.specs import CORRECTED_SPECS
from cardwatch.history.store import HistoryStore
from cardwatch.session import run_concurrently
from cardwatch.sources.drop_folder import FILE_NAME, KINDS, OPENING_BYTES, discover
from cardwatch.sources.intake import WORKBOOK_KINDS, Intake, staged_lists
from cardwatch.storage.scratch import stage
from cardwatch.storage.warehouse import Warehouse
from cardwatch.streaming.batches import start


class DownstreamTable(Protocol):
    def refresh(self, warehouse: Warehouse, changes_df: DataFrame) -> object:
        """Sync with the fact table, given the operations that a batch inserted or deleted."""


def start_transaction_stream(
    deliveries_df: DataFrame,
    warehouse: Warehouse,
    downstream_tables: Sequence[DownstreamTable] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of raw rows into the fact table, then refresh the downstream alert tables."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        merge_deliveries(warehouse, batch_df, batch_name, whole_files=False)
        changes_df = read_batch_changes(warehouse, batch_name)
        run_concurrently(
            warehouse.spark,
            *(
                partial(table.refresh, warehouse, changes_df)
                for table in downstream_tables
            ),
        )

    return start(deliveries_df, warehouse, "transactions", process_batch, every)


def start_history_stream(
    snapshots_df: DataFrame, store: HistoryStore, every: str | None = None
) -> StreamingQuery:
    """Merge snapshots into a history table as they arrive. A snapshot must not span micro-batches."""
    return start(
        snapshots_df,
        store.warehouse,
        store.spec.entity,
        lambda batch_df, batch_name: store.load(batch_df),
        every,
    )


def start_drop_folder_stream(
    drop_folder: str,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stage and archive each pending file in the drop folder exactly once, without loading downstream tables.

    Every batch lists the whole folder, so it processes all pending files unless `files_per_batch` sets a limit.
    The query runs in a separate session, so it does not appear in `warehouse.spark.streams`.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        _ingest_files(
            Intake(warehouse, drop_folder, batch_name),
            batch_df,
            load_date="CAST(NULL AS date)",
        ).archive()

    return start(
        _read_file_name_stream(warehouse, drop_folder, files_per_batch),
        warehouse,
        "drop_folder",
        process_batch,
        every,
    )


def start_warehouse_stream(
    drop_folder: str,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
    every: str | None = None,
    zone: str = "UTC",
) -> StreamingQuery:
    """Load each pending file in the drop folder into the fact table, or into the terminal or blacklist history.

    A file's load date is its modification date in `zone`, so the result matches one daily run per day regardless of
    micro-batch boundaries. If more workbooks arrive later for a date, that date's full list is merged again.
    See `start_drop_folder_stream` for `files_per_batch` and the query's session.
    """

    def load_history(intake: Intake, entity: str, kind: str) -> None:
        store = HistoryStore(warehouse, CORRECTED_SPECS[entity])
        if days := intake.days(kind):
            store.load(*staged_lists(store, days), again=True)

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        arrival_date_expr = f"date(convert_timezone('UTC', '{zone}', arrived_at))"
        intake = _ingest_files(
            Intake(warehouse, drop_folder, batch_name), batch_df, arrival_date_expr
        )
        load_jobs = [
            partial(load_history, intake, entity, kind)
            for entity, kind in WORKBOOK_KINDS.items()
        ]
        if intake.days("transactions"):
            load_jobs.append(
                partial(
                    merge_deliveries,
                    warehouse,
                    intake.deliveries(),
                    batch_name,
                    whole_files=False,
                )
            )
        run_concurrently(warehouse.spark, *load_jobs)
        intake.archive()

    return start(
        _read_file_name_stream(warehouse, drop_folder, files_per_batch),
        warehouse,
        "drops_to_warehouse",
        process_batch,
        every,
    )


def _read_file_name_stream(
    warehouse: Warehouse, drop_folder: str, files_per_batch: int | None
) -> DataFrame:
    """Stream file names only. Contents are read by the batch readers, which can split a large extract."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    base_reader = (
        _create_listing_session(warehouse.spark)
        .readStream.format("binaryFile")
        .options(**options)
    )
    reader = base_reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    # With the default maxFileAge, Spark skips files modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").load(drop_folder).selectExpr(FILE_NAME)


def _create_listing_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to list many files per task. There is no reader option for this."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(OPENING_BYTES),
    }
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | listing_conf
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _ingest_files(intake: Intake, batch_df: DataFrame, load_date: str) -> Intake:
    """Ingest the batch's files, plus any empty files, since those produce no rows in the stream."""
    spark = intake.warehouse.spark
    arrival_flags_df = batch_df.selectExpr("file_name", "true AS arrived").distinct()
    files_df = (
        discover(spark, intake.folder)
        .join(arrival_flags_df, "file_name", "left")
        .where("arrived OR size_bytes = 0")
    )
    files_df = stage(files_df.withColumn("load_date", expr(load_date)))
    run_concurrently(spark, *(partial(intake.take, kind, files_df) for kind in KINDS))
    return intake
