"""Table definitions for the warehouse, stored under a single root directory."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from cardwatch import schemas
from cardwatch.storage.scratch import scratch_path
from cardwatch.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Stateless handle to the warehouse tables. Instances with the same folder share the same data.

    View names start with `view_prefix` to avoid collisions between warehouses in the same session.
    """

    spark: SparkSession
    folder: str
    view_prefix: str = "live"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch directory, which lasts until the application exits."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def table(
        self,
        name: str,
        schema: schemas.Columns,
        partition_by: str | None = None,
        defaults: Mapping[str, str] | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by, defaults or {})

    @property
    def fact(self) -> Table:
        """Fact table of typed operations, with one row per transaction."""
        return self.table(
            "fact/transactions", schemas.OPERATION_SCHEMA, "business_date"
        )

    @property
    def invalid_deliveries(self) -> Table:
        """Quarantined transaction rows that failed validation, stored exactly as received."""
        return self.table(
            "quarantine/invalid_transactions",
            schemas.DELIVERY_SCHEMA | {"reason": "string"},
            "file_date",
        )

    @property
    def surplus_deliveries(self) -> Table:
        """Valid rows dropped during transaction deduplication. Each represents `n_rows` copies."""
        schema = schemas.OPERATION_SCHEMA | {
            "file_name": "string",
            "reason": "string",
            "n_rows": "bigint",
        }
        return self.table("quarantine/surplus_transactions", schema)

    @property
    def delivered_files(self) -> Table:
        """Control table of the source extracts covered by each fact table batch."""
        return self.table(
            "control/delivered_files",
            {"file_date": "date", "file_name": "string", "n_rows": "bigint"},
        )

    @property
    def mart(self) -> Table:
        return self.table("mart/operations", schemas.MART_SCHEMA, "business_date")

    @property
    def daily_report(self) -> Table:
        """Rule hits partitioned by delivery date. Input from later dates never changes a published partition."""
        return self.table("report/daily", schemas.REPORT_SCHEMA, "report_dt")

    @property
    def current_report(self) -> Table:
        """Rule hits partitioned by event date. Each partition reflects all data available at its last rebuild."""
        return self.table("report/current", schemas.REPORT_SCHEMA, "report_dt")

    @property
    def loaded_files(self) -> Table:
        """Control table of input files that have been loaded and archived."""
        schema = {
            "file_name": "string",
            "kind": "string",
            "n_rows": "bigint",
            "archive_name": "string",
        }
        return self.table("control/loaded_files", schema)
