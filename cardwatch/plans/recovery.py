"""A failure recovery drill for the daily job, and the control totals used to verify it."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.functions.times import OPEN_END
from cardwatch.history.store import read_histories
from cardwatch.plans.daily import load_day, run_day
from cardwatch.sources.inputs import Inputs
from cardwatch.storage.warehouse import Warehouse


def run_recovery_drill(warehouse: Warehouse, day: date, inputs: Inputs) -> None:
    """Simulate a failure between loading and reporting, recover, then rerun the day to exercise idempotency."""
    load_day(warehouse, inputs, day)
    run_day(warehouse.spark, day, inputs, warehouse.folder)
    run_day(warehouse.spark, day, inputs, warehouse.folder)


def compute_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return row counts per table and load date, plus the number of open versions for history tables."""
    return compute_control_totals(warehouse).drop("total_amount", "n_deleted")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the `compute_row_counts` metrics plus total operation amounts and tombstone counts for history tables."""

    def select_measures(
        df: DataFrame, table_name: str, load_date_col: str, *measures: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"date({load_date_col}) AS load_date",
            *measures,
        )

    history_measures = [f"int(effective_to = {OPEN_END}) AS is_open", "deleted_flg"]
    tables = [
        select_measures(warehouse.fact.read(), "transactions", "file_date", "amount"),
        select_measures(warehouse.daily_report.read(), "report", "report_dt"),
        *(
            select_measures(df, entity, "effective_from", *history_measures)
            for entity, df in read_histories(warehouse).items()
        ),
    ]
    aggregates = {
        "n_rows": "count(*)",
        "total_amount": "sum(amount)",
        "n_open": "sum(is_open)",
        "n_deleted": "sum(deleted_flg)",
    }
    grouped = reduce(lambda acc, df: acc.unionByName(df, True), tables).groupBy(
        "table_name", "load_date"
    )
    return grouped.agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
