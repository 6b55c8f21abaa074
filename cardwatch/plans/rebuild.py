"""Bulk jobs: multi-day backfills and rebuilds of the mart and report from current warehouse data."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from cardwatch.facts.load import merge_deliveries
from cardwatch.history.specs import BLACKLIST, CORRECTED_SPECS
from cardwatch.history.store import HistoryStore, read_histories
from cardwatch.mart.point_in_time import build_mart, with_blacklist_periods
from cardwatch.operators.calendar import on_days_predicate, expand_days_before
from cardwatch.rules.corrected import DEFAULT_RULES, CorrectedRules
from cardwatch.rules.report import publish_report
from cardwatch.session import run_concurrently
from cardwatch.sources.tables import read_input
from cardwatch.storage.warehouse import Warehouse


def backfill(warehouse: Warehouse, data_dir: str) -> None:
    """Load all dates from the input tables in `data_dir` into the fact and history tables, in one pass per table."""
    spark = warehouse.spark
    load_jobs = [
        partial(
            merge_deliveries,
            warehouse,
            read_input(spark, data_dir, "card_transactions"),
            batch=data_dir,
        )
    ]
    for spec in CORRECTED_SPECS.values():
        load_jobs.append(
            partial(
                HistoryStore(warehouse, spec).load,
                read_input(spark, data_dir, spec.source),
            )
        )
    run_concurrently(spark, *load_jobs)


def rebuild_mart(warehouse: Warehouse, days: Sequence[date] | None = None) -> None:
    """Rebuild the mart for the given business days (default: all) from the stored fact and history tables."""
    histories = read_histories(warehouse)
    if days is None:
        warehouse.mart.overwrite(build_mart(warehouse.fact.read(), histories))
    else:
        warehouse.mart.overwrite_days(
            build_mart(warehouse.fact.read_days(days), histories), days
        )


def rebuild_report(
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    rules: CorrectedRules = DEFAULT_RULES,
) -> None:
    """Publish the current report for the given business days (default: all) from the stored mart."""
    if days is None:
        mart, date_filter = warehouse.mart.read(), "true"
    else:
        mart = warehouse.mart.read_days(expand_days_before(days, rules.looks_back))
        date_filter = on_days_predicate("business_date", days)
    hits = rules.hits_in_mart(
        with_blacklist_periods(mart, HistoryStore(warehouse, BLACKLIST).read())
    ).where(date_filter)
    publish_report(
        warehouse.current_report,
        hits.withColumnRenamed("business_date", "report_dt"),
        days,
    )
