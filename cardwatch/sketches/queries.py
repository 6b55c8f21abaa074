"""Sketch-based queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.history.snapshots import clean_snapshots
from cardwatch.history.specs import BLACKLIST, CLIENTS, HistorySpec
from cardwatch.operators.calendar import collect_distinct_days, on_days_predicate
from cardwatch.plans.ad_hoc import BankDataset, read_operations
from cardwatch.sketches import activity, screen
from cardwatch.sources.tables import read_input
from cardwatch.storage.warehouse import Warehouse


def get_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct cards per city from stored daily sketches."""
    sketch_table = activity.get_card_sketches_table(Warehouse.temporary(spark))
    sketch_table.overwrite(
        activity.build_card_sketches(
            BankDataset.load(spark, data_dir, ["terminals"]).with_city()
        )
    )
    return activity.estimate_active_cards(sketch_table.read())


def get_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per operation type and result, for setting alert thresholds."""
    return activity.estimate_amount_quantiles(read_operations(spark, data_dir))


def get_frequent_reject_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminals that account for a significant share of all rejects."""
    return activity.find_frequent_reject_terminals(read_operations(spark, data_dir))


def get_blacklist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current clients matching a stored Bloom filter of the current blacklist. May include false positives."""
    table = screen.get_bloom_filter_table(Warehouse.temporary(spark), "blacklist")
    screen.write_bloom_filter(
        table, _read_latest_snapshot(spark, data_dir, BLACKLIST), "passport_num"
    )
    clients = _read_latest_snapshot(spark, data_dir, CLIENTS).select(
        "client_id", "passport_num"
    )
    return screen.probe_bloom_filter(clients, "passport_num", table)


def _read_latest_snapshot(
    spark: SparkSession, data_dir: str, spec: HistorySpec
) -> DataFrame:
    raw = read_input(spark, data_dir, spec.source)
    return clean_snapshots(
        raw.where(
            on_days_predicate(
                "snapshot_date", collect_distinct_days(raw, "snapshot_date")[-1:]
            )
        ),
        spec,
    )
