"""Queries that run the fraud rules and build the report from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.facts.sequences import ATTEMPT_COLUMNS, build_card_timelines
from cardwatch.history.specs import CARDS, LITERAL_SPECS
from cardwatch.mart.point_in_time import DIMENSION_JOINS, build_card_holders
from cardwatch.operators.calendar import collect_distinct_days
from cardwatch.plans.ad_hoc import BankDataset, read_operations, stage_histories
from cardwatch.rules import amount_probe, city_change, status
from cardwatch.rules.corrected import DEFAULT_RULES
from cardwatch.rules.report import HIT_COLUMNS, publish_report
from cardwatch.sources.tables import read_input
from cardwatch.storage.scratch import stage
from cardwatch.storage.warehouse import Warehouse

BACKTEST_MINUTES = (5, 15, 30, 60, 120, 1440)


def get_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the full report for all four rules, with each hit reported on its business date."""
    dataset = BankDataset.load(spark, data_dir)
    report = Warehouse.temporary(spark).current_report
    hits = DEFAULT_RULES.hits(dataset.operations, dataset.histories)
    publish_report(report, hits.withColumnRenamed("business_date", "report_dt"))
    return report.read()


def get_blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful operations by clients whose passport was blacklisted at the time."""
    return (
        status.mark_blacklisted(BankDataset.load(spark, data_dir).mart())
        .where("blacklist")
        .selectExpr(*HIT_COLUMNS)
    )


def get_expired_account_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful operations made after the account's contract expired."""
    flagged = status.mark_expired_account(
        BankDataset.load(spark, data_dir, DIMENSION_JOINS).mart()
    )
    return flagged.where("expired_account").selectExpr(*HIT_COLUMNS)


def get_expired_passport_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful operations made after the client's passport expired."""
    flagged = status.mark_expired_passport(
        BankDataset.load(spark, data_dir, DIMENSION_JOINS).mart()
    )
    return flagged.where("expired_passport").selectExpr(
        *HIT_COLUMNS, "passport_valid_to"
    )


def get_cards_to_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards active in the latest snapshot with a blacklisted holder or an expired contract or passport."""
    histories = stage_histories(
        spark, data_dir, ["cards", "accounts", "clients", "blacklist"]
    )
    latest_date = max(
        collect_distinct_days(
            read_input(spark, data_dir, CARDS.source), "snapshot_date"
        ),
        default=date.min,
    )
    return status.find_cards_to_block(build_card_holders(histories), latest_date)


def get_city_change_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations made within an hour after the same card was used in another city."""
    timelines = BankDataset.load(spark, data_dir, DIMENSION_JOINS).mart_timelines()
    flagged = city_change.mark_city_change(timelines, DEFAULT_RULES.city_seconds)
    return flagged.rows.where("city_change").selectExpr(*HIT_COLUMNS)


def get_city_change_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city-change hit with the earlier operation that makes it suspicious."""
    return city_change.build_evidence(
        BankDataset.load(spark, data_dir, DIMENSION_JOINS).mart_timelines(),
        DEFAULT_RULES.city_seconds,
    )


def backtest_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that the city-change rule would raise under different time limits."""
    return city_change.backtest(
        BankDataset.load(spark, data_dir, DIMENSION_JOINS).mart_timelines(),
        BACKTEST_MINUTES,
    )


def get_amount_probe_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successes that follow three rejects, with decreasing amounts, within twenty minutes."""
    timelines = BankDataset.load(spark, data_dir, DIMENSION_JOINS).mart_timelines()
    flagged = amount_probe.mark_amount_probe(
        timelines, DEFAULT_RULES.probe_rejects, DEFAULT_RULES.probe_seconds
    )
    return flagged.rows.where("amount_probe").selectExpr(*HIT_COLUMNS)


def get_probe_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount-probing chains of any length or duration, including those on unknown cards."""
    operations = stage(read_operations(spark, data_dir).selectExpr(*ATTEMPT_COLUMNS))
    return amount_probe.find_decreasing_chains(build_card_timelines(operations))
