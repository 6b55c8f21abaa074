"""Queries that build data marts from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch import schemas
from cardwatch.history.specs import LITERAL_SPECS
from cardwatch.mart.point_in_time import (
    DIMENSION_JOINS,
    find_unmatched_operations,
    with_city_and_account,
)
from cardwatch.plans.ad_hoc import BankDataset
from cardwatch.storage.warehouse import Warehouse


def get_full_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the mart of operations with their point-in-time terminal, card, account and client."""
    table = Warehouse.temporary(spark).mart
    table.overwrite(BankDataset.load(spark, data_dir, DIMENSION_JOINS).mart())
    return table.read().selectExpr(
        *schemas.ENRICHED_TRANSACTION_SCHEMA, "business_date"
    )


def get_operations_with_city_and_account(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return operations that have an active terminal and card, enriched with their city and account."""
    dataset = BankDataset.load(spark, data_dir, ["terminals", "cards"])
    enriched = with_city_and_account(dataset.operations, dataset.histories)
    return enriched.selectExpr(*schemas.TRANSACTION_SCHEMA, "terminal_city", "account")


def get_unmatched_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations that are excluded from the mart and therefore never checked by any fraud rule."""
    dataset = BankDataset.load(spark, data_dir, DIMENSION_JOINS)
    operations = dataset.operations.select(
        "transaction_id", "transaction_date", "amount", "terminal", "card_num"
    )
    return find_unmatched_operations(operations, dataset.histories).drop(
        "terminal", "card_num"
    )
