"""Jobs that train and apply each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics.verdicts import get_final_verdicts, with_verdict
from cardwatch.facts.sequences import apply_to_card_timelines
from cardwatch.functions.times import day_literal
from cardwatch.learning import fraud_score, segments, unusual
from cardwatch.plans.ad_hoc import (
    BankDataset,
    read_operations,
    read_operations_with_city,
    stage_histories,
)
from cardwatch.session import run_concurrently
from cardwatch.sources.tables import read_input
from cardwatch.storage.scratch import stage, stage_and_measure
from cardwatch.storage.warehouse import Warehouse

DEFAULT_SCORE = 0.5


def fraud_scores(
    spark: SparkSession, data_dir: str, test_start: date = date(2021, 3, 6)
) -> DataFrame:
    """Score every operation for fraud. Labels for operations on or after `test_start` are held out for evaluation."""
    verdicts_df = get_final_verdicts(read_input(spark, data_dir, "case_reviews"))
    # Join the verdicts while the operations are still partitioned by id from deduplication.
    operations_df, histories = run_concurrently(
        spark,
        lambda: stage(
            with_verdict(read_operations(spark, data_dir), verdicts_df).drop(
                "amount_text", "file_date"
            )
        ),
        lambda: stage_histories(spark, data_dir, ["terminals"]),
    )
    enriched_df = BankDataset(operations_df, histories).with_city("left")
    features_df = apply_to_card_timelines(
        enriched_df,
        lambda timelines: fraud_score.build_features(timelines, "is_fraud"),
        like=operations_df,
    )
    split_sql = f"""CASE
        WHEN is_fraud IS NULL THEN 'unlabelled' WHEN business_date < {day_literal(test_start)} THEN 'train' ELSE 'test'
    END AS data_split"""
    dataset_df, train_count = stage_and_measure(
        features_df.selectExpr("*", split_sql), "count_if(data_split = 'train')"
    )
    if not train_count:
        return dataset_df.selectExpr(
            "transaction_id", "data_split", f"{DEFAULT_SCORE}D AS score"
        )
    model_path = Warehouse.temporary(spark).path("model/fraud_score")
    fraud_score.train_fraud_model(dataset_df.where("data_split = 'train'"), model_path)
    return fraud_score.with_score(dataset_df, model_path).select(
        "transaction_id", "data_split", "score"
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each card to one of five segments, so that limits can be set per segment."""
    return segments.segment_cards(read_operations(spark, data_dir))


def unusual_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all operations by how far they deviate from their card's typical amounts, hours and locations."""
    return unusual.rank_anomalies(read_operations_with_city(spark, data_dir))
