"""Cluster cards into segments with similar usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from cardwatch.facts.sequences import IS_REJECT
from cardwatch.learning.fraud_score import LOG_AMOUNT
from cardwatch.storage.scratch import stage_and_measure

USAGE_FEATURES = {
    "log_count": "ln(count(*))",
    "mean_log_amount": f"avg({LOG_AMOUNT})",
    "reject_share": f"avg(double({IS_REJECT}))",
    "night_share": "avg(double(hour(transaction_date) < 6))",
}
# A feature with a standard deviation below this is constant apart from floating-point noise.
MIN_STDDEV = 1e-12


def segment_cards(operations_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each card's usage features and `segment`, assigned by k-means on the standardized features."""
    usage_df = operations_df.groupBy("card_num").agg(
        *(expr(f"{sql} AS {name}") for name, sql in USAGE_FEATURES.items())
    )
    stats_sql = ", ".join(
        f"struct(avg({name}) AS mean, stddev_pop({name}) AS spread)"
        for name in USAGE_FEATURES
    )
    cards_df, stats = stage_and_measure(usage_df, f"array({stats_sql})")
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(USAGE_FEATURES, stats)
        if (stddev or 0) > MIN_STDDEV
    ]
    if not scaled_cols:
        return cards_df.selectExpr("*", "0 AS segment")
    features_df = cards_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=60, tol=0.005, seed=7
    ).fit(features_df)
    return model.transform(features_df).drop("features")
