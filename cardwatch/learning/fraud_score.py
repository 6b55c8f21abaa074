"""Supervised fraud scoring of operations, using analyst verdicts as labels."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwatch.facts.sequences import IS_REJECT
from cardwatch.functions.times import seconds_between
from cardwatch.operators.timelines import FrameEnd, Timelines
from cardwatch.rules.city_change import with_seconds_since_other_city
from cardwatch.storage.scratch import cached

LOG_AMOUNT = "log1p(abs(double(amount)))"
MAX_ELAPSED_SECONDS = 30 * 86_400
TRAINING_ROWS_PER_TASK = 200_000


def _log_seconds(seconds_sql: str) -> str:
    return f"log1p(least({seconds_sql}, {MAX_ELAPSED_SECONDS}))"


FEATURES = {
    "log_amount": "size",
    "is_whole_hundreds": "amount % 100 = 0",
    "hour_of_day": "hour(transaction_date)",
    "is_reject": IS_REJECT,
    "is_payment": "oper_type <=> 'PAYMENT'",
    "is_withdrawal": "oper_type <=> 'WITHDRAW'",
    "log_earlier_operations": "log1p(n_earlier)",
    "above_usual_amount": "nvl(size - try_divide(earlier_millilogs, 1000 * n_earlier), 0)",
    "earlier_reject_share": "n_earlier_rejects / (n_earlier + 1)",
    "recent_rejects": " + ".join(
        f"int(previous_{lag}.{IS_REJECT})" for lag in (1, 2, 3)
    ),
    "below_previous_amount": "(amount < previous_1.amount) IS TRUE",
    "since_previous": _log_seconds(
        seconds_between("previous_1.transaction_date", "transaction_date")
    ),
    "since_third_previous": _log_seconds(
        seconds_between("previous_3.transaction_date", "transaction_date")
    ),
    "since_other_city": _log_seconds("seconds_since_other_city"),
}


def build_features(timelines: Timelines, *passthrough_cols: str) -> DataFrame:
    """Return features and `passthrough_cols` for city-enriched operations. No feature uses future data."""
    # Integer sums are exact however a skewed card is split. Precomputing the columns lets the sums share the lag window.
    base = timelines.with_columns(size=LOG_AMOUNT, rejects=f"int({IS_REJECT})")
    quantized = base.with_columns(millilogs="bigint(1000 * size)")
    lagged = quantized.with_lags(
        "previous", ["transaction_date", "amount", "oper_result"], 3
    )
    cumulative = lagged.with_earlier_sums(
        n_earlier="1L", n_earlier_rejects="rejects", earlier_millilogs="millilogs"
    )
    df = with_seconds_since_other_city(cumulative, FrameEnd.CURRENT_ROW).rows
    return df.selectExpr(
        "transaction_id",
        "business_date",
        *passthrough_cols,
        *(f"float({sql}) AS {name}" for name, sql in FEATURES.items()),
    )


def train_fraud_model(
    train_df: DataFrame, model_path: str, num_trees: int = 40, max_depth: int = 7
) -> None:
    """Fit a random forest on materialized features with a binary `is_fraud` label and save it to a new path.

    Rows are partitioned and sorted by id alone, so training is deterministic. They are cached during the fit,
    which would otherwise filter them out of the full set of operations again on each pass.
    """
    num_partitions = max(1, math.ceil(train_df.count() / TRAINING_ROWS_PER_TASK))
    partitioned_df = train_df.repartition(
        num_partitions, "transaction_id"
    ).sortWithinPartitions("transaction_id")
    forest = RandomForestClassifier(
        labelCol="is_fraud",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        seed=7,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    with cached(partitioned_df) as cached_df:
        Pipeline(stages=[assembler, forest]).fit(cached_df).save(model_path)


def with_score(df: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model to feature rows, adding the predicted fraud probability as `score`."""
    scored_df = (
        PipelineModel.load(model_path)
        .transform(df)
        .withColumn("chances", vector_to_array(col("probability")))
    )
    # A model trained without fraud examples has only one class, so default the score to 0.
    return scored_df.selectExpr(*df.columns, "nvl(get(chances, 1), 0D) AS score")
