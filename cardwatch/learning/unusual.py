"""Unsupervised anomaly detection: rank operations by how far they deviate from their card's profile.

A card's profile covers its typical amount, times of day and cities. Each operation is compared with the
profile of the card's other operations (leave-one-out), smoothed with a global prior to avoid overfitting
cards with little history. Each `*_surprise` column is a negative log-likelihood, so the three sum to a
single anomaly score.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch.learning.fraud_score import LOG_AMOUNT
from cardwatch.operators.ranges import with_sequence_number
from cardwatch.operators.skew import skew_join
from cardwatch.storage.scratch import stage, stage_and_measure

HOURS_PER_PART = 4
DAY_PARTS = range(24 // HOURS_PER_PART)
# Weight of the global prior, as a pseudo-count of operations per card.
PRIOR_OPERATIONS = 5
# Variance floor, so that a card with a constant amount does not give any other amount an infinite score.
MIN_VARIANCE = 0.05
# Degrees of freedom of the Student's t model for amounts. Its heavy tails stop an outlier from dominating the score.
TAIL_DEGREES_OF_FREEDOM = 8

# All operations are staged twice, so stronger compression is worth the cost.
STAGING_CODEC = "zstd"

LOCATION_FEATURE = "nvl(terminal_city, '') AS place"
BEHAVIOUR_FEATURES = (
    f"{LOG_AMOUNT} AS size",
    f"hour(transaction_date) DIV {HOURS_PER_PART} AS day_part",
)
OUTPUT_COLUMNS = (
    "transaction_id",
    "card_num",
    "transaction_date",
    "amount",
    "terminal_city",
)


def rank_anomalies(operations_df: DataFrame) -> DataFrame:
    """Add per-feature anomaly scores, a total `score` and a 1-based `unusual_rank` to city-enriched operations."""
    staged_df = stage(
        operations_df.selectExpr(*OUTPUT_COLUMNS), STAGING_CODEC
    ).selectExpr("*", LOCATION_FEATURE)
    profiles_df = build_card_profiles(staged_df.selectExpr("*", *BEHAVIOUR_FEATURES))
    # Reduce shuffle size by leaving out columns that can be recomputed after the join.
    projected_df = staged_df.selectExpr(
        "* EXCEPT (terminal_city)", "terminal_city IS NOT NULL AS has_city"
    )
    joined_df = skew_join(
        projected_df, profiles_df, ["card_num", "place"], salt_by=["transaction_id"]
    )
    features_df = joined_df.selectExpr(
        "*", *BEHAVIOUR_FEATURES, "if(has_city, place, NULL) AS terminal_city"
    )
    weight = f"(n_card - 1 + {PRIOR_OPERATIONS})"
    mean = f"((size_sum - size) / {weight})"
    variance = f"greatest((size_squares - size * size) / {weight} - {mean} * {mean}, {MIN_VARIANCE})"
    score_exprs = {
        "amount_surprise": f"{(TAIL_DEGREES_OF_FREEDOM + 1) / 2}D * log1p(pow(size - {mean}, 2) / {variance} / {TAIL_DEGREES_OF_FREEDOM})",
        "hour_surprise": f"ln({weight} / (part_counts[int(day_part)] - 1))",
        "place_surprise": "if(place = '', 0D, ln(n_located / n_place))",
    }
    components_df = features_df.selectExpr(
        *OUTPUT_COLUMNS,
        *(f"round({sql}, 6) AS {name}" for name, sql in score_exprs.items()),
    )
    scored_df = stage(
        components_df.selectExpr("*", f"round({' + '.join(score_exprs)}, 6) AS score"),
        STAGING_CODEC,
    )
    return with_sequence_number(scored_df, "unusual_rank", ["-score", "transaction_id"])


def build_card_profiles(features_df: DataFrame) -> DataFrame:
    """Return one row per card and location, with card-level aggregates smoothed by the global prior."""
    measures = {"size_sum": "size", "size_squares": "size * size"}
    measures |= {f"part_{part}": f"int(day_part = {part})" for part in DAY_PARTS}
    locations_df = features_df.groupBy("card_num", "place").agg(
        expr("count(*) AS n_place"),
        *(expr(f"sum({sql}) AS {name}") for name, sql in measures.items()),
    )
    means_sql = ", ".join(f"nvl(sum({name}) / sum(n_place), 0)" for name in measures)
    locations_df, global_means = stage_and_measure(locations_df, f"array({means_sql})")
    smoothed_sums = {
        name: f"sum({name}) + {PRIOR_OPERATIONS * mean}D"
        for name, mean in zip(measures, global_means)
    }
    cards_df = locations_df.groupBy("card_num").agg(
        expr("sum(n_place) AS n_card"),
        expr("sum(if(place = '', 0, n_place)) AS n_located"),
        expr(f"{smoothed_sums['size_sum']} AS size_sum"),
        expr(f"{smoothed_sums['size_squares']} AS size_squares"),
        expr(
            f"array({', '.join(smoothed_sums[f'part_{part}'] for part in DAY_PARTS)}) AS part_counts"
        ),
    )
    return stage(
        skew_join(
            locations_df.select("card_num", "place", "n_place"),
            cards_df,
            ["card_num"],
            salt_by=["place"],
        )
    )
