"""Rule evaluation and compromised terminal detection based on analyst verdicts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, struct

from cardwatch.operators.skew import repeated_join, skew_join
from cardwatch.rules.report import LABELS
from cardwatch.storage.scratch import stage


def get_final_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest conclusive verdict (`is_fraud` 0 or 1) for each transaction."""
    by_transaction = reviews.where("is_fraud IN (0, 1)").groupBy("transaction_id")
    return by_transaction.agg(
        expr("max_by(is_fraud, struct(reviewed_at, case_id)) AS is_fraud")
    )


def with_verdict(operations: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add `is_fraud`, null if there is no verdict. The join key is unique on both sides, so there is no skew."""
    return operations.join(verdicts, "transaction_id", "left")


def compute_rule_metrics(
    flagged: DataFrame,
    operations: DataFrame,
    verdicts: DataFrame,
    labels: Mapping[str, str] = LABELS,
) -> DataFrame:
    """Compute precision and recall per rule and overall ('any'). Fraud outside the mart counts as a false negative."""
    any_rule = " OR ".join(labels)
    hits = with_verdict(flagged.where(any_rule), verdicts).selectExpr(
        *labels, "is_fraud"
    )
    confirmed_fraud = (
        with_verdict(operations, verdicts)
        .where("is_fraud = 1")
        .selectExpr("1 AS known_fraud")
    )
    count_structs = (
        struct(
            lit(label).alias("event_type"),
            expr(f"count_if({condition}) AS n_flagged"),
            expr(f"count_if(({condition}) AND is_fraud IS NOT NULL) AS n_reviewed"),
            expr(f"count_if(({condition}) AND is_fraud = 1) AS n_confirmed"),
            expr(
                f"count(known_fraud) - count_if(({condition}) AND is_fraud = 1) AS n_missed"
            ),
        )
        for condition, label in {**labels, any_rule: "any"}.items()
    )
    totals = hits.unionByName(confirmed_fraud, allowMissingColumns=True).agg(
        array(*count_structs).alias("rules")
    )
    return totals.selectExpr("inline(rules)").selectExpr(
        "*",
        "try_divide(n_confirmed, n_reviewed) AS hit_precision",
        "try_divide(n_confirmed, n_confirmed + n_missed) AS hit_recall",
    )


def aggregate_card_visits(operations: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Stage the first visit and first fraud timestamps per card and terminal, including null terminals."""
    by_card_terminal = with_verdict(operations, verdicts).groupBy(
        "card_num", "terminal"
    )
    first_fraud = expr("min(if(is_fraud = 1, transaction_date, NULL)) AS first_fraud")
    return stage(
        by_card_terminal.agg(expr("min(transaction_date) AS first_visit"), first_fraud)
    )


def find_compromised_terminals(visits: DataFrame, min_victims: int = 2) -> DataFrame:
    """Find terminals that several cards visited before their first confirmed fraud, a sign of card skimming."""
    victims = (
        visits.where("first_fraud IS NOT NULL")
        .groupBy("card_num")
        .agg(expr("min(first_fraud) AS fraud_time"))
    )
    joined = skew_join(
        visits.where("terminal IS NOT NULL"),
        victims,
        ["card_num"],
        "left",
        salt_by=["terminal"],
    )
    terminal_counts = joined.groupBy("terminal").agg(
        expr("count(*) AS n_cards"),
        expr("count_if(first_visit < fraud_time) AS n_victims"),
    )
    return terminal_counts.where(f"n_victims >= {min_victims}").selectExpr(
        "*", "n_victims / n_cards AS victim_share"
    )


def propagate_risk(
    visits: DataFrame, iterations: int = 10, seed_weight: float = 0.15
) -> DataFrame:
    """Propagate risk scores from cards with confirmed fraud across the bipartite card-terminal graph.

    Each iteration sets a terminal's risk to the mean of its cards, then a card's risk to a weighted average of its
    seed and the mean of its terminals. Each side's scores are staged, so the plan stays one join deep and the join
    can tell whether they are small enough to broadcast. If not, the edges are partitioned once per join key.
    """
    seeds = visits.groupBy("card_num").agg(
        expr("double(count(first_fraud) > 0) AS seed")
    )
    terminal_visits = visits.where("terminal IS NOT NULL").select(
        "card_num", "terminal"
    )
    edges = stage(skew_join(terminal_visits, seeds, ["card_num"], salt_by=["terminal"]))
    card_risk_expr = expr(
        f"{seed_weight}D * max(seed) + (1 - {seed_weight}D) * avg(risk) AS card_risk"
    )

    def compute_terminal_risks(scored_edges: DataFrame) -> DataFrame:
        return scored_edges.groupBy("terminal").agg(
            expr("count(*) AS n_cards"), expr("avg(card_risk) AS risk")
        )

    terminal_risks = stage(
        compute_terminal_risks(edges.withColumnRenamed("seed", "card_risk"))
    )
    with (
        repeated_join(edges, "terminal", salt_by=["card_num"]) as join_on_terminal,
        repeated_join(edges, "card_num", salt_by=["terminal"]) as join_on_card,
    ):
        for _ in range(iterations - 1):
            card_risks = stage(
                join_on_terminal(terminal_risks).groupBy("card_num").agg(card_risk_expr)
            )
            terminal_risks = stage(compute_terminal_risks(join_on_card(card_risks)))
    return terminal_risks
