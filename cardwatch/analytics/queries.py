"""Entry points for the analytical reports, each computed from a directory of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics import cases, charges, controls, identity, misuse, verdicts
from cardwatch.facts.load import merge_deliveries
from cardwatch.history.specs import BLACKLIST, CLIENTS
from cardwatch.history.store import read_histories
from cardwatch.mart.point_in_time import DIMENSION_JOINS, mark_in_mart
from cardwatch.plans.ad_hoc import BankDataset, read_operations, stage_histories
from cardwatch.rules.corrected import DEFAULT_RULES
from cardwatch.session import run_concurrently
from cardwatch.sources.tables import read_input
from cardwatch.storage.scratch import stage
from cardwatch.storage.warehouse import Warehouse


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fraud report by day, rule and city, with subtotals."""
    return cases.summarize_daily_hits(BankDataset.load(spark, data_dir).flagged_mart())


def client_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one case file per flagged client."""
    return cases.build_case_files(BankDataset.load(spark, data_dir).flagged_mart())


def fraud_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's flagged operations into incidents, so that a burst raises a single case."""
    return cases.sessionize_incidents(BankDataset.load(spark, data_dir).flagged_mart())


def terminal_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten terminals by flagged operation count."""
    return cases.rank_riskiest_terminals(
        BankDataset.load(spark, data_dir).flagged_mart()
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day duplicate charges at a terminal, for review before the client disputes them."""
    return charges.duplicate_charges(stage(read_operations(spark, data_dir)))


def unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds in excess of a card's payments at the terminal, a sign of refund fraud against the merchant."""
    return charges.unbacked_refunds(stage(read_operations(spark, data_dir)))


def cash_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals that took a client's total across all cards above the daily cash limit."""
    return charges.cash_limit_breaches(
        BankDataset.load(spark, data_dir, DIMENSION_JOINS).mart()
    )


def suspected_takeovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose spending spiked just after a phone or passport change, to be called on their old number."""
    dataset = BankDataset.load(spark, data_dir, DIMENSION_JOINS)
    return misuse.suspected_takeovers(dataset.mart(), dataset.histories["clients"])


def pass_through_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals that cash out most of the previous 24 hours' deposits, a sign of a money mule."""
    return misuse.pass_through_withdrawals(read_operations(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily control totals that account for every received row, from extract to mart."""
    dataset = BankDataset.load(spark, data_dir, DIMENSION_JOINS)
    deliveries = read_input(spark, data_dir, "card_transactions")
    return controls.reconcile_deliveries(
        deliveries, mark_in_mart(dataset.operations, dataset.histories)
    )


def conflicting_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-sent transactions that differ from the loaded delivery, for follow-up with the sender."""
    warehouse = Warehouse.temporary(spark)
    merge_deliveries(
        warehouse, read_input(spark, data_dir, "card_transactions"), batch="all"
    )
    return controls.find_conflicting_deliveries(
        warehouse.surplus_deliveries.read(), warehouse.fact.read()
    )


def blacklist_late_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposure between a passport's blacklist entry date and the day the bank first saw the entry."""
    dataset = BankDataset.load(spark, data_dir)
    return controls.find_late_blacklist_notices(dataset.operations, dataset.histories)


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fraud rule's precision and recall against analyst verdicts."""
    dataset = BankDataset.load(spark, data_dir)
    return verdicts.compute_rule_metrics(
        dataset.flagged_mart(),
        dataset.operations,
        _read_final_verdicts(spark, data_dir),
    )


def common_point_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that several cards visited before their first confirmed fraud."""
    return verdicts.find_compromised_terminals(_load_card_visits(spark, data_dir))


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each terminal by propagating risk from cards with confirmed fraud."""
    return verdicts.propagate_risk(_load_card_visits(spark, data_dir))


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients that are transitively linked by shared passports and phones."""
    return identity.find_identity_rings(read_input(spark, data_dir, CLIENTS.source))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked client's graph distance to the nearest holder of a blacklisted passport."""
    clients, blacklist = (
        read_input(spark, data_dir, spec.source) for spec in (CLIENTS, BLACKLIST)
    )
    return identity.compute_blacklist_distance(clients, blacklist)


def _read_final_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.get_final_verdicts(read_input(spark, data_dir, "case_reviews"))


def _load_card_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.aggregate_card_visits(
        read_operations(spark, data_dir), _read_final_verdicts(spark, data_dir)
    )
