"""The default rule set: the four fraud rules, implemented as their labels describe them."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame

from cardwatch.facts.sequences import build_card_timelines
from cardwatch.history.specs import CORRECTED_SPECS, HistorySpec
from cardwatch.mart.point_in_time import (
    Histories,
    build_card_holders,
    with_city,
    with_holder,
)
from cardwatch.operators.skew import process_hot_keys_separately
from cardwatch.rules.amount_probe import mark_amount_probe
from cardwatch.rules.city_change import mark_city_change
from cardwatch.rules.report import HIT_COLUMNS, LABELS, explode_hits
from cardwatch.rules.status import mark_blacklisted, mark_expired_account


@dataclass(frozen=True)
class CorrectedRules:
    city_seconds: int = 3600
    probe_seconds: int = 1200
    probe_rejects: int = 3
    labels: Mapping[str, str] = field(default_factory=LABELS.copy)

    history_specs: ClassVar[Mapping[str, HistorySpec]] = CORRECTED_SPECS

    @property
    def looks_back(self) -> int:
        """The lookback window, in seconds, of card history needed to evaluate an operation."""
        return max(self.city_seconds, self.probe_seconds)

    def flag(self, mart: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add one boolean column per rule to a mart with `barred` periods. All rules share one shuffle and sort."""
        timelines = build_card_timelines(mark_blacklisted(mart), like)
        with_probe_flag = mark_amount_probe(
            timelines, self.probe_rejects, self.probe_seconds
        )
        return mark_expired_account(
            mark_city_change(with_probe_flag, self.city_seconds).rows
        )

    def hits_in_mart(self, mart: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Return one row per operation and triggered rule, including `business_date` and `file_date`."""
        hits = explode_hits(self.flag(mart, like), self.labels)
        return hits.selectExpr(
            *HIT_COLUMNS, "event_type", "card_num", "business_date", "file_date"
        )

    def hits(self, operations: DataFrame, histories: Histories) -> DataFrame:
        """Build the mart from the stored operations and apply `hits_in_mart`."""
        return self.hits_among(
            operations, histories["terminals"], build_card_holders(histories)
        )

    def hits_among(
        self, operations: DataFrame, terminals: DataFrame, holders: DataFrame
    ) -> DataFrame:
        """Compute `hits` from `build_card_holders` output. For non-hot keys, the join and rules share one shuffle."""
        enriched = with_city(operations, terminals)

        def evaluate_rules(card_filter: str, like: DataFrame) -> DataFrame:
            return self.hits_in_mart(
                with_holder(
                    enriched.where(card_filter), holders.where(card_filter), like
                ),
                like,
            )

        return process_hot_keys_separately(operations, ["card_num"], evaluate_rules)


DEFAULT_RULES = CorrectedRules()
