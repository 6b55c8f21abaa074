"""Alert tables refreshed incrementally from the fact table as transactions stream in.

A late-arriving operation can raise or retract an alert on another operation. After each micro-batch, results are
therefore recomputed from the stored fact table, but only for the keys and hours the batch may have affected.
If the batch makes up a large share of a day, that day is fully refreshed, which is cheaper than filtering by key.
The rules are shared with the batch pipeline, so results are independent of micro-batch boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardwatch import schemas
from cardwatch.facts.sequences import (
    IS_REJECT,
    apply_to_card_timelines,
    build_card_timelines,
)
from cardwatch.history.specs import CORRECTED_SPECS
from cardwatch.history.store import HistoryStore, read_histories
from cardwatch.mart.point_in_time import (
    HOLDER_SCHEMA,
    Histories,
    build_card_holders,
    enrich_operations,
    with_city,
)
from cardwatch.operators.bloom import filter_likely_matches
from cardwatch.operators.calendar import (
    Scope,
    near_days_predicate,
    on_days_predicate,
    expand_days_around,
)
from cardwatch.operators.timelines import Timelines
from cardwatch.rules.amount_probe import filter_attempts_near_rejects, mark_amount_probe
from cardwatch.rules.city_change import mark_city_change
from cardwatch.rules.corrected import DEFAULT_RULES, CorrectedRules
from cardwatch.rules.report import HIT_COLUMNS, explode_hits, publish_report
from cardwatch.rules.status import mark_blacklisted, mark_expired_account
from cardwatch.storage.scratch import stage
from cardwatch.storage.table import Table
from cardwatch.storage.warehouse import Warehouse

CARD_EVENT_SCHEMA = {
    "transaction_id": "string",
    "card_num": "string",
    "event_dt": "timestamp_ntz",
}

# Fully refresh a day if a batch changes at least this fraction of it, keeping the work proportional to the batch size.
FULL_DAY_REFRESH_THRESHOLD = 0.25


@dataclass(frozen=True)
class AlertTable:
    """A derived table where the row for a `key` and `time` depends only on that key's operations near that time."""

    name: str
    columns: schemas.Columns
    compute: Callable[[DataFrame], DataFrame]
    key: str
    time: str = "event_dt"
    looks_back: int = 0
    looks_ahead: int = 0

    def table(self, warehouse: Warehouse) -> Table:
        defaults = {"day": f"CAST({self.time} AS date)"}
        return warehouse.table(
            f"alerts/{self.name}", self.columns | {"day": "date"}, "day", defaults
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.table(warehouse).read().drop("day")

    def refresh(self, warehouse: Warehouse, changes_df: DataFrame) -> list[date]:
        """Recompute the alerts the changed operations may affect and return the overwritten partition dates."""
        full_days = _find_full_refresh_days(warehouse.fact, changes_df)
        scope = Scope.affected_by(
            changes_df,
            self.key,
            "transaction_date",
            self.looks_back,
            self.looks_ahead,
            full_days,
        )
        affected_days = sorted([*full_days, *scope.wanted_days])
        if affected_days:
            table = self.table(warehouse)
            is_full_day = on_days_predicate(f"CAST({self.time} AS date)", full_days)
            alerts_df = self.compute(
                self._operations(warehouse.fact, full_days, scope)
            ).selectExpr(*self.columns)
            if scope.wanted_days:
                alerts_df = stage(alerts_df)
                existing_df = table.read_days(scope.wanted_days).drop("day")
                updates_df = alerts_df.where(is_full_day).unionByName(
                    scope.wanted(alerts_df.where(f"NOT {is_full_day}"), self.time)
                )
                table.overwrite_days(
                    updates_df.unionByName(scope.unwanted(existing_df, self.time)),
                    affected_days,
                )
            else:
                table.overwrite_days(alerts_df.where(is_full_day), affected_days)
        return affected_days

    def _operations(
        self, fact_table: Table, full_days: Sequence[date], scope: Scope
    ) -> DataFrame:
        """Read the operations for `full_days`, plus the rows from other partitions that they or `scope` require.

        Full days are read in place. The other rows are staged so that multi-pass rules do not rescan their partitions.
        """
        window_bounds = (self.looks_back, self.looks_ahead)
        operations_df = fact_table.read_days(full_days)
        context_dfs = []
        is_near_full_day = near_days_predicate(
            "transaction_date", full_days, *window_bounds
        )
        if adjacent_days := set(
            expand_days_around(full_days, *window_bounds)
        ).difference(full_days):
            context_dfs.append(
                fact_table.read_days(adjacent_days).where(is_near_full_day)
            )
        if scope_days := set(scope.needed_days).difference(full_days):
            context_dfs.append(
                scope.needed(
                    fact_table.read_days(scope_days).where(f"NOT {is_near_full_day}"),
                    "transaction_date",
                )
            )
        if context_dfs:
            operations_df = operations_df.unionByName(
                stage(reduce(DataFrame.unionByName, context_dfs))
            )
        return operations_df.where(f"{self.key} IS NOT NULL")


@dataclass(frozen=True)
class CurrentReport:
    """Keeps the warehouse's current report in sync with a table of rule hits."""

    hits: AlertTable

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.current_report.read()

    def refresh(self, warehouse: Warehouse, changes_df: DataFrame) -> None:
        if affected_days := self.hits.refresh(warehouse, changes_df):
            hits_df = self.hits.table(warehouse).read_days(affected_days)
            publish_report(
                warehouse.current_report,
                hits_df.withColumnRenamed("day", "report_dt"),
                affected_days,
            )


def build_status_alerts(
    source: Histories | Warehouse, rules: CorrectedRules = DEFAULT_RULES
) -> AlertTable:
    """Build the alert table for blacklisted passports and expired contracts, evaluated per operation.

    `source` is either a static set of histories or a warehouse whose latest histories are read on each refresh.
    """
    load_lookups = _make_lookup_loader(source, "status")
    labels = {rule: rules.labels[rule] for rule in ("blacklist", "expired_account")}

    def compute_alerts(operations_df: DataFrame) -> DataFrame:
        flagged_df = mark_blacklisted(
            mark_expired_account(enrich_operations(operations_df, *load_lookups()))
        )
        return explode_hits(flagged_df, labels).selectExpr(*HIT_COLUMNS, "event_type")

    return AlertTable(
        "status", schemas.HIT_SCHEMA, compute_alerts, key="transaction_id"
    )


def build_city_change_alerts(
    terminals_df: DataFrame, rules: CorrectedRules = DEFAULT_RULES
) -> AlertTable:
    """Build the alert table for cards, including unknown ones, used in two cities within `rules.city_seconds`."""

    def detect_city_changes(timelines: Timelines) -> DataFrame:
        return mark_city_change(timelines, rules.city_seconds).rows.where("city_change")

    def compute_alerts(operations_df: DataFrame) -> DataFrame:
        hits_df = apply_to_card_timelines(
            with_city(operations_df, terminals_df),
            detect_city_changes,
            like=operations_df,
        )
        return hits_df.withColumnRenamed("transaction_date", "event_dt")

    schema = CARD_EVENT_SCHEMA | {"terminal_city": "string"}
    return AlertTable(
        "city_change",
        schema,
        compute_alerts,
        key="card_num",
        looks_back=rules.city_seconds,
    )


def build_amount_probe_alerts(rules: CorrectedRules = DEFAULT_RULES) -> AlertTable:
    """Build the alert table for amount probing on any card at any terminal, including the first attempted amount."""

    def compute_alerts(operations_df: DataFrame) -> DataFrame:
        attempts_df = filter_attempts_near_rejects(
            operations_df, rules.probe_rejects, rules.probe_seconds
        )
        flagged_timelines = mark_amount_probe(
            build_card_timelines(attempts_df), rules.probe_rejects, rules.probe_seconds
        )
        return flagged_timelines.rows.where("amount_probe").withColumnRenamed(
            "transaction_date", "event_dt"
        )

    schema = CARD_EVENT_SCHEMA | {
        "amount": "decimal(18,2)",
        "first_amount": "decimal(18,2)",
    }
    return AlertTable(
        "amount_probe",
        schema,
        compute_alerts,
        key="card_num",
        looks_back=rules.probe_seconds,
    )


def build_reject_burst_alerts(
    window_seconds: int = 3600, slide_seconds: int = 1200, min_rejects: int = 3
) -> AlertTable:
    """Build the alert table of per-terminal totals for sliding event-time windows with at least `min_rejects` rejects.

    Qualifying windows are identified from rejects alone, which avoids shuffling the operations in all other windows.
    """

    def compute_alerts(operations_df: DataFrame) -> DataFrame:
        window = F.window(
            "transaction_date", f"{window_seconds} seconds", f"{slide_seconds} seconds"
        )
        with_terminal_df = operations_df.where("terminal IS NOT NULL")
        keys = ["terminal", "period_start"]
        windowed_df = with_terminal_df.select(
            "terminal", window["start"].alias("period_start"), "oper_result", "amount"
        )
        reject_aggs = expr("count(*) AS n_rejects"), expr(
            "sum(amount) AS rejected_amount"
        )
        reject_totals_df = windowed_df.where(IS_REJECT).groupBy(*keys).agg(*reject_aggs)
        bursts_df = stage(reject_totals_df.where(f"n_rejects >= {min_rejects}"))
        candidates_df = (
            filter_likely_matches(windowed_df.select(*keys), bursts_df.select(*keys))
            if min_rejects > 0
            else windowed_df
        )
        counts_df = candidates_df.groupBy(*keys).agg(expr("count(*) AS n_operations"))
        return (
            counts_df.join(bursts_df, keys, "left")
            .fillna(0, "n_rejects")
            .where(f"n_rejects >= {min_rejects}")
        )

    schema = {
        "terminal": "string",
        "period_start": "timestamp_ntz",
        "n_operations": "bigint",
        "n_rejects": "bigint",
        "rejected_amount": "decimal(28,2)",
    }
    return AlertTable(
        "reject_bursts",
        schema,
        compute_alerts,
        "terminal",
        "period_start",
        looks_ahead=window_seconds,
    )


def current_report(
    source: Histories | Warehouse, rules: CorrectedRules = DEFAULT_RULES
) -> CurrentReport:
    """Build the full fraud report, with hits partitioned by event date. See `build_status_alerts` for `source`."""
    load_lookups = _make_lookup_loader(source, "hits")

    def compute_hits(operations_df: DataFrame) -> DataFrame:
        return rules.hits_among(operations_df, *load_lookups())

    schema = schemas.HIT_SCHEMA | {"card_num": "string"}
    return CurrentReport(
        AlertTable(
            "hits", schema, compute_hits, key="card_num", looks_back=rules.looks_back
        )
    )


def _find_full_refresh_days(fact_table: Table, changes_df: DataFrame) -> list[date]:
    change_counts = dict(changes_df.groupBy("business_date").count().collect())
    fact_counts = dict(
        fact_table.read_days(change_counts).groupBy("business_date").count().collect()
    )
    return sorted(
        day
        for day, count in change_counts.items()
        if count >= FULL_DAY_REFRESH_THRESHOLD * fact_counts.get(day, 0)
    )


def _make_lookup_loader(
    source: Histories | Warehouse, alert_name: str
) -> Callable[[], tuple[DataFrame, DataFrame]]:
    """Return a loader for the terminal and card holder lookups. Card holders are rebuilt only if a history changes."""
    if not isinstance(source, Warehouse):
        static_lookups = source["terminals"], build_card_holders(source)
        return lambda: static_lookups
    holders_table = source.table(f"alerts/{alert_name}_card_holders", HOLDER_SCHEMA)

    def load_lookups() -> tuple[DataFrame, DataFrame]:
        stores = (HistoryStore(source, spec) for spec in CORRECTED_SPECS.values())
        lineage = {
            "histories": [
                part.folder for store in stores for part in store.table.parts()
            ]
        }
        histories = read_histories(source)
        if holders_table.notes() != lineage:
            holders_table.overwrite(build_card_holders(histories), lineage)
        return histories["terminals"], holders_table.read()

    return load_lookups
