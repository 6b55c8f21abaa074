"""Persist an entity's SCD Type 2 history as a warehouse table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from cardwatch import schemas
from cardwatch.functions.times import OPEN_END, day_array
from cardwatch.history.merge import (
    first_history,
    live_at,
    merge_snapshots,
    roll_back_history,
)
from cardwatch.history.snapshots import clean_snapshots, classify_snapshot_rows
from cardwatch.history.specs import CORRECTED_SPECS, HistorySpec
from cardwatch.operators.calendar import collect_distinct_days, on_days_predicate
from cardwatch.operators.intervals import valid_on_days_predicate
from cardwatch.storage.table import Table
from cardwatch.storage.warehouse import Warehouse

HISTORY_DEFAULTS = {
    "effective_to": OPEN_END,
    "deleted_flg": "0",
    "end_month": "trunc(CAST(effective_to AS date), 'month')",
}


@dataclass(frozen=True)
class HistoryStore:
    """A history table, partitioned by version end month so that loads can skip older partitions."""

    warehouse: Warehouse
    spec: HistorySpec

    @cached_property
    def table(self) -> Table:
        schema = self.spec.columns | schemas.VERSION_SCHEMA | {"end_month": "date"}
        return self.warehouse.table(
            f"history/{self.spec.entity}", schema, "end_month", HISTORY_DEFAULTS
        )

    @property
    def set_aside(self) -> Table:
        """The quarantine table for snapshot rows with a null or duplicate key."""
        audit_columns = {"reason": "string", "n_rows": "bigint", "set_aside_on": "date"}
        schema = self.spec.columns | schemas.SNAPSHOT_DATE_SCHEMA | audit_columns
        return self.warehouse.table(
            f"quarantine/{self.spec.entity}", schema, "set_aside_on"
        )

    def loaded_days(self) -> list[date]:
        return self._noted("loaded_days")

    def partial_days(self) -> list[date]:
        """Return the loaded days whose snapshot was incomplete and therefore applied no deletes."""
        return self._noted("partial_days")

    def settled_days(self) -> list[date]:
        """Return the days already processed, whether loaded or withdrawn."""
        return self._noted("loaded_days", "withdrawn_days")

    def read(self) -> DataFrame:
        return self.table.read().drop("end_month")

    def as_loaded_on(
        self, day: date, valid_on: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the history as of the load for `day`, optionally only versions valid on a date in `valid_on`.

        With `valid_on`, partitions for months before its earliest date are pruned before file listing.
        """
        loaded_days, parts, predicate = self.loaded_days(), self.table.parts(), "true"
        if valid_on is not None:
            history_start = (
                loaded_days[0]
                if loaded_days and not self.table.notes().get("adopted")
                else date.min
            )
            valid_on = [d for d in valid_on if d >= history_start]
            first_month = min([day, *valid_on]).replace(day=1)
            parts, predicate = [
                part for part in parts if part.day >= str(first_month)
            ], valid_on_days_predicate(valid_on)
        history_df = self.table.scan(parts).drop("end_month")
        later_days = [d for d in loaded_days if d > day]
        return (
            roll_back_history(history_df, later_days[0], self.spec)
            if later_days
            else history_df
        ).where(predicate)

    def live(self) -> DataFrame:
        """Return the current, non-deleted records. Scans only the partition of open rows."""
        is_open = f"end_month = trunc(CAST({OPEN_END} AS date), 'month') AND effective_to = {OPEN_END}"
        return (
            self.table.read()
            .where(f"{is_open} AND deleted_flg = 0")
            .selectExpr(*self.spec.columns)
        )

    def register_live_view(self) -> str:
        """Register `live` as the temp view <view_prefix>_<entity> and return its name. Every write refreshes it."""
        view_name = f"{self.warehouse.view_prefix}_{self.spec.entity}"
        self.live().createOrReplaceTempView(view_name)
        return view_name

    def adopt(self, history_df: DataFrame) -> None:
        """Bootstrap the table from a copy of an external history. Writes nothing if the table already exists."""
        if not self.table.exists():
            self.table.overwrite(history_df, notes={"adopted": True})
        self.register_live_view()

    def load(
        self,
        raw_df: DataFrame,
        partial_days: Collection[date] = (),
        again: bool = False,
    ) -> None:
        """Atomically merge the snapshots in `raw_df`. Snapshots for `partial_days` apply no deletes.

        Days already loaded or withdrawn are skipped, unless `again` is set to reload them as corrections.
        A late-arriving snapshot is merged in date order, and the snapshots after it are replayed.
        """
        pending_df = (
            raw_df
            if again
            else raw_df.where(
                f"NOT {on_days_predicate('snapshot_date', self.settled_days())}"
            )
        )
        snapshots_df, days = self._screen(pending_df)
        if not days:
            self.table.create_if_missing()
            self.register_live_view()
            return
        replay_days = [
            day for day in self.loaded_days() if day > days[0] and day not in days
        ]
        if replay_days:
            snapshots_df = snapshots_df.unionByName(
                self._past_snapshots(replay_days), allowMissingColumns=True
            )
        all_partial_days = (set(self.partial_days()) - set(days)) | (
            set(partial_days) & set(days)
        )
        self._merge_from(
            days[0], snapshots_df, sorted(days + replay_days), all_partial_days
        )

    def withdraw(self, day: date, raw_df: DataFrame) -> None:
        """Roll back a loaded day and replay the later days from `raw_df` in a single commit."""
        loaded_days = self.loaded_days()
        if day not in loaded_days:
            raise ValueError(f"no {self.spec.entity} snapshot of {day} is loaded")
        replay_days = loaded_days[loaded_days.index(day) + 1 :]
        if missing_days := set(replay_days) - set(
            collect_distinct_days(raw_df, "snapshot_date")
        ):
            raise ValueError(
                f"cannot replay without the {self.spec.entity} snapshot of {min(missing_days)}"
            )
        snapshots_df = clean_snapshots(
            raw_df.where(on_days_predicate("snapshot_date", replay_days)), self.spec
        )
        self._merge_from(
            day, snapshots_df, replay_days, set(self.partial_days()) - {day}
        )

    def _noted(self, *keys: str) -> list[date]:
        metadata = self.table.notes()
        return sorted(
            date.fromisoformat(day) for key in keys for day in metadata.get(key, [])
        )

    def _past_snapshots(self, days: Sequence[date]) -> DataFrame:
        """Reconstruct the cleaned snapshots of loaded days from the rows live on each. Requires a lossless history."""
        is_lossless = (
            self.spec.tracked is None
            and self.spec.nulls_differ
            and self.spec.keys_return
        )
        if not is_lossless or self.spec.group or set(days) & set(self.partial_days()):
            raise ValueError(
                f"the {self.spec.entity} history does not show the snapshots from {days[0]} on in full; "
                "load them again together with the earlier one"
            )
        daily_df = self.as_loaded_on(days[-1], days).selectExpr(
            "*", f"explode({day_array(days)}) AS snapshot_date"
        )
        return daily_df.where(live_at("CAST(snapshot_date AS timestamp_ntz)")).select(
            *self.spec.columns, "snapshot_date"
        )

    def _screen(self, raw_df: DataFrame) -> tuple[DataFrame, list[date]]:
        """In one pass, quarantine rows with null or duplicate keys and return the valid rows and snapshot dates."""
        quarantine = self.set_aside
        observation = Observation()
        classified_df = classify_snapshot_rows(raw_df, self.spec).observe(
            observation, expr("collect_set(snapshot_date) AS days")
        )
        dated_df = classified_df.selectExpr(
            "*", "if(reason IS NULL, NULL, snapshot_date) AS set_aside_on"
        )
        quarantine_parts, valid_df = quarantine.write_dated(dated_df)
        days = sorted(observation.get["days"])
        if days:
            quarantine.publish(
                quarantine_parts,
                replacing=lambda part: date.fromisoformat(part.day) in days,
            )
        return valid_df, days

    def _merge_from(
        self,
        start: date,
        snapshots_df: DataFrame,
        days: Sequence[date],
        partial_days: set[date],
    ) -> None:
        """Merge the snapshots, replacing all loads dated `start` or later."""
        table = self.table
        loaded_days = self.loaded_days()
        prior_days = [day for day in loaded_days if day < start]
        first_month = (start - timedelta(days=1)).replace(day=1)
        # Older partitions are only needed when previously deleted keys must be blocked from reinsertion.
        affected_parts = {
            part
            for part in table.parts()
            if part.day >= str(first_month) or not self.spec.keys_return
        }
        stored_df = table.scan(affected_parts).drop("end_month")
        history_df = (
            stored_df
            if prior_days == loaded_days
            else roll_back_history(stored_df, start, self.spec)
        )
        merge_fn = (
            partial(merge_snapshots, history_df) if affected_parts else first_history
        )
        merged_df = merge_fn(
            snapshots_df, days, replace(self.spec, partial_days=frozenset(partial_days))
        )
        new_parts, stale_parts = (
            ([], set())
            if merged_df is stored_df
            else (table.write(merged_df), affected_parts)
        )
        active_days = {*prior_days, *days}
        metadata = {
            "loaded_days": active_days,
            "partial_days": partial_days,
            "withdrawn_days": set(self.settled_days()) - active_days,
        }
        table.publish(
            new_parts,
            lambda part: part in stale_parts,
            {key: sorted(map(str, metadata[key])) for key in metadata},
        )
        self.register_live_view()


def read_histories(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the five stored histories, keyed by entity."""
    return {
        entity: HistoryStore(warehouse, spec).read()
        for entity, spec in CORRECTED_SPECS.items()
    }


def register_live_views(warehouse: Warehouse) -> dict[str, str]:
    """Register the five live views and return their names by entity. Loads in this session refresh them."""
    return {
        entity: HistoryStore(warehouse, spec).register_live_view()
        for entity, spec in CORRECTED_SPECS.items()
    }
