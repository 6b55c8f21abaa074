"""History load jobs and data quality checks, each run on a directory of input tables.

Histories are returned with their validity periods formatted as strings.
"""

from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwatch import schemas
from cardwatch.functions.times import day_literal, midnight, format_time
from cardwatch.history import changes, damage, quality
from cardwatch.history.merge import (
    build_history,
    find_changes,
    live_at,
    with_text_period,
)
from cardwatch.history.snapshots import clean_snapshots
from cardwatch.history.specs import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    CORRECTED_SPECS,
    LITERAL_SPECS,
    TERMINALS,
    HistorySpec,
)
from cardwatch.history.store import HistoryStore, register_live_views
from cardwatch.operators.calendar import (
    iter_by_day,
    collect_distinct_days,
    on_days_predicate,
)
from cardwatch.plans.ad_hoc import stage_histories
from cardwatch.session import run_concurrently
from cardwatch.sources.tables import read_input
from cardwatch.storage.warehouse import Warehouse


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of all clients, with tombstones for deleted ones."""
    return _load_history(spark, data_dir, CLIENTS)


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card history, tracking the accounts each card has belonged to."""
    return _load_history(spark, data_dir, CARDS)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account history, tracking contract end dates and owners."""
    return _load_history(spark, data_dir, ACCOUNTS)


def terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the terminal history, tracking type, city and address."""
    return _load_history(spark, data_dir, TERMINALS)


def blacklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passport blacklist history. Delisting closes the version without writing a tombstone."""
    return _load_history(spark, data_dir, BLACKLIST)


def literal_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a client history that tracks only five columns and ignores changes to or from null."""
    return _load_history(spark, data_dir, LITERAL_SPECS["clients"])


def literal_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a card history that ignores changes to or from null and leaves a reinserted card's tombstone open."""
    return _load_history(spark, data_dir, LITERAL_SPECS["cards"])


def literal_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an account history that only detects a client gaining their first account or losing their last."""
    return _load_history(spark, data_dir, LITERAL_SPECS["accounts"])


def literal_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a terminal history that ignores updates and treats deletes as permanent."""
    return _load_history(spark, data_dir, LITERAL_SPECS["terminals"])


def literal_blacklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history with one row per passport ever listed, closed permanently at its first delisting."""
    return _load_history(spark, data_dir, LITERAL_SPECS["blacklist"])


def client_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that the first snapshot would apply to the stored client history."""
    for day, raw_df in iter_by_day(
        read_input(spark, data_dir, CLIENTS.source), "snapshot_date"
    ):
        stored_df = read_input(spark, data_dir, "stored_client_hist")
        return find_changes(
            stored_df, clean_snapshots(raw_df, CLIENTS), [day], CLIENTS
        ).drop("snapshot_date")
    return schemas.create_empty_df(
        spark, schemas.CLIENT_SCHEMA | {"change_type": "string"}
    )


def continued_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots incrementally into the stored client history, with one commit per day."""
    store = HistoryStore(Warehouse.temporary(spark), CLIENTS)
    store.adopt(read_input(spark, data_dir, "stored_client_hist"))
    for _, raw_df in iter_by_day(
        read_input(spark, data_dir, CLIENTS.source), "snapshot_date"
    ):
        store.load(raw_df)
    return with_text_period(store.read())


def account_history_after_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account history, then roll back its second snapshot as faulty."""
    store = HistoryStore(Warehouse.temporary(spark), ACCOUNTS)
    raw_df = read_input(spark, data_dir, ACCOUNTS.source)
    store.load(raw_df)
    for faulty_day in store.loaded_days()[1:2]:
        store.withdraw(faulty_day, raw_df)
    return with_text_period(store.read())


def live_view_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five live views once and return their contents after each day's loads."""
    warehouse = replace(Warehouse.temporary(spark), view_prefix=f"live_{uuid4().hex}")
    views = register_live_views(warehouse)
    raw_dfs = {
        entity: read_input(spark, data_dir, spec.source)
        for entity, spec in CORRECTED_SPECS.items()
    }
    schema = {
        "load_date": "date",
        "entity": "string",
        "entity_key": "string",
        "attributes": "array<string>",
    }
    output_table = warehouse.table("export/live_view_readings", schema)

    def load_and_read(spec: HistorySpec, day: date) -> DataFrame:
        HistoryStore(warehouse, spec).load(
            raw_dfs[spec.entity].where(on_days_predicate("snapshot_date", [day]))
        )
        is_timestamp = {
            name: spec.columns[name] == "timestamp_ntz" for name in spec.attributes
        }
        attrs_sql = ", ".join(
            format_time(name) if is_timestamp[name] else f"string({name})"
            for name in is_timestamp
        )
        select_exprs = [
            day_literal(day),
            f"'{spec.entity}'",
            spec.key,
            f"array({attrs_sql})",
        ]
        return spark.table(views[spec.entity]).selectExpr(*select_exprs).toDF(*schema)

    dates_df = reduce(
        DataFrame.union, (df.select("snapshot_date") for df in raw_dfs.values())
    )
    for day in collect_distinct_days(dates_df, "snapshot_date"):
        steps = [partial(load_and_read, spec, day) for spec in CORRECTED_SPECS.values()]
        output_table.append(_run_and_union(spark, steps), str(day))
    for name in views.values():
        spark.catalog.dropTempView(name)
    return output_table.read()


def never_seen_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that appear in the snapshots but not in the stored history."""
    raw_df = read_input(spark, data_dir, CARDS.source)
    stored_df = read_input(spark, data_dir, "stored_card_hist")
    return changes.find_unseen_keys(raw_df, stored_df, CARDS)


def clients_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2021, 2, 15, 12)
) -> DataFrame:
    """Return a point-in-time view of the stored client history."""
    stored_df = read_input(spark, data_dir, "stored_client_hist")
    return stored_df.where(live_at(f"TIMESTAMP_NTZ'{as_of}'")).selectExpr(
        *schemas.CLIENT_SCHEMA
    )


def damaged_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards whose stored history has overlaps or gaps, or does not have exactly one open row."""
    return damage.audit_history(read_input(spark, data_dir, "stored_card_hist"), CARDS)


def repaired_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored card history, write it to a new table and return it."""
    store = HistoryStore(Warehouse.temporary(spark), CARDS)
    store.adopt(
        damage.repair_history(read_input(spark, data_dir, "stored_card_hist"), CARDS)
    )
    return with_text_period(store.read())


def migrated_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored card history up to the first snapshot date, then load the snapshots on top of it."""
    store = HistoryStore(Warehouse.temporary(spark), CARDS)
    raw_df = read_input(spark, data_dir, CARDS.source)
    cutover = midnight(
        min(collect_distinct_days(raw_df, "snapshot_date"), default=date.max)
    )
    stored_df = read_input(spark, data_dir, "stored_card_hist").where(
        f"effective_from < {cutover}"
    )
    store.adopt(damage.repair_history(stored_df, CARDS))
    store.load(raw_df)
    return with_text_period(store.read())


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client attribute change with its date, old value and new value."""
    return changes.find_attribute_changes(
        build_history(read_input(spark, data_dir, CLIENTS.source), CLIENTS), CLIENTS
    )


def card_owner_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each card belonged to each client."""
    periods_df = changes.build_ownership_periods(
        **stage_histories(spark, data_dir, ["cards", "accounts"])
    )
    return periods_df.withColumns(
        {name: expr(format_time(name)) for name in ("owned_from", "owned_to")}
    )


def snapshot_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key column statistics for every snapshot of the five entities."""
    specs = CORRECTED_SPECS.values()
    return _run_and_union(
        spark,
        [
            partial(quality.key_check, read_input(spark, data_dir, s.source), s)
            for s in specs
        ],
    )


def unstamped_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that an incremental extract based on `update_dt` would miss."""
    specs = (CLIENTS, CARDS, ACCOUNTS)
    return _run_and_union(
        spark,
        [
            partial(quality.stamp_check, read_input(spark, data_dir, s.source), s)
            for s in specs
        ],
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot's referential integrity: find cards without an account and accounts without a client."""
    cards, accounts, clients = (
        read_input(spark, data_dir, spec.source) for spec in (CARDS, ACCOUNTS, CLIENTS)
    )
    checks = [
        partial(quality.orphans, cards, CARDS, "account", accounts, ACCOUNTS),
        partial(quality.orphans, accounts, ACCOUNTS, "client", clients, CLIENTS),
    ]
    return _run_and_union(spark, checks)


def _load_history(spark: SparkSession, data_dir: str, spec: HistorySpec) -> DataFrame:
    store = HistoryStore(Warehouse.temporary(spark), spec)
    store.load(read_input(spark, data_dir, spec.source))
    return with_text_period(store.read())


def _run_and_union(spark: SparkSession, steps: list) -> DataFrame:
    return reduce(DataFrame.unionByName, run_concurrently(spark, *steps))
