"""Tests for maintaining SCD Type 2 history tables. All rows are synthetic."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch import schemas
from cardwatch.history.damage import audit_history, repair_history
from cardwatch.history.merge import build_history
from cardwatch.history.queries import continued_client_history
from cardwatch.history.specs import ACCOUNTS, BLACKLIST, CARDS, LITERAL_SPECS
from cardwatch.history.store import HistoryStore, register_live_views
from cardwatch.operators.calendar import iter_by_day
from cardwatch.sources.tables import read_input
from cardwatch.storage.table import Table
from tests.messy_bank import generate_messy_tables
from tests.support import OPEN_END, make_timestamp, to_multiset, day, frame

CARD_SNAPSHOT_SCHEMA = schemas.CARD_SCHEMA | schemas.SNAPSHOT_DATE_SCHEMA


def make_card_snapshots(spark, *rows):
    return frame(
        spark,
        CARD_SNAPSHOT_SCHEMA,
        [(card, account, day(day_number)) for card, account, day_number in rows],
    )


def test_card_update_delete_and_reinsert_do_not_affect_other_card(spark):
    other_card_rows = [("2", "A", day_number) for day_number in range(1, 6)]
    raw_df = make_card_snapshots(
        spark,
        ("0 1", "A", 1),
        ("01 ", "A", 2),
        ("01", None, 3),
        ("01", "B", 5),
        *other_card_rows,
    )
    assert to_multiset(build_history(raw_df, CARDS)) == to_multiset(
        [
            ("2", "A", make_timestamp(1), OPEN_END, 0),
            ("01", "A", make_timestamp(1), make_timestamp(3, -1), 0),
            ("01", None, make_timestamp(3), make_timestamp(4, -1), 0),
            ("01", None, make_timestamp(4), make_timestamp(5, -1), 1),
            ("01", "B", make_timestamp(5), OPEN_END, 0),
        ]
    )
    assert to_multiset(
        build_history(raw_df, LITERAL_SPECS["cards"]).where("card_num = '01'")
    ) == to_multiset(
        [
            ("01", "A", make_timestamp(1), make_timestamp(4, -86), 0),
            ("01", "A", make_timestamp(4), OPEN_END, 1),
            ("01", "B", make_timestamp(5), OPEN_END, 0),
        ]
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.sampled_from("123456"), st.sampled_from(["A", "B", None])),
        min_size=3,
        max_size=8,
    )
)
def test_point_in_time_view_matches_each_snapshot(spark, snapshots):
    rows = [
        (*entry, n)
        for n, snapshot in enumerate(snapshots)
        for entry in [*snapshot.items(), (None, "keyless")]
    ]
    history = list(
        to_multiset(build_history(make_card_snapshots(spark, *rows), CARDS)).elements()
    )
    for day_number, snapshot in enumerate(snapshots):
        for as_of in (make_timestamp(day_number), make_timestamp(day_number + 1, -1)):
            active_rows = [
                row[:2] for row in history if row[2] <= as_of <= row[3] and not row[4]
            ]
            assert to_multiset(active_rows) == to_multiset(snapshot.items())
    assert sorted(row[0] for row in history if row[3] == OPEN_END) == sorted(
        set().union(*snapshots)
    )


@pytest.mark.parametrize(
    "spec", [ACCOUNTS, BLACKLIST, *LITERAL_SPECS.values()], ids=lambda spec: spec.entity
)
def test_incremental_load_matches_full_build_and_supports_time_travel(
    spark, messy, warehouse, spec
):
    raw_df = read_input(spark, messy, spec.source)
    store = HistoryStore(warehouse, spec)
    for _, snapshot_df in iter_by_day(raw_df, "snapshot_date"):
        store.load(snapshot_df)
    store.load(raw_df)
    assert to_multiset(store.read()) == to_multiset(build_history(raw_df, spec))
    assert to_multiset(store.as_loaded_on(day(2))) == to_multiset(
        build_history(raw_df.where(f"snapshot_date <= '{day(2)}'"), spec)
    )


def test_load_quarantines_missing_and_duplicate_keys_and_registers_live_view(
    spark, warehouse
):
    store = HistoryStore(warehouse, CARDS)
    store.load(
        make_card_snapshots(
            spark,
            ("1", None, 1),
            ("1", "B", 1),
            (" ", "A", 1),
            ("2", "A", 1),
            ("1", "C", 2),
        )
    )
    assert to_multiset(
        store.set_aside.read().select("card_num", "account", "reason")
    ) == to_multiset([("1", None, "surplus"), (None, "A", "keyless")])
    assert to_multiset(spark.table("live_cards")) == to_multiset([("1", "C")])


def test_live_view_reflects_snapshot_loads_and_withdrawals(spark, warehouse):
    raw_df = make_card_snapshots(spark, ("1", "A", 1), ("1", "B", 2))
    store = HistoryStore(warehouse, CARDS)
    view_name = register_live_views(warehouse)["cards"]
    assert spark.table(view_name).isEmpty()
    for (_, snapshot_df), account in zip(iter_by_day(raw_df, "snapshot_date"), "AB"):
        store.load(snapshot_df)
        assert to_multiset(spark.table(view_name)) == to_multiset([("1", account)])
    store.withdraw(day(2), raw_df)
    assert to_multiset(spark.table(view_name)) == to_multiset([("1", "A")])


@pytest.mark.parametrize("spec", [ACCOUNTS, BLACKLIST], ids=lambda spec: spec.entity)
def test_loads_out_of_order_snapshots(spark, messy, warehouse, spec):
    raw_df = read_input(spark, messy, spec.source)
    store = HistoryStore(warehouse, spec)
    for day_number in (4, 1, 3, 2):
        store.load(raw_df.where(f"snapshot_date = '{day(day_number)}'"))
    assert to_multiset(store.read()) == to_multiset(build_history(raw_df, spec))


def test_backfilling_lossy_history_requires_reloading_later_snapshots(spark, warehouse):
    raw_df = make_card_snapshots(spark, ("1", "A", 1), ("1", None, 2), ("1", "B", 3))
    spec = LITERAL_SPECS["cards"]
    store = HistoryStore(warehouse, spec)
    store.load(raw_df.where(f"snapshot_date > '{day(1)}'"))
    with pytest.raises(ValueError, match="load them again together"):
        store.load(raw_df)
    store.load(raw_df, again=True)
    assert to_multiset(store.read()) == to_multiset(build_history(raw_df, spec))


def test_unchanged_snapshot_does_not_rewrite_data(spark, warehouse):
    store = HistoryStore(warehouse, CARDS)
    store.load(make_card_snapshots(spark, ("1", "A", 1)))
    parts = store.table.parts()
    store.load(make_card_snapshots(spark, ("1", "A", 2)))
    assert (store.table.parts(), store.loaded_days()) == (parts, [day(1), day(2)])


def test_old_partitions_are_not_rewritten_and_literal_spec_ignores_relisted_passport(
    spark, warehouse
):
    columns = schemas.BLACKLIST_ENTRY_SCHEMA | schemas.SNAPSHOT_DATE_SCHEMA
    passports_by_day = {1: ["P", "Q"], 2: ["Q"], 70: ["P", "Q"]}
    for spec, expected_versions in ((BLACKLIST, 2), (LITERAL_SPECS["blacklist"], 1)):
        store = HistoryStore(
            type(warehouse)(spark, warehouse.path(str(expected_versions))), spec
        )
        for day_number, passports in passports_by_day.items():
            march_parts = [
                part for part in store.table.parts() if part.day == "2021-03-01"
            ]
            store.load(
                frame(
                    spark,
                    columns,
                    [(None, passport, day(day_number)) for passport in passports],
                )
            )
        assert store.read().where("passport_num = 'P'").count() == expected_versions
        assert spec is not BLACKLIST or march_parts[0] in store.table.parts()


def test_failed_snapshot_withdrawal_leaves_history_unchanged(
    spark, warehouse, monkeypatch
):
    raw_df = make_card_snapshots(spark, ("1", "A", 1), ("1", "B", 2), ("1", "B", 3))
    store = HistoryStore(warehouse, CARDS)
    store.load(raw_df)
    original_rows = to_multiset(store.read())
    with pytest.raises(ValueError, match="is loaded"):
        store.withdraw(day(9), raw_df)
    with pytest.raises(ValueError, match="cannot replay"):
        store.withdraw(day(2), raw_df.limit(0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "publish", lambda *args: 1 / 0)
        store.withdraw(day(2), raw_df)
    assert to_multiset(store.read()) == original_rows

    store.withdraw(day(2), raw_df)
    store.load(raw_df)
    assert to_multiset(store.read()) == to_multiset(
        [
            ("1", "A", make_timestamp(1), make_timestamp(3, -1), 0),
            ("1", "B", make_timestamp(3), OPEN_END, 0),
        ]
    )
    store.load(make_card_snapshots(spark, ("1", "corrected", 2)), again=True)
    assert [
        row.account for row in store.read().orderBy("effective_from").collect()
    ] == ["A", "corrected", "B"]


def test_history_repair_passes_audit_and_is_idempotent(spark, messy):
    repaired_df = repair_history(read_input(spark, messy, "stored_card_hist"), CARDS)
    assert audit_history(repaired_df, CARDS).isEmpty()
    assert to_multiset(repair_history(repaired_df, CARDS)) == to_multiset(repaired_df)


def extend_expected_history(history, snapshots):
    def nullify_empty_strings(values):
        return tuple(None if value == "" else value for value in values)

    def nulls_last_key(values):
        return [(value is None, value or "") for value in nullify_empty_strings(values)]

    for snapshot_date in sorted({row[-1] for row in snapshots}):
        load_time = datetime.combine(snapshot_date, datetime.min.time())
        snapshot_rows = [
            row for row in snapshots if row[0] and row[-1] == snapshot_date
        ]
        current_rows = [
            row
            for row in history
            if row[0] and not row[10] and row[8] <= load_time <= row[9]
        ]
        snapshot_rows.sort(key=lambda row: nulls_last_key(row[1:8]), reverse=True)
        current_rows.sort(
            key=lambda row: (load_time - row[8], nulls_last_key(row[1:8])), reverse=True
        )
        incoming, current = (
            {row[0]: nullify_empty_strings(row[1:8]) for row in rows}
            for rows in (snapshot_rows, current_rows)
        )
        changed_keys = {
            key for key in incoming | current if incoming.get(key) != current.get(key)
        }
        closed_at = load_time - timedelta(seconds=1)
        history = [
            (
                (*row[:9], closed_at, row[10])
                if row[0] in changed_keys and row[9] >= load_time
                else row
            )
            for row in history
        ]
        history += [
            (
                key,
                *(current | incoming)[key],
                load_time,
                OPEN_END,
                int(key not in incoming),
            )
            for key in changed_keys
        ]
    return [(*row[:8], str(row[8]), str(row[9]), row[10]) for row in history]


def test_extending_corrupt_history_matches_reference_implementation(
    spark, messy, at_any_size
):
    tables = generate_messy_tables()
    expected = extend_expected_history(
        tables["stored_client_hist"], tables["client_snapshots"]
    )
    assert to_multiset(continued_client_history(spark, messy)) == to_multiset(expected)
