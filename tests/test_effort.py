"""Tests that jobs skip unnecessary work or run work concurrently. All rows are synthetic."""

from unittest.mock import patch

import pytest

from cardwatch import schemas
from cardwatch.history import merge
from cardwatch.history.specs import CARDS
from cardwatch.operators import bloom
from cardwatch.operators.calendar import Scope, near_days_predicate
from cardwatch.storage.scratch import stage
from tests.support import (
    OPEN_END,
    make_timestamp,
    to_multiset,
    day,
    get_executed_plan,
    frame,
)


def test_bloom_filter_hashes_join_key_once_per_side(spark, as_if_large):
    df = stage(spark.range(1000).selectExpr("string(id) AS name"))
    with patch.object(bloom, "stage", lambda x: x):
        filtered_df = bloom.apply_bloom_filter(df, stage(df.where("name = '7'")))
    assert to_multiset(filtered_df) == to_multiset([("7",)])
    assert get_executed_plan(filtered_df).count("xxhash64(name") == 2


@pytest.mark.parametrize("days", [[day(2)], [day(2), day(3)]])
def test_unchanged_keys_are_not_replayed(spark, days):
    stored = {
        "same": "A",
        "same_null": None,
        "moved": "A",
        "emptied": "A",
        "gone": None,
    }
    incoming = {
        "same": "A",
        "same_null": None,
        "moved": "B",
        "emptied": None,
        "added": None,
    }
    history_df = frame(
        spark,
        CARDS.columns | schemas.VERSION_SCHEMA,
        [(*card, make_timestamp(1), OPEN_END, 0) for card in stored.items()],
    )
    rows = [
        (*card, snapshot_date) for card in incoming.items() for snapshot_date in days
    ]
    guarded_sql = f"if(card_num LIKE 'same%', raise_error('replayed'), {merge._replay_sql(CARDS, days)})"
    with patch.object(merge, "_replay_sql", return_value=guarded_sql):
        changes_df = merge.find_changes(
            history_df,
            frame(spark, CARDS.columns | schemas.SNAPSHOT_DATE_SCHEMA, rows),
            days,
            CARDS,
        )
    assert to_multiset(changes_df) == to_multiset(
        [
            ("moved", "B", day(2), "changed"),
            ("emptied", None, day(2), "changed"),
            ("gone", None, day(2), "deleted"),
            ("added", None, day(2), "new"),
        ]
    )


def test_events_affecting_only_excluded_days_are_not_expanded(spark):
    event_times = {
        "early": make_timestamp(1, 599),
        "inner 1": make_timestamp(1, 600),
        "inner 2": make_timestamp(2),
        "inner 3": make_timestamp(3, -61),
        "late": make_timestamp(3, -60),
    }
    events_df = stage(
        frame(spark, {"name": "string", "time": "timestamp_ntz"}, event_times.items())
    )
    guarded_df = events_df.selectExpr(
        "if(name LIKE 'inner%', raise_error('expanded'), name) AS name", "time"
    )
    keyed_df = guarded_df.selectExpr("coalesce(name, '') AS name", "time")
    scope = Scope.affected_by(
        keyed_df, "name", "time", 60, 600, except_on=[day(1), day(2)]
    )
    assert scope.wanted_days == [day(0), day(3)]
    assert to_multiset(scope.cells.where("_wanted").select("name")) == to_multiset(
        [("early",), ("late",)]
    )


def test_near_days_predicate_is_pushed_down_to_scan(spark):
    in_range = [
        make_timestamp(1, -60),
        make_timestamp(2),
        make_timestamp(3, 599),
        make_timestamp(5, -60),
        make_timestamp(6, 599),
    ]
    out_of_range = [
        make_timestamp(1, -61),
        make_timestamp(3, 600),
        make_timestamp(5, -61),
    ]
    timestamps_df = stage(
        frame(spark, {"time": "timestamp_ntz"}, zip(in_range + out_of_range))
    )
    result_df = timestamps_df.where(
        near_days_predicate("time", [day(5), day(1), day(2)], 60, 600)
    )
    assert to_multiset(result_df) == to_multiset(zip(in_range))
    assert "GreaterThanOrEqual(time" in get_executed_plan(result_df)
    assert timestamps_df.where(near_days_predicate("time", [], 60, 600)).isEmpty()
