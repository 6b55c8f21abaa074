"""Test skew-aware operators against brute-force results, with and without hot-key splitting."""

from collections import Counter, defaultdict
from random import Random

import pytest

from cardwatch.operators.bands import RollingAggregate, with_rolling_aggregates
from cardwatch.operators.duplicates import (
    get_min_per_key,
    mark_min_per_key,
    restore_copies,
)
from cardwatch.operators.ranges import with_sequence_number
from cardwatch.operators.skew import SLICE_ROWS_SETTING, find_hot_keys, skew_join
from cardwatch.operators.timelines import FrameEnd, Timelines
from tests.support import (
    make_timestamp,
    to_multiset,
    get_executed_plan,
    frame,
    settings,
)

EVENT_SCHEMA = {
    "key": "string",
    "time": "timestamp_ntz",
    "id": "int",
    "value": "bigint",
}


def generate_events(keys=("hot", "hot", "hot", "warm", "a", "b", "", None), count=240):
    """Generate events where about a third share a timestamp, so slice boundaries fall between tied rows."""
    rng = Random(3)
    seconds = [*[40] * 5, 0, 1, 19, 20, 39, 41, 60, 100, 101, 160]
    values = [None, -7, 0, 5, 5, 9, *range(100, 110)]
    return [
        (
            rng.choice(keys),
            make_timestamp(1, rng.choice(seconds)),
            n,
            rng.choice(values),
        )
        for n in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    return groups.values()


def non_null_values(rows):
    return [row[3] for row in rows if row[3] is not None]


@pytest.fixture
def skewed(spark):
    """Yield a 60,000-row DataFrame where a third of the rows share the same key and time."""
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", SLICE_ROWS_SETTING: "1000"},
    ):
        yield spark.range(60_000).selectExpr(
            "id", "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS time"
        )


def test_timeline_windows_match_sequential_computation(spark, at_any_size):
    timelines = (
        Timelines.of(
            frame(spark, EVENT_SCHEMA, generate_events()), ["key"], ["time", "id"]
        )
        .with_lags("previous", ["id"], 3)
        .with_lead("next_value", "value")
        .with_earlier_sums(total="value")
        .with_running_max(FrameEnd.PREVIOUS_ROW, before="value")
        .with_running_max(FrameEnd.SAME_TIME, with_peers="id + value")
    )
    expected = [
        (
            row[2],
            *(
                rows[index - offset][2] if index >= offset else None
                for offset in (1, 3)
            ),
            rows[index + 1][3] if index + 1 < len(rows) else None,
            sum(non_null_values(rows[:index])),
            max(non_null_values(rows[:index]), default=None),
            max(
                (
                    other[2] + other[3]
                    for other in rows
                    if other[1] <= row[1] and other[3] is not None
                ),
                default=None,
            ),
        )
        for rows in group_by_key(generate_events())
        for index, row in enumerate(rows)
    ]
    columns = [
        "id",
        "previous_1.id AS one",
        "previous_3.id AS three",
        "next_value",
        "total",
        "before",
        "with_peers",
    ]
    assert to_multiset(timelines.rows.selectExpr(*columns)) == to_multiset(expected)


def test_lags_span_short_or_empty_slices(spark, as_if_large):
    events_df = frame(spark, EVENT_SCHEMA, generate_events())
    timelines = Timelines.of(
        events_df.where("id % 13 = 0"), ["key"], ["time", "id"], like=events_df
    ).with_lags("previous", ["id"], 3)
    groups = group_by_key(row for row in generate_events() if row[2] % 13 == 0)
    expected = [
        (row[2], rows[n - 3][2] if n > 2 else None)
        for rows in groups
        for n, row in enumerate(rows)
    ]
    assert timelines.is_sliced
    assert to_multiset(
        timelines.rows.selectExpr("id", "previous_3.id AS three")
    ) == to_multiset(expected)


def test_hot_key_is_split_into_balanced_slices(skewed):
    slice_sizes_df = (
        Timelines.of(skewed, ["key"], ["time", "id"])
        .frame.groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.selectExpr("max(count)").first()[0] < 2500


def test_find_hot_keys_ignores_low_frequency_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"]).slices) == 1
    assert find_hot_keys(skewed, ["id"]) is None


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids_df = skew_join(
            skewed, lookup_df, ["key"], salt_by=["id"]
        ).selectExpr("spark_partition_id()")
        partition_sizes = to_multiset(partition_ids_df).values()
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_lookup_is_broadcast_only_within_threshold(spark):
    df = spark.range(100).selectExpr("id AS key")
    lookup_df = spark.range(1000).selectExpr("id AS key")
    assert "BroadcastHashJoin" in get_executed_plan(
        skew_join(df, lookup_df, ["key"], "left", salt_by=["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_executed_plan(
            skew_join(df, lookup_df, ["key"], "left", salt_by=["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    events_df = frame(spark, EVENT_SCHEMA, generate_events())
    lookup_df = frame(
        spark,
        {"key": "string", "least": "bigint"},
        [("hot", 0), ("hot", 100), ("a", 5), (None, 0)],
    )
    expected_df = events_df.join(
        lookup_df,
        [events_df.key == lookup_df.key, events_df.value >= lookup_df.least],
        how,
    ).drop(lookup_df.key)
    assert to_multiset(
        skew_join(
            events_df, lookup_df, ["key"], how, salt_by=["id"], where="value >= least"
        )
    ) == to_multiset(expected_df)


def test_rolling_aggregates_match_brute_force(spark, at_any_size):
    rows = generate_events(keys=["hot", "hot", "warm", *"abcdef"], count=90) + [
        ("alone", make_timestamp(1), 99, 1)
    ]
    aggregates = {
        "total": RollingAggregate("sum", "value", 60),
        "top": RollingAggregate("max", "value", 60),
        "recent": RollingAggregate("max", "value", 20),
    }

    def get_window_values(row, seconds):
        window_rows = (
            other
            for other in rows
            if other[0] == row[0]
            and 0 <= (row[1] - other[1]).total_seconds() <= seconds
        )
        return non_null_values(other for other in window_rows if other is not row)

    expected = [
        (
            *r,
            sum(get_window_values(r, 60)),
            max(get_window_values(r, 60), default=None),
            max(get_window_values(r, 20), default=None),
        )
        for r in rows
    ]
    assert to_multiset(
        with_rolling_aggregates(
            frame(spark, EVENT_SCHEMA, rows), "key", "time", aggregates
        )
    ) == to_multiset(expected)


def test_rolling_window_durations_must_divide_longest_duration(spark):
    with pytest.raises(ValueError, match="divide the longest"):
        with_rolling_aggregates(
            frame(spark, EVENT_SCHEMA, []),
            "key",
            "time",
            {
                "a": RollingAggregate("sum", "1", 60),
                "b": RollingAggregate("sum", "1", 7),
            },
        )


def test_min_per_key_marks_one_row_and_preserves_duplicate_counts(spark, at_any_size):
    rows = [
        ("hot", None),
        *[("hot", 2)] * 20,
        *[("hot", 3)] * 5,
        ("a", None),
        ("a", None),
        (None, 1),
        (None, 4),
    ]
    df = frame(spark, {"key": "string", "value": "bigint"}, rows)
    row_counts = Counter()
    for key, value, is_min, n_rows in to_multiset(
        mark_min_per_key(df, ["key"], ["value"])
    ).elements():
        row_counts[key, value, is_min] += n_rows
    min_rows = [("hot", 2), ("a", None), (None, 1)]
    remaining_rows = (to_multiset(rows) - to_multiset(min_rows)).elements()
    assert row_counts == to_multiset((*row, True) for row in min_rows) + to_multiset(
        (*row, False) for row in remaining_rows
    )
    assert to_multiset(get_min_per_key(df, ["key"], ["value"])) == to_multiset(min_rows)


@pytest.mark.parametrize("count", [0, 1, 5, 2000])
def test_sequence_numbers_are_gapless_and_partitions_are_in_order(spark, count):
    rows = generate_events(count=count)
    numbered_df = with_sequence_number(
        frame(spark, EVENT_SCHEMA, rows).repartition(5), "place", ["time", "-id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1], -row[2]))
    assert [(row.place, row.id) for row in numbered_df.collect()] == [
        (n, row[2]) for n, row in enumerate(sorted_rows, 1)
    ]


def test_restore_copies_handles_chunk_boundaries(spark):
    counts = [("one", 1), ("a run", 4), ("one more", 5), (None, 11)]
    restored_df = restore_copies(
        spark.createDataFrame(counts, "key string, n_rows bigint"), copies_per_run=4
    )
    assert to_multiset(restored_df) == {(key,): count for key, count in counts}
