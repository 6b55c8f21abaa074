"""Test warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from cardwatch.storage import scratch
from cardwatch.storage.folders import Folder
from tests.support import to_multiset, day, get_executed_plan, frame

COLUMNS = {"name": "string", "size": "int", "day": "date"}


@pytest.fixture
def table(warehouse):
    return warehouse.table("things", COLUMNS, "day", {"size": "7"})


def rows(spark, *name_day_pairs):
    return frame(
        spark,
        {"name": "string", "day": "date"},
        [(name, day(day_number)) for name, day_number in name_day_pairs],
    )


def names(df):
    return sorted(row.name for row in df.collect())


def test_missing_table_reads_as_empty_and_can_be_created(table):
    assert (
        not table.exists()
        and table.read().dtypes == list(COLUMNS.items())
        and table.read().isEmpty()
    )
    table.create_if_missing()
    assert table.exists()


def test_omitted_columns_use_default_values(spark, table):
    table.overwrite(rows(spark, ("a", 1)))
    table.create_if_missing()
    assert to_multiset(table.read()) == to_multiset([("a", 7, day(1))])


def test_append_with_existing_batch_id_replaces_batch(spark, table):
    table.append(rows(spark, ("a", 1), ("b", 2)), "first")
    table.append(rows(spark, ("c", 1)), "second")
    table.append(rows(spark, ("a", 1)), "first")
    assert names(table.read()) == ["a", "c"]
    assert names(table.read_batch("second")) == ["c"]


def test_overwrite_days_clears_target_partitions_without_new_rows(spark, table):
    table.overwrite(rows(spark, ("a", 1), ("b", 2), ("c", 3)))
    table.overwrite_days(rows(spark, ("d", 1)), [day(1), day(2)])
    assert names(table.read()) == ["c", "d"]
    assert names(table.read_days([day(2), day(3)])) == ["c"]


def test_self_overwrite_preserves_snapshot_isolation(spark, table):
    table.overwrite(rows(spark, ("a", 1)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("upper(name) AS name", "day"))
    assert (names(snapshot_df), names(table.read())) == (["a"], ["A"])


def test_failed_and_uncommitted_writes_are_not_visible(spark, table):
    table.overwrite(rows(spark, ("a", 1)))
    (uncommitted_write,) = table.write(rows(spark, ("b", 1)))
    failing_df = spark.range(50).selectExpr(
        "if(id = 49, raise_error('lost'), 'c') AS name", "DATE'2021-03-01' AS day"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.overwrite(failing_df)
    assert names(table.read()) == ["a"]
    assert table.unused_folders() == [f"{table.path}/{uncommitted_write.folder}"]


def test_date_filter_prunes_partitions(spark, table):
    table.overwrite(rows(spark, ("a", 1), ("b", 2)))
    assert "PartitionFilters: [isnotnull(day" in get_executed_plan(
        table.read().where("day = DATE'2021-03-02'")
    )


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "первый")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.names() == ["note"] and folder.read_text("note") == "первый"


def test_create_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()


def make_stub_session(master, checkpoint_dir):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=spark_context
    )


def test_scratch_uses_configured_folder_and_has_no_local_fallback_on_cluster():
    assert (
        scratch.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(scratch.get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(make_stub_session("yarn", None))
