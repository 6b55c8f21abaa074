"""Test helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cardwatch import schemas
from cardwatch.operators.skew import SLICE_ROWS_SETTING
from cardwatch.portable_sql import with_relations

OPEN_END = datetime(2999, 12, 31)

# Force the large-data code paths: disable broadcast joins and treat keys with only a few rows as skewed.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "2",
}

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def day(day_number):
    """Return the date for a day number, where day 1 is 1 March 2021."""
    return date(2021, 2, 28) + timedelta(day_number)


def make_timestamp(day_number, seconds=0):
    return datetime.combine(day(day_number), datetime.min.time()) + timedelta(
        seconds=seconds
    )


def arrow_table(columns, rows):
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns become null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def frame(spark, columns, rows):
    return spark.createDataFrame(arrow_table(columns, rows), schemas.to_ddl(columns))


def write_tables(data_dir, tables):
    """Write every input table to the directory as Parquet. Tables with no rows given are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, columns in schemas.INPUT_TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, with floats rounded."""
    if hasattr(rows, "toArrow"):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))

    def normalize(value):
        return (
            round(value, 9)
            if isinstance(value, float)
            else tuple(value) if isinstance(value, list) else value
        )

    return Counter(tuple(map(normalize, row)) for row in rows)


def run_sql(data_dir, statement):
    """Run a complete DuckDB statement over a directory of Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'").fetchall()
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def sql_rows(data_dir, query):
    return run_sql(data_dir, with_relations(query))[1]


def assert_matches(result_df, data_dir, statement):
    """Assert that the DataFrame is non-empty and has the same columns and rows as the SQL statement's result."""
    columns, expected = run_sql(data_dir, statement)
    assert expected
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def check_and_drop_id(report_df):
    """Assert that ids are positive, unique and increase with the report date, then drop the id column."""
    rows = sorted(to_multiset(report_df.select("id", "report_dt")).elements())
    ids = [row[0] for row in rows]
    report_dates = [row[1] for row in rows]
    assert len(set(ids)) == len(ids) and all(row_id > 0 for row_id in ids)
    assert report_dates == sorted(report_dates)
    return report_df.drop("id")


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def measured(spark):
    """Yield a metrics dict that is populated on exit with the block's `jobs` and `shuffled_records` counts."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = tracker.getJobIdsForGroup(job_group)
    stages = {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    metrics["jobs"] = len(jobs)
    metrics["shuffled_records"] = sum(
        store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def get_max_stage_tasks(spark, query):
    """Return the maximum task count across the stages of a finished streaming query."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    return max(
        stage.numTasks
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    )


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
