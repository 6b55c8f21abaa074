"""Build the fraud report from flagged operations, assigning event types and IDs."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, posexplode, when

from cardwatch import schemas
from cardwatch.functions.text import full_name
from cardwatch.functions.times import day_literal
from cardwatch.storage.table import Table

# Maps each rule's flag column to its event_type in the bank's report.
LABELS = {
    "blacklist": "Pass in blacklist",
    "expired_account": "Операции при недействующем договоре",
    "city_change": "Операции в разных городах",
    "amount_probe": "Попытка подбора суммы",
}
ANY_RULE = f"({' OR '.join(LABELS)})"

HIT_COLUMNS = (
    "transaction_id",
    "transaction_date AS event_dt",
    f"{full_name()} AS fio",
    "phone",
    "passport_num",
)

ID_BUCKETS = 4096
IDS_PER_DAY = 10**12


def explode_hits(flagged: DataFrame, labels: Mapping[str, str] = LABELS) -> DataFrame:
    """Explode operations to one row per triggered rule, adding `event_type` and a zero-based `hit_no`."""
    event_types = array_compact(
        array(*(when(col(flag), label) for flag, label in labels.items()))
    )
    return flagged.where(" OR ".join(labels)).select(
        "*", posexplode(event_types).alias("hit_no", "event_type")
    )


def with_report_id(hits: DataFrame) -> DataFrame:
    """Add a positive, unique, deterministic `id` that increases with the report date.

    Each day's hits are hashed into buckets, and each bucket assigns a disjoint subset of that day's IDs. This
    numbers high-volume days in parallel, and republishing one day never changes the IDs of another.
    """
    hit_columns = ", ".join(schemas.HIT_SCHEMA)
    day_base_id = f"datediff(report_dt, {day_literal(date.min)}) * {IDS_PER_DAY}L + 1"
    row_index = (
        f"row_number() OVER (PARTITION BY report_dt, _lane ORDER BY {hit_columns}) - 1L"
    )
    bucketed = hits.selectExpr(
        *schemas.HIT_SCHEMA,
        "report_dt",
        f"pmod(xxhash64({hit_columns}), {ID_BUCKETS}) AS _lane",
    )
    return bucketed.selectExpr(
        f"{day_base_id} + ({row_index}) * {ID_BUCKETS} + _lane AS id",
        *schemas.HIT_SCHEMA,
        "report_dt",
    )


def publish_report(
    report: Table, hits: DataFrame, days: Iterable[date] | None = None
) -> None:
    """Overwrite the given date partitions, or the whole report, with `hits`. Days without hits are cleared."""
    rebalanced = with_report_id(hits).hint("rebalance", "report_dt")
    if days is None:
        report.overwrite(rebalanced)
    else:
        report.overwrite_days(rebalanced, days)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two reports, returning each hit's latest values and `outcome`: added, withdrawn, changed or kept."""
    join_keys = ["transaction_id", "event_type"]
    values = "struct(event_dt, fio, phone, passport_num, report_dt)"
    outcome = """CASE
        WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'withdrawn' WHEN old <=> new THEN 'kept' ELSE 'changed'
    END AS outcome"""
    joined = before.selectExpr(*join_keys, f"{values} AS old").join(
        after.selectExpr(*join_keys, f"{values} AS new"), join_keys, "full"
    )
    return joined.selectExpr(
        *join_keys, outcome, "coalesce(new, old) AS latest"
    ).select(*join_keys, "outcome", "latest.*")
