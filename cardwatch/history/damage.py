"""Audit and repair inconsistencies in history tables maintained by other jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwatch import schemas
from cardwatch.functions.times import OPEN_END
from cardwatch.history.snapshots import normalize
from cardwatch.history.specs import LITERAL_GAP_SECONDS, HistorySpec
from cardwatch.operators.duplicates import get_min_per_key
from cardwatch.operators.timelines import FrameEnd, Timelines


def audit_history(
    history: DataFrame, spec: HistorySpec, max_gap_seconds: int = LITERAL_GAP_SECONDS
) -> DataFrame:
    """Return the keys with overlapping versions, gaps over `max_gap_seconds`, or not exactly one open version.

    Each row's start is compared with the maximum `effective_to` of the key's preceding rows. Rows with the
    same period are grouped first, and the duplicates are also compared with that period's own end.
    """
    versions = _normalize_keyed_rows(history, spec)
    periods = versions.groupBy(spec.key, "effective_from", "effective_to").count()
    timelines = Timelines.of(
        periods, [spec.key], ["effective_from", "effective_to"], like=versions
    )
    with_max_end = timelines.with_running_max(
        FrameEnd.PREVIOUS_ROW, covered_to="effective_to"
    ).rows

    def count_matching_starts(condition_template: str) -> str:
        first_condition = condition_template.format(end="covered_to")
        duplicate_condition = condition_template.format(
            end="greatest(covered_to, effective_to)"
        )
        return f"sum(if(effective_from {first_condition}, 1, 0) + if(effective_from {duplicate_condition}, count - 1, 0))"

    totals = with_max_end.groupBy(spec.key).agg(
        expr("sum(count) AS n_rows"),
        expr(f"sum(if(effective_to = {OPEN_END}, count, 0)) AS n_open"),
        expr(count_matching_starts("<= {end}")).alias("n_overlaps"),
        expr(
            count_matching_starts(f"> {{end}} + INTERVAL {max_gap_seconds} SECONDS")
        ).alias("n_gaps"),
    )
    return totals.where("n_overlaps > 0 OR n_gaps > 0 OR n_open <> 1")


def repair_history(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Rebuild validity periods from `effective_from` alone, removing gaps, overlaps and redundant versions."""
    versions = _normalize_keyed_rows(history, spec)
    state_columns = ["deleted_flg", *spec.attributes]
    deduplicated = get_min_per_key(
        versions, [spec.key, "effective_from"], state_columns
    )
    with_previous = Timelines.of(
        deduplicated, [spec.key], ["effective_from"], like=versions
    ).with_lags("previous", state_columns, 1)
    changes = with_previous.where(
        f"previous_1 IS DISTINCT FROM struct({', '.join(state_columns)})"
    )
    return changes.with_lead("next_from", "effective_from").rows.selectExpr(
        *spec.columns,
        "effective_from",
        f"nvl(next_from - INTERVAL {spec.gap_seconds} SECONDS, {OPEN_END}) AS effective_to",
        "deleted_flg",
    )


def _normalize_keyed_rows(history: DataFrame, spec: HistorySpec) -> DataFrame:
    return normalize(history, spec, *schemas.VERSION_SCHEMA).where(
        f"{spec.key} IS NOT NULL"
    )
