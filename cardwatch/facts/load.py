"""Merge batches of deliveries into the fact table.

The fact table always holds the earliest delivery of every transaction seen so far. The merge is
idempotent and independent of batch size and order, so the daily job and the streaming jobs share it.
Existing IDs are scanned regardless of age, but only those redelivered in the batch are shuffled.
"""

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from cardwatch.facts.cleaning import BUSINESS_DATE, DELIVERY_ORDER, classify_deliveries
from cardwatch.operators.bloom import filter_likely_matches, bloom_semi_join
from cardwatch.operators.duplicates import mark_min_per_key, restore_copies
from cardwatch.operators.skew import get_min_slice_rows, skew_join
from cardwatch.schemas import DELIVERY_SCHEMA, to_ddl, create_empty_df
from cardwatch.session import run_concurrently
from cardwatch.storage.scratch import stage
from cardwatch.storage.table import Part, Table
from cardwatch.storage.warehouse import Warehouse

FILE_COLUMNS = ["file_date", "file_name"]

# Displaced rows are stored in the surplus table under the batch name "<new batch> displaces <old batch>".
DISPLACEMENT_SEPARATOR = " displaces "

# Up to this many days, writing one file per task and day is cheaper than an extra shuffle.
MAX_UNCLUSTERED_DAYS = 4

EXCLUSION_REASON = """CASE
    WHEN rejected IS NOT NULL THEN 'invalid'
    WHEN is_least THEN NULL
    WHEN is_new THEN 'repeated'
    ELSE 'displaced'
END"""


class Span(NamedTuple):
    """A batch's min/max transaction IDs and delivery dates, stored as fact table metadata for data skipping."""

    first_id: str
    last_id: str
    first_day: str
    last_day: str

    def may_share_ids(self, other: "Span") -> bool:
        return self.first_id <= other.last_id and other.first_id <= self.last_id

    def may_share_days(self, other: "Span") -> bool:
        return self.first_day <= other.last_day and other.first_day <= self.last_day


UNBOUNDED_SPAN = Span("", chr(0x10FFFF), str(date.min), str(date.max))


def merge_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, batch: str, whole_files: bool = True
) -> None:
    """Load raw rows, routing each to the fact, invalid or surplus table.

    Rerunning with the same `batch` name overwrites that batch in all three tables. Files already loaded by
    another batch with the same date and name are skipped. Set `whole_files` to False to disable this check
    when a file's rows may be split across batches.
    """
    manifest_parts, span, row_count = _write_file_manifest(warehouse, deliveries, batch)
    spans = warehouse.fact.notes()
    overlapping_batches = {
        name
        for name in spans
        if name != batch and span.may_share_days(Span(*spans[name]))
    }
    if whole_files and overlapping_batches:
        loaded_files = (
            warehouse.delivered_files.read_batches(overlapping_batches)
            .select(*FILE_COLUMNS)
            .distinct()
        )
        deliveries = stage(
            skew_join(
                deliveries,
                loaded_files,
                FILE_COLUMNS,
                "left_anti",
                salt_by=deliveries.columns,
            )
        )
        manifest_parts, span, row_count = _write_file_manifest(
            warehouse, deliveries, batch
        )
    warehouse.delivered_files.publish(
        manifest_parts, replacing=lambda part: part.batch == batch
    )
    _merge_rows(warehouse, deliveries, batch, span, row_count)


def read_by_file_date(warehouse: Warehouse, day: date) -> DataFrame:
    """Read the fact rows with the given `file_date`."""
    return warehouse.fact.scan(_get_parts_by_file_date(warehouse.fact, day)).where(
        f"file_date = '{day}'"
    )


def get_business_dates(warehouse: Warehouse, day: date) -> list[date]:
    """Return a superset of the business dates for the given `file_date`, using metadata only."""
    return sorted(
        {
            date.fromisoformat(part.day)
            for part in _get_parts_by_file_date(warehouse.fact, day)
        }
    )


def read_batch_changes(warehouse: Warehouse, batch: str) -> DataFrame:
    """Read the rows that a batch inserted into the fact table and the rows it displaced."""
    inserted = warehouse.fact.read_batch(batch)
    surplus = warehouse.surplus_deliveries
    displaced = surplus.scan(
        part
        for part in surplus.parts()
        if part.batch.startswith(batch + DISPLACEMENT_SEPARATOR)
    )
    return inserted.unionByName(displaced.selectExpr(*inserted.columns))


def locate_transactions(
    table: Table, parts: set[Part], transactions: DataFrame
) -> tuple[set[Part], DataFrame]:
    """Return the parts containing any of the transactions, and the matching IDs. Reads only the ID column."""
    if not parts:
        return set(), create_empty_df(table.spark, {"transaction_id": "string"})
    id_locations = table.scan_with_folder(parts).select("transaction_id", "folder")
    matches = stage(bloom_semi_join(id_locations, transactions, "transaction_id"))
    folders = {row.folder for row in matches.select("folder").distinct().collect()}
    return {part for part in parts if part.folder in folders}, matches.select(
        "transaction_id"
    )


def _write_file_manifest(
    warehouse: Warehouse, deliveries: DataFrame, batch: str
) -> tuple[list[Part], Span, int]:
    """Write the batch's file manifest and compute its span and row count in one pass over three columns."""
    id_expr = "nullif(transaction_id, '')"
    observation = Observation()
    file_aggregates = [
        "count(*) AS n_rows",
        f"min({id_expr}) AS first_id",
        f"max({id_expr}) AS last_id",
    ]
    bounds = zip(
        ["min(first_id)", "max(last_id)", "min(file_date)", "max(file_date)"],
        Span._fields,
    )
    manifest = deliveries.groupBy(*FILE_COLUMNS).agg(*map(expr, file_aggregates))
    metric_exprs = [
        *(f"nvl(string({bound}), '') AS {name}" for bound, name in bounds),
        "nvl(sum(n_rows), 0) AS size",
    ]
    manifest_parts = warehouse.delivered_files.write(
        manifest.observe(observation, *map(expr, metric_exprs)), batch
    )
    metrics = observation.get
    return manifest_parts, Span(*map(metrics.get, Span._fields)), metrics["size"]


def _merge_rows(
    warehouse: Warehouse, deliveries: DataFrame, batch: str, span: Span, row_count: int
) -> None:
    """Write the deduplicated on-time rows in one pass, then route the few late, duplicate and invalid rows."""
    fact = warehouse.fact
    surplus = warehouse.surplus_deliveries
    invalid = warehouse.invalid_deliveries
    stored_spans = {
        part: part_span
        for part, part_span in _get_stored_spans(fact).items()
        if part.batch != batch
    }
    overlapping_parts = {
        part
        for part, part_span in stored_spans.items()
        if part_span.may_share_ids(span)
    }
    replaceable_parts = {
        part
        for part in overlapping_parts
        if stored_spans[part].last_day >= span.first_day
    }

    # A small batch cannot contain hot keys, so skip sampling it.
    sample_source = (
        deliveries
        if row_count > get_min_slice_rows(warehouse.spark)
        else create_empty_df(warehouse.spark, DELIVERY_SCHEMA)
    )
    resolved = _resolve_duplicates(
        _build_merge_candidates(
            deliveries,
            fact,
            replaceable_parts,
            earlier=overlapping_parts - replaceable_parts,
        ),
        sample_source,
    )
    fact_with_reasons = replace(
        fact,
        columns=surplus.columns | {"rejected": f"struct<{to_ddl(invalid.columns)}>"},
    )
    on_time_parts, remaining = fact_with_reasons.write_dated(
        _cluster_by_day(resolved, span), batch
    )
    remaining = remaining.withColumn("business_date", expr(BUSINESS_DATE))
    rejected = remaining.where("reason = 'invalid'").select("rejected.*", "n_rows")
    late_parts, (stale_parts, rewritten_parts), duplicate_parts, _ = run_concurrently(
        warehouse.spark,
        lambda: fact.write(
            remaining.where("reason IS NULL").hint("rebalance", "business_date"), batch
        ),
        lambda: _remove_displaced(
            warehouse, replaceable_parts, remaining.where("reason = 'displaced'"), batch
        ),
        lambda: surplus.write(remaining.where("reason = 'repeated'"), batch),
        lambda: invalid.append(restore_copies(rejected), batch),
    )
    # Rows that other batches previously displaced from this one are now included in its own duplicates.
    surplus.publish(
        duplicate_parts,
        replacing=lambda part: part.batch.rpartition(DISPLACEMENT_SEPARATOR)[2]
        == batch,
    )
    fact.publish(
        [*on_time_parts, *late_parts, *rewritten_parts],
        lambda part: part.batch == batch or part in stale_parts,
        {batch: span},
    )


def _cluster_by_day(df: DataFrame, span: Span) -> DataFrame:
    """Rebalance a batch that spans many days by business date, to avoid writing one file per task and day."""
    if span.first_day == span.last_day:
        return df
    n_days = (
        date.fromisoformat(span.last_day) - date.fromisoformat(span.first_day)
    ).days + 1
    return (
        df if n_days <= MAX_UNCLUSTERED_DAYS else df.hint("rebalance", "business_date")
    )


def _build_merge_candidates(
    deliveries: DataFrame, fact: Table, replaceable_parts: set[Part], earlier: set[Part]
) -> DataFrame:
    """Union the incoming rows (`is_new`) with existing fact rows that share their transaction IDs.

    Rows in `earlier` predate the whole batch and take precedence by date, so their other columns are not read.
    Bloom filter false positives have no incoming duplicate and are left unchanged.
    """
    incoming = classify_deliveries(deliveries).selectExpr("*", "true AS is_new")
    if not replaceable_parts and not earlier:
        return incoming
    earlier_dates = fact.scan(earlier).select("transaction_id", "file_date")
    existing = (
        fact.scan(replaceable_parts)
        .select("transaction_id", *DELIVERY_ORDER)
        .unionByName(earlier_dates, True)
    )
    likely_matches = filter_likely_matches(
        existing, deliveries.select("transaction_id")
    ).selectExpr("*", "false AS is_new")
    return incoming.unionByName(likely_matches, allowMissingColumns=True)


def _resolve_duplicates(candidates: DataFrame, sample_source: DataFrame) -> DataFrame:
    """Return the rows to insert, plus duplicate and invalid rows tagged with a `reason`. Ties keep the existing row.

    Only on-time inserts get a business date, since outlier dates would make every task write many small files.
    """
    marked = mark_min_per_key(
        candidates, ["transaction_id"], [*DELIVERY_ORDER, "is_new"], like=sample_source
    )
    is_on_time = f"datediff(file_date, {BUSINESS_DATE}) IN (0, 1)"
    return marked.where("is_new OR NOT is_least").selectExpr(
        "*",
        f"if(is_least AND {is_on_time}, {BUSINESS_DATE}, NULL) AS business_date",
        f"{EXCLUSION_REASON} AS reason",
    )


def _remove_displaced(
    warehouse: Warehouse, replaceable_parts: set[Part], displaced: DataFrame, batch: str
) -> tuple[set[Part], list[Part]]:
    """Move displaced rows to surplus. Return the stale parts and their rewrites, which keep their batch names."""
    if not replaceable_parts or displaced.isEmpty():
        return set(), []
    (stale_parts, _), rewritten_parts = (
        locate_transactions(warehouse.fact, replaceable_parts, displaced),
        [],
    )
    for old_batch in sorted({part.batch for part in stale_parts}):
        existing = warehouse.fact.scan(
            part for part in stale_parts if part.batch == old_batch
        )
        displaced_ids = bloom_semi_join(
            existing.select("transaction_id"), displaced, "transaction_id"
        )
        warehouse.surplus_deliveries.append(
            displaced.join(displaced_ids, "transaction_id"),
            f"{batch}{DISPLACEMENT_SEPARATOR}{old_batch}",
        )
        rewritten_parts += warehouse.fact.write(
            existing.join(displaced, "transaction_id", "left_anti"), old_batch
        )
    return stale_parts, rewritten_parts


def _get_stored_spans(fact: Table) -> dict[Part, Span]:
    batch_spans = fact.notes()
    return {
        part: Span(*batch_spans.get(part.batch, UNBOUNDED_SPAN))
        for part in fact.parts()
    }


def _get_parts_by_file_date(fact: Table, day: date) -> list[Part]:
    return [
        part
        for part, span in _get_stored_spans(fact).items()
        if span.first_day <= str(day) <= span.last_day
    ]
