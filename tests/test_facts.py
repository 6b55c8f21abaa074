"""Tests for loading transactions. All rows are synthetic."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import arrow_udf

from cardwatch import schemas
from cardwatch.facts.cleaning import invalid_deliveries, clean_deliveries
from cardwatch.facts.corrections import merge_corrections, read_corrected
from cardwatch.facts.load import read_batch_changes, read_by_file_date, merge_deliveries
from cardwatch.facts.primary_key import (
    append_clean_files,
    guarded_table,
    refused_files_table,
    reload_latest_day,
)
from cardwatch.facts.queries import export_ledger
from cardwatch.portable_sql import build_relation_query
from cardwatch.sources.tables import read_input
from tests.support import (
    assert_matches,
    make_timestamp,
    to_multiset,
    day,
    frame,
    measured,
    settings,
)


def make_delivery(
    txn_id, amount="1", arrived=1, business_day=1, file="a", card="0000 0001"
):
    return (
        txn_id,
        str(make_timestamp(business_day)),
        amount,
        card,
        "PAYMENT",
        "SUCCESS",
        "",
        file,
        day(arrived),
    )


def deliveries(spark, *rows):
    return frame(spark, schemas.DELIVERY_SCHEMA, rows)


def count_accounted_rows(warehouse):
    duplicate_count = (
        warehouse.surplus_deliveries.read().selectExpr("sum(n_rows)").first()[0]
    )
    return (
        warehouse.fact.read().count()
        + warehouse.invalid_deliveries.read().count()
        + duplicate_count
    )


def test_parsing_preserves_leading_zeros_and_cents(spark):
    row = clean_deliveries(deliveries(spark, make_delivery("007", "-1046,4"))).first()
    assert (row.transaction_id, row.amount, row.amount_text) == (
        "007",
        Decimal("-1046.40"),
        "-1046.4",
    )
    assert (row.card_num, row.terminal, row.transaction_date) == (
        "00000001",
        None,
        make_timestamp(1),
    )


def test_reports_first_matching_rejection_reason(spark):
    rows = [
        make_delivery("", "nan"),
        make_delivery("1", "nan", card=" "),
        make_delivery("2", card=" "),
        make_delivery("3"),
    ]
    reasons_df = invalid_deliveries(deliveries(spark, *rows)).select(
        "transaction_id", "reason"
    )
    assert to_multiset(reasons_df) == to_multiset(
        [("", "missing_id"), ("1", "bad_amount"), ("2", "missing_card")]
    )


def test_merge_is_independent_of_batch_order_and_row_counts_reconcile(
    spark, messy, warehouse, at_any_size
):
    raw_df = read_input(spark, messy, "card_transactions")
    for bucket in (2, 0, 1, 1):
        merge_deliveries(
            warehouse,
            raw_df.where(f"pmod(hash(file_name), 3) = {bucket}"),
            batch=str(bucket),
        )
    assert_matches(warehouse.fact.read(), messy, build_relation_query("operations"))
    assert_matches(
        warehouse.invalid_deliveries.read(),
        messy,
        build_relation_query("invalid_deliveries"),
    )
    assert count_accounted_rows(warehouse) == raw_df.count()

    merge_deliveries(warehouse, raw_df.where("pmod(hash(file_name), 3) = 2"), batch="2")
    merge_deliveries(warehouse, raw_df, batch="everything again")
    assert_matches(warehouse.fact.read(), messy, build_relation_query("operations"))
    assert count_accounted_rows(warehouse) == raw_df.count()


def test_invalid_rows_are_not_deduplicated_and_never_replace_valid_rows(
    spark, warehouse, at_any_size
):
    merge_deliveries(
        warehouse,
        deliveries(spark, make_delivery("1", "5", arrived=3, file="later")),
        "later",
    )
    invalid_rows = [
        make_delivery("1", "nan"),
        make_delivery("2", "nan"),
        make_delivery("3", "nan"),
        *[make_delivery(None)] * 40,
    ]
    merge_deliveries(
        warehouse,
        deliveries(spark, *invalid_rows, make_delivery("2", "6", arrived=2)),
        "earlier",
    )
    assert to_multiset(
        warehouse.fact.read().select("transaction_id", "amount")
    ) == to_multiset([("1", 5), ("2", 6)])
    assert to_multiset(
        warehouse.invalid_deliveries.read().drop("reason")
    ) == to_multiset(invalid_rows)
    assert warehouse.surplus_deliveries.read().isEmpty()


def with_read_count(batch):
    """Return the instrumented batch and an accumulator that counts the `amount` values read from it."""
    read_count = batch.sparkSession.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(amounts: pa.Array) -> pa.Array:
        read_count.add(len(amounts))
        return amounts

    return batch.withColumn("amount", count_reads("amount")), read_count


def test_load_parses_each_row_once(spark, warehouse):
    batch_df, read_count = with_read_count(
        deliveries(
            spark, make_delivery("1"), make_delivery("1"), make_delivery("2", "nan")
        )
    )
    merge_deliveries(warehouse, batch_df, "one")
    assert read_count.value == count_accounted_rows(warehouse) == 3


def test_corrections_parse_each_row_once_and_keep_invalid_duplicates(spark, warehouse):
    invalid_rows = [
        make_delivery("1", "nan"),
        make_delivery("1", "nan"),
        make_delivery(None),
    ]
    batch_df, read_count = with_read_count(
        deliveries(
            spark, make_delivery("1", "7"), make_delivery("1", "5"), *invalid_rows
        )
    )
    merge_corrections(warehouse, batch_df)
    assert read_count.value == 5
    assert to_multiset(
        read_corrected(warehouse).select("transaction_id", "amount")
    ) == to_multiset([("1", 5)])
    assert to_multiset(
        warehouse.invalid_deliveries.read().drop("reason")
    ) == to_multiset(invalid_rows)


def test_daily_load_after_backfill_creates_no_duplicates(spark, messy, warehouse):
    raw_df = read_input(spark, messy, "card_transactions")
    merge_deliveries(warehouse, raw_df, batch="backfill")
    last_day_df = raw_df.where(f"file_date = '{day(4)}'").union(
        deliveries(spark, make_delivery("new", arrived=4, file="new"))
    )
    merge_deliveries(warehouse, last_day_df, batch=str(day(4)))
    assert count_accounted_rows(warehouse) == raw_df.count() + 1


def test_load_shuffles_batch_but_not_stored_ids(spark, warehouse):
    sql_literals = [f"'{value}'" for value in make_delivery("")[1:-1]]
    stored_df = (
        spark.range(50_000)
        .selectExpr("string(id)", *sql_literals, f"DATE'{day(1)}'")
        .toDF(*schemas.DELIVERY_SCHEMA)
    )
    merge_deliveries(warehouse, stored_df, "months ago")
    batch_df = deliveries(
        spark,
        *(make_delivery(f"{n}x", arrived=200) for n in range(99)),
        make_delivery("777", "5", arrived=200),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        merge_deliveries(warehouse, batch_df, "today")
    assert 100 <= metrics["shuffled_records"] < 1000
    assert to_multiset(
        warehouse.surplus_deliveries.read().select("transaction_id", "amount")
    ) == to_multiset([("777", 5)])


def test_earlier_delivery_replaces_stored_row_idempotently(spark, warehouse):
    merge_deliveries(
        warehouse,
        deliveries(spark, make_delivery("1", "5", 3, 2), make_delivery("2", "6", 3, 2)),
        "late",
    )
    for _ in range(2):
        merge_deliveries(
            warehouse, deliveries(spark, make_delivery("1", "9", 1, 1)), "early"
        )
        assert to_multiset(
            warehouse.fact.read().select("transaction_id", "amount")
        ) == to_multiset([("1", 9), ("2", 6)])
        assert to_multiset(
            read_batch_changes(warehouse, "early").select("business_date")
        ) == to_multiset([(day(1),), (day(2),)])
    assert to_multiset(
        read_by_file_date(warehouse, day(3)).select("transaction_id")
    ) == to_multiset([("2",)])


def test_correction_updates_business_date_and_is_counted_once(spark, warehouse):
    merge_corrections(
        warehouse, deliveries(spark, make_delivery("1", "5"), make_delivery("2", "6"))
    )
    for _ in range(2):
        merge_corrections(
            warehouse,
            deliveries(
                spark, make_delivery("1", "9", 3, 2), make_delivery("2", "bad", 3)
            ),
        )
    columns = [
        "transaction_id",
        "amount",
        "business_date",
        "last_file_date",
        "n_deliveries",
    ]
    corrected_df = read_corrected(warehouse).select(*columns)
    assert to_multiset(corrected_df) == to_multiset(
        [("1", 9, day(2), day(3), 2), ("2", 6, day(1), day(1), 1)]
    )
    assert warehouse.invalid_deliveries.read().count() == 1


def test_primary_key_violation_rejects_entire_file(spark, warehouse):
    accepted_rows = [
        make_delivery("7", file="clean"),
        make_delivery("007", "bad", file="clean"),
    ]
    rejected_rows = [
        make_delivery("7", file="twice"),
        make_delivery("7", file="twice"),
        make_delivery("8", file="twice"),
    ]
    violations_df = append_clean_files(
        warehouse,
        deliveries(
            spark, *accepted_rows, *rejected_rows, make_delivery("", file="blank")
        ),
        "one",
    )
    assert to_multiset(violations_df) == to_multiset(
        [("twice", "7", "repeated", 2), ("blank", None, "missing", 1)]
    )
    assert to_multiset(guarded_table(warehouse).read()) == to_multiset(accepted_rows)


def test_reload_keeps_only_latest_day_and_records_rejected_files(spark, warehouse):
    reload_latest_day(warehouse, deliveries(spark, make_delivery("1")), "first")
    second_day_rows = [make_delivery("2", arrived=2, file=name) for name in "bc"] + [
        make_delivery("3", "nan", 2, file="d")
    ]
    fact_df = reload_latest_day(
        warehouse, deliveries(spark, *second_day_rows), "second"
    )
    assert to_multiset(
        fact_df.select("transaction_id", "amount", "card_num")
    ) == to_multiset([("3", "nan", "0000 0001")])
    assert to_multiset(refused_files_table(warehouse).read()) == to_multiset(
        [("b", day(2)), ("c", day(2))]
    )


def test_ledger_files_are_ordered_by_sequence_number(spark, small_tables):
    ledger_df = export_ledger(spark, small_tables)
    files = sorted(Path(uri.removeprefix("file://")) for uri in ledger_df.inputFiles())
    sequence_numbers = [
        seq_no
        for file in files
        for seq_no in pq.ParquetFile(file).read()["seq_no"].to_pylist()
    ]
    assert len(files) > 1 and sequence_numbers == list(range(1, ledger_df.count() + 1))
