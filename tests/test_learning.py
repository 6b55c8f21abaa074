"""Tests for model accuracy on held-out data and for model invariants. Handwritten rows are synthetic."""

import math
from decimal import Decimal

import numpy as np
import pytest

from cardwatch import schemas
from cardwatch.facts.sequences import build_card_timelines
from cardwatch.learning import fraud_score, queries, unusual
from cardwatch.plans.ad_hoc import BankDataset
from tests.messy_bank import generate_messy_tables
from tests.support import make_timestamp, to_multiset, frame, sql_rows, write_tables

CARD_USAGE_SQL = """
    SELECT card_num, ln(count(*)), avg(ln(1 + abs(amount::DOUBLE))),
        count(*) FILTER (oper_result = 'REJECT') / count(*), count(*) FILTER (hour(transaction_date) < 6) / count(*)
    FROM operations GROUP BY card_num"""


def area_under_curve(scores, labels):
    positive_scores, negative_scores = (
        np.array(
            [scores[txn_id] for txn_id, label in labels.items() if label == target]
        )
        for target in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def load_fraud_labels(data_dir, start_date="0001-01-01"):
    predicate = f"is_fraud IS NOT NULL AND business_date >= '{start_date}'"
    return dict(
        sql_rows(
            data_dir,
            f"SELECT transaction_id, is_fraud FROM judged_operations WHERE {predicate}",
        )
    )


def test_fraud_scores_meet_auc_threshold_on_test_split(spark, medium_tables):
    rows = queries.fraud_scores(spark, medium_tables).collect()
    test_labels = load_fraud_labels(medium_tables, "2021-03-06")
    assert len(rows) == sql_rows(medium_tables, "SELECT count(*) FROM operations")[0][0]
    assert {
        row.transaction_id for row in rows if row.data_split == "test"
    } == test_labels.keys()
    assert {
        row.transaction_id for row in rows if row.data_split != "unlabelled"
    } == load_fraud_labels(medium_tables).keys()
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        area_under_curve({row.transaction_id: row.score for row in rows}, test_labels)
        >= 0.85
    )


def test_held_out_labels_do_not_leak_into_scores(spark, messy, tmp_path):
    test_start_date = make_timestamp(4).date()
    tables = generate_messy_tables()
    test_labels = load_fraud_labels(messy, test_start_date)
    tables["case_reviews"] += [
        (1000 + n, txn_id, make_timestamp(9), 1 - label)
        for n, (txn_id, label) in enumerate(test_labels.items())
    ]
    scores = to_multiset(queries.fraud_scores(spark, messy, test_start_date))
    assert test_labels and len({row[2] for row in scores}) > 1
    assert (
        to_multiset(
            queries.fraud_scores(spark, write_tables(tmp_path, tables), test_start_date)
        )
        == scores
    )


def test_features_do_not_leak_future_data(spark, messy, at_any_size):
    operations_df = BankDataset.load(spark, messy, ["terminals"]).with_city("left")
    early_df = operations_df.where(
        f"struct(transaction_date, transaction_id) <= struct(TIMESTAMP_NTZ'{make_timestamp(3)}', '5')"
    )
    early_features = to_multiset(
        fraud_score.build_features(build_card_timelines(early_df))
    )
    assert len(early_features) > 100 and early_features < to_multiset(
        fraud_score.build_features(build_card_timelines(operations_df))
    )
    assert all(math.isfinite(value) for row in early_features for value in row[2:])


def test_segments_form_compact_clusters(spark, medium_tables):
    cards_pdf = (
        queries.card_segments(spark, medium_tables).toPandas().sort_values("card_num")
    )
    expected = sorted(sql_rows(medium_tables, CARD_USAGE_SQL))
    features = cards_pdf.iloc[:, 1:5].to_numpy()
    segments = cards_pdf["segment"].to_numpy()
    assert list(cards_pdf["card_num"]) == [row[0] for row in expected]
    assert features == pytest.approx(np.array([row[1:] for row in expected]))
    assert set(segments) == set(range(5))
    scaled_features = (features - features.mean(0)) / features.std(0)
    squared_distances = np.stack(
        [
            ((scaled_features - scaled_features[segments == n].mean(0)) ** 2).sum(1)
            for n in range(5)
        ]
    )
    assert (squared_distances.argmin(0) == segments).mean() >= 0.95
    assert (
        squared_distances[segments, range(len(scaled_features))].sum()
        <= 0.55 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize("amounts", [["5"], ["5", "5"], ["5", "6"]])
def test_handles_fewer_cards_than_segments(spark, tmp_path, amounts):
    rows = [
        (
            str(n),
            str(make_timestamp(1)),
            amount,
            str(n),
            "",
            "",
            "",
            "f",
            make_timestamp(1).date(),
        )
        for n, amount in enumerate(amounts)
    ]
    cards = queries.card_segments(
        spark, write_tables(tmp_path, {"card_transactions": rows})
    ).collect()
    assert len(cards) == len(amounts) and len({row.segment for row in cards}) == len(
        set(amounts)
    )


def test_anomaly_scores_use_per_card_baseline(spark, at_any_size):
    card_profiles = {"day": (13, 100, "Омск"), "night": (2, 90_000, "Тула")}
    rows = [
        (f"{card}{n}", card, make_timestamp(n, 3600 * hour), Decimal(amount + n), city)
        for card, (hour, amount, city) in card_profiles.items()
        for n in range(60)
    ]
    rows += [
        ("everything", "day", make_timestamp(3, 7200), Decimal(90_000), "Тула"),
        ("amount", "day", make_timestamp(3, 13 * 3600), Decimal(90_000), None),
        ("hour", "night", make_timestamp(3, 13 * 3600), Decimal(90_000), "Тула"),
        ("place", "night", make_timestamp(3, 7200), Decimal(90_000), "Омск"),
        ("only", "new", make_timestamp(3, 7200), Decimal(-500), None),
    ]
    columns = {name: schemas.MART_SCHEMA[name] for name in unusual.OUTPUT_COLUMNS}
    ranked = sorted(unusual.rank_anomalies(frame(spark, columns, rows)).collect())
    assert [row.unusual_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert ranked[0].transaction_id == "everything"
    for row in ranked[1:4]:
        assert row[f"{row.transaction_id}_surprise"] > 0.8 * row.score


def test_anomaly_scores_correlate_with_fraud(spark, medium_tables):
    scores = dict(
        to_multiset(
            queries.unusual_operations(spark, medium_tables).select(
                "transaction_id", "score"
            )
        ).keys()
    )
    assert area_under_curve(scores, load_fraud_labels(medium_tables)) >= 0.7
