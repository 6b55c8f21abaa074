"""Handwritten test cases with expected hit counts for both rule sets. All data is synthetic.

Each case has its own card, account, client and passport, all identified by the case name.
"""

import re
from collections import Counter

import pytest

from cardwatch.plans.ad_hoc import BankDataset
from cardwatch.rules.corrected import CorrectedRules
from cardwatch.rules.report import LABELS, with_report_id
from tests.support import (
    make_timestamp,
    to_multiset,
    day,
    get_executed_plan,
    write_tables,
)

NOON = 43_200
DECREASING_AMOUNTS = (900, 800, 700, 600)


def make_visits(*visits):
    return [(seconds, terminal, 1, "REJECT") for seconds, terminal in visits]


def make_burst(
    interval_seconds,
    amounts=DECREASING_AMOUNTS,
    results=("REJECT", "REJECT", "REJECT", "SUCCESS"),
):
    return [
        (index * interval_seconds, "A", amount, result)
        for index, (amount, result) in enumerate(zip(amounts, results))
    ]


# Values: ([(seconds after noon on day 2, terminal, amount, result), ...], corrected-rule hits, literal-rule hits).
CASES = {
    "exactly_an_hour": (make_visits((0, "A"), (3600, "B")), 1, 2),
    "past_the_hour": (make_visits((0, "A"), (3601, "B")), 0, 1),
    "not_adjacent": (make_visits((0, "A"), (600, "B"), (1200, "B")), 2, 3),
    "three_cities": (make_visits((0, "A"), (60, "B"), (120, "C")), 2, 6),
    "same_second": (make_visits((0, "A"), (0, "B")), 2, 2),
    "no_city": (make_visits((0, "A"), (60, "nowhere"), (120, "A")), 0, 0),
    "unknown_terminal": (make_visits((0, "A"), (60, "unknown")), 0, 0),
    "exactly_twenty_minutes": (make_burst(400), 1, 1),
    "too_slow": (make_burst(401), 0, 1),
    "amounts_as_text": (make_burst(1, (1100, 1000, 900, 800)), 1, 0),
    "equal_amounts": (make_burst(1, (900, 800, 800, 600)), 0, 0),
    "interrupted": (
        make_burst(1, (9, 8, 7, 6, 5), ("REJECT", "REJECT", "REJECT", None, "SUCCESS")),
        0,
        0,
    ),
    "ids_as_text": (make_burst(1), 1, 0),
    "changed_phone": (make_burst(1), 1, 0),
    "last_valid_day": ([(NOON - 1, "A", 1, "SUCCESS")], 0, 1),
    "day_after_expiry": ([(NOON, "A", 1, "SUCCESS"), (NOON, "A", 1, "REJECT")], 1, 1),
    "delisted": ([(0, "A", 1, "SUCCESS")], 0, 1),
    "backdated": ([(0, "A", 1, "SUCCESS")], 1, 0),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    def make_snapshots(get_rows):
        return [
            row | {"snapshot_date": day(day_number)}
            for day_number in (1, 2, 3)
            for row in get_rows(day_number)
        ]

    def make_client(name, day_number):
        phone = str(day_number) if name == "changed_phone" else "0"
        return {
            "client_id": name,
            "last_name": "Ро",
            "first_name": "Ан",
            "passport_num": name,
            "phone": phone,
        }

    expiry_by_account = dict.fromkeys(
        ["last_valid_day", "day_after_expiry"], make_timestamp(2, 5)
    )
    city_by_terminal = {"A": "A", "B": "B", "C": "C", "nowhere": None}
    blacklisted_by_day = {1: "delisted", 2: "nobody", 3: "backdated"}
    tables = {
        "card_transactions": [
            (
                f"{name}{index}",
                str(make_timestamp(2, NOON + seconds)),
                str(amount),
                name,
                "PAYMENT",
                result,
                terminal,
                "f",
                day(2),
            )
            for name, (operations, _, _) in CASES.items()
            for index, (seconds, terminal, amount, result) in enumerate(
                operations, 8 if name == "ids_as_text" else 0
            )
        ],
        "client_snapshots": make_snapshots(
            lambda day_number: [make_client(name, day_number) for name in CASES]
        ),
        "account_snapshots": make_snapshots(
            lambda _: [
                {"account": n, "client": n, "valid_to": expiry_by_account.get(n)}
                for n in CASES
            ]
        ),
        "card_snapshots": make_snapshots(
            lambda _: [{"card_num": name, "account": name} for name in CASES]
        ),
        "terminal_snapshots": make_snapshots(
            lambda _: [
                {"terminal_id": t, "terminal_city": c}
                for t, c in city_by_terminal.items()
            ]
        ),
        "blacklist_snapshots": make_snapshots(
            lambda day_number: [
                {"entry_dt": day(1), "passport_num": blacklisted_by_day[day_number]}
            ]
        ),
    }
    return write_tables(tmp_path_factory.mktemp("cases"), tables)


def hits(spark, data_dir, rules):
    dataset = BankDataset.load(spark, data_dir, specs=rules.history_specs)
    return rules.hits(dataset.operations, dataset.histories)


@pytest.mark.parametrize(("rules", "column", "name"), [(CorrectedRules(), 1, "Ро Ан")])
def test_each_case_produces_expected_hits(spark, cases, rules, column, name):
    hit_rows = hits(spark, cases, rules).collect()
    assert Counter(row.passport_num for row in hit_rows) == +Counter(
        {n: case[column] for n, case in CASES.items()}
    )
    assert {row.fio for row in hit_rows} == {name}
    assert {row.event_type for row in hit_rows} == set(LABELS.values())


def test_thresholds_and_labels_are_configurable(spark, cases):
    rules = CorrectedRules(
        probe_seconds=2, probe_rejects=2, labels={"amount_probe": "it's probing"}
    )
    hits_df = hits(spark, cases, rules).select("passport_num", "event_type")
    assert to_multiset(hits_df) == to_multiset(
        (name, "it's probing")
        for name in ("amounts_as_text", "ids_as_text", "changed_phone")
    )


def test_report_ids_are_independent_of_partitioning(spark, cases):
    hits_df = hits(spark, cases, CorrectedRules()).withColumnRenamed(
        "business_date", "report_dt"
    )
    assert to_multiset(with_report_id(hits_df.repartition(3))) == to_multiset(
        with_report_id(hits_df.repartition(7, "fio"))
    )


def test_all_rules_share_one_shuffle_by_card_and_avoid_python_udfs(spark, cases):
    plan = get_executed_plan(hits(spark, cases, CorrectedRules()))
    # The blacklist is already joined to the cardholders, so only the operations need a shuffle.
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["card_num"]
    assert not any(
        keyword in plan
        for keyword in ("Cartesian", "NestedLoop", "Python", "SinglePartition")
    )
