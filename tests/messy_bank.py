"""Generate a small banking dataset full of edge cases. All names, numbers and corrupted values are synthetic.

The data is skewed: one card has a third of the rows. Timestamps fall on a coarse grid around midnight, so that
ties and gaps of exactly 20 or 60 minutes are common. Keys are inserted, deleted, updated and duplicated across snapshots.
"""

from datetime import timedelta
from random import Random

from tests.support import OPEN_END, make_timestamp, day

DAYS = range(1, 5)
CLIENTS = [f"C{number}" for number in range(10)]
ACCOUNTS = [f"A{number}" for number in range(12)]
CARDS = [f"0000 {number:04}" for number in range(12)]
TERMINALS = [f"T{number}" for number in range(6)]
PASSPORTS = [f"00 {number}" for number in range(24)]
CITIES = ["Омск", "ОМСК", "Омск ", "Тула", "", None]
SECONDS = [0, 0, 1, 600, 1200, 1201, 3600, 3601, 7200, 43200, 82800, 85800, 86399]


def generate_messy_tables(seed=5):
    rng = Random(seed)
    names = ["Аня", "аня", "Аня ", "", None]
    dates = [day(0), day(2), day(3), day(9), None]
    phones = [*(f"+7 {number}" for number in range(30)), "", None]
    client_values = [names, names, names, dates, [*PASSPORTS, "", None], dates, phones]
    account_values = [
        [
            make_timestamp(1, 5),
            make_timestamp(2),
            make_timestamp(3, 86399),
            make_timestamp(400),
            None,
        ],
        [*CLIENTS, "C0", "C0", "C99", None],
    ]
    card_values = [[*ACCOUNTS, "A0", "A0", "A99", ""]]
    transactions = _generate_transactions(rng)
    return {
        "card_transactions": transactions,
        "client_snapshots": _generate_snapshots(
            rng, CLIENTS, client_values, DAYS, stamped=True
        ),
        "account_snapshots": _generate_snapshots(
            rng, ACCOUNTS, account_values, DAYS, stamped=True
        ),
        "card_snapshots": _generate_snapshots(
            rng, [*CARDS, "00000 001 ", " "], card_values, DAYS, stamped=True
        ),
        "terminal_snapshots": _generate_snapshots(
            rng, TERMINALS, [["ATM", "POS"], CITIES, ['a;\n"b', None]], [1, 2, 4]
        ),
        "blacklist_snapshots": [
            (b, a, c)
            for a, b, c in _generate_snapshots(rng, PASSPORTS[::3], [dates], [2, 3, 4])
        ],
        "stored_client_hist": _generate_stored_rows(
            rng, [*CLIENTS[2:], "C77"], client_values
        ),
        "stored_card_hist": _generate_stored_rows(
            rng,
            [*CARDS[3:], *[CARDS[3].replace(" ", "")] * 6],
            [["A1", "A2", "", None]],
        ),
        "case_reviews": [
            (
                case_id,
                rng.choice(transactions)[0] or "none",
                make_timestamp(5 + case_id % 2),
                rng.choice([0, 0, 1, None, 2]),
            )
            for case_id in range(120)
        ],
    }


def _generate_snapshots(rng, keys, column_choices, days, stamped=False):
    rows = []
    for key in [*keys, "", None]:
        values = [rng.choice(options) for options in column_choices]
        for day_number in days:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 4])):
                if rng.random() < 0.35:
                    column_index = rng.randrange(len(column_choices))
                    values[column_index] = rng.choice(column_choices[column_index])
                audit_timestamps = (
                    (
                        make_timestamp(0),
                        rng.choice([None, None, make_timestamp(day_number)]),
                    )
                    if stamped
                    else ()
                )
                rows.append((key, *values, *audit_timestamps, day(day_number)))
    rng.shuffle(rows)
    return rows


def _generate_stored_rows(rng, keys, column_choices):
    rows = []
    for key in [*keys, "", None]:
        for _ in range(rng.randint(1, 4)):
            start = make_timestamp(
                rng.choice([-40, -30, -20, -20, -10, -5, 2]), rng.choice([0, 0, 1, 30])
            )
            end = rng.choice(
                [
                    OPEN_END,
                    OPEN_END,
                    make_timestamp(2, 7),
                    make_timestamp(-20, -86),
                    make_timestamp(-10, -87),
                    start - timedelta(1),
                ]
            )
            row = (
                key,
                *(rng.choice(options) for options in column_choices),
                start,
                end,
                rng.choice([0, 0, 0, 1]),
            )
            rows += [row] * rng.choice([1, 1, 3])
    return rows


def _generate_transactions(rng):
    rows = []

    def add_transaction(transaction_id, timestamp, amount, card, result, arrival_day):
        terminal = rng.choice([*TERMINALS * 4, "T99", "", None])
        arrival_day = min(
            max(arrival_day + rng.choice([0, 0, 0, 0, 0, 1, 2, -1]), DAYS[0]), DAYS[-1]
        )
        source_file = f"transactions_{arrival_day}_{rng.randrange(25)}.txt"
        operation_type = rng.choice(["PAYMENT", "WITHDRAW", "", None])
        rows.append(
            (
                transaction_id,
                timestamp,
                amount,
                card,
                operation_type,
                result,
                terminal,
                source_file,
                day(arrival_day),
            )
        )

    for _ in range(300):
        day_number, card = rng.choice([0, *DAYS, *DAYS, 5]), rng.choice(
            [*CARDS, *[CARDS[0]] * 6, "9999"]
        )
        transaction_id = str(rng.randrange(1, 900))
        amount = rng.choice(
            ["900", "900,0", "1000.00", "-5,25", "0", "12,5", "9999999999999999,99"]
        )
        result = rng.choice(
            ["SUCCESS", "SUCCESS", "SUCCESS", "REJECT", "REJECT", "success", None]
        )
        add_transaction(
            transaction_id,
            str(make_timestamp(day_number, rng.choice(SECONDS))),
            amount,
            card,
            result,
            day_number,
        )
    for burst in range(50):
        day_number, card = rng.choice(DAYS), rng.choice([*CARDS, *[CARDS[0]] * 6])
        start = rng.choice([86000, rng.randrange(8000, 80000)])
        step = rng.choice([0, 30, 400, 401])
        amounts = rng.choice(
            [[9, 8, 7, 6]] * 3
            + [[1100, 1000, 900, 800], [9, 8, 8, 6], [9, 8, 7, 6, 5, 4]]
        )
        for attempt, amount in enumerate(amounts):
            result = "SUCCESS" if attempt == len(amounts) - 1 else "REJECT"
            add_transaction(
                f"0{burst:02}{attempt}",
                str(make_timestamp(day_number, start + attempt * step)),
                str(amount),
                card,
                result,
                day_number,
            )
    # The first timestamp falls in a daylight saving time gap in America/New_York.
    for timestamp in [
        "2021-03-14 02:30:00",
        "1960-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]:
        add_transaction(f"y{timestamp[:4]}", timestamp, "1", CARDS[0], "SUCCESS", 2)
    valid_timestamp = str(make_timestamp(2, 50))
    for timestamp in [
        "2021-02-30 00:00:00",
        "2021-03-01 24:00:00",
        "2021-3-1 1:00:00",
        f"{valid_timestamp}\n",
        f"{valid_timestamp}.5",
        "",
        None,
    ]:
        add_transaction("7", timestamp, "1", CARDS[1], "SUCCESS", 1)
    for amount in [
        "nan",
        "1 046,40",
        "1,",
        "1,234",
        "+1",
        "1e3",
        "١٢",
        "5\n",
        "1" * 17,
        "",
        None,
    ]:
        add_transaction("8", valid_timestamp, amount, CARDS[1], "SUCCESS", 2)
    for transaction_id, card in [
        ("", CARDS[1]),
        (None, None),
        ("9", "  "),
        ("9", None),
    ]:
        add_transaction(transaction_id, valid_timestamp, "1", card, "SUCCESS", 3)
    rows += [rows[0]] * 30 + rows[1:12]
    rng.shuffle(rows)
    return rows
