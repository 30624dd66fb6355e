"""Small raw tables of synthetic edge-case rows.

Values are sampled from short lists, so ties, duplicates and join matches are frequent. The data is skewed: one
consumer has a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# The last two sort differently by code point and by UTF-16 code unit; the two before differ only in Unicode
# normalization form.
CONSUMERS = ["C1"] * 8 + [
    None,
    "",
    " ",
    "c1",
    "C1 ",
    "C2",
    "C3",
    "C4",
    "C5",
    "c6",
    "C6\xa0",
    "é",
    "é",
    "～",
    "😀",
]
NUMBER_STRINGS = [
    None,
    "",
    " ",
    "7",
    "007",
    " 7 ",
    "+7",
    "-7",
    "7.",
    "7.00",
    "7.9",
    "-0.5",
    "-0",
    ".5",
    "32767",
    "32768",
    "-32768",
    "-32769",
    "2147483647",
    "2147483648",
    "9" * 40,
    "0" * 40 + "1",
    "1e2",
    "0x1A",
    "７",
    "7\n",
    "7\xa0",
    "n/a",
]
DATE_STRINGS = [
    None,
    "",
    "2020-02-29",
    "2022-03-12",
    "2023-02-28",
    "2023-03-01",
    "2023-03-11",
    "2023-03-12",
    "2023-03-13",
    "2023-02-30",
    "2023-3-1",
    "12/03/2023",
    "0000-01-01",
    "2030-01-01",
    " 2023-03-12",
    "2023-03-12\n",
    "unknown",
    "20230312",
    "31/02/2023",
    "2021-1-01",
]
AMOUNT_STRINGS = [
    None,
    "",
    "5",
    "5.0",
    "5.00",
    "-5",
    "12.50",
    "12,50",
    " 5",
    "5.",
    "5.001",
    "+5",
    "9" * 10,
    "9" * 11,
    "€ -5,5",
    "1,250",
]
AMOUNTS = [Decimal("5.00")] * 6 + [
    None,
    Decimal("0.00"),
    Decimal("-5.00"),
    Decimal("12.50"),
    Decimal("9999999999.99"),
]
WORDS = [None, "", " ", "a", "A", "a ", "é", "é", "～", "😀"]
STORES = ["S1"] * 4 + [None, "", "s1", "S2"]
CARDS = [None, "", " ", "L000000000", "L1", "L2", "l2"] + [None] * 12
STREETS = [
    None,
    "",
    "1 Elm St",
    "1 elm st ",
    "1 Elm Str",
    "1 Élm Sd",
    "01 Elm St",
    "Elm St",
    "2 Oak Rd",
]

# DST transitions in New York: the first timestamp does not exist in local time, and the second is ambiguous.
BASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 0),
    datetime(2023, 11, 5, 1, 0),
    datetime(2023, 3, 12, 2, 0),
    datetime(1970, 1, 1),
    datetime(2023, 2, 28, 23, 30),
    datetime(2023, 4, 8, 12, 0),
    datetime(2023, 4, 9, 12, 0),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
]
TIMESTAMP_OFFSETS = [
    timedelta(seconds=n)
    for n in (0, 0, 0, 60, 60.000001, 120, 180, 1980, 3780.000001, -1)
]
DELAYS = [timedelta(hours=n) for n in (0, -1, 24, 24.001, 9000)]
FILE_DATES = [date(2023, 12, 30) + timedelta(days=n) for n in (0, 1, 2, 5, 11, 12, 20)]
ERASURE_REQUESTS = [
    (" c6", None),
    ("C2\xa0", date(2024, 2, 1)),
    ("C2", date(2023, 1, 1)),
    ("C3", date(2024, 2, 2)),
    ("É", None),
    ("😀", None),
    ("unknown", None),
    (None, None),
    ("", None),
    (" \xa0", None),
]


def tables() -> dict[str, list[dict]]:
    draw = random.Random(7)
    transactions = _make_transactions(draw)
    raw_tables = {
        "transaction_sync": transactions,
        "txn_fct": _make_warehouse_transactions(draw, transactions),
        "receipt_deltas": _make_delivery_rows(draw, 150, _make_receipt, markets=True),
        "registration_extract": _with_duplicates(
            draw,
            [_make_registration(draw, ("C7",)) | _make_child(draw) for _ in range(90)],
        ),
        "registration_updates": _make_delivery_rows(
            draw, 70, lambda draw: _make_registration(draw, ("C8", "C9"))
        ),
        "address_docs": [_make_document(draw, index) for index in range(45)],
        "drop_lines": _make_file_drop_lines(),
        "erasure_requests": [
            (request_id, *request)
            for request_id, request in enumerate(ERASURE_REQUESTS)
        ],
        "account_activity": _with_duplicates(
            draw, [_make_booking(draw) for _ in range(80)]
        ),
        "employees": _with_duplicates(draw, [_make_employee(draw) for _ in range(20)]),
    }
    # In the re-extract, one consumer is deleted, two are unchanged, and the rest have rows dropped, duplicated and added.
    unchanged_rows = [
        row
        for row in raw_tables["registration_extract"]
        if row["regis_cnsm_id"] in ("C2", "C3")
    ]
    other_rows = [
        row
        for row in raw_tables["registration_extract"]
        if row["regis_cnsm_id"] not in ("C2", "C3", "C4")
    ]
    new_rows = [
        _make_registration(draw, ("C8",) * 9) | _make_child(draw) for _ in range(25)
    ]
    new_rows = [
        row for row in new_rows if row["regis_cnsm_id"] not in ("C2", "C3", "C4")
    ]
    return raw_tables | {
        "registration_reextract": unchanged_rows
        + draw.choices(other_rows, k=len(other_rows))
        + new_rows
    }


def _make_timestamp(draw: random.Random) -> datetime | None:
    return (
        None
        if draw.random() < 0.07
        else draw.choice(BASE_TIMESTAMPS) + draw.choice(TIMESTAMP_OFFSETS)
    )


def _with_duplicates(draw: random.Random, rows: list[dict]) -> list[dict]:
    return rows + draw.choices(rows, k=len(rows) // 4)


def _make_transactions(draw: random.Random) -> list[dict]:
    txn_ids = [
        -(2**63),
        -3,
        *range(1, 20),
        *draw.sample(range(21, 400), 230),
        2**40,
        2**63 - 2,
        2**63 - 1,
    ]
    # Covers a long chain, a self-reference, a cycle with a descendant, and an orphaned chain whose root is missing.
    parent_ids = {n: n - 1 for n in range(2, 13)} | {
        13: 13,
        14: 15,
        15: 14,
        16: 15,
        17: 20,
        18: 17,
        19: 1,
    }
    rows = []
    for txn_id in txn_ids:
        create_time = _make_timestamp(draw)
        rows.append(
            {
                "app_transaction_id": txn_id,
                "cust_id": draw.choice([*CONSUMERS, "C7", "C8", "C9"]),
                "create_time": create_time,
                "amount": draw.choice(AMOUNTS),
                "store_code": draw.choice(STORES),
                "channel": draw.choice(WORDS[:5]),
                "parent_transaction_id": parent_ids.get(
                    txn_id, 19 if draw.random() < 0.1 else None
                ),
                "sync_time": (create_time or BASE_TIMESTAMPS[0]) + draw.choice(DELAYS),
                "note": draw.choice([None, "", 'a|"b"\nc\\', "😀" * 3000]),
            }
        )
    return rows


def _make_warehouse_transactions(
    draw: random.Random, transactions: list[dict]
) -> list[dict]:
    rows = [
        row | {"txn_id": row["app_transaction_id"]}
        for row in draw.sample(transactions, 150)
    ]
    rows = [
        row | {"sync_time": min(row["sync_time"], BASE_TIMESTAMPS[7])} for row in rows
    ]
    for column, values in {
        "txn_id": [None, 0, 20, -5, 2**41],
        "amount": AMOUNTS,
        "cust_id": CONSUMERS,
    }.items():
        for row in draw.sample(rows, 20):
            row[column] = draw.choice(values)
    return _with_duplicates(draw, rows)


def _make_delivery_rows(
    draw: random.Random, num_rows: int, make_record, markets: bool = False
) -> list[dict]:
    rows = []
    for line_no in draw.sample(range(1000), num_rows):
        file_date = draw.choice(FILE_DATES)
        sender = draw.choice(["A"] * 5 + ["B"] * 2 + ["～", "😀"])
        file_metadata = {
            "file_name": f"{sender}_{file_date}.csv",
            "line_no": line_no,
            "file_date": file_date,
        }
        rows.append(
            file_metadata | make_record(draw) | ({"market": sender} if markets else {})
        )
    return _with_duplicates(draw, rows)


def _make_receipt(draw: random.Random) -> dict:
    return {
        "receipt_id": draw.choice(
            [
                None,
                "",
                "R1",
                "R1",
                "R1",
                "r1",
                *(f"R{draw.randrange(40)}" for _ in range(2)),
            ]
        ),
        "cust_id": draw.choice(CONSUMERS),
        "receipt_date": draw.choice(DATE_STRINGS + DATE_STRINGS[4:9] * 3),
        "amount": draw.choice(AMOUNT_STRINGS + ["5"] * 8),
        "store_code": draw.choice(STORES),
        "change_type": draw.choice(
            ["NEW"] * 5 + ["FIX", "VOID", "VOID", "void", "VOID ", None]
        ),
    }


def _make_registration(draw: random.Random, new_consumer_ids: tuple[str, ...]) -> dict:
    is_typical = draw.random() < 0.4
    return {
        "regis_cnsm_id": draw.choice([*CONSUMERS, *new_consumer_ids * 2]),
        "regis_cty_code": draw.choice(["7", "007"] if is_typical else NUMBER_STRINGS),
        "regis_id": draw.choice(["7", "+7"] if is_typical else NUMBER_STRINGS),
        "regis_lty_id": None if is_typical else draw.choice(CARDS),
        "regis_date": "2023-02-28" if is_typical else draw.choice(DATE_STRINGS),
        "regis_channel": None if is_typical else draw.choice(WORDS),
        "regis_gender": None if is_typical else draw.choice(WORDS[:4]),
        "regis_city": None if is_typical else draw.choice(WORDS),
    }


def _make_child(draw: random.Random) -> dict:
    child_id = draw.choice([None, "", "7", "07", "é"])
    return {
        "child_id": child_id,
        "child_gender": draw.choice(WORDS),
        "child_dob": draw.choice(DATE_STRINGS),
    }


def _make_document(draw: random.Random, index: int) -> dict:
    address = {
        "street": draw.choice(STREETS),
        "city": draw.choice(WORDS[:5]),
        "state": draw.choice(WORDS[:5]),
        "postcode": draw.choice([None, " ", "Z0000000", "Z1", "Z1"]),
    }
    return {
        "_id": f"{draw.choice(WORDS[3:])}{index}",
        "consumer_id": draw.choice([*CONSUMERS, "C8", "C8", "C9"]),
        "address": draw.choice([address] * 8 + [None, {}]),
        "updated_at": draw.choice([None, *BASE_TIMESTAMPS[:5]]),
    }


def _make_booking(draw: random.Random) -> dict:
    account_number = draw.choice([1] * 4 + [None, -1, 2, 3, 4, 5, 6])
    return {
        "account_number": account_number,
        "posted_on": draw.choice([None, *FILE_DATES]),
        "amount": draw.choice(AMOUNTS),
        "description": (
            None
            if account_number == 6
            else draw.choice([*WORDS, "Movies", "Movies", "movies"])
        ),
    }


def _make_employee(draw: random.Random) -> dict:
    return {
        "company": draw.choice([None, "", "FamilyCo", "familyco", "OldCo", "OldCo "]),
        "employee": draw.choice(
            [None, {}, {"firstname": draw.choice(WORDS), "lastname": "b"}]
        ),
    }


def _make_file_drop_lines() -> list[dict]:
    receipt_header = "receipt_id|cust_id|receipt_date|amount|store_code|change_type"
    registration_header = (
        "REGIS_CNSM_ID|REGIS_CTY_CODE|REGIS_ID|REGIS_LTY_ID|REGIS_DATE|REGIS_CHANNEL|REGIS_GENDER|REGIS_CITY|"
        "CHILD_ID|CHILD_GENDER|CHILD_DOB"
    )
    lines_by_file = {
        "receipts_plain.csv": [
            "",
            "  ",
            receipt_header,
            *[f"R{n % 9}|C1|x|5|S1|NEW" for n in range(30)],
            receipt_header,
            "R1",
            "|||||",
            "1|2|3|4|5|6|7",
            '"R|1"|""| C1 |"a""b"|"|"|"x',
            "\t",
            " ",
        ],
        "receipts_reordered.csv": [
            "AMOUNT|cust_id|receipt_date|receipt_id|store_code|change_type",
            "5|C1|x|R1|S1|NEW",
        ],
        "receipts_changed.csv": ['"amount"|amount| cust_id|extra', "1|2|3|4"],
        "receipts_.csv": [receipt_header],
        "receipts_blank.csv": ["", " "],
        "receipts_plain.csv.tmp": [receipt_header, "R1|C1"],
        "Receipts_upper.csv": [receipt_header, "R1|C1"],
        "receipts_plainxcsv": [receipt_header, "R1|C1"],
        "registrations_1.csv": [
            registration_header,
            "C1|007|7.9|L1|x|a||é|1|F|y",
            "C1|7|+7|L1|x|a||é",
            "|1",
            "C2",
            registration_header,
        ],
        "registrations_2.csv": [
            "regis_city|regis_cnsm_id",
            '"a | b"|C1',
            "c|C3|surplus",
        ],
    }
    rows = [
        {"file_name": file_name, "line_no": 3 * index + 2, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]
    return rows[::-1]
