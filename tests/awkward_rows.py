"""Small edge-case tables covering nulls, ties, duplicates, orphaned foreign keys and boundary values.

All data is synthetic, including the people and the deliberately malformed JSON.
"""

import json
from decimal import Decimal

from tests.support import ts


def student(id, room, name="Ada", birthday="2001-02-03", sex="F"):
    return json.dumps(
        {"id": id, "name": name, "birthday": birthday, "sex": sex, "room": room}
    )


def room(id, name="Annex"):
    return json.dumps({"id": id, "name": name})


def make_intake_rows(*files):
    """Build intake rows from one (entity, arrived_at, payloads) tuple per file."""
    rows = [
        (file_id, entity, ts(arrived_at), payload)
        for file_id, (entity, arrived_at, payloads) in enumerate(files, start=1)
        for payload in payloads
    ]
    return [(record_id, *row) for record_id, row in enumerate(rows, start=1)]


def rental(rental_id, inventory_id, customer_id, rental_date, return_date):
    return (
        rental_id,
        inventory_id,
        customer_id,
        ts(rental_date),
        return_date and ts(return_date),
    )


def payment(payment_id, rental_id, amount, payment_date, posted=None):
    return (
        payment_id,
        rental_id,
        amount and Decimal(amount),
        ts(payment_date),
        ts(posted or payment_date),
    )


TABLES = {
    "rooms": [
        (1, "Hall"),
        (2, "Hall"),
        (3, ""),
        (4, " <A&B>\r\n"),
        (5, "🦉" * 255),
        (6, "Empty\x0b"),
        (-7, "Cellar"),
    ],
    "students": [
        (1, "Ada Quill", ts("2000-02-29"), "F", 1),
        (2, " ADA  quill ", ts("2000-02-29 23:59:59.999999"), "f", 1),
        (3, "Ada Quil", ts("2000-02-29 01:00"), None, 1),
        (4, "Bo", ts("2002-01-01 09:15"), "M", 2),
        (5, "Bo\t", ts("2002-01-01"), None, 2),
        (6, "", None, "M", 3),
        (7, "  ", ts("2030-06-15"), "", 4),
        (8, "", ts("2030-06-15"), "F ", 4),
        (
            9,
            'É "q" \\ }{ " : \u2028\x85\x00\ufffe',
            ts("2021-03-14 02:30:00.000100"),
            "unknown",
            None,
        ),
        (10, "Nobody", ts("0001-01-01"), "M", 99),
        (11, "Nobody", ts("9999-12-31 23:59:59"), "M", -7),
        (12, "</item>]]>", ts("1582-10-10 12:00:00.5"), None, 5),
        (13, "null", None, None, None),
    ],
    "intake_records": make_intake_rows(
        (
            "students",
            "2025-09-01",
            [
                student(20, 1, "Late file"),
                student(21, 50),
                student(1, 2),
                student(27, 77),
            ],
        ),
        (
            "students",
            "2025-01-01",
            [
                student(20, 2),
                student(22, 50),
                student(22, 1),
                student(23, 60),
                student(23, 60),
            ],
        ),
        (
            "rooms",
            "2025-04-01",
            [
                room(50),
                room("50.0", "Second"),
                room(1, "Renamed"),
                room(77, 5),
                room(True),
            ],
        ),
        (
            "students",
            "2025-03-31 23:59:59",
            [student(" +024 ", 1.0), student(25, 1, sex="m"), student(26, 99), "{}"],
        ),
        (
            "rooms",
            "2025-08-01",
            [
                room(60, "x" * 255),
                room(61, "x" * 256),
                room(2**31),
                '{"id": 1, "id": 62, "name": ""}',
            ],
        ),
        (
            "students",
            "2025-05-05",
            [student(30, 1), "7", "{'id': 31}", '{"id": 32, "name": "cut', "[{}]"],
        ),
        (
            "students",
            "2025-06-06",
            [student(33, 1), student(2**31, 1), student(6, 3, "", sex="M")],
        ),
        (
            "students",
            "2025-06-06",
            [
                student(20, 2),
                student(20, 1),
                student(34, 2, birthday=86400.5),
                student(2**31, "x"),
            ],
        ),
        (
            "students",
            "2025-07-07",
            [
                student(4, 2, "Bo", "2002-01-01T10:15+01:00", "M"),
                '{"ID": 1, "extra": {"a": 1, "a": []}}',
            ],
        ),
        ("wardens", "2025-01-01", [room(90)]),
    ),
    "category": [
        ("kid", "Children"),
        ("tot", "Children"),
        ("kdl", "children"),
        ("noi", "Néo"),
        ("sil", "Silent"),
    ],
    "film": [
        (1, "Twin", ["kid", "tot", "kid"]),
        (2, "Twin", ["noi", None, "zzz"]),
        (3, "Uncoded", None),
        (4, "Blank", []),
        (5, "Cased", ["KID", "kdl", "noi"]),
        (6, "Unstocked", ["tot"]),
    ],
    "actor": [
        (1, "Al", "Same"),
        (2, "Al", "Same"),
        (3, "Éva", "Z"),
        (4, "al", "Idle"),
        (5, "Zed", "Apart"),
    ],
    "film_actor": [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (1, 2),
        (2, 2),
        (3, 2),
        (9, 2),
        (3, 6),
        (9, 6),
        (5, 5),
        (9, 5),
        (1, 99),
    ],
    "inventory": [(1, 1), (2, 1), (3, 2), (4, 3), (5, 5), (6, 99), (7, 4), (8, 2)],
    "city": [
        (1, "Avon"),
        (2, "Avon"),
        (3, "b-c"),
        (4, " Avon"),
        (5, "d–e"),
        (6, "Ample"),
    ],
    "rental_customer": [
        (1, 1, 1, 1),
        (2, 1, 1, 0),
        (3, 2, 2, None),
        (4, 3, 3, 2),
        (5, 4, 99, 0),
        (6, 5, 5, 1),
        (7, 6, 4, 0),
    ],
    "rental": [
        rental(1, 1, 1, "2023-12-01", None),
        rental(2, 1, 2, "2024-03-10 01:30", "2024-03-10 03:30:00.000001"),
        rental(3, 1, 2, "2024-03-10 02:00", "2024-03-12"),
        rental(4, 1, 3, "2024-03-12", "2024-03-13 00:00:00.000001"),
        rental(5, 3, 1, "2024-12-31 12:00", "2025-01-02"),
        rental(6, 3, 4, "2025-01-01", "2025-01-01"),
        rental(7, 3, 4, "2025-01-01 00:30", "2024-12-30"),
        rental(8, 2, 4, "2025-01-01 01:00:00.000001", None),
        rental(9, 4, 5, "2025-06-30 23:59:59", "2025-07-02"),
        rental(10, 99, 6, "2025-07-01", "2026-02-01"),
        rental(11, 99, 99, "2025-12-31", None),
        rental(12, 5, 6, "2025-11-02 01:30", "2025-11-02 02:30"),
        rental(13, 6, 1, "2026-03-01", None),
    ],
    "payment": [
        *[payment(1, 2, "4.99", "2024-03-10 02:30")] * 3,
        payment(2, 2, "-4.99", "2024-03-11 01:30", posted="2025-01-01"),
        payment(3, 3, None, "2024-03-11 02:00:00.000001"),
        payment(4, 4, "9999999999999999.99", "2024-03-11"),
        payment(5, 4, "9999999999999999.99", "2024-05-01", posted="2025-07-01"),
        payment(6, None, "1.00", "2025-02-02"),
        payment(7, 99, "0.00", "2025-02-02 00:59:59.999999"),
        payment(8, 5, "2.50", "2024-12-31 12:00"),
        payment(9, 6, "2.50", "2025-01-01"),
        payment(10, 12, None, "2025-11-02 01:30"),
    ],
}

# Synthetic key-value pairs for a valid JSON object, each exceeding one limit of Spark's parser.
BEYOND_PARSER_LIMITS = [
    f'"digits": {"1" * 5000}',
    f'"levels": {"[" * 30_000}{"]" * 30_000}',
    f'"{"k" * 50_001}": null',
    f'"text": "{"x" * 20_000_001}"',
]
