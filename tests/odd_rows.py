"""Source tables sampled from small pools of edge cases, so ties, blanks, duplicate names and boundary values are common.

All data is synthetic, including the deliberately malformed ids and notes.
"""

import random
from datetime import date, datetime, time
from decimal import Decimal

from pestle.sources.schemas import SCHEMAS, SOURCE_TABLES
from tests.support import get_column_types, write_tables

EDGE_CASE_STRINGS = ["", " ", "N/A", "n/a", " N/A ", "\t"]
DAYS = [
    *[
        date(2014, 12, 31),
        date(2015, 1, 1),
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2036, 8, 14),
        date(2036, 8, 15),
    ],
    *[
        date(2024, 2, 29),
        date(2024, 3, 10),
        date(2024, 7, 1),
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(2025, 7, 9),
    ],
    *[date(2025, 1, 1), date(2026, 1, 1), date(2026, 8, 14), date(2026, 8, 15)],
    *[date(2026, 7, 1), date(2026, 7, 31)] * 3,
]
# 02:30 does not exist on 10 March 2024 in the tests' session time zone (DST gap).
TIMES = [time(0), time(2, 30), time(23, 59, 59, 999_999)]
TIMESTAMP_DAYS = [
    (2024, 3, 10),
    (2024, 12, 31),
    (2025, 1, 1),
    (2025, 6, 28),
    (2025, 12, 31),
    (2026, 1, 1),
    (2026, 8, 1),
]
TIMESTAMPS = [
    datetime.combine(date(*day), time_of_day)
    for day in TIMESTAMP_DAYS
    for time_of_day in TIMES
]


def _make_ids(prefix, count):
    return [f"{prefix}-{number}" for number in range(1, count)] + [
        "N/A",
        "",
        f"{prefix}-1 ",
        "💊",
        "Ａ",
    ]


def _make_document_ids(prefix, count):
    malformed_ids = [
        prefix,
        f"{prefix}-",
        f"{prefix}-12\n",
        f"{prefix}-١٢",
        f"{prefix}-+7",
        "-5",
        "",
        "Z-x",
        f"Y-{'9' * 18}",
    ]
    return (
        [f"{prefix}-{number // 2 * 3:04}-{number % 2}" for number in range(count)]
        + malformed_ids
        + [f"Y-{'9' * 19}"]
    )


def _make_code_variants(*codes):
    return [
        *codes * 4,
        *[
            variant
            for code in codes
            for variant in (f" {code}", f"{code} ", code.lower())
        ],
        *EDGE_CASE_STRINGS,
    ]


VALUES_BY_COLUMN = {
    "product_id": _make_ids("PR", 12),
    "customer_id": _make_ids("CU", 25),
    "doctor_id": _make_ids("DR", 40),
    "employee_id": _make_ids("EM", 15),
    "manager_id": _make_ids("EM", 17),
    "warehouse_id": _make_ids("WS", 4),
    "order_line_id": _make_document_ids("SO", 400),
    "movement_id": _make_document_ids("MV", 300),
    "visit_id": _make_document_ids("VT", 300),
    "prescription_id": _make_document_ids("PS", 200),
    "ae_id": _make_document_ids("PV", 50),
    "edrpou": [
        "1",
        "01",
        " 1",
        "2 ",
        "2",
        "3",
        "4",
        "5",
        "000",
        "CU-1",
        "CU-2",
        "id:CU-3",
        *EDGE_CASE_STRINGS,
    ],
    "region": ["a", "a|b", "a ", " a", "Південь", *EDGE_CASE_STRINGS],
    "city": ["c", "b|c", " c", "Ґрад", *EDGE_CASE_STRINGS],
    "last_name": ["Їжак", "їжак ", "", "Ко|"],
    "first_name": ["Ян", "", "|Ян"],
    "middle_name": ["", " "],
    "lpu_name": [
        "Клініка",
        "КЛІНІКА ",
        "клініка",
        "Амбулаторія",
        "Шпиталь",
        "Хоспіс",
        "Центр",
        "Пункт",
        *EDGE_CASE_STRINGS,
    ],
    "specialty": ["Хірург", "хірург", " Лор", *EDGE_CASE_STRINGS],
    "atc_code": ["A01", " V03", "a01", "XX1", "N02", *EDGE_CASE_STRINGS],
    "currency": _make_code_variants("UAH", "UAH", "USD", "EUR"),
    "status": _make_code_variants(
        "NEW", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURN"
    ),
    "movement_type": _make_code_variants(
        "IN",
        "OUT",
        "TRANSFER",
        "WRITEOFF",
        "Прихід",
        "Видача",
        "Переміщення",
        "Списання",
    ),
    "activity_type": _make_code_variants(
        "Visit", "RoundTable", "EDetailing", "Symposium"
    ),
    "seriousness": _make_code_variants("Non-serious", "Serious", "Critical"),
    "outcome": _make_code_variants(
        "Recovered", "Recovered with sequelae", "Recovering", "Fatal"
    ),
    "report_source": _make_code_variants("HCP", "Patient"),
    "notes": [
        '"',
        '""',
        'a,"b"',
        "\\",
        'x\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
        "NULL",
        "#",
        " 💊 ",
        "\ufeff",
        *EDGE_CASE_STRINGS,
    ],
    "quantity": [
        0,
        1,
        1,
        2,
        3,
        3,
        7,
        50,
        -4,
        100_000,
        100_001,
        -100_000,
        2**31 - 1,
        -(2**31),
    ],
    "duration_min": [0, 1, 15, 30, 600, 601, -5],
    "case_version": [0, 1, 1, 2, 3, 11, -1],
    "object_name": [f"t{number}" for number in range(40)] + ["dwh.AggGroupSummary"] * 2,
    "depends_on_object": [f"t{number}" for number in range(45)]
    + ["bronze.core.accounts"] * 3,
}
VALUES_BY_TYPE = {
    "string": [
        "Альфа",
        "альфа",
        " Альфа",
        "Beta",
        "O'Neil",
        "${x}",
        *EDGE_CASE_STRINGS,
    ],
    "int": [0, 1, 2, 5, -1, 2**31 - 1],
    "boolean": [True, False],
    "date": DAYS + [date(1900, 1, 1)],
    "timestamp_ntz": [
        datetime.combine(day, time_of_day) for day in DAYS for time_of_day in TIMES
    ],
    "decimal(18,4)": list(
        map(Decimal, "0 -1 0.0005 0.335 100 270.01 270.02 299.99 -33.3333".split())
    ),
    "decimal(18,2)": list(map(Decimal, ["0", "-5", "0.03", "800"])),
    "decimal(5,2)": list(map(Decimal, ["0", "10", "33.33", "100"])),
}
ROW_COUNTS = dict(
    sales_orders=700,
    inventory_movements=500,
    doctor_visits=500,
    prescriptions=300,
    doctors=120,
)


def _random_value(rng, table, column, dtype):
    if column in ("created_at", "updated_at"):
        return rng.choice(TIMESTAMPS)
    pool = (
        next(
            (
                values
                for suffix, values in VALUES_BY_COLUMN.items()
                if column.endswith(suffix)
            ),
            None,
        )
        or VALUES_BY_TYPE[dtype]
    )
    is_business_id = (
        table in SOURCE_TABLES and column == SOURCE_TABLES[table].business_id
    )
    is_required = is_business_id or table == "object_dependencies"
    if is_required or rng.random() > 0.15:
        return rng.choice(pool)
    return "stranger" if column.endswith("_id") and rng.random() < 0.5 else None


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    tables = {}
    for table in SCHEMAS:
        count = ROW_COUNTS.get(
            table, 130 if table in ("adverse_events", "rep_plans") else 60
        )
        row_ids = [
            number * rng.choice([1, 2**18, 2**36, 2**50])
            for number in range(-count | 1, count, 2)
        ]
        rng.shuffle(row_ids)
        column_types = {
            name: dtype
            for name, dtype in get_column_types(table).items()
            if name != "row_id"
        }
        tables[table] = [
            {"row_id": row_id}
            | {
                name: _random_value(rng, table, name, dtype)
                for name, dtype in column_types.items()
            }
            for row_id in row_ids
        ]
    return write_tables(folder, **tables)
