"""Generate small membership tables of edge-case values. All rows, including the malformed lines, are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.expected import get_data_dir

TEXTS = [
    *["", " ", "None", "none", "NULL", " None", "app", "kiosk", "APP", "app ", "a@b"],
    *["true", " FALSE ", "1", "0", "1\n", "-17", "+5", "1234567890123456789", "٣"],
    *["2024-02-29", "2023-02-29", "2024-1-1", "a|b", 'say "hi", ok', '"', "\\"],
    *[
        "a\r\nb\tc\vd\fe\u2028f\x85g",
        "\uffff",
        "😀",
        "\x00",
        "é" * 1100,
        "x" + "😀" * 600,
        "€" * 700,
        "ab\n" * 800,
    ],
]
TIMESTAMPS = [
    datetime(2024, 6, 1, 2),
    datetime(2024, 6, 1, 2, 0, 0, 1),
    datetime(2024, 6, 1, 2, 0, 30),
    datetime(2024, 6, 1, 7),
    datetime(2024, 6, 15),
    datetime(2024, 6, 15, 12, 30, 0, 250000),
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 3, 30, 0, 100),
    datetime(2024, 3, 20),
    datetime(2024, 4, 10),
    datetime(2023, 11, 5, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1753, 1, 1),
    datetime(9999, 12, 31),
]
ACCOUNT_IDS = [*range(1, 60), 0, -3, 2**40, 2**62 + 1]
FEED_FIELD_VALUES = [
    [
        "1",
        "2",
        "3",
        "007",
        "999999999999999999",
        "None",
        "",
        "-1",
        " 1",
        "1000000000000000000",
        "1.0",
        "٣",
    ],
    ["10", "11", "12", "13", "None", "", "none", "NULL"],
    [
        "2024-06-01",
        "2024-02-29",
        "1582-10-10",
        "9999-12-31",
        "None",
        "",
        "2024-02-30",
        "2024-6-1",
        "2024",
    ],
    [
        "1.50",
        "-0.5",
        "7",
        "9999999999.99",
        "None",
        "",
        "1.555",
        "1.",
        "+1",
        "1e2",
        "10000000000",
    ],
    [
        "2024-03-10 02:30:00",
        "2024-06-01 00:00:00.1",
        "2024-06-01 23:59:59.999999",
        "None",
        "",
        "2024-06-01",
    ]
    + [
        "2024-06-01 24:00:00",
        "2024-06-01T10:00:00",
        "2024-06-01 10:00:00.1234567",
        "2024-06-01 10:00:00\u2028",
    ],
    [
        "memo",
        "",
        "None",
        " padded ",
        "x" + "😀" * 30,
        "a,b",
        "a|b",
        'in"side',
        '"',
        '""',
        "back\\",
        "\u2028\x85",
    ],
]
DELIMITERS = {"tab": "\t", "pipe": "|", "quoted": ","}
ROW_COUNTS = {
    "user_accounts": len(ACCOUNT_IDS),
    "user_preferences": 300,
    "facility_visits": 600,
    "preference_types": 8,
    "facilities": 6,
    "facility_budgets": 60,
    "landed_accounts": 150,
    "landed_preferences": 600,
    "preference_deltas": 500,
    "documents": 40,
    "orders": 40,
}
TABLES_WITH_UNIQUE_KEY = (
    "user_accounts",
    "preference_types",
    "facilities",
    "documents",
    "orders",
)
NON_NULL_COLUMNS = (
    "visit_id",
    "user_guid",
    "row_version",
    "preference_name",
    "site_uuid",
    "facility_name",
    "extracted_at",
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for table_name, row_count in ROW_COUNTS.items():
        schema = _schema(table_name)
        rows = [
            {field.name: _value(rng, table_name, field) for field in schema}
            for _ in range(row_count)
        ]
        if table_name in TABLES_WITH_UNIQUE_KEY:
            rows = [row | {schema.names[0]: key} for row, key in zip(rows, ACCOUNT_IDS)]
        else:
            rows += rng.sample(rows, row_count // 10)
        if table_name == "preference_types":
            rows[0] |= {
                "preference_name": "NewsletterOptIn",
                "is_maintain_history": True,
            }
        _write(output_dir, table_name, rows)
    lines = _generate_feed_lines(rng)
    _write(output_dir, "feed_lines", lines)
    _write(
        output_dir,
        "feed_manifests",
        _manifests(sorted({line["file_url"] for line in lines}, reverse=True)),
    )
    catalog = pq.read_table(
        f"{get_data_dir('sf0.001')}/source_columns.parquet"
    ).to_pylist()
    max_lengths = [None, -1, 0, 1, 2, 3, 7, 70000]
    _write(
        output_dir,
        "source_columns",
        [
            row | {"character_maximum_length": rng.choice(max_lengths)}
            for row in catalog
        ],
    )
    return str(output_dir)


def _schema(table_name: str) -> pa.Schema:
    return pq.read_schema(f"{get_data_dir('sf0.001')}/{table_name}.parquet")


def _write(output_dir: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, _schema(table_name)),
        output_dir / f"{table_name}.parquet",
    )


def _value(rng: random.Random, table_name: str, field: pa.Field):
    name = field.name
    required = (
        name in NON_NULL_COLUMNS
        or name.startswith("etl_")
        or (table_name, name) == ("landed_accounts", "user_id")
    )
    if not required and rng.random() < 0.12:
        return None
    values_by_column = {
        "user_id": [1] * 40 + ACCOUNT_IDS + [777],
        "referrer_id": ACCOUNT_IDS + [777, 778],
        "preference_type_id": [1] * 8 + list(range(2, 10)),
        "visit_id": [5] * 100 + list(range(200)) + [2**62 + n for n in range(100)],
        "extracted_at": [
            datetime(2024, 6, day, 2, 0, 0, 900000) for day in (4, 10, 16, 22, 28)
        ],
        "etl_row_update_dts": [
            datetime(2024, 5, 25, 2),
            datetime(2024, 6, 16, 2, 0, 0, 900000),
        ],
        "value_data_type": [
            "bool",
            "BOOL",
            "Int",
            "date",
            "DATE",
            "text",
            "json",
            "int ",
        ],
        "opens_at": [
            "05:30:00",
            "23:59:59",
            "24:00:00",
            "5:30:00",
            "05:30",
            "05:30:00\n",
            "05:61:00",
            "",
        ],
        "is_active": [0, 1] if table_name.startswith("landed") else [True, False],
    }
    if name in values_by_column:
        return rng.choice(values_by_column[name])
    if pa.types.is_timestamp(field.type):
        clustered_ts = datetime(2024, 5, 5, 12) + timedelta(
            minutes=5 * rng.randrange(60)
        )
        uniform_ts = datetime(2024, 1, 1) + timedelta(
            seconds=rng.randrange(182 * 86400)
        )
        return rng.choice([rng.choice(TIMESTAMPS), clustered_ts, uniform_ts])
    if pa.types.is_decimal(field.type):
        unscaled = rng.choice(
            [0, -1500, 10**field.type.precision - 1, rng.randrange(-9999, 9999)]
        )
        return Decimal(unscaled).scaleb(-field.type.scale)
    values_by_type = {
        pa.string(): TEXTS[6:8] * 8 + TEXTS,
        pa.bool_(): [True, False],
        pa.binary(): [bytes(8), rng.randbytes(8)],
        pa.date32(): [
            date(1, 1, 1),
            date(1900, 1, 1),
            date(2024, 1, 1),
            date(2024, 3, 15),
            date(2024, 7, 1),
        ],
        pa.float32(): [0.5, float("nan"), 1e30],
        pa.float64(): [0.1, -0.0, float("inf"), float("nan"), 1e300],
    }
    return rng.choice(values_by_type.get(field.type, range(8)))


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    lines = []
    for dialect, delimiter in DELIMITERS.items():
        for day, corruption_rate in [(3, 0.0), (15, 0.2), (16, 0.02), (25, 0.4)]:
            for line_no in range(1, 120, 2):
                fields = [
                    rng.choice(
                        choices if rng.random() < corruption_rate else choices[:4]
                    )
                    for choices in FEED_FIELD_VALUES
                ]
                if dialect == "quoted":
                    fields = [
                        f'"{field}"' if rng.random() < 0.5 else field
                        for field in fields
                    ]
                text = delimiter.join(fields)
                if rng.random() < corruption_rate / 2:
                    text = rng.choice(
                        [
                            "",
                            text + delimiter,
                            text + delimiter + '"open',
                            text + '"x',
                            text[:9],
                        ]
                    )
                location = {
                    "file_url": f"store://drop zone/{dialect}/100%/{day}.txt",
                    "line_no": line_no,
                }
                lines.append(
                    location
                    | {
                        "dialect": dialect,
                        "delivered_at": datetime(2024, 6, day),
                        "line_text": text,
                    }
                )
    return lines


def _manifests(urls: list[str]) -> list[dict]:
    def to_manifest_json(*entries) -> str:
        return json.dumps({"entries": entries})

    mandatory_entries = [{"url": url, "mandatory": True} for url in urls]
    manifest_texts = [
        to_manifest_json(*mandatory_entries[:2]),
        to_manifest_json(
            mandatory_entries[0], mandatory_entries[0], mandatory_entries[-1]
        ),
        to_manifest_json(
            mandatory_entries[2], {"url": "store://gone", "mandatory": True}
        ),
        to_manifest_json(
            mandatory_entries[2], {"url": urls[0].upper(), "mandatory": True}
        ),
        to_manifest_json(
            {"url": urls[2]},
            {"url": "store://gone", "mandatory": False},
            {"url": "store://never"},
            {},
            7,
            None,
        ),
        to_manifest_json(mandatory_entries[1], {"mandatory": True}),
        to_manifest_json(),
        to_manifest_json(*mandatory_entries)[:-9],
        to_manifest_json(mandatory_entries[0]) + " and more",
        f"[{to_manifest_json(mandatory_entries[0])}]",
        json.dumps({"entries": mandatory_entries[0]}),
        "",
        "null",
    ]
    return [
        {
            "manifest_url": f"store://lists/{index}",
            "written_at": datetime(2024, 6, 30),
            "manifest_json": text,
        }
        for index, text in enumerate(manifest_texts)
    ]
