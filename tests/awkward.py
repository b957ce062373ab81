"""Small edge-case input tables: nulls, blanks, ties, boundary values, hot keys and malformed JSON.

All values, including the names, contact details and LLM responses, are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.entities.supplier import MESSAGE_FIELDS
from kinfold.sources.inputs import SCHEMAS

SKEWED_ID = "CUST-0000000000"
BLANK_VALUES = [None, "", " ", "\t\n"]
EDGE_CASE_STRINGS = [
    'a "b", c\\',
    "two\r\nlines\r",
    "\x0bx\x0c y\n",
    "😀 Ｗide Éa",
    "éx|y",
    "#%s",
    '"',
]
TIME_BOUNDARIES = [
    datetime(2025, month, 1, tzinfo=UTC) for month in (1, 4, 5, 7, 9, 10, 12)
]
BOUNDARY_TIMESTAMPS = [
    t + timedelta(microseconds=n)
    for t in TIME_BOUNDARIES
    for n in (-1, 0, 3_600_000_000)
]
DATES = [
    *[
        "2020-02-29",
        "2020-02-01",
        "2021-02-01",
        "2026-01-01",
        "0001-01-01",
        "1582-10-10",
        None,
    ]
    * 6,
    *[
        "2026-01-02",
        "2021-02-29",
        "0000-01-01",
        "2021-1-1",
        " 2021-01-01",
        "2021-01-01\n",
        "",
    ],
    *[
        "03/04/2021",
        "13/4/2021",
        "31/31/2020",
        "20210305",
        "mAr 5, 2021",
        "Mai 5, 2021",
        "２０２１0305",
    ],
]
ADDRESS_VALUES = {
    "address": [
        "4 Orna St.",
        "4 orna  St. Apt 2",
        "4 Orna Str",
        "12 Stéa Ave",
        "7 Rd_ Ln",
        "Fl. 3",
    ],
    "city": ["Ulmton", " ulmton", "Varn  Falls", "Éa"],
    "state": ["XM", " xm", "XM", "Xmar"],
    "postal_code": ["00123", "00123-4567", "XK 001234", "00124", "123", "99999"],
    "country": ["US", " us", "ZA", "Éa/Ü=1", "007"],
}
EMAILS = [
    "ann.lee@a.test",
    " Ann.Lee@A.test",
    "ann.lea@a.test",
    "änn.lee@a.test",
    "a@b.test\n",
    "n/a",
]
PHONES = [
    "(212) 555-0100",
    "1-212-555-0100",
    "+1 212 555 0101",
    "082 123 4567",
    "12+3",
    "+",
    "none",
]
VALUES_BY_TABLE = {
    "customer_raw": {
        "first_name": ["Ann", "ann", "Anne ", "A.", "Änn", "A", "Barb", "Ann" * 60],
        "last_name": ["Lee", "Lea", "LEE", "Ли", "Marsh-o'neil", "Carr"],
        "email": EMAILS,
        "phone": PHONES,
        "tax_id": [f"TX{n}" for n in range(60)],
        "status": ["active", "active", "closed", "Closed", "inactive"],
        **ADDRESS_VALUES,
    },
    "company_raw": {
        "company_name": [
            *[
                "Varn Pty. Ltd.",
                "varn pty, inc ",
                "Varne Pty",
                "Co.",
                "Ashcraft & Hw Mills",
                "123",
            ],
            *[
                "Pfister Mills",
                "Asrafd Mills S.A.",
                "Hwa b c d e f g h",
                "hwa b c d e f g i j",
                "b c d",
            ],
        ],
        "ticker": [None, None, " vrn", "VRN"],
        "duns_number": [f"{n:09d}" for n in range(40)]
        + [" 000000001", "000000001"] * 5,
        "sic_code": ["0100", " 0100", "0200", "0300"],
        "naics_code": ["11", "22", "33"],
        "website": ["varn.example", " Varn.example "],
        "contact_name": ["Ann Lee", "Ann  Lea", "Bo"],
        "contact_email": EMAILS,
        "contact_phone": PHONES,
        **ADDRESS_VALUES,
    },
    "product_raw": {
        "product_name": [
            "Folding Rack XL",
            "folding  rack xl",
            "Folding Rack XS",
            "Földing Rack XL",
        ],
        "sku": [f"QU-8204{n:02d}-Y" for n in range(12)] + [" qu-820401-y"],
        "category": ["Storage", "storage"],
        "subcategory": ["Rack"],
        "manufacturer": ["Ilvun", " ilvun", "Stevi"],
    },
}
NUMBERS = [None, 0.0, -2.5, 0.1, 1_000_000.0, 1_000_000.5, 1e12]
PROBABILITIES = [
    None,
    0.0,
    0.07,
    0.29,
    0.3,
    0.35,
    0.4999,
    0.5,
    0.57,
    0.7,
    0.8,
    0.95,
    1.0,
]
MALFORMED_JSON = [
    *[
        None,
        "",
        "null",
        "plain text",
        '{"id":"S1"',
        '[{"id":"S1"}]',
        '{"id":"S1"} trailing',
    ],
    *['{"id":"S1"},{}', '{"id":"S1"}]', "{'id':'S1'}", '{"id":NaN}', '{"id":"S1",}'],
]
EDGE_CASE_JSON = [
    "{}",
    ' {"id":"S1","id":"S2","ID":"S3"}\n',
    '{"id":"S4","company_name":"x","company_name":null,"ticker":true,"postal_code":123}',
    '{"id":5,"terms":{"id":"inner","id":"again"},"city":"a\\"b\\":\\u00e9","":[1,"2"]}',
]
LLM_RESPONSES = [
    *[
        None,
        "",
        "no idea",
        "{unsure}",
        '{"match": true',
        '{"match": true} or {"match": false}',
        "{}",
    ],
    '{"match": true, "confidence": 0.9, "reasoning": " a \\"b\\" {c} "}',
    '```json\n{\n "match": false,\n "confidence": 0.9\n}\n```',
    'Well: {"match": "true", "confidence": "0.95", "reasoning": 7} Bye.',
    '{"match": true, "confidence": null, "reasoning": {"match": false}}',
    '{"Match": true, "confidence": 0.7, "reasoning": ""}',
    '{"match": false, "confidence": 0}',
]
ACTIONS = [*["approve", "reject", "flag", "split"] * 3, None, "Approve", "reject "]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_text(choices: list) -> str | None:
        return pick(
            choices if rng.random() < 0.88 else BLANK_VALUES * 3 + EDGE_CASE_STRINGS
        )

    def random_id(prefix: str, count: int) -> str:
        return f"{prefix}{rng.randrange(count)}{pick(['', '', '', ' ', 'é'])}"

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 8)

    def generate_raw_records(table: str, prefix: str, count: int) -> list[dict]:
        rows = [
            {
                **{
                    name: random_text(choices)
                    for name, choices in VALUES_BY_TABLE[table].items()
                },
                **{name: pick(NUMBERS) for name in ("annual_revenue", "price", "cost")},
                "id": pick(
                    [SKEWED_ID] * 4
                    + [random_id(prefix, count // 4)] * 8
                    + [pick(BLANK_VALUES)]
                ),
                "created_date": pick(DATES),
                "updated_at": pick([None, *BOUNDARY_TIMESTAMPS]),
            }
            for _ in range(count)
        ]
        return [
            {
                **row,
                "row_no": i**2 - 50,
                "source_system": pick(
                    ["crm", "crm", "erp", "support_system", "legacy_crm"]
                ),
                "batch_id": pick(
                    ["b1", "B1", "b1 ", "b/2", "b3", "b3", f"late{i % 9}"]
                ),
                "landed_at": pick(BOUNDARY_TIMESTAMPS),
            }
            for i, row in enumerate(with_duplicates(rows))
        ]

    def generate_payload() -> str:
        fields = {
            name: random_text(VALUES_BY_TABLE["company_raw"].get(name, DATES))
            for name in MESSAGE_FIELDS
        }
        fields["id"] = random_text([random_id("S", 40)])
        fields["updated_at"] = random_text(
            ["2025-03-27T15:33:39Z", "2025-04-01T00:00:00Z", "2025-02-30T00:00:00Z"]
        )
        return json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.95}
        )

    def generate_scored_pair(pair_id: int) -> dict:
        entity_type, prefix, num_ids = pick(
            [
                *[("customer", "C", 110)] * 3,
                ("company", "O", 30),
                ("product", "P", 25),
                ("supplier", "S", 9),
            ]
        )
        left_id = pick([SKEWED_ID, *(random_id(prefix, num_ids) for _ in range(9))])
        return {
            "pair_id": pair_id,
            "entity_type": entity_type,
            "id_left": left_id,
            "id_right": pick(
                [left_id, *(random_id(prefix, num_ids) for _ in range(12))]
            ),
            "match_probability": pick(PROBABILITIES),
            "scored_at": pick([*BOUNDARY_TIMESTAMPS, datetime(2026, 2, 1, tzinfo=UTC)]),
        }

    def generate_embedding() -> list[float] | None:
        head = [
            pick([0.25, 0.5, 1.0]),
            pick([0.0, 0.5, -0.5]),
            pick([0.0, 0.25, rng.random()]),
        ]
        return pick([None, [0.0] * 64, *[[0.125] * 64] * 4, *[head + [0.0] * 61] * 9])

    payloads = [
        *MALFORMED_JSON,
        *EDGE_CASE_JSON,
        *(generate_payload() for _ in range(90)),
    ]
    return {
        "customer_raw": generate_raw_records("customer_raw", "C", 440),
        "company_raw": generate_raw_records("company_raw", "O", 120),
        "product_raw": generate_raw_records("product_raw", "P", 100),
        "supplier_feed": with_duplicates(
            [
                {
                    "message_id": message_id,
                    "source_system": pick(["erp", "crm"]),
                    "received_at": pick(BOUNDARY_TIMESTAMPS),
                    "payload": payload,
                }
                for message_id, payload in enumerate(payloads)
            ]
        ),
        "postal_codes": [
            {
                "zip_code": code,
                "city": "Ulmton",
                "state": "XM",
                "latitude": lat,
                "longitude": lon,
                "timezone": "UTC",
            }
            for code, lat, lon in (
                ("00123", 10.0, 20.0),
                ("00124", -10.5, -150.0),
                ("99999", None, 1.0),
            )
        ],
        "industry_codes": [
            {
                "sic_code": pick(["0100", "0200"]),
                "sic_description": pick([None, "mills", "Mills"]),
                "sic_sector": pick(["B", "a"]),
                "naics_code": pick([None, "11", "22"]),
                "naics_description": pick([None, None, "Milling"]),
            }
            for _ in range(6)
        ],
        "firmographics": with_duplicates(
            [
                {
                    "report_id": report_id,
                    "duns_number": random_text(
                        VALUES_BY_TABLE["company_raw"]["duns_number"]
                    ),
                    "revenue": pick(NUMBERS),
                    "employee_count": pick([None, 3, 40]),
                    "industry_segment": pick([None, "micro"]),
                    "updated_at": pick([None, *BOUNDARY_TIMESTAMPS[::2]]),
                    "received_at": pick(BOUNDARY_TIMESTAMPS),
                }
                for report_id in range(150)
            ]
        ),
        "company_vectors": [
            {
                "id": f"O{i}{suffix}",
                "embedding": generate_embedding(),
                "embedded_at": pick(BOUNDARY_TIMESTAMPS[12:]),
            }
            for i in range(32)
            for suffix in ("", "é")
        ],
        "pair_scores": [generate_scored_pair(pair_id) for pair_id in range(-20, 680)],
        "pair_labels": [
            {
                "pair_id": pair_id,
                "is_match": pick([None, 0, 0, 1, 1]),
                "labeled_by": "s1",
                "labeled_at": BOUNDARY_TIMESTAMPS[0],
            }
            for pair_id in rng.sample(range(-20, 700), 400)
        ],
        "llm_replies": with_duplicates(
            [
                {
                    "reply_id": reply_id,
                    "pair_id": rng.randrange(120),
                    "model_name": "judge",
                    "replied_at": pick(BOUNDARY_TIMESTAMPS[:2]),
                    "response": pick(LLM_RESPONSES),
                }
                for reply_id in range(240)
            ]
        ),
        "steward_decisions": with_duplicates(
            [
                {
                    "audit_id": audit_id,
                    "pair_id": pick([3, 9999, *rng.sample(range(150), 6)]),
                    "steward_id": pick(["s1", "s1", "s2", "s3", f"t{audit_id}"]),
                    "action": pick(ACTIONS),
                    "field_name": pick([None, "", "email", "Email"]),
                    "notes": random_text(["checked"]),
                    "assigned_at": pick([None, *BOUNDARY_TIMESTAMPS]),
                    "decided_at": pick(BOUNDARY_TIMESTAMPS),
                }
                for audit_id in range(320)
            ]
        ),
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to `output_dir` and return its path. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
