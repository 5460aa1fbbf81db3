"""Small source tables that cover the edge cases their schemas allow.

All data, including the addresses and malformed JSON, is synthetic. Values are drawn from short lists,
so ties, zero sums, exact halves, duplicate names and all-null groups are all common.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

TEXTS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    "NULL",
    "é",
    "é",
    "～",
    "🙂",
    'say "hi"',
    "o'clock",
    "a,b\tc\\d\r\ne",
]
REGIONS = ["Northeast", "Northeast", "North", "West", "west", "Zeta", "Côte"]
CATEGORIES = [
    "Clothing",
    "Clothing",
    "Hardware",
    "Café Supplies",
    "Toys & Games",
    "clothing",
]
SEGMENTS = ["Corporate", "Corporate", "Enterprise", "Enterprise", " corporate", "Home"]
CHANNELS = ["online", "online", "Online", "kiosk"]
NATION_KEYS = [0, 1, 2, 3, 99]
USERS = [
    "publisher@corp.example",
    "ann@corp.example",
    "Ann@corp.example",
    "bo@corp.example",
]
AMOUNTS = [
    0.0,
    -0.0,
    0.01,
    -0.01,
    0.05,
    1.15,
    -1.15,
    2.5,
    99.99,
    100.0,
    -100.0,
    499.99,
    500.0,
    25_000.0,
    1_234_567.89,
]
SALE_DAYS = [
    date.fromisoformat(day)
    for day in """2022-12-31 2023-01-31 2023-02-01 2023-12-31 2024-01-01 2024-01-07 2024-01-08 2024-01-10 2024-01-14
    2024-01-15 2024-02-29 2024-03-01 2024-03-31 2024-04-01 2024-05-31 2024-06-01 2024-06-30 2024-07-01 2024-09-30
    2024-10-01 2024-12-31 2025-01-01""".split()
]
ORDER_TIMES = [
    datetime(year, 1, 1) + offset
    for year in (1995, 1996, 1997, 1998)
    for offset in (
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(days=150, hours=13),
    )
]
STAMPS = [
    datetime(2024, 12, 1) + timedelta(microseconds=offset)
    for offset in (-(10**13), -1, 0, 1, 10**12)
]

JSON_VALUES = [
    1,
    -7,
    2**31 - 1,
    2**31,
    2**63 - 1,
    2.5,
    3.0,
    "12",
    "-007",
    " 4",
    "+4",
    "4.5",
    "",
    "é🙂\n",
    True,
    None,
]
MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '"page"',
    '{"page": "/a"',
    '{"page": "/a"} and more',
    '{"page": "/a"}{"page": "/b"}',
    '{"page": "/a"},{"page": "/b"}',
    '[{"page": "/a"}]',
    "{'page': '/a'}",
    '{"amount": 01}',
]
PAYLOAD_KEYS = """product_id product_name amount currency quantity page referrer duration_seconds plan trial_days
    source Page""".split()


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)

    def choice_or_null(values):
        """Return a random value, or null with 10% probability."""
        return None if rng.random() < 0.1 else rng.choice(values)

    def array_or_null(values):
        return choice_or_null(
            [[choice_or_null(values) for _ in range(rng.randrange(5))]]
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 3)
        rng.shuffle(rows)
        return rows

    def make_payload():
        if rng.random() < 0.25:
            return choice_or_null(MALFORMED_PAYLOADS)
        values = [*JSON_VALUES, [1], {"page": "inner", "amount": 1}]
        fields = {
            key: rng.choice(values)
            for key in rng.sample(PAYLOAD_KEYS, rng.randrange(12))
        }
        return json.dumps(
            fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    def make_request_params():
        numbers = [
            "0",
            "0",
            "7",
            "007",
            "999999999999",
            "1000000000000",
            "-1",
            "1.5",
            " 3",
            "3\n",
            "٣",
            "",
        ]
        values = {
            "dashboard_id": ["dash-00000001"] * 12 + TEXTS,
            "settingTypeName": ["aibi", "AiBiEmbedding", " aibi", "other"],
            "status": ["Failed", "failed", "Finished"],
            "term": [
                "b2b",
                " B2B ",
                "clothes",
                "Corporate",
                "corprate",
                "wst",
                "CÔTE",
                "cote",
                "nrth",
                "zzzzzz",
                "",
            ],
            "duration_ms": numbers,
            "files_total": numbers,
            "files_pruned": numbers,
        }
        return choice_or_null(
            [
                [
                    (key, choice_or_null(choices))
                    for key, choices in values.items()
                    if rng.random() < 0.9
                ]
            ]
        )

    def make_sale(order_id):
        foreign_keys = (
            choice_or_null(range(1, 14)),
            choice_or_null(range(1, 22)),
            choice_or_null(range(1, 10)),
        )
        measures = (
            choice_or_null([-2, 0, 1, 1, 3]),
            choice_or_null(AMOUNTS),
            choice_or_null([0.0, 0.05, 0.1, 0.5, 1.0]),
            choice_or_null(AMOUNTS),
            choice_or_null(AMOUNTS),
        )
        return (
            order_id,
            choice_or_null(SALE_DAYS),
            *foreign_keys,
            choice_or_null(CHANNELS),
            *measures,
        )

    def make_customer_profile(customer_id):
        signup_dates = [
            "2021-07-04",
            " 20240229 ",
            "31/12/2025",
            "2021-7-4",
            "2023-02-29",
            "0000-01-01",
            "1582-10-10",
        ]
        signup_dates += [
            "1500-02-29",
            "2021-07-04\n",
            "\t2021-07-04",
            "2021-07-04 10:00",
            "20211301",
            "٢٠٢١٠٧٠٤",
            "",
        ]
        address = choice_or_null(
            [
                (
                    choice_or_null(TEXTS),
                    choice_or_null(TEXTS),
                    choice_or_null(["OR", "TX", "or"]),
                    choice_or_null(["00501"]),
                ),
                (None,) * 4,
            ]
        )
        preferences = choice_or_null(
            [
                (
                    choice_or_null(CATEGORIES),
                    choice_or_null([True, False]),
                    choice_or_null(["Gold", "Gold", "gold"]),
                )
            ]
        )
        tags = array_or_null(["vip", "vip", "VIP", "vip-lapsed", ""])
        return (
            customer_id,
            choice_or_null(TEXTS),
            choice_or_null(SEGMENTS),
            choice_or_null(range(1, 10)),
            choice_or_null(signup_dates),
            address,
            preferences,
            tags,
        )

    def make_raw_order():
        details = (
            choice_or_null(range(1, 17)),
            choice_or_null("FOP"),
            choice_or_null(AMOUNTS),
            choice_or_null(SALE_DAYS[:6]),
            choice_or_null("12"),
            choice_or_null(TEXTS),
            choice_or_null([0]),
        )
        return rng.randrange(40), *details, rng.choice(STAMPS)

    def make_raw_customer(key):
        contact = (
            choice_or_null(TEXTS),
            choice_or_null(TEXTS),
            choice_or_null(NATION_KEYS),
            choice_or_null(TEXTS),
        )
        return (
            key,
            *contact,
            choice_or_null(AMOUNTS),
            choice_or_null(SEGMENTS),
            choice_or_null(TEXTS),
            STAMPS[1],
        )

    def make_order_history_row():
        dimensions = (
            choice_or_null(SALE_DAYS),
            choice_or_null(range(1, 22)),
            choice_or_null(REGIONS),
            choice_or_null(range(1, 14)),
            choice_or_null(CATEGORIES),
            choice_or_null(CHANNELS),
        )
        status = choice_or_null(
            ["completed", "completed", "Completed", "completed ", "voided"]
        )
        measures = (
            choice_or_null([-2, 0, 1, 1, 3]),
            choice_or_null(AMOUNTS),
            choice_or_null([0, 5, 10, 50, 100]),
        )
        return (
            rng.randrange(120),
            *dimensions,
            status,
            *measures,
            choice_or_null(USERS),
            rng.choices([-1, 2, 10], [20, 9, 1])[0],
        )

    def make_audit_event(event_id):
        event_date = date(2024, 11, 29) + timedelta(
            rng.choice([0, 1, 2, 3, 23, 24, 31, 40])
        )
        actions = [
            "getDashboard",
            "getPublishedDashboard",
            "getdashboard",
            "createDashboard",
            "runQuery",
            "lookUpTerm",
        ]
        identity = choice_or_null([(choice_or_null(USERS),)])
        return (
            event_id,
            rng.choice(STAMPS),
            event_date,
            identity,
            rng.choice(actions),
            make_request_params(),
            choice_or_null(TEXTS),
            choice_or_null(TEXTS),
        )

    def make_lineage_edge():
        tables = [
            "prod.core.accounts",
            "a",
            "a.b",
            "A",
            "",
            "t1",
            "t2",
            "t3",
            "t4",
            "t5",
            "t6",
        ]
        return (
            choice_or_null(tables),
            choice_or_null(["b.c", "c"]),
            choice_or_null(tables),
            choice_or_null(["b.c", "c"]),
            choice_or_null(TEXTS),
            STAMPS[0],
        )

    raw_orders = [make_raw_order() for _ in range(90)]
    raw_orders += [(*row[:-1], rng.choice(STAMPS)) for row in raw_orders[:20]]
    event_types = ["purchase", "page_view", "signup", "Purchase", "other", "quarantine"]
    return {
        "fact_sales": [make_sale(order_id) for order_id in range(500)],
        "dim_customer": [
            make_customer_profile(customer_id) for customer_id in range(1, 21)
        ],
        "dim_product": [
            (
                key,
                choice_or_null(TEXTS[:9]),
                choice_or_null(CATEGORIES),
                choice_or_null(["s"]),
                choice_or_null(TEXTS),
            )
            for key in range(1, 13)
        ],
        "dim_region": [
            (key, name, choice_or_null(["Seaboard", "Frontier"]), array_or_null(USERS))
            for key, name in enumerate([*REGIONS, None], 1)
        ],
        "sales_targets": add_duplicates(
            [
                (
                    choice_or_null(REGIONS),
                    choice_or_null([2023, 2024]),
                    choice_or_null(["Q1", "Q3", "q1"]),
                    choice_or_null(AMOUNTS),
                    choice_or_null([1, 2]),
                )
                for _ in range(30)
            ]
        ),
        "raw_orders": add_duplicates(raw_orders),
        "raw_customers": [make_raw_customer(key) for key in range(1, 16)],
        "order_history": add_duplicates([make_order_history_row() for _ in range(240)]),
        "raw_events": add_duplicates(
            [
                (
                    key,
                    choice_or_null(event_types),
                    choice_or_null(STAMPS),
                    make_payload(),
                )
                for key in range(400)
            ]
        ),
        "sensor_readings": [
            (
                key * 37 % 101,
                choice_or_null(TEXTS[:3]),
                choice_or_null(STAMPS),
                choice_or_null(AMOUNTS),
                choice_or_null(AMOUNTS),
            )
            for key in range(80)
        ],
        "audit_log": [make_audit_event(event_id) for event_id in range(700)],
        "lineage_edges": add_duplicates([make_lineage_edge() for _ in range(40)]),
        "orders": [
            (
                key,
                choice_or_null(range(1, 32)),
                choice_or_null("FOf"),
                choice_or_null(AMOUNTS),
                choice_or_null(ORDER_TIMES),
                choice_or_null("12"),
            )
            for key in range(120)
        ],
        "lineitem": add_duplicates(
            [
                (
                    rng.randrange(130),
                    1,
                    1,
                    1,
                    choice_or_null([1.0]),
                    choice_or_null(AMOUNTS),
                    choice_or_null([0.0, 0.1, 0.5]),
                    0.0,
                    "N",
                    "O",
                    None,
                )
                for _ in range(150)
            ]
        ),
        "customer": [
            (
                key,
                choice_or_null(TEXTS),
                choice_or_null(NATION_KEYS),
                choice_or_null(AMOUNTS),
                choice_or_null(SEGMENTS),
            )
            for key in range(2, 130)
        ],
        "nation": [(key, f"NATION_{key}", key % 2) for key in range(5)],
        "region": [(0, "AFRICA"), (1, "ASIA")],
    }
