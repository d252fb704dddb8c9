"""Random synthetic test inputs with many ties, duplicates, nulls and edge-case strings.

Low-cardinality keys and timestamps cause collisions and put rows exactly on window boundaries. The
data is skewed: one hot user, campaign, message and product each account for about a third of their
table. Some text is deliberately malformed.
"""

import random
from datetime import datetime, timedelta

from shopweave.sources.schemas import FEEDS, SUBJECT_FEATURES
from tests.support import (
    parse_timestamp,
    make_campaign,
    make_client_id,
    make_event,
    make_friendships,
    make_message,
    make_uuid,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'a "quoted", word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\n",
    "\ttab",
    "#hash",
    "null",
    "NULL",
    "ünï ノート 🛒",
    "￮",
    "x" * 60,
    "é" * 48,
]
CATEGORY_CODES = [
    None,
    "",
    "...",
    "electronics.smartphone",
    "Electronics.Smartphone",
    "electronics.audio",
    "smartphone.case.smartphone",
    "kids.toys.electronics",
    "HOME.DÉCOR_vase",
    "дом.лампа",
    "3d printer,\npaper",
]
KEYWORDS = [
    None,
    "",
    "?!",
    "electronics.smartphone",
    "SMARTPHONE smartphone",
    "décor",
    "лампа 3d",
    "toys zeppelin",
]

_CSV_FIELD_SAMPLES = {
    "string": (
        ["plain", '"with, comma"', '"say ""hi"""', " padded ", "back\\"],
        ["", '""'],
    ),
    "bigint": (
        ["7", "-7", "12.0", "007", '"1284067311035330971.0"'],
        ["", "9223372036854775808", "12.5", " 7", "+7", "1e3"],
    ),
    "int": (["7", "2147483647.0"], ["", "2147483648", "12.00", "٣"]),
    "smallint": (["1", "-32768"], ["", "32768", "-"]),
    "double": (["1.25", "-3", "0"], ["", "1.", ".5", "NaN", "1e2", '"37,25"']),
    "date": (["2024-02-29"], ["", "2023-02-29", "2024-2-9", "2024-02-29 00:00:00"]),
    "timestamp_ntz": (
        ["2024-03-10 02:30:00", "2024-01-31 08:15:00.000001"],
        [
            "",
            "2024-01-31 24:00:00",
            "2024-01-31T08:15:00",
            "2024-01-31 08:15:00.1234567",
            "2024-01-31 08:15:00.5 UTC",
        ],
    ),
    "boolean": (["True", "fALSE"], ["", "t", "T", "true", "yes", "1"]),
}


def tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [123, *range(100, 118), *range(500_000_001, 500_000_012)]
    start = datetime(2023, 12, 22)

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def random_time() -> datetime:
        return start + timedelta(days=10 * rng.randrange(7))

    def random_flag() -> bool | None:
        return choice([True, False, None])

    def random_label() -> str | None:
        return skewed_choice([None, *EDGE_CASE_STRINGS])

    campaign_keys = [(57, "trigger")] + [
        (campaign_id, campaign_type)
        for campaign_id in (57, 1, 2, 3, 4)
        for campaign_type in ("bulk", "trigger", "transactional")
    ]
    campaign_keys = list(
        dict.fromkeys([*campaign_keys, (1, "Bulk"), (2, ""), (3, "y" * 53)])
    )

    def generate_campaign(key: tuple[int, str]) -> dict:
        return make_campaign(
            *key,
            channel=skewed_choice(
                ["email", "sms", "sms", "multichannel", "SMS", None, "", "x" * 49]
            ),
            topic=random_label(),
            started_at=choice([start, start, start, random_time(), None]),
            finished_at=choice(
                [None, parse_timestamp("01-31"), parse_timestamp("02-20")]
            ),
            total_count=choice([5, 0, None]),
            ab_test=random_flag(),
            warmup_mode=random_flag(),
            hour_limit=choice([100, 100, None]),
            subject_length=choice([40, 90, None]),
            is_test=choice(
                [None, None, None, False, False, False, False, key != campaign_keys[0]]
            ),
            position=1 if key == campaign_keys[0] else choice([1, 2, 3, None]),
            **{
                f"subject_with_{feature}": choice([True, False] * 5 + [None])
                for feature in SUBJECT_FEATURES
            },
        )

    def generate_client() -> dict:
        user_id = skewed_choice(user_ids)
        device_id = choice([1, 2, 3])
        client_id = choice(
            [make_client_id(user_id, device_id)] * 8
            + [
                user_id,
                -make_client_id(user_id),
                make_client_id(choice(user_ids)),
                1_000_000_001_23,
            ]
        )
        return {"client_id": client_id, "user_id": user_id, "user_device_id": device_id}

    def generate_message(index: int) -> dict:
        hex_digits = f"{skewed_choice(list(range(900))) + 0xABCDEF:032x}"
        malformed_uuid = f"{hex_digits[:19]}-{hex_digits[19:]}"
        message_id = choice(
            [malformed_uuid] * 6
            + [make_uuid(int(hex_digits, 16))] * 3
            + [
                choice(
                    [
                        malformed_uuid.upper(),
                        f"re:{malformed_uuid}",
                        f"{malformed_uuid}\n",
                        random_label() or "",
                    ]
                )
            ]
        )
        sent_at = random_time()
        row = make_message(
            index,
            message_id=message_id,
            sent_at=sent_at,
            created_at=random_time() + timedelta(microseconds=index),
            updated_at=random_time(),
        )
        row |= generate_client() | dict(
            zip(
                ["campaign_id", "message_type"],
                skewed_choice([*campaign_keys, (9, "bulk")]),
                strict=True,
            )
        )
        row |= {
            name: random_label()
            for name in ("category", "platform", "email_provider", "stream")
        }
        row["channel"] = choice(
            ["email"] * 5 + ["sms", "sms", "Email", "", "é" * 48, "x" * 49]
        )
        delays = [
            timedelta(days=num_days) for num_days in (-1, 0, 0, 1, 10, 10, 30)
        ] + [timedelta(days=30, microseconds=1)]
        for name in FEEDS["messages"].columns:
            if name.startswith("is_"):
                is_common = name in ("is_opened", "is_clicked", "is_purchased")
                row[name] = random_flag() if is_common or rng.random() < 0.1 else False
            elif name not in row:
                row[name] = None if rng.random() < 0.1 else sent_at + choice(delays)
        return row

    def generate_event() -> dict:
        return make_event(
            skewed_choice(user_ids),
            skewed_choice(list(range(-2, 12))),
            kind=choice(
                [
                    "view",
                    "view",
                    "view",
                    "cart",
                    "purchase",
                    "purchase",
                    "Purchase",
                    "view ",
                    "",
                ]
            ),
            event_time=random_time() + timedelta(seconds=choice([0, 0, 1])),
            category_id=choice([2**63 - 1, 2**63 - 2, 2**63 - 2, 5]),
            category_code=choice(CATEGORY_CODES),
            brand=choice([None, None, None, "acme", "acme", "acme", random_label()]),
            price=choice([None, 0.0, 0.1, 19.99, 1e-7, 1e10]),
            user_session=skewed_choice(
                [
                    make_uuid(1),
                    make_uuid(0xAB).upper(),
                    make_uuid(2),
                    f"{make_uuid(2)}\n",
                    None,
                    "",
                    "kiosk-7",
                ]
            ),
        )

    def generate_csv_line(feed: str) -> dict:
        columns = FEEDS[feed].columns
        fields = []
        for data_type in columns.values():
            valid_values, edge_cases = _CSV_FIELD_SAMPLES[data_type]
            if (feed, data_type) == ("messages", "boolean"):
                valid_values = ["t", "f"]
            if (feed, data_type) == ("events", "timestamp_ntz"):
                valid_values, edge_cases = [
                    "2024-03-10 02:30:00 UTC"
                ], valid_values + edge_cases
            fields.append(
                choice(edge_cases if rng.random() < 1 / len(columns) else valid_values)
            )
        return {
            "feed": feed,
            "line_text": ",".join(
                choice([fields] * 12 + [fields[1:], [*fields, ""], [], list(columns)])
            ),
        }

    chain_user_ids = list(range(900, 906))
    return {
        "campaigns": [generate_campaign(key) for key in campaign_keys],
        "messages": [generate_message(index) for index in range(700)],
        "events": [generate_event() for _ in range(600)],
        "first_purchases": [
            generate_client()
            | {
                "first_purchase_date": choice(
                    [None, random_time().date(), random_time().date()]
                )
            }
            | choice([{}, {}, {"user_id": 700 + index}])
            for index in range(70)
        ],
        "friends": make_friendships(
            *(
                (skewed_choice(user_ids), choice(user_ids))[:: choice([1, -1])]
                for _ in range(70)
            ),
            *zip(chain_user_ids, chain_user_ids[1:], strict=False),
            (123, 123),
            (800, 800),
        ),
        "csv_lines": [
            {"feed": name, "line_text": ",".join(feed.columns)}
            for name, feed in FEEDS.items()
        ]
        + [generate_csv_line(choice(list(FEEDS))) for _ in range(900)],
        "search_queries": [
            {"query_id": index, "keywords": text} for index, text in enumerate(KEYWORDS)
        ],
        "trial_audiences": [
            {
                "campaign_id": skewed_choice(list(range(40))),
                "user_id": skewed_choice(user_ids),
            }
            | {"assigned_at": random_time(), "held_out": choice([True, False])}
            for _ in range(200)
        ],
        "trial_orders": [
            {
                "user_id": skewed_choice(user_ids),
                "ordered_at": random_time() + timedelta(seconds=choice([-1, 0, 0, 1])),
            }
            for _ in range(40)
        ],
    }
