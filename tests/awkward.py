"""Generate a small, fully synthetic test export in which nearly every row is an edge case.

Keys are sampled from small pools so that duplicates, nulls and conflicts are common. Strings are sampled from
lists of boundary values for the parsing rules.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playlake.schemas import MESSAGE, PLAY_REPORT, SESSION

BLANKS = [None, "", "  "]
INTS = [
    "1",
    "2",
    "3",
    "5",
    "45",
    " 90\t",
    "+7",
    "-3.7",
    "4.",
    "1440",
    "2147483647",
    "2147483648",
    ".5",
    "1e2",
    "٣",
]
DECIMALS = [
    "0",
    "7.5",
    "8.25",
    "100",
    "100.1",
    "-1",
    ".5",
    "6.",
    " 42.7\n",
    "1.2e+01",
    "1e39",
    "NaN",
    "6,5",
    "1d",
]
FLAGS = ["true", "YES", " t\t", "1", "No", "f", "0", "maybe"]
DATES = [
    *[
        "2025-02-10",
        "2025-2-11",
        "2025-02-12 junk",
        " 2025-02-12T10:00:00Z ",
        "2025-02-20",
        "2025-02",
    ]
    * 2,
    *["2025-01-30", "2025-01-29", "2025", "2031-01-01", "0001-01-01", "1582-10-10"],
    *["2025-02-30", "01/02/2025", "2025-02 10:00", "0000-01-01", "12025-01-01"],
]
TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-11-3T1:30",
    "2024-01-05 10:00+02:00",
    " 2024-01-05T10:00:01.1234567-00:30\t",
    "2024-05",
    "2024-01-05 24:00:00",
    "2024-01-05 10",
]
LABELS = [
    "smart tv",
    " SMART TV ",
    "Smart TV\t",
    "île maronde",
    "МИРВАНА",
    "a  b",
    "\U0001f600 x",
    "～",
    "hd\xa0",
]
GENRES = ["Drama", "Drama", " Drama ", "DRAMA", "Comedy", "Comedy", "Ésotérique"]
EMAILS = [
    "a@example.com",
    " A@EXAMPLE.COM ",
    "b@example.com",
    "c@example.com",
    "d@example.com",
    "none",
    "none",
]
PHONES = ["+999-1", "(999) 1", "999 2", "9993", "9994", "9995", "n/a", "٩"]

USER_IDS = [None, 0, -1, 2**63 - 1, *range(2**32, 2**32 + 12)]
MOVIE_IDS = [None, 0, 1, -(2**63), *range(2**33, 2**33 + 12)]
SESSION_IDS = [None] * 10 + [0, -5, 2**63 - 1, *range(2**34, 2**34 + 500)]

MOVIE_VALUES = {
    "title": LABELS,
    "content_type": ["Movie", " Series "],
    "genre_primary": GENRES,
    "genre_secondary": GENRES,
    "release_year": INTS,
    "duration_minutes": INTS,
    "rating": ["PG ", "R"],
    "language": LABELS,
    "country_of_origin": LABELS,
    "imdb_rating": DECIMALS,
    "production_budget": DECIMALS,
    "box_office_revenue": DECIMALS,
    "number_of_seasons": INTS,
    "number_of_episodes": INTS,
    "is_platform_original": FLAGS,
    "added_to_platform": DATES,
    "content_warning": FLAGS,
    "synopsis": [" two\nlines ", "long " * 5000],
}
USER_VALUES = {
    "name": [" Ann ", "Bo"],
    "email": EMAILS,
    "age": INTS,
    "country": LABELS,
    "state_province": LABELS,
    "city": LABELS,
    "subscription_plan": ["Basic", "basic ", "Premium"],
    "subscription_start_date": DATES,
    "is_active": FLAGS,
    "monthly_spend": ["9.99", "-4", "$9.99", "1e309"],
    "created_at": TIMESTAMPS,
    "phone": PHONES,
}
PLAY_LABEL_VALUES = {
    "watch_date": DATES,
    **dict.fromkeys(("device_type", "action", "quality", "location_country"), LABELS),
}
PLAY_TEXT_VALUES = {
    "watch_duration_minutes": INTS,
    "progress_percentage": DECIMALS,
    "is_download": FLAGS,
    "user_rating": INTS,
}
STORED_DOUBLES = [
    None,
    0.0,
    1.0,
    2.9,
    4.0,
    30.0,
    30.0,
    95.5,
    1440.9,
    1441.0,
    -0.9,
    -7.5,
    3e9,
    1e300,
    float("nan"),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "[]",
    "null",
    '[{"user_id": 1}]',
    '{"user_id": 1',
    '{"user_id": 1} x',
    "{}{}",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_USER_SCHEMA = {"user_id": "bigint", **dict.fromkeys(USER_VALUES, "string")}

RAW_SCHEMAS = {
    "movies": {"movie_id": "bigint", **dict.fromkeys(MOVIE_VALUES, "string")},
    "users": _USER_SCHEMA,
    "users_next": {**_USER_SCHEMA, "preferred_language": "string"},
    "users_monthly": {**_USER_SCHEMA, "extract_date": "date"},
    "watch_history": {
        name: "bigint" if name.endswith("_id") else "string" for name in SESSION
    },
    "watch_history_stream": PLAY_REPORT,
    "watch_messages": MESSAGE,
    "sharing_reviews": {
        "review_id": "bigint",
        "user_id": "bigint",
        "reviewed_on": "date",
        "is_shared": "boolean",
    },
}


def make_raw_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source table's schema. Omitted columns are null."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in RAW_SCHEMAS[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Write an export with the given rows. Omitted tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)

    def sample_fields(values: dict[str, list]) -> dict:
        return {
            name: rng.choice(BLANKS if rng.random() < 0.15 else choices)
            for name, choices in values.items()
        }

    def make_play() -> dict:
        user_id = USER_IDS[-1] if rng.random() < 0.3 else rng.choice([*USER_IDS, 77])
        ids = {
            "session_id": rng.choice(SESSION_IDS),
            "user_id": user_id,
            "movie_id": rng.choice([*MOVIE_IDS, 88]),
        }
        return {**ids, **sample_fields(PLAY_LABEL_VALUES)}

    def make_envelope(message_id: int) -> dict:
        return {
            "message_id": message_id,
            "received_at": datetime(2025, 2, 7)
            + timedelta(hours=6 * rng.randrange(64)),
        }

    def make_report(message_id: int) -> dict:
        base_time = rng.choice(
            [datetime(2025, 2, 10), datetime(2025, 2, 10), datetime(1969, 12, 31)]
        )
        started_at = base_time + timedelta(
            minutes=30 * rng.randrange(144), microseconds=rng.choice([0, 0, 1])
        )
        numeric_fields = {
            name: rng.choice(STORED_DOUBLES)
            for name, dtype in PLAY_REPORT.items()
            if dtype == "double"
        }
        event_metadata = {
            "started_at": started_at if rng.random() < 0.9 else None,
            **make_envelope(message_id),
        }
        return {
            **make_play(),
            **numeric_fields,
            **event_metadata,
            "is_download": rng.choice([None, True, False]),
        }

    def make_message(message_id: int) -> dict:
        fields = {
            **make_play(),
            "started_at": rng.choice(TIMESTAMPS),
            "extra": {"user_id": 5},
        }
        for name in ("user_id", *PLAY_TEXT_VALUES):
            fields[name] = rng.choice([3, -2, 2.5, "3", True, None, [1], 2**63])
        payload = (
            f" {json.dumps(fields)}\n"
            if rng.random() < 0.7
            else rng.choice([*MALFORMED_PAYLOADS, "{}"])
        )
        return {**make_envelope(message_id), "payload": payload}

    def make_user_snapshot() -> dict:
        extract_date = rng.choice(
            [date(2025, 1, 1), date(2025, 2, 1), date(2025, 2, 11)]
        )
        return {
            "user_id": rng.choice(USER_IDS),
            **sample_fields(USER_VALUES),
            "extract_date": extract_date,
        }

    def make_review(review_id: int) -> dict:
        outcome = {
            "reviewed_on": date(2025, 3, 1 + review_id),
            "is_shared": rng.choice([None, True, False]),
        }
        return {
            "review_id": review_id,
            "user_id": rng.choice([*USER_IDS, 77]),
            **outcome,
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    users = [
        {"user_id": rng.choice(USER_IDS), **sample_fields(USER_VALUES)}
        for _ in range(28)
    ]
    next_users = [row for row in users[6:] if row["user_id"] != users[0]["user_id"]] + [
        {**users[1], "user_id": 99}
    ]
    return {
        "movies": add_duplicates(
            [
                {"movie_id": rng.choice(MOVIE_IDS), **sample_fields(MOVIE_VALUES)}
                for _ in range(30)
            ]
        ),
        "users": add_duplicates(users),
        "users_next": add_duplicates(
            [
                {**row, **sample_fields({"preferred_language": [" fr "]})}
                for row in next_users
            ]
        ),
        "watch_history": add_duplicates(
            [{**make_play(), **sample_fields(PLAY_TEXT_VALUES)} for _ in range(500)]
        ),
        "watch_history_stream": add_duplicates(
            [make_report(message_id) for message_id in range(300)]
        ),
        "watch_messages": add_duplicates(
            [make_message(message_id) for message_id in range(120)]
        ),
        "users_monthly": add_duplicates([make_user_snapshot() for _ in range(45)]),
        "sharing_reviews": [make_review(review_id) for review_id in range(30)],
    }
