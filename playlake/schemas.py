"""The lake's three entities, their cleaning rules and the explicit table schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from playlake.functions.text import lower_case, title_case, trim_spaces

Schema = Mapping[str, str]
"""Mapping of column names to SQL type names, in table order."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


@dataclass(frozen=True)
class Entity:
    """The key, column types and cleaning rules of an entity.

    The columns in `types` and `tidy` are required. If `closed` is true, the output has only the columns in
    `types`, in that order. Otherwise, source column order is preserved and undeclared columns pass through.
    """

    name: str
    key: str
    types: Schema
    tidy: Mapping[str, Callable[[Column], Column]]
    closed: bool = False


MOVIES = Entity(
    name="movies",
    key="movie_id",
    types={
        "release_year": "int",
        "duration_minutes": "int",
        "imdb_rating": "float",
        "production_budget": "double",
        "box_office_revenue": "double",
        "number_of_seasons": "int",
        "number_of_episodes": "int",
        "is_platform_original": "boolean",
        "added_to_platform": "date",
        "content_warning": "boolean",
    },
    tidy=dict.fromkeys(
        (
            "title",
            "content_type",
            "genre_primary",
            "genre_secondary",
            "rating",
            "language",
            "country_of_origin",
        ),
        trim_spaces,
    ),
)

USERS = Entity(
    name="users",
    key="user_id",
    types={
        "age": "int",
        "subscription_start_date": "date",
        "is_active": "boolean",
        "monthly_spend": "double",
        "created_at": "timestamp",
    },
    tidy={
        "email": lower_case,
        "country": title_case,
        "state_province": title_case,
        "city": title_case,
    },
)

SESSION: Schema = {
    "session_id": "bigint",
    "user_id": "bigint",
    "movie_id": "bigint",
    "watch_date": "date",
    "device_type": "string",
    "watch_duration_minutes": "int",
    "progress_percentage": "float",
    "action": "string",
    "quality": "string",
    "location_country": "string",
    "is_download": "boolean",
    "user_rating": "int",
}

SESSIONS = Entity(
    name="watch_history",
    key="session_id",
    types=SESSION,
    tidy=dict.fromkeys(
        ("device_type", "action", "quality", "location_country"), title_case
    ),
    closed=True,
)

AUDIT: Schema = {"ingestion_date": "date", "source_system": "string"}

SILVER_SESSION: Schema = {**SESSION, **AUDIT}

# Metadata the broker adds to each message. `received_at` is in UTC, stored without a time zone.
ENVELOPE: Schema = {"message_id": "bigint", "received_at": "timestamp_ntz"}

MESSAGE: Schema = {**ENVELOPE, "payload": "string"}

# Session columns with the raw types sent by the player.
REPORTED_SESSION: Schema = {
    **SESSION,
    "watch_date": "string",
    "watch_duration_minutes": "double",
    "progress_percentage": "double",
    "user_rating": "double",
}

# Schema of the bronze stream table.
PLAY_REPORT: Schema = {**ENVELOPE, "started_at": "timestamp_ntz", **REPORTED_SESSION}
