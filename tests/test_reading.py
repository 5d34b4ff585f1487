"""Test casting stored values to their target types. The malformed strings are synthetic test data."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from playlake.functions import clock
from playlake.functions.fingerprint import fingerprint
from playlake.silver.cleaning import cast_column
from tests.compare import to_arrow

NULL_CASES = dict.fromkeys([None, "", "  ", "n/a"])

CAST_CASES = {
    ("string", "int"): {
        **{
            "42": 42,
            " +7\t": 7,
            "-3.7": -3,
            "4.": 4,
            "007": 7,
            "-2147483648.9": -(2**31),
            "8.5\r\n": 8,
        },
        **dict.fromkeys(
            [
                "2147483648",
                ".5",
                "1e2",
                "1 2",
                "٣",
                "5\xa0",
                "\x015",
                "1.2.3",
                *NULL_CASES,
            ]
        ),
    },
    ("string", "bigint"): {"50000000000": 50_000_000_000, "9223372036854775808": None},
    ("string", "float"): {"0.5": 0.5, "1e39": None},
    ("string", "double"): {
        **{
            "1.2e+07": 1.2e7,
            ".5": 0.5,
            "-6.": -6.0,
            "\t356000001 ": 356000001.0,
            "1e39": 1e39,
        },
        **dict.fromkeys(
            [
                "1e309",
                "NaN",
                "Infinity",
                "inf",
                "1d",
                "0x1p3",
                "6,5",
                "80%",
                "$9.99",
                ".",
                *NULL_CASES,
            ]
        ),
    },
    ("string", "boolean"): {
        **dict.fromkeys(["t", "TRUE", " y\t", "Yes", "1"], True),
        **dict.fromkeys(["F", "false", "n", "NO\n", "0"], False),
        **dict.fromkeys(["maybe", "2", "1.0", *NULL_CASES]),
    },
    ("string", "date"): {
        **{
            "2024": date(2024, 1, 1),
            "2024-2": date(2024, 2, 1),
            " 2024-2-29\t": date(2024, 2, 29),
        },
        **{
            "2025-01-05T23:59-08:00": date(2025, 1, 5),
            "2025-1-5 any\nthing": date(2025, 1, 5),
        },
        **dict.fromkeys(
            [
                "2025-02-29",
                "2025-13",
                "01/02/2025",
                "2025-01 10:00",
                "+2025-01-01",
                "25-1-1",
                *NULL_CASES,
            ]
        ),
        **dict.fromkeys(["0000-01-01", "12025-01-01", "2025-01-05x", "2025-001-05"]),
        **{
            "2025-1-5 7": date(2025, 1, 5),
            "0999-12-31": date(999, 12, 31),
            "9999-12-31": date.max,
        },
        **dict.fromkeys(
            [
                "20250-01-1",
                "2025-01-1\x0b",
                "\x7f2025-1-11",
                "2025-01-٣",
                "2025-1 1-1",
                "12/02/2025",
            ]
        ),
    },
    ("string", "timestamp"): {
        "2024-05": datetime(2024, 5, 1),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-11-3T1:30 ": datetime(2024, 11, 3, 1, 30),
        "2024-01-05 00:15+02:00": datetime(2024, 1, 4, 22, 15),
        "2024-01-05 10:00Z": datetime(2024, 1, 5, 10),
        "2024-01-05T10:00:01.1234569-00:30\t": datetime(2024, 1, 5, 10, 30, 1, 123456),
        **dict.fromkeys(
            [
                "2024-01-05 24:00",
                "2024-01-05 10",
                "2024-01-05 10:00:00 UTC",
                "10:00:00",
                *NULL_CASES,
            ]
        ),
    },
    ("double", "int"): {
        -3.7: -3,
        2147483647.9: 2**31 - 1,
        3e9: None,
        float("inf"): None,
        float("nan"): None,
    },
    ("double", "float"): {
        0.25: 0.25,
        1e300: None,
        float("-inf"): None,
        float("nan"): None,
    },
    ("timestamp_ntz", "timestamp"): {
        ts: ts
        for ts in (
            datetime(2024, 3, 10, 2, 30),
            datetime(1969, 12, 31, 23, 59, 59, 500000),
        )
    },
    ("date", "string"): {date(2025, 1, 5): "2025-01-05"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("stored", "target"), CAST_CASES)
def test_cast_column_returns_expected_values(spark, configure, ansi, stored, target):
    configure("spark.sql.ansi.enabled", ansi)
    cases = CAST_CASES[stored, target]
    df = spark.createDataFrame([(value,) for value in cases], f"value {stored}")
    result = df.select(cast_column(df, "value", target).alias("read"))
    assert result.dtypes == [("read", target)]
    assert dict(zip(cases, to_arrow(result)["read"].to_pylist(), strict=True)) == cases


def reference_parse_int(text):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def reference_parse_double(text):
    match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if match and math.isfinite(float(text)) else None


def reference_parse_date(text):
    match = re.fullmatch(
        r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?", text, re.DOTALL
    )
    try:
        return match and date(*(int(part or 1) for part in match.groups()))
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("target", "plain", "sound"),
    [
        ("int", reference_parse_int, "-214748364.5"),
        ("double", reference_parse_double, "10.5e+30"),
        ("date", reference_parse_date, "2024-02-29"),
    ],
)
def test_cast_column_matches_reference_parser_on_fuzzed_input(
    spark, target, plain, sound
):
    rng, fuzzed_inputs = random.Random(8), set()
    while len(fuzzed_inputs) < 5000:
        characters = list(sound)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randrange(3)] = rng.choices(
                "0019--+. Txed\t\n\x0b\x7f٣", k=rng.randrange(2)
            )
        fuzzed_inputs.add("".join(characters))
    df = spark.createDataFrame([(text,) for text in fuzzed_inputs], "value string")
    result = to_arrow(
        df.withColumn("read", cast_column(df, "value", target))
    ).to_pydict()
    assert dict(zip(result["value"], result["read"], strict=True)) == {
        text: plain(text.strip(" \t\r\n")) for text in fuzzed_inputs
    }


def test_clock_functions_use_utc_before_and_after_unix_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 11, 3, 5, 45),
        datetime(2025, 1, 1),
    ]
    instant = clock.from_utc_ntz(col("moment"))
    result = spark.createDataFrame(
        [(ts,) for ts in timestamps], "moment timestamp_ntz"
    ).select(
        clock.utc_date(instant),
        clock.utc_hour(instant),
        clock.to_utc_ntz(clock.truncate_to_period(instant, clock.MICROS_PER_HOUR)),
        clock.to_utc_ntz(clock.add_minutes(instant, 1440)),
    )
    assert result.collect() == [
        (
            ts.date(),
            ts.hour,
            ts.replace(minute=0, second=0, microsecond=0),
            ts + timedelta(days=1),
        )
        for ts in timestamps
    ]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def compute_fingerprint(*rows):
        return (
            spark.createDataFrame(list(rows), "a string, b string")
            .agg(fingerprint(["a", "b"]))
            .first()[0]
        )

    assert compute_fingerprint(("x", None), ("y", "z")) == compute_fingerprint(
        ("y", "z"), ("x", None)
    )
    assert (
        len(
            {
                compute_fingerprint(("x", None)),
                compute_fingerprint((None, "x")),
                compute_fingerprint(("x", None), ("x", None)),
            }
        )
        == 3
    )
