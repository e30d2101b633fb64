import html
from datetime import UTC, date, datetime, timedelta, timezone
from html.entities import html5
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coinweir.functions import labels, markup, numbers, text, times
from tests.builders import at, make_df
from tests.compare import collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
DATETIME_STRATEGY = st.datetimes(datetime(1700, 1, 1), datetime(2260, 1, 1))


def apply(spark, column_fn, data_type: str, values) -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        result for (result,) in collect_tuples(df.select(column_fn(F.col("value"))))
    ]


def check(spark, column_fn, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, column_fn, data_type, cases))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_timestamp_strings(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    invalid_inputs = [
        None,
        "",
        "junk",
        "T12",
        "2025",
        "2024-02-30T00:00:00Z",
        "20240102T240000",
        "2024-01-02 03:04:05",
    ]
    invalid_inputs += [
        "2024-01-02T03:04:05Z\n",
        "20240102T030405Z",
        "2024-01-02T03:04:05.0123456789",
        "２０２４0102T030405",
    ]
    valid_cases = {
        "20240102T030405": at("2024-01-02T03:04:05"),
        "2024-01-02T03:04:05+07:00": at("2024-01-01T20:04:05"),
        "2024-01-02T03:04:05.5": at("2024-01-02T03:04:05.500"),
        "2025-03-09T02:30:00": at("2025-03-09T02:30"),
        "1969-12-31T23:59:59.999999999Z": at("1969-12-31T23:59:59.999"),
    }
    check(
        spark, times.parse_time, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(DATETIME_STRATEGY, st.integers(-14 * 60, 14 * 60)), min_size=50)
)
def test_iso_strings_parse_to_utc_floored_to_milliseconds(spark, cases):
    zoned = [
        ts.replace(tzinfo=UTC).astimezone(timezone(timedelta(minutes=offset)))
        for ts, offset in cases
    ]
    floored = [ts.replace(microsecond=ts.microsecond // 1000 * 1000) for ts, _ in cases]
    assert (
        apply(spark, times.parse_time, "string", [ts.isoformat() for ts in zoned])
        == floored
    )
    assert apply(spark, times.floor_to_millis, "timestamp", floored) == floored


@HYPOTHESIS_SETTINGS
@given(st.lists(DATETIME_STRATEGY, min_size=50))
def test_calendar_functions_use_utc(spark, moments):
    moments = [*moments, at("2025-03-09T02:30"), at("1969-12-31T23:59:59.5")]
    days = [ts.date() for ts in moments]
    assert apply(spark, times.utc_day, "timestamp", moments) == days
    assert apply(spark, times.utc_week, "timestamp", moments) == [
        day - timedelta(days=day.weekday()) for day in days
    ]
    assert apply(spark, times.utc_text, "timestamp", moments) == [
        str(ts.replace(tzinfo=UTC)) for ts in moments
    ]


def test_parses_epoch_strings(spark):
    invalid_cases = dict.fromkeys([None, "", "-1", "1.0", " 1", "1700000000000"])
    check(
        spark,
        times.parse_epoch,
        "string",
        {"0": at("1970-01-01"), "1700000000": at("2023-11-14T22:13:20")}
        | invalid_cases,
    )


def test_nanoseconds_are_floored_exactly(spark):
    cases = {
        1749253990002000000: at("2025-06-06T23:53:10.002"),
        1749253990001999999: at("2025-06-06T23:53:10.001999"),
        -1: at("1969-12-31T23:59:59.999999"),
        -(2**63): at("1677-09-21T00:12:43.145224"),
        None: None,
    }
    check(spark, times.from_nanos, "bigint", cases)


def test_parses_date_strings(spark):
    day = date(2024, 10, 2)
    check(
        spark,
        times.parse_iso_date,
        "string",
        {"2024-10-02": day} | dict.fromkeys(["2024-10-2", "2023-02-29", "2024"]),
    )
    invalid_cases = dict.fromkeys(
        ["31 Feb 2024", "2 October 2024", "2 Okt 2024", "Total", "", None]
    )
    check(
        spark,
        times.parse_spelled_date,
        "string",
        {"02 Oct 2024": day, "2 Oct 2024": day} | invalid_cases,
    )


def test_parses_numeric_strings(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "-",
            ".",
            "n/a",
            "NaN",
            "Infinity",
            "0,31",
            "1d",
            "0x1p3",
            "1e999",
            "\t1",
        ]
    )
    check(
        spark,
        numbers.parse_number,
        "string",
        {" -0.5 ": -0.5, "+1e-2": 0.01, ".5": 0.5, "5.": 5.0} | invalid_cases,
    )
    assert apply(spark, numbers.finite, "double", [1.5, nan, inf, -inf]) == [
        1.5,
        None,
        None,
        None,
    ]


def test_join_distinct_deduplicates_tags_in_first_seen_order(spark):
    tag_lists = [["b", None, "a", "b"], None, [], ["", "a", ""]]
    assert apply(spark, text.join_distinct, "array<string>", tag_lists) == [
        "b,a",
        "",
        "",
        ",a",
    ]


def test_accounting_negatives(spark):
    check(
        spark,
        text.signed_amount,
        "string",
        {"(1,012.5)": "-1,012.5", "-": "-", "(note)": "(note)", "(1": "(1"},
    )


def test_labels_at_threshold_boundaries(spark):
    fear_greed_cases = {
        0: "Extreme fear",
        19: "Extreme fear",
        20: "Fear",
        59: "Neutral",
        79: "Greed",
        100: "Extreme greed",
        None: None,
    }
    check(spark, labels.mood_band, "int", fear_greed_cases)
    sentiment_cases = {
        -0.35: "Bearish",
        -0.15: "Somewhat-Bearish",
        0.1499: "Neutral",
        0.15: "Somewhat-Bullish",
        0.35: "Bullish",
    }
    check(spark, labels.sentiment_label, "double", sentiment_cases)


def test_entity_decoding_matches_html_unescape(spark):
    texts = [
        "".join(f"&{name}" for name in html5 if name.endswith(";")),
        "&#45;&#x1F600;&#150;",
        "&amp;lt;",
        "&nbsp(1.5) &ampx &#45 &#x2d &notin",
        "a & b &zzz;",
    ]
    assert apply(spark, markup.decode_entities, "string", texts) == [
        html.unescape(encoded) for encoded in texts
    ]


def test_visible_text(spark):
    cases = {
        '<a title="a > b">x</a>': "x",
        "&nbsp; 1 <b>2</b>\n": "1 2",
        "1 < 2": "1 < 2",
        "&lt;b&gt;": "<b>",
        "<br/>": "",
    }
    check(spark, markup.visible_text, "string", cases)


def test_long_texts_are_not_truncated(spark):
    long_cell = '<span style="' + "x" * 200_000 + '">a' + " " * 200_000 + "b</span>"
    assert apply(spark, markup.visible_text, "string", [long_cell]) == [
        "a" + " " * 200_000 + "b"
    ]
    assert apply(
        spark, text.distinct_words, "string", ["Spam, " * 100_000 + "ÉND"]
    ) == [["spam", "énd"]]
