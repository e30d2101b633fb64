"""Tests for JSON validation and unnesting. The malformed bodies are synthetic."""

import json

from coinweir import schemas
from coinweir.operators import documents, envelopes, unnest
from coinweir.operators.queries import unwrap_envelope
from coinweir.sources import flows
from coinweir.sources.sql import FILES_CTE
from coinweir.sources.tables import read_table
from tests.builders import at, make_df, make_landing_df
from tests.compare import to_multiset, run_sql, collect_tuples


def inspect_payloads(spark, feed: str, *bodies, folder: str = "daily") -> list:
    inspected_df = documents.inspect(
        make_landing_df(spark, feed, *bodies, folder=folder)
    )
    return [
        row.problem or (row.record_count, row.flat_row_count)
        for row in inspected_df.collect()
    ]


def records(spark, feed: str, schema: str, *bodies):
    return unnest.explode_records(
        documents.with_typed_records(make_landing_df(spark, feed, *bodies), schema)
    )


def test_body_must_be_exactly_one_object_or_array(spark):
    bodies = [
        "",
        " ",
        "7",
        '"text"',
        "null",
        "<html>",
        '{"data": [',
        "[] []",
        "[],1",
        "[]]",
        "[{},]",
        "{'data': []}",
        "[NaN]",
    ]
    assert inspect_payloads(spark, "etf", *bodies) == ["malformed"] * len(bodies)
    assert inspect_payloads(spark, "etf", "\n [{}] \r\n") == [(1, 1)]


def test_standard_envelope_requires_strict_json(spark):
    invalid_values = [
        "NaN",
        "01",
        "'a'",
        "/* c */ 1",
        '"\t"',
        r'"\x"',
        "[1,]",
        "{a: 1}",
    ]
    bodies = [f'{{"data": [], "other": {value}}}' for value in invalid_values]
    bodies += [
        '{"data": []}' + trailing
        for trailing in (" x", ", {}", "]}", ',{"_checksum": 0}]}')
    ]
    assert inspect_payloads(spark, "etf", *bodies) == ["malformed"] * len(bodies)


def test_validation_matches_strict_parser_on_single_character_mutations(spark):
    def is_json(body: str) -> bool:
        try:
            json.loads(body)
        except ValueError:
            return False
        return True

    valid_body = (
        '{"data":[{"date":"a\\n","other":[-1.5e3,true,{}]}],"status":{"elapsed":10}}'
    )
    replacements = [*"{}[]\",:\\ \n\x0b\x00\ufeff-+.e0'/", ""]
    bodies = [
        valid_body[:index] + replacement + valid_body[index + num_removed :]
        for index in range(len(valid_body) + 1)
        for replacement in replacements
        for num_removed in (0, 1)
    ]
    files_df = make_df(
        spark,
        "raw_files",
        [
            {"path": body, "feed": "etf", "folder": "daily", "body": body}
            for body in bodies
        ],
    )
    expected = {body: is_json(body) for body in bodies}
    assert (
        dict(
            collect_tuples(
                documents.inspect(files_df).selectExpr(
                    "path", "problem IS DISTINCT FROM 'malformed'"
                )
            )
        )
        == expected
    )
    assert (
        dict(
            collect_tuples(
                envelopes.describe_envelopes(files_df).select("path", "parsed")
            )
        )
        == expected
    )


def test_error_response_is_reported_as_no_payload(spark):
    assert (
        inspect_payloads(
            spark, "coins", {"status": {"error_code": "429"}}, {"data": None}
        )
        == ["no_payload"] * 2
    )
    assert (
        inspect_payloads(spark, "news", {"Note": "slow down"}, [], {"data": []})
        == ["no_payload"] * 3
    )


def test_payload_shape_is_validated_per_feed(spark):
    single = {"data": {"value": 1}}
    array = {"data": [{}, {}]}
    keyed = {"data": {"1": {}, "2": {}, "3": {}}}
    assert inspect_payloads(
        spark, "fear_greed", single, array, {"data": {}}, {"value": 1}
    ) == [(1, 1), (2, 2), (0, 0), (1, 1)]
    assert inspect_payloads(spark, "coins", single, array, keyed) == [
        "wrong_shape",
        (2, 2),
        (3, 3),
    ]
    assert inspect_payloads(spark, "index", single, array) == [(1, 0), "wrong_shape"]
    assert inspect_payloads(spark, "index", single, array, folder="history") == [
        "wrong_shape",
        (2, 0),
    ]


def test_json_encoded_strings_are_not_parsed_as_records(spark):
    assert (
        inspect_payloads(
            spark, "etf", {"data": "[]"}, {"data": [{}, "{}"]}, {"data": [None]}
        )
        == ["wrong_shape"] * 3
    )


def test_news_row_count_sums_topics_and_tickers_for_either_payload_key(spark):
    articles = [
        {"topics": [{}, {}, None], "ticker_sentiment": [{}, {}, {}]},
        {"topics": None, "ticker_sentiment": [{}]},
        {},
    ]
    assert inspect_payloads(
        spark,
        "news",
        {"feed": articles},
        {"feed": None, "feeds": articles},
        {"feed": []},
    ) == [
        (3, 6),
        (3, 6),
        (0, 0),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = [5, 5.0, 5.5, "5", True, [5], None, 2**63 - 1, 2**63]
    body = [{"num_tokens": value, "volume": value, "name": "kept"} for value in values]
    rows = collect_tuples(
        records(spark, "categories", schemas.CATEGORY_RECORD, body).select(
            "num_tokens", "volume", "name"
        )
    )
    assert [row[0] for row in rows] == [
        5,
        5,
        None,
        None,
        None,
        None,
        None,
        2**63 - 1,
        None,
    ]
    assert [row[1] for row in rows] == [
        5.0,
        5.0,
        5.5,
        None,
        None,
        None,
        None,
        2.0**63,
        2.0**63,
    ]
    assert {row[2] for row in rows} == {"kept"}


def test_duplicate_json_key_keeps_last_value(spark):
    df = records(
        spark,
        "fear_greed",
        schemas.FEAR_GREED_RECORD,
        '{"data": {"value": 1, "value": 2}}',
    )
    assert collect_tuples(df.select("value")) == [(2,)]
    df = records(
        spark,
        "coins",
        schemas.COIN_RECORD,
        '{"data": {"7": {"id": 1}, "7": {"id": 2}}}',
    )
    assert collect_tuples(df.select("id")) == [(2,)]


def test_single_type_mismatch_in_a_file_reads_as_null(spark):
    bodies = [
        {"data": [{"volume": value, "name": "kept"}]}
        for value in ("NaN", "Infinity", "", "5", True, {})
    ]
    df = records(spark, "categories", schemas.CATEGORY_RECORD, *bodies).select(
        "volume", "name"
    )
    assert collect_tuples(df) == [(None, "kept")] * len(bodies)


def test_reads_all_records_from_large_keyed_document(spark):
    body = {
        "data": {f"{number:024}": {"num_tokens": number} for number in range(20_000)}
    }
    assert collect_tuples(
        records(spark, "categories", schemas.CATEGORY_RECORD, body)
        .groupBy()
        .sum("num_tokens")
    ) == [(199_990_000,)]


def test_lenient_explode_skips_only_invalid_records(spark):
    snapshots = [
        {"value": 1, "constituents": ["x", {"id": 1}]},
        "oops",
        {"value": 2, "constituents": [{"id": 2}]},
    ]
    files_df = make_landing_df(spark, "index", {"data": snapshots}, folder="history")
    assert collect_tuples(
        unnest.explode_constituents_lenient(files_df).select("value", "coin_id")
    ) == [(1.0, 1), (2.0, 2)]


def test_envelope_description(spark):
    status = {
        "timestamp": "2025-01-02T03:04:05.678Z",
        "error_code": "0",
        "error_message": "",
        "elapsed": 9,
        "credit_count": "1",
    }
    files_df = make_landing_df(
        spark,
        "index",
        {"data": 7, "status": status},
        {"data": None, "feeds": []},
        {"data": None},
        [1],
        '{"data": 1',
    )
    assert [
        row[2:] for row in collect_tuples(envelopes.describe_envelopes(files_df))
    ] == [
        (True, "data", "scalar", at("2025-01-02T03:04:05.678"), "0", "", 9, None),
        (True, "feeds", "array", *[None] * 5),
        (True, *[None] * 7),
        (True, None, "array", *[None] * 5),
        (False, *[None] * 7),
    ]


def test_unwrapped_payloads_equal_the_originals(spark, awkward_dir):
    def parse_payloads(result) -> dict:
        return {
            path: payload and json.loads(payload)
            for path, payload in collect_tuples(result)
        }

    expected = run_sql(
        f"WITH {FILES_CTE} SELECT path, payload::VARCHAR FROM payloads", awkward_dir
    )
    assert parse_payloads(
        unwrap_envelope(spark, awkward_dir).drop("feed")
    ) == parse_payloads(expected)


def test_news_rows_are_the_union_of_topic_and_ticker_rows(spark, awkward_dir):
    news_df = read_table(spark, awkward_dir, "news_articles")
    assert to_multiset(unnest.news_rows(news_df)) == to_multiset(
        unnest.explode_topics(news_df).unionByName(
            unnest.explode_tickers(news_df), True
        )
    )


def test_table_rows_skip_header_captions_comments_and_later_tables(spark):
    page = """<script>"<tbody></tbody>"</script><table><thead><tr><td>x</td></tr></thead><TBODY class="a>b">
        <tr><td>header</td></tr><tr><th>caption</th></tr><!-- <tr><td>old</td></tr> -->
        <TR><TD align=right>(1.5)</TD><td></td></TR></TBODY></table>
        <table><tbody><tr></tr><tr><td>y</td></tr></tbody></table>"""
    pages_df = make_df(
        spark, "page_id bigint, html string", [(1, page), (2, "<p>No table</p>")]
    )
    assert collect_tuples(flows.with_signed_amounts(flows.table_rows(pages_df))) == [
        (1, 1, ["-1.5", ""])
    ]
