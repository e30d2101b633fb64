"""Parse landed JSON text into validated, typed records.

The input is always a DataFrame of landed files with ``path``, ``feed``, ``folder`` and ``body``.
Each body is parsed in the task that read it, and an invalid one never fails the job. It is flagged with a
``problem`` instead: ``malformed``, ``no_payload`` or ``wrong_shape``. Valid files have a null ``problem``.
"""

from collections.abc import Callable
from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from coinweir.functions import json_values
from coinweir.functions.json_values import (
    has_key,
    let,
    get_json_field,
    parse_json_strict,
    parse_json_document,
)
from coinweir.functions.text import count_non_null
from coinweir.operators.evaluation import with_computed_once
from coinweir.operators.joins import fits_broadcast

# Predicates for the files whose payload may be a list, an object keyed by id, or a single record.
_ACCEPTS_LIST = "NOT (feed = 'index' AND folder = 'daily')"
_ACCEPTS_KEYED_OBJECT = "feed IN ('categories', 'coins', 'etf')"
_ACCEPTS_SINGLE_RECORD = "feed = 'fear_greed' OR (feed = 'index' AND folder = 'daily')"

# Records in these feeds flatten to one row per element of the listed arrays; all others flatten to one row.
_UNNESTED_LISTS = {"index": ("constituents",), "news": ("topics", "ticker_sentiment")}

# The minimal record schema needed to count flattened rows.
_COUNT_ONLY_SCHEMA = "constituents array<struct<>>, topics array<struct<>>, ticker_sentiment array<struct<>>"


def with_parsed(files: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column that parses the body, evaluated once no matter how often it is referenced."""
    # Allow duplicate JSON keys (the last value wins); by default Spark treats them as malformed.
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_computed_once(files, name, parse_expr)


def _extract_payload(document: Column) -> Column:
    return (
        F.when(
            F.col("feed") == "news",
            F.coalesce(
                get_json_field(document, "feed"), get_json_field(document, "feeds")
            ),
        )
        .when(
            has_key(document, "status") | has_key(document, "data"),
            get_json_field(document, "data"),
        )
        .otherwise(document)
    )


def with_payload(files: DataFrame) -> DataFrame:
    """Add ``payload``, the parsed body without its envelope.

    News is nested under ``feed``, or ``feeds`` when merged from paginated responses. Other feeds use ``data``,
    and their documents pass through unchanged if they have neither ``data`` nor ``status``.
    """
    return with_parsed(
        files, "payload", let(parse_json_document("body"), _extract_payload)
    )


def _extract_records(payload: Column, record_type: DataType) -> Column:
    """Convert a payload to an array of records, accepting the shapes allowed for its feed and folder.

    Any other payload shape yields null, and a record that isn't an object yields a null element.
    """
    has_fields = F.array_size(F.map_keys(payload.try_cast("map<string, struct<>>"))) > 0
    return F.coalesce(
        F.when(F.expr(_ACCEPTS_LIST), payload.try_cast(ArrayType(record_type))),
        F.when(
            F.expr(_ACCEPTS_KEYED_OBJECT),
            F.map_values(payload.try_cast(MapType(StringType(), record_type))),
        ),
        F.when(
            F.expr(_ACCEPTS_SINGLE_RECORD),
            F.array_repeat(payload.try_cast(record_type), has_fields.cast("int")),
        ),
    )


def _parse_result(problem: Column, records: Column) -> Column:
    return F.struct(problem.alias("problem"), records.alias("records"))


def _result_if_valid(records: Column) -> Column:
    return F.when(F.forall(records, F.isnotnull), _parse_result(F.lit(None), records))


def _parse_and_validate(
    record_type: DataType, convert: Callable[[Column], Column]
) -> Column:
    """Parse any body and return its problem or its records, each cast to ``record_type`` and passed to ``convert``."""

    def validate(document: Column, payload: Column) -> Column:
        records = F.transform(
            _extract_records(payload, record_type),
            lambda x: F.when(x.isNotNull(), convert(x)),
        )
        problem = (
            F.when(document.isNull(), "malformed")
            .when(payload.isNull(), "no_payload")
            .otherwise("wrong_shape")
        )
        return F.coalesce(
            let(records, _result_if_valid), _parse_result(problem, F.lit(None))
        )

    return let(
        parse_json_document("body"),
        lambda doc: let(_extract_payload(doc), lambda payload: validate(doc, payload)),
    )


def _fast_parse_list(record_type: DataType) -> Column:
    return parse_json_strict(
        "body", {"data": ArrayType(record_type)}, lambda document: document["data"]
    )


def _fast_parse_articles(record_type: DataType) -> Column:
    fields = dict.fromkeys(("feed", "feeds"), ArrayType(record_type))
    return parse_json_strict(
        "body", fields, lambda document: F.coalesce(document["feed"], document["feeds"])
    )


def _fast_parse_keyed(record_type: DataType) -> Column:
    def extract_values(document: Column) -> Column:
        keys = F.map_keys(document["data"])
        return F.when(F.array_distinct(keys) == keys, F.map_values(document["data"]))

    return parse_json_strict(
        "body", {"data": MapType(StringType(), record_type)}, extract_values
    )


def _fast_parse_single_or_list(record_type: DataType) -> Column:
    def wrap_in_array(document: Column) -> Column:
        # An all-null struct may come from an empty object, which doesn't count as a record.
        return F.when(
            F.to_json(document["data"], {"ignoreNullFields": "true"}) != "{}",
            F.array(document["data"]),
        )

    single_record = parse_json_strict("body", {"data": record_type}, wrap_in_array)
    return F.when(F.col("folder") == "daily", single_record).otherwise(
        _fast_parse_list(record_type)
    )


# Parsers for each feed's most common valid shape. Each returns null for a body of any other shape.
_FAST_PATH_PARSERS = {
    ("categories", "etf"): _fast_parse_list,
    ("news",): _fast_parse_articles,
    ("coins",): _fast_parse_keyed,
    ("fear_greed", "index"): _fast_parse_single_or_list,
}


@cache
def _typed_parse_result(record_schema: str, feed: str | None) -> Column:
    """Build the typed parse expression. Cached because building it takes longer than parsing a small file."""
    record_type = DataType.fromDDL(record_schema)
    fast_paths = (
        F.when(F.col("feed").isin(*feeds), parser(record_type))
        for feeds, parser in _FAST_PATH_PARSERS.items()
        if feed is None or feed in feeds
    )
    fallback = _parse_and_validate(
        json_values.with_variant_numbers(record_type),
        lambda x: json_values.cast_variant_numbers(x, record_type),
    )
    return F.coalesce(let(F.coalesce(*fast_paths), _result_if_valid), fallback)


def _with_parse_result(files: DataFrame, parse_result: Column) -> DataFrame:
    parsed = with_parsed(files, "finding", parse_result)
    return parsed.selectExpr(
        "* EXCEPT (body, finding)",
        "if(finding.problem IS NULL, NULL, body) AS body",
        "finding.*",
    )


def with_typed_records(
    files: DataFrame, record_schema: str, feed: str | None = None
) -> DataFrame:
    """Add ``problem`` and, for valid files, ``records`` typed by ``record_schema``. Only invalid files keep ``body``.

    Unknown fields are ignored. Missing fields are read as null, as are numeric fields whose value isn't a
    JSON number. A single typed fast-path parse handles nearly all files; only the rest are parsed again. If
    all files belong to one feed, pass ``feed`` to keep the query plan small.
    """
    return _with_parse_result(files, _typed_parse_result(record_schema, feed))


def with_field_types(files: DataFrame) -> DataFrame:
    """Like :func:`with_typed_records`, but each record is an array of its top-level keys and their JSON types."""

    def get_field_types(record: Column) -> Column:
        return F.map_entries(
            F.transform_values(record, lambda _, value: json_values.json_type(value))
        )

    return _with_parse_result(
        files,
        _parse_and_validate(DataType.fromDDL("map<string, variant>"), get_field_types),
    )


def _count_flat_rows_for_feed(record: Column, feed: str) -> Column:
    return reduce(add, (count_non_null(record[name]) for name in _UNNESTED_LISTS[feed]))


def _count_flat_rows(record: Column) -> Column:
    counts = (
        F.when(F.col("feed") == feed, _count_flat_rows_for_feed(record, feed))
        for feed in _UNNESTED_LISTS
    )
    return F.coalesce(*counts, F.lit(1))


def flat_row_count(feed: str) -> Column:
    """Count the rows that a file's typed ``records`` flatten to; null if the file is invalid."""
    if feed not in _UNNESTED_LISTS:
        return F.array_size("records").cast("bigint")
    return F.aggregate(
        "records",
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + _count_flat_rows_for_feed(x, feed),
    )


def _counts(records: Column) -> dict[str, Column]:
    row_count = F.aggregate(
        records, F.lit(0).cast("bigint"), lambda acc, x: acc + _count_flat_rows(x)
    )
    return {
        "record_count": F.array_size(records).cast("bigint"),
        "flat_row_count": row_count,
    }


def with_payload_counts(payloads: DataFrame) -> DataFrame:
    """Add ``record_count`` and ``flat_row_count`` to valid payloads that are already unwrapped."""
    return payloads.withColumns(
        _counts(
            _extract_records(F.col("payload"), DataType.fromDDL(_COUNT_ONLY_SCHEMA))
        )
    )


def inspect(files: DataFrame) -> DataFrame:
    """Add ``problem``, ``record_count`` and ``flat_row_count`` to files from any mix of feeds.

    The counts are null for invalid files. No field values are read, so this is cheaper than a full load.
    """
    return (
        with_typed_records(files, _COUNT_ONLY_SCHEMA)
        .withColumns(_counts(F.col("records")))
        .drop("records")
    )


def inspect_selected(files: DataFrame, selected: DataFrame) -> DataFrame:
    """Add the results of :func:`inspect` to ``selected``, a materialized table with one row per ``path``.

    File bodies are never shuffled. A small path list is broadcast so that only its files are parsed;
    a large one is joined with the results for all files.
    """
    result_columns = ("path", "problem", "record_count", "flat_row_count")
    bodies = files.select("path", "feed", "folder", "body")
    paths = selected.select("path")
    if fits_broadcast(paths):
        bodies = bodies.join(F.broadcast(paths), "path", "left_semi")
    return selected.join(inspect(bodies).select(*result_columns), "path")
