"""Parse the response envelope of a landed file: the key that holds the payload, and the provider's status."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coinweir.functions.json_values import (
    json_container_type,
    let,
    parse_json_strict,
    parse_json_document,
    cast_variant_numbers,
    with_variant_numbers,
)
from coinweir.functions.times import parse_time
from coinweir.operators.documents import with_parsed
from coinweir.schemas import STATUS

# In priority order: the first key with a non-null value holds the payload.
PAYLOAD_KEYS = ("data", "feed", "feeds")

# Schemas that validate a payload's JSON type while skipping its content.
_SKIP_PAYLOAD_SCHEMAS = {"object": "struct<>", "array": "array<struct<>>"}


def _envelope_struct(key: Column, kind: Column, status: Column) -> Column:
    return F.struct(
        key.alias("payload_key"), kind.alias("payload_kind"), status.alias("status")
    )


def _fast_parse_envelope(kind: str) -> Column:
    """Parse the envelope if the body has a payload of this ``kind`` and a well-typed status; otherwise return null."""
    fields = dict.fromkeys(
        PAYLOAD_KEYS, DataType.fromDDL(_SKIP_PAYLOAD_SCHEMAS[kind])
    ) | {"status": DataType.fromDDL(STATUS)}

    def build_envelope(document: Column) -> Column:
        key = F.coalesce(
            *(F.when(document[key].isNotNull(), key) for key in PAYLOAD_KEYS)
        )
        return F.when(
            key.isNotNull(), _envelope_struct(key, F.lit(kind), document["status"])
        )

    return parse_json_strict("body", fields, build_envelope)


def _parse_generic_envelope(document: Column) -> Column:
    status_type = DataType.fromDDL(STATUS)
    keys = (*PAYLOAD_KEYS, "status")

    def build_envelope(fields: Column) -> Column:
        # A missing key is SQL NULL here, whereas an explicit JSON null is a variant null.
        has_value = {
            key: fields[key].isNotNull() & ~F.is_variant_null(fields[key])
            for key in PAYLOAD_KEYS
        }
        key = F.coalesce(*(F.when(has_value[key], key) for key in PAYLOAD_KEYS))
        payload = F.coalesce(
            *(F.when(has_value[key], fields[key]) for key in PAYLOAD_KEYS)
        )
        is_bare_payload = F.coalesce(*(fields[key] for key in keys)).isNull()
        payload_kind = F.coalesce(json_container_type(payload), F.lit("scalar"))
        kind = F.when(key.isNotNull(), payload_kind).when(
            is_bare_payload, json_container_type(document)
        )
        status = cast_variant_numbers(
            fields["status"].try_cast(with_variant_numbers(status_type)), status_type
        )
        return _envelope_struct(key, kind, status)

    fields_ddl = ", ".join(f"{key}: variant" for key in keys)
    return F.when(
        document.isNotNull(),
        let(document.try_cast(f"struct<{fields_ddl}>"), build_envelope),
    )


@cache
def _parse_envelope() -> Column:
    """Try the fast path suggested by the body's prefix, then the generic parser; null if the body is malformed."""
    has_object_prefix = F.col("body").rlike(r'\A\s*+\{\s*+"data"\s*+:\s*+\{')
    fast_path = F.when(has_object_prefix, _fast_parse_envelope("object")).otherwise(
        _fast_parse_envelope("array")
    )
    return F.coalesce(
        fast_path, let(parse_json_document("body"), _parse_generic_envelope)
    )


def describe_envelopes(files: DataFrame) -> DataFrame:
    """Return each file's ``parsed`` flag, payload key and kind, and status fields.

    A document with no envelope keys is treated as the payload itself. A malformed document yields only
    nulls, even if its status is still readable.
    """
    return with_parsed(files, "envelope", _parse_envelope()).select(
        "path",
        "feed",
        F.isnotnull("envelope").alias("parsed"),
        "envelope.payload_key",
        "envelope.payload_kind",
        parse_time(F.col("envelope.status.timestamp")).alias("status_time"),
        *(
            f"envelope.status.{name}"
            for name in ("error_code", "error_message", "elapsed", "credit_count")
        ),
    )
