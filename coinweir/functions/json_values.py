"""Strict JSON parsing, either against a schema or through ``VARIANT``.

:func:`parse_json_strict` is fast, but requires the entire document to match its schema. The other
helpers use Spark's ``VARIANT`` type, which preserves each value's JSON type. This distinguishes the
number ``1`` from the string ``"1"`` and a missing key from a null value, and keeps one invalid field
from affecting the others.

Both Spark parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in a two-element array with its checksum as the second element. The checksum only matches if
nothing follows the value.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often or in which branches it is used."""
    return F.transform(F.array(value), func)[0]


def parse_json_strict(
    column: str, fields: Mapping[str, DataType], extract: Callable[[Column], Column]
) -> Column:
    """Parse a string column as a JSON object with the given ``fields`` and apply ``extract`` to the result.

    Returns null unless the input is exactly one JSON object whose declared fields all match their types.
    """
    item_schema = StructType(
        [StructField(name, dtype) for name, dtype in fields.items()]
    ).add("_checksum", "long")
    wrapper_schema = (
        StructType().add("pair", ArrayType(item_schema)).add("misfit", "string")
    )
    wrapped_json = F.expr(
        f"""concat('{{"pair":[', {column}, ',{{"_checksum":', string(xxhash64({column})), '}}]}}')"""
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = parsed["misfit"].isNull() & (
            F.get(parsed["pair"], 1)["_checksum"] == F.xxhash64(column)
        )
        return F.when(is_valid, extract(parsed["pair"][0]))

    return let(
        F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
        extract_if_valid,
    )


def parse_json_document(column: str) -> Column:
    """Parse a string column containing exactly one JSON object or array; return null otherwise."""
    pair = F.expr(
        f"try_parse_json(concat('[', {column}, ',', string(xxhash64({column})), ']'))"
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(column)
        return F.when(is_valid, F.variant_get(parsed, "$[0]", "variant"))

    return F.when(F.col(column).rlike(r"\A\s*+[\[{]"), let(pair, extract_if_valid))


def has_key(value: Column, key: str) -> Column:
    """Return whether ``value`` is an object containing ``key``, even if that field is JSON null."""
    return F.variant_get(value, f"$.{key}", "variant").isNotNull()


def get_json_field(value: Column, key: str) -> Column:
    """Return an object's ``key`` field, or null if it is missing or JSON null."""
    field_value = F.variant_get(value, f"$.{key}", "variant")
    return F.when(~F.is_variant_null(field_value), field_value)


def json_container_type(value: Column) -> Column:
    """Return ``'object'`` or ``'array'`` without reading the contents, or null for any other type."""
    is_object = value.try_cast("struct<>").isNotNull()
    is_array = value.try_cast("array<struct<>>").isNotNull()
    return F.when(is_object, "object").when(is_array, "array")


def json_type(value: Column) -> Column:
    """Return the JSON type: ``object``, ``array``, ``null``, ``string``, ``boolean`` or ``number``."""
    scalar_type = F.schema_of_variant(value)
    return (
        json_container_type(value)
        .when(F.is_variant_null(value), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def json_number(value: Column) -> Column:
    """Cast a JSON number to double; quoted numbers and booleans become null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_integer(value: Column) -> Column:
    """Cast a JSON number to bigint if it is integral and fits in 64 bits; return null otherwise."""
    return F.when(json_number(value) % 1 == 0, value.try_cast("bigint"))


def with_variant_numbers(data_type: DataType) -> DataType:
    """Replace doubles and longs in ``data_type`` with variants, for :func:`cast_variant_numbers` to validate."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_variant_numbers(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_variant_numbers(data_type.elementType))
    return VariantType() if isinstance(data_type, (DoubleType, LongType)) else data_type


def cast_variant_numbers(value: Column, data_type: DataType) -> Column:
    """Cast a value of type ``with_variant_numbers(data_type)`` to ``data_type``."""
    if with_variant_numbers(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        result = value
        for field in data_type:
            if with_variant_numbers(field.dataType) != field.dataType:
                result = result.withField(
                    f"`{field.name}`",
                    cast_variant_numbers(value[field.name], field.dataType),
                )
        return result
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: cast_variant_numbers(item, data_type.elementType)
        )
    return (
        json_number(value) if isinstance(data_type, DoubleType) else json_integer(value)
    )
