"""Strict parsing of JSON message payloads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    variant_get,
    when,
    xxhash64,
)

from carelake.functions.numeric import finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Matches strings that could be a serialized JSON object, array, boolean or number.
_JSON_LIKE_PATTERN = r"(?s)\A(?:[\[{].*|true|false|[-+.\deE]++)\z"


def _parse_with_sentinel(payload_col: str, fields: Mapping[str, str]) -> Column:
    """Parse the payload as the first element of an array, followed by a sentinel holding the payload's hash.

    This exposes malformed JSON: a truncated payload consumes the sentinel, and trailing content displaces it.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {dtype}" for name, dtype in {**fields, "_seal": "bigint"}.items()
    )
    sentinel = xxhash64(payload_col).cast("string")
    json_array = concat(
        lit("["), col(payload_col), lit(',{"_seal":'), sentinel, lit("}]")
    )
    return from_json(json_array, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)


def with_payload_fields(
    messages_df: DataFrame, payload_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Replace a JSON string column with its parsed ``{name: type}`` fields. Supports batch and streaming.

    Missing fields and type mismatches yield null. All fields are null unless the payload is
    exactly one complete JSON object. Unknown fields are ignored.
    """
    # Using a generator makes Spark parse the payload once; a plain column would be re-parsed in every filter on it.
    parsed_df = messages_df.withColumn(
        "_parsed", explode(array(_parse_with_sentinel(payload_col, fields)))
    )
    body = get("_parsed", 0)
    is_valid = (size("_parsed") == 2) & (
        get("_parsed", 1)["_seal"] == xxhash64(payload_col)
    )
    values = {
        name: when(
            is_valid, _null_if_type_mismatch(body[name], dtype, payload_col, name)
        )
        for name, dtype in fields.items()
    }
    return parsed_df.withColumns(values).drop("_parsed", payload_col)


def _null_if_type_mismatch(
    value: Column, dtype: str, payload_col: str, field_name: str
) -> Column:
    if dtype == "string":
        # Spark coerces any JSON value to string, so check the original type of the few ambiguous values.
        json_type = schema_of_variant(
            variant_get(try_parse_json(payload_col), f"$.{field_name}", "variant")
        )
        return when(
            value.rlike(_JSON_LIKE_PATTERN), when(json_type == "STRING", value)
        ).otherwise(value)
    return finite_or_null(value) if dtype == "double" else value
