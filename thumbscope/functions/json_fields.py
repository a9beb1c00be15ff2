"""Parse loosely typed JSON strings into typed columns.

The store's API returns some numbers quoted, others malformed, and sometimes truncates response
bodies. A string is valid only if it is exactly one complete JSON object. Within a valid object, a
value that does not match its column type becomes null without affecting other fields.

Spark's parser stops after the first value and ignores trailing content, so by itself it would
accept two concatenated records. Each string is therefore parsed as the first element of an array
whose second element is a sentinel containing the string's hash. The sentinel is at index 1 only if
exactly one value precedes it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    timestamp_seconds,
    transform,
    unhex,
    when,
    xxhash64,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\s*$"
_STRING_OR_WHOLE_NUMBER = r"^(STRING|BIGINT|DECIMAL\(\d+,0\))$"
_ESCAPED_SURROGATES = r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"
# From the end of the previous match, skip strings and plain integers and capture the next number.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
_NUMBER_TAG = "number-7d1f0c5ab39e46e2:"
# Minimum and maximum Unix timestamps, in seconds, for years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def strip(text: Column) -> Column:
    """Trim surrounding whitespace, skipping the scan for strings already enclosed in braces."""
    return when(_is_braced(text), text).otherwise(btrim(text, lit(_WHITE_SPACE)))


def _is_braced(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only whitespace."""
    return strip(text) == ""


def _sentinel(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_with_sentinel(text: Column, schema: str) -> Column:
    wrapped = concat(
        lit('{"values":['), text, lit(',{"_seal":"'), _sentinel(text), lit('"}]}')
    )
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"}
    return from_json(wrapped, f"values array<{schema}>, error string", options)


def _has_sentinel(parsed: Column, text: Column) -> Column:
    return get(parsed["values"], 1)["_seal"].cast("string") == _sentinel(text)


def is_json_object(text: Column) -> Column:
    """Return whether a string is one JSON object, without materializing its values. Never null."""
    trimmed = strip(text)
    has_sentinel = _has_sentinel(
        _parse_with_sentinel(trimmed, "struct<_seal: string>"), trimmed
    )
    return coalesce(trimmed.startswith("{") & has_sentinel, lit(False))


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the input is one JSON object.

    ``schema`` is a map type, or a struct type with a string field ``_seal``. Most rows are parsed
    and validated in one pass. A parse error can mean malformed JSON or just a type mismatch, so
    rows with errors are validated again without a schema.
    """
    raw, parsed = col(json_col), col("_sealed")
    value = when(
        parsed["error"].isNull(), when(_has_sentinel(parsed, raw), parsed["values"][0])
    )
    value = value.when(
        is_json_object(raw), from_json(strip(raw), schema, STRICT_JSON_OPTIONS)
    )
    # Use a generator to block predicate pushdown, which would parse the JSON more than once.
    exploded = explode_outer(array(value)).alias(output_col)
    return df.withColumn("_sealed", _parse_with_sentinel(raw, schema)).select(
        *df.columns, exploded
    )


def _as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _as_identifier(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike(_STRING_OR_WHOLE_NUMBER), value.cast("string")
    )


def _as_number(digits: Column, sql_type: str) -> Column:
    """Cast only strings that look like JSON numbers; Spark would also accept "NaN" and "1d"."""
    return when(digits.rlike(_DECIMAL_NUMBER), digits.try_cast(sql_type))


def _as_bigint(digits: Column) -> Column:
    decimal = _as_number(digits, "decimal(38,19)")
    return coalesce(
        digits.try_cast("bigint"), when(decimal % 1 == 0, decimal.try_cast("bigint"))
    )


def _as_double(digits: Column) -> Column:
    return _as_number(digits, "double")


def _as_timestamp(digits: Column) -> Column:
    seconds = coalesce(digits.try_cast("bigint"), _as_double(digits))
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp_seconds(seconds))


def _unescape_surrogates(json_text: Column) -> Column:
    """Decode UTF-16 surrogate pairs, which Spark escapes when it reserializes nested JSON."""

    def decode(token: Column) -> Column:
        code_units = unhex(replace(token, lit("\\u")))
        return when(
            token.startswith("\\uD"), F.decode(code_units, "UTF-16BE")
        ).otherwise(token)

    tokens = regexp_extract_all(json_text, lit(rf"{_ESCAPED_SURROGATES}|\\.|[^\\]+"), 0)
    decoded = array_join(transform(tokens, decode), "")
    return when(json_text.contains("\\uD"), decoded).otherwise(json_text)


def quote_fractions(json_text: Column) -> Column:
    """Convert numbers other than plain integers to tagged strings.

    Spark converts these numbers to doubles when it reserializes nested JSON, which changes their
    digits. :func:`unquote_fractions` restores the original literals.
    """
    return regexp_replace(json_text, _NEXT_FRACTION_PATTERN, f'$1"{_NUMBER_TAG}$2"')


def unquote_fractions(json_text: Column) -> Column:
    """Undo :func:`quote_fractions`."""
    return regexp_replace(json_text, f'"{_NUMBER_TAG}([^"]*)"', "$1")


def object_text(nested: Column) -> Column:
    """Return a nested object parsed as a string as single-line JSON, or null for non-objects."""
    return when(_is_braced(nested), _unescape_surrogates(nested))


class FieldType(NamedTuple):
    """The SQL type used to parse a field and the conversion applied after parsing."""

    parsed_as: str
    convert: Callable[[Column], Column] = lambda value: value


TEXT = FieldType("variant", _as_string)
IDENTIFIER = FieldType("variant", _as_identifier)
BOOLEAN = FieldType("boolean")
BIGINT = FieldType("string", _as_bigint)
DOUBLE = FieldType("string", _as_double)
UNIX_TIME = FieldType("string", _as_timestamp)
OBJECT = FieldType("string", object_text)

FIELD_TYPE_BY_SQL_TYPE = {
    "string": TEXT,
    "boolean": BOOLEAN,
    "bigint": BIGINT,
    "double": DOUBLE,
    "timestamp": UNIX_TIME,
}


class Field(NamedTuple):
    """A JSON field, defined by its dotted path from the document root and its type."""

    path: str
    kind: FieldType


def build_schema(fields: Iterable[Field]) -> str:
    """Build a struct schema with only these fields, so the parser does not materialize others."""
    leaf_types: dict[str, str] = {}
    nested_fields: dict[str, list[Field]] = {}
    for path, field_type in fields:
        key, _, subpath = path.partition(".")
        if subpath:
            nested_fields.setdefault(key, []).append(Field(subpath, field_type))
        else:
            leaf_types[key] = field_type.parsed_as
    sql_types = leaf_types | {
        key: build_schema(children) for key, children in nested_fields.items()
    }
    return f"struct<{', '.join(f'`{key}`: {sql_type}' for key, sql_type in sql_types.items())}>"


def cast_fields(struct_col: str, fields: Mapping[str, Field]) -> dict[str, Column]:
    """Cast the ``fields`` of a struct column parsed with the schema from :func:`build_schema`."""
    return {
        name: field_type.convert(col(f"{struct_col}.{path}"))
        for name, (path, field_type) in fields.items()
    }


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Add an ``is_readable`` flag for ``json_col`` and its typed ``fields`` (null if invalid)."""
    schema = build_schema([*fields.values(), Field("_seal", FieldType("string"))])
    new_columns = {
        "is_readable": col("_json").isNotNull(),
        **cast_fields("_json", fields),
    }
    return (
        with_json_object(df, json_col, schema, "_json")
        .withColumns(new_columns)
        .drop("_json")
    )


def parse_valid_rows(
    df: DataFrame, json_col: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Filter to rows where ``json_col`` is a valid JSON object and add its typed ``fields``."""
    return (
        with_json_fields(df, json_col, fields).filter("is_readable").drop("is_readable")
    )
