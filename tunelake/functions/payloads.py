"""JSON parsing for the `payload` column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    exists,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    transform,
    transform_values,
    when,
)

from tunelake.topics import Field

# Struct field that is populated when the payload is malformed or does not match the schema.
CORRUPT_RECORD_COLUMN = "_corrupt_record"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*)"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_LITERAL_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "boolean": "true|false",
}

# Matches the start of strings the parser may have produced by reformatting a number like 1.50, -0 or 1e999.
_REWRITTEN_NUMBER_PATTERN = r'\A(?:-?[0-9]+\.[0-9]|0\z|"-?Infinity)'


def parse_typed_fields(fields: Iterable[Field]) -> Column:
    """Parse the payload's leading JSON object into a struct of `fields` plus `CORRUPT_RECORD_COLUMN`.

    Undeclared keys and trailing text are ignored. If one value has the wrong type, the others are
    still parsed. Numbers in string fields keep their original formatting.
    """
    fields = list(fields)
    schema = (
        ", ".join(f"`{field.key}` {field.type}" for field in fields)
        + f", {CORRUPT_RECORD_COLUMN} string"
    )
    options = {
        **_STRICT_JSON_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    string_keys = [field.key for field in fields if field.type == "string"]

    def preserve_number_format(parsed: Column) -> Column:
        needs_reparse = exists(
            array(*(parsed[key] for key in string_keys)),
            lambda text: text.rlike(_REWRITTEN_NUMBER_PATTERN),
        )
        return when(
            needs_reparse, from_json(_quote_numbers(string_keys), schema, options)
        ).otherwise(parsed)

    # Quoting costs more than parsing, so apply it only where a number may have been reformatted. The
    # array binds the first parse to a lambda variable so it is not re-evaluated for each reference.
    return transform(
        array(from_json("payload", schema, options)), preserve_number_format
    )[0]


def parse_string_fields(fields: Iterable[Field]) -> Column:
    """Parse the payload like `parse_typed_fields`, but read every value as a string.

    A populated `CORRUPT_RECORD_COLUMN` means the payload has no complete JSON object.
    """
    return parse_typed_fields(Field(field.column, "string") for field in fields)


def parse_json_literal(text: Column, sql_type: str) -> Column:
    """Cast text to `sql_type`, or null on failure. Int, bigint, double and boolean require exact JSON literals."""
    if sql_type not in _LITERAL_PATTERNS:
        return text.try_cast(sql_type)
    return when(
        text.rlike(rf"\A(?:{_LITERAL_PATTERNS[sql_type]})\z"), text.try_cast(sql_type)
    )


def infer_key_types() -> Column:
    """Return an array of (`json_key`, `json_kind`) for the top-level keys, or null if there is no complete object."""
    # Variant parsing is faster, but rejects nested objects with duplicate keys.
    return coalesce(_key_types_from_variant(), _key_types_from_text())


def _key_types_from_variant() -> Column:
    variants = from_json("payload", "map<string, variant>", _STRICT_JSON_OPTIONS)
    variant_types = map_entries(
        transform_values(variants, lambda _, value: schema_of_variant(value))
    )
    types_by_prefix = {
        "STRING": "string",
        "VOID": "null",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    return transform(
        variant_types,
        lambda entry: _key_type_struct(entry["key"], entry["value"], types_by_prefix),
    )


def _key_types_from_text() -> Column:
    """Infer types from each value's first character. Strings get an `s` prefix because parsing strips quotes."""
    prefixed_payload = regexp_replace("payload", r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    entries = map_entries(
        from_json(prefixed_payload, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    types_by_prefix = {
        "s": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
    }
    return transform(
        entries,
        lambda entry: _key_type_struct(
            substr(entry["key"], lit(2)), entry["value"], types_by_prefix
        ),
    )


def _key_type_struct(
    key: Column, type_hint: Column, types_by_prefix: Mapping[str, str]
) -> Column:
    """Pair the key with the JSON type matching the prefix of `type_hint`, defaulting to number."""
    json_type = when(type_hint.isNull(), "null")
    for prefix, type_name in types_by_prefix.items():
        json_type = json_type.when(type_hint.startswith(prefix), type_name)
    return struct(
        key.alias("json_key"), json_type.otherwise("number").alias("json_kind")
    )


def _quote_numbers(keys: Iterable[str]) -> Column:
    """Quote numeric values of the given keys so the parser does not turn a song title like 1.50 into 1.5."""
    return regexp_replace(
        "payload", rf'("(?:{"|".join(keys)})"\s*:\s*)({_NUMBER_PATTERN})', '$1"$2"'
    )
