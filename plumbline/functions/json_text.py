"""Strict JSON parsing and lossless JSON serialization using Spark's built-in functions.

The parsers return null unless the input is exactly one strict JSON object: no single quotes,
trailing commas, or leading or trailing content. For duplicate keys, the last value is used.

Spark's parser rejects some valid objects: those with very long numbers or keys, very deep
nesting, or duplicate keys in a nested value. Rejected input is therefore revalidated without
converting any values and, if valid, split into its key-value pairs.
"""

from __future__ import annotations

from plumbline.functions.sql import any_of, to_ddl, literal, quote, struct
from plumbline.functions.text import fill_template
from plumbline.records import Schema

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_NO_LIMITS = {"maxNestingDepth": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}

_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "nested",
    "ARRAY": "nested",
}

_SENTINEL_TEMPLATE = '{{"items":[{{"_seal":"{seal}"}},{text},{{"_seal":"{seal}"}}]}}'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_TOKEN = rf'{_STRING}|[\[{{]++|[\]}}]++|[,:]|[^\s"\[\]{{}},:]++'
_MAYBE_NON_STRING = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*)\z)'


def to_json(value: str) -> str:
    """Serialize to JSON, preserving null fields and microsecond precision."""
    return f"to_json({value}, {literal(_WRITE_OPTIONS)})"


def parse_typed_fields(text: str, schema: Schema) -> str:
    """Parse top-level string, double and boolean fields into a struct.

    Missing or mistyped fields are null. Spark's typed parsing is fast, but it fails on a type
    mismatch and coerces any value to a string. The input is reparsed as variants only when one of
    these may have happened.
    """
    fast_parse = _parse_strict_object(text, f"struct<{to_ddl(schema)}, _seal string>")
    fields = {name: f"object.{quote(name)}" for name in schema}
    string_fields = (
        fields[name] for name, dtype in schema.items() if dtype == "string"
    )
    maybe_coerced = any_of(
        f"{value} RLIKE {literal(_MAYBE_NON_STRING)}" for value in string_fields
    )
    typed_fields = {
        name: cast_variant(f"found[{literal(name)}]", dtype)
        for name, dtype in schema.items()
    }
    variant_map = parse_all_fields(text, "variant")
    fallback = _bind(
        "found", variant_map, f"if(found IS NULL, NULL, {struct(**typed_fields)})"
    )
    return _bind(
        "object",
        fast_parse,
        f"if(object IS NULL OR {maybe_coerced}, {fallback}, {struct(**fields)})",
    )


def parse_all_fields(text: str, value_type: str) -> str:
    """Parse all top-level fields into a map.

    If ``value_type`` is string, non-string values are returned as compact JSON. If it is variant,
    values keep their type, and nested values that a variant cannot represent become empty arrays.
    """
    convert = {"string": _as_string, "variant": _as_variant}[value_type]
    entry = struct(key="member.key", value=convert("member.value"))
    fallback = f"transform({_parse_raw_entries(text)}, member -> {entry})"
    return _as_map(f"coalesce({_entries(text, value_type)}, {fallback})")


def truncate_string_fields(text: str, max_length: int) -> str:
    """Truncate the top-level string values of a JSON object to ``max_length``.

    Most objects are flat and contain only short, unescaped strings. A regex detects these at a
    fraction of the cost of parsing, and they are returned unchanged.
    """
    string_pattern = rf'"[^"\\\x00-\x1f]{{0,{max_length}}}+"'
    field_pattern = f"{string_pattern}: ?(?:{string_pattern}|{_NUMBER}|true|false|null)"
    flat_object_pattern = literal(rf"\A\{{{field_pattern}(?:, ?{field_pattern})*+\}}\z")
    truncated_variant = (
        f"cast(left({cast_variant('value', 'string')}, {max_length}) AS variant)"
    )
    fields = _as_map(_entries(text, "variant"))
    truncated_json = f"to_json(transform_values({fields}, (name, value) -> nvl({truncated_variant}, value)))"

    truncated_string = _quote(f"left({_unquote('member.value')}, {max_length})")
    value = f"if(startswith(member.value, '\"'), {truncated_string}, member.value)"
    entries = f"map_entries({_as_map(_parse_raw_entries(text))})"
    serialized = (
        f"transform({entries}, member -> {_quote('member.key')} || ':' || {value})"
    )
    fallback = f"'{{' || array_join({serialized}, ',') || '}}'"
    return f"if({text} RLIKE {flat_object_pattern}, {text}, coalesce({truncated_json}, {fallback}))"


def json_type_of(value: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, null or nested."""
    variant_type = (
        f"substring_index(coalesce(schema_of_variant({value}), 'VOID'), '<', 1)"
    )
    return f"coalesce(try_element_at({literal(_JSON_TYPES)}, {variant_type}), 'number')"


def cast_variant(value: str, sql_type: str) -> str:
    """Cast a variant to string, double or boolean, returning null on a JSON type mismatch."""
    variant_type = f"schema_of_variant({value})"
    type_checks = {
        "string": f"{variant_type} = 'STRING'",
        "boolean": f"{variant_type} = 'BOOLEAN'",
        "double": f"{variant_type} NOT IN ('STRING', 'BOOLEAN')",
    }
    return f"if({type_checks[sql_type]}, try_cast({value} AS {sql_type}), NULL)"


def _entries(text: str, value_type: str) -> str:
    return f"map_entries({_parse_strict_object(text, f'map<string, {value_type}>')})"


def _parse_raw_entries(text: str) -> str:
    """Parse entries with raw JSON values. Slower than ``_entries``, but accepts any valid object.

    Validation replaces well-formed strings with empty ones and skips value conversion. The object
    is then split on its top-level commas and colons.
    """
    skeleton = f"regexp_replace({text}, {literal(_STRING)}, '\"\"')"
    validated = _bind(
        "bare",
        skeleton,
        _parse_strict_object("bare", "struct<_seal string>", _NO_LIMITS),
    )
    object_body = f"regexp_extract({text}, {literal(r'(?s)\{(.*)\}')}, 1) || ','"
    depth = """so_far.depth + length(token) * CASE
        WHEN left(token, 1) IN ('[', '{') THEN 1 WHEN left(token, 1) IN (']', '}') THEN -1 ELSE 0
    END"""
    initial_state = struct(depth="0", part="''", parts="cast(array() AS array<string>)")
    flush_part = struct(
        depth="0", part="''", parts="array_append(so_far.parts, so_far.part)"
    )
    append_token = struct(
        depth=depth, part="so_far.part || token", parts="so_far.parts"
    )
    parts = f"""aggregate(
        regexp_extract_all({object_body}, {literal(_TOKEN)}, 0), {initial_state},
        (so_far, token) -> if(so_far.depth = 0 AND token IN (',', ':'), {flush_part}, {append_token})).parts"""
    entry = struct(key=_unquote("parts[2 * n]"), value="parts[2 * n + 1]")
    entries = (
        f"transform(slice(parts, 1, int(size(parts) / 2)), (unused, n) -> {entry})"
    )
    return f"if({validated} IS NULL, NULL, {_bind('parts', parts, entries)})"


def _as_map(entries: str) -> str:
    later_keys = "slice(entries.key, place + 2, size(entries))"
    is_last = f"(entry, place) -> NOT array_contains({later_keys}, entry.key)"
    has_unique_keys = "size(array_distinct(entries.key)) = size(entries)"
    deduplicated = f"if({has_unique_keys}, entries, filter(entries, {is_last}))"
    return _bind("entries", entries, f"map_from_entries({deduplicated})")


def _as_string(json: str) -> str:
    return f"if(startswith({json}, '\"') OR {json} = 'null', {_unquote(json)}, {json})"


def _as_variant(json: str) -> str:
    return f"""coalesce(try_parse_json({json}), CASE
        WHEN startswith({json}, '"') THEN cast({_unquote(json)} AS variant)
        WHEN left({json}, 1) IN ('[', '{{') THEN parse_json('[]')
        ELSE cast(try_cast({json} AS double) AS variant)
    END)"""


def _unquote(json: str) -> str:
    return f"from_json('[' || {json} || ']', 'array<string>')[0]"


def _quote(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"


def _parse_strict_object(
    text: str, object_type: str, options: dict[str, str] | None = None
) -> str:
    """Parse ``text``, which should be a column reference, wrapped between two sentinels.

    Spark's parsers stop after the first value and ignore trailing content. Inside an array, that
    content is either a syntax error or an extra element. The sentinels contain a hash of the
    input, so the input cannot forge them and close the array early.
    """
    sentinel = f"string(xxhash64({text}))"
    schema = f"items array<{object_type}>, damage string"
    envelope = fill_template(_SENTINEL_TEMPLATE, seal=sentinel, text=text)
    parser_options = literal(_STRICT_OPTIONS | (options or {}))
    parsed = f"from_json({envelope}, {literal(schema)}, {parser_options})"
    is_valid = f"""
        envelope.damage IS NULL
        AND size(envelope.items) = 3
        AND string(get(envelope.items, 0)['_seal']) = {sentinel}
        AND string(get(envelope.items, 2)['_seal']) = {sentinel}
    """
    return _bind("envelope", parsed, f"if({is_valid}, get(envelope.items, 1), NULL)")


def _bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
