"""Lenient, lossless JSON parsing with ``from_json``.

Sources quote numbers inconsistently, so scalars are read as strings and cast afterwards. On its
own, ``from_json`` would reformat them (``12000000.50`` becomes ``1.20000005E7``) and lose track of
whether ``true`` was a boolean or a string. ``to_document`` therefore first converts each unquoted
number or boolean to a string tagged with ``#``: ``{"a": 1.10}`` is parsed as ``{"a": "#1.10"}``.
Strings that start with ``#``, ``{`` or ``[`` are tagged too, so a value's prefix always identifies
its type.

In this module, a *value* is a tagged document or anything extracted from one; ``text`` and
``cast_value`` remove the tags.
"""

from __future__ import annotations

from collections.abc import Mapping

from shelfsync.functions import numbers, times
from shelfsync.functions.sql import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    TEXT,
    TIMESTAMP,
    camel_case,
    case_by_key,
    first_matching_label,
    let,
    struct,
    when,
)
from shelfsync.functions.text import WHITE_SPACE

# Maps JSON field names, or snake_case column names, to a SQL type or a nested schema. In schemas
# used only for parsing, a single-element list denotes an array of that element type.
Schema = Mapping[str, "str | Shape | list"]

# Groups use possessive quantifiers to avoid stack overflows on long documents; single characters
# use greedy quantifiers, which Java runs as a tight loop.
_STRING_BODY = r'[^"\\]*(?:\\.[^"\\]*)*+'
_UNQUOTED_SCALAR = r"[-\dtf][\w.+-]*"
# Tag only well-formed scalars in value position, so tagging never makes malformed JSON valid.
_VALID_UNQUOTED_SCALAR = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false)(?![\w.+-]|\s*+:)"
)
_PUNCTUATION_OR_NULL = r"[{}\[\]:, \t\r\nnul]*"
_AMBIGUOUS_PREFIX = r"[#{\[]|\\u00(?i:23|7b|5b)"
_PLAIN_STRING = rf'"(?!{_AMBIGUOUS_PREFIX}){_STRING_BODY}"'
_UNTAGGED_SPAN = (
    rf"(?>{_PUNCTUATION_OR_NULL}(?:{_PLAIN_STRING}{_PUNCTUATION_OR_NULL})*+)"
)
_NEXT_TO_TAG = rf'\G({_UNTAGGED_SPAN})(?:({_VALID_UNQUOTED_SCALAR})|"({_STRING_BODY})")'
_TAGGED = rf'"#(?<!\\"#)(?:({_UNQUOTED_SCALAR})"|(?<=(")#))'
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_corrupt_record')"
)


def is_valid(raw: str) -> str:
    """Check whether the string is exactly one complete JSON value; never null.

    Spark's parsers stop after the first value. A sentinel field appended to the input is reached
    only if the input is a value, optionally followed by more fields. The array check rules out
    those extra fields, since they are invalid inside an array.
    """
    wrapped = f"""concat('{{"value":', {raw}, ',"whole":true}}')"""
    has_sentinel = f"from_json({wrapped}, 'whole boolean', {_STRICT_OPTIONS}).whole"
    return f"coalesce({has_sentinel} AND json_array_length(concat('[', {raw}, ']')) = 1, false)"


def to_document(valid_json: str) -> str:
    """Convert JSON to a tagged document without validating it. Malformed input stays malformed."""
    trimmed = f"trim(LEADING {WHITE_SPACE} FROM {valid_json})"
    return f"""regexp_replace({trimmed}, r'{_NEXT_TO_TAG}', '$1"#$2$3"')"""


def try_to_document(raw: str) -> str:
    """Convert JSON to a tagged document; null if the input is malformed."""
    return when(is_valid(raw), to_document(raw))


def is_object(value: str) -> str:
    return f"startswith({value}, '{{')"


def is_array(value: str) -> str:
    return f"startswith({value}, '[')"


def kind(value: str) -> str:
    """Return the JSON type: ``null``, ``nested``, ``flag`` (boolean), ``number`` or ``string``."""
    conditions = {
        "null": f"{value} IS NULL",
        "nested": f"{is_object(value)} OR {is_array(value)}",
        "flag": f"{value} IN ('#true', '#false')",
        "number": rf"{value} RLIKE r'^#[-\d]'",
    }
    return first_matching_label(conditions, otherwise="string")


def _scalar(value: str) -> str:
    return f"if(startswith({value}, '#'), substr({value}, 2), {value})"


def text(value: str) -> str:
    """Untag a value, returning scalars in their original form and objects or arrays as JSON."""
    untagged = f"regexp_replace(part, r'{_TAGGED}', '$1$2')"
    is_nested = f"{is_object('part')} OR {is_array('part')}"
    return let("part", value, f"if({is_nested}, {untagged}, {_scalar('part')})")


_PARSERS = {
    TEXT: text,
    INTEGER: lambda value: numbers.integer(_scalar(value)),
    NUMBER: lambda value: numbers.number(_scalar(value)),
    BOOLEAN: lambda value: case_by_key(value, {"#true": "true", "#false": "false"}),
    TIMESTAMP: times.instant,
}


def cast_value(value: str, sql_type: str | Schema) -> str:
    """Cast a value to a SQL type, or a parsed object to a schema; failed casts yield null."""
    if isinstance(sql_type, Mapping):
        return struct(**cast_columns(value, sql_type))
    return _PARSERS[sql_type](value)


def cast_columns(record: str, columns: Schema) -> dict[str, str]:
    """Build a cast for each column of a record parsed with ``schema_for_columns(columns)``."""
    return {
        name: cast_value(f"{record}.{camel_case(name)}", dtype)
        for name, dtype in columns.items()
    }


def schema_for_columns(columns: Schema) -> Schema:
    """Build the schema of camelCase JSON fields from which the given columns are read."""
    return {
        camel_case(name): (
            schema_for_columns(dtype) if isinstance(dtype, Mapping) else TEXT
        )
        for name, dtype in columns.items()
    }


def to_sql_type(schema: str | Schema | list) -> str:
    """Convert a schema to a SQL type string."""
    if isinstance(schema, str):
        return schema
    if isinstance(schema, list):
        return f"array<{to_sql_type(schema[0])}>"
    return f"struct<{','.join(f'`{name}`:{to_sql_type(dtype)}' for name, dtype in schema.items())}>"


def parse(value: str, schema: Schema) -> str:
    """Parse a JSON object into a struct; null if the value is not an object."""
    return f"from_json({when(is_object(value), value)}, '{to_sql_type(schema)}')"


def parse_strict(tagged: str, schema: Schema | list) -> str:
    """Validate and parse the ``to_document`` output of any string in a single pass.

    The result is null unless the input is exactly one JSON value that fully matches the schema. A
    sentinel is appended before parsing. Tagging prevents the input from containing that sentinel,
    so it is the second element only if the input is a single value.
    """
    sentinel, path = _build_sentinel(schema)
    wrapped = f"""concat('{{"#values":[', {tagged}, ',{sentinel}]}}')"""
    wrapper_schema = f"`#values` array<{to_sql_type(schema)}>, _corrupt_record string"
    has_sentinel = f"{path.format('get(read.`#values`, 1)')} = '#end'"
    value = when(
        f"read._corrupt_record IS NULL AND {has_sentinel}", "read.`#values`[0]"
    )
    return let(
        "read", f"from_json({wrapped}, '{wrapper_schema}', {_STRICT_OPTIONS})", value
    )


def _build_sentinel(schema: str | Schema | list) -> tuple[str, str]:
    """Return minimal JSON for the schema containing ``#end``, and a path template to extract it."""
    if isinstance(schema, str):
        return '"#end"', "{}"
    if isinstance(schema, list):
        sentinel, path = _build_sentinel(schema[0])
        return f"[{sentinel}]", path.format("get({}, 0)")
    name = next(iter(schema))
    sentinel, path = _build_sentinel(schema[name])
    return f'{{"{name}":{sentinel}}}', path.format(f"{{}}.`{name}`")


def get_field(value: str, name: str) -> str:
    """Extract a field; null if it is missing or the value is not an object."""
    return f"{parse(value, {name: TEXT})}.`{name}`"


def array_elements(
    value: str, under: str | None = None, element_type: str | Schema = TEXT
) -> str:
    """Parse an array, or the array in the field named by ``under``; null if there is none."""
    schema = f"array<{to_sql_type(element_type)}>"
    if under:
        return f"{parse(value, {under: schema})}.`{under}`"
    return f"from_json({when(is_array(value), value)}, '{schema}')"


def object_entries(value: str) -> str:
    """Return ``key``/``value`` pairs in document order, keeping a duplicate key's last value."""
    entries = (
        f"map_entries(from_json({when(is_object(value), value)}, 'map<string,string>'))"
    )
    last_entry = "key -> try_element_at(filter(pairs, pair -> pair.key = key), -1)"
    keys = "array_distinct(pairs.key)"
    deduplicated = (
        f"if(size({keys}) = size(pairs), pairs, transform({keys}, {last_entry}))"
    )
    return let("pairs", entries, deduplicated)


def parse_objects(value: str, schema: Schema, under: str | None = None) -> str:
    """Parse an array of objects. Non-object elements become null to preserve positions."""
    # A single parse is enough unless the array mixes objects with other values.
    return f"coalesce({array_elements(value, under, schema)}, {parse_objects_individually(value, schema, under)})"


def parse_objects_individually(
    value: str, schema: Schema, under: str | None = None
) -> str:
    """Like ``parse_objects``, but element by element, for arrays known to fail a single parse."""
    return f"transform({array_elements(value, under)}, element -> {parse('element', schema)})"


def ensure_array(value: str) -> str:
    """Wrap a single object in an array and leave other values unchanged."""
    return f"if({is_object(value)}, concat('[', {value}, ']'), {value})"


def parse_object_or_array(value: str, schema: Schema) -> str:
    """Like ``parse_objects``, for sources that send an object instead of a one-element array."""
    return let("list", ensure_array(value), parse_objects("list", schema))


def items(raw: str, columns: Schema) -> str:
    """Parse a JSON string into an array of typed structs.

    A single object yields one item and non-object elements are skipped. Null or malformed input
    yields an empty array.
    """
    schema = schema_for_columns(columns)
    fallback = when(
        is_valid(raw),
        let("list", ensure_array("doc"), parse_objects_individually("list", schema)),
    )
    parsed = let(
        "doc",
        to_document(raw),
        f"coalesce({parse_strict('doc', [schema])}, {fallback})",
    )
    non_null = f"filter({parsed}, item -> item IS NOT NULL)"
    return f"coalesce(transform({non_null}, item -> {cast_value('item', columns)}), array())"


def member_count(value: str) -> str:
    """Count an object's distinct keys or an array's elements; null for other values."""
    key_count = when(
        is_object(value), f"size(array_distinct(json_object_keys({value})))"
    )
    return (
        f"coalesce({key_count}, {when(is_array(value), f'json_array_length({value})')})"
    )


def write(record: str) -> str:
    """Serialize a struct to JSON, omitting null fields at any depth."""
    return f"to_json({record}, map('ignoreNullFields', 'true'))"
