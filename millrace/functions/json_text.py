"""Strict parsers for JSON objects stored in string columns.

Spark's JSON functions are too permissive for ingestion: they accept single quotes, ignore content
after the first value, and normalize literals (``1.50`` becomes ``1.5``). Here, any string that is
not exactly one complete JSON object is *malformed* and has no fields. If an object has duplicate
keys, the last value is used.

Spark's parser has two limits that cannot be configured. Input is also treated as malformed if a key
exceeds 50,000 characters, or if a requested value is nested more than 1,000 levels deep.
"""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.binding import bind_once
from millrace.functions.names import quoted

# By default the parser treats very long or deeply nested values as malformed JSON.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)

_STRICT_PARSER_OPTIONS = {
    **UNLIMITED_PARSER_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_parse_error",
}
_STRING_MAP_TYPE = MapType(StringType(), StringType())

# Randomized so that input data cannot predict or collide with this key.
_SENTINEL = f"_{token_hex(8)}"

STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# A character outside the Basic Multilingual Plane, such as an emoji, and its UTF-8 lead byte. The
# parser escapes these characters inside nested values.
_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"
_NON_BMP_LEAD_BYTE = b"\xf0"

# Matches numbers the parser would normalize. Two leading character classes keep the search fast.
_LOSSY_NUMBER_PATTERN = r"""(?x) [:,\[\ \t\r\n] [-0123456789] \d*+ (?:
      (?<=-0)                            # negative zero
    | (?:\.\d++)? [eE][-+]?\d+           # an exponent
    | (?<=\d{8}) \.\d+                   # a fraction from ten million up
    | \. (?: \d+0 | 000\d+ | \d{9,} )    # a padded, tiny or long fraction
) \s* [,}\]]"""

# Matches the start of a possibly normalized value: zero, a decimal, infinity, an array or object.
_MAYBE_NORMALIZED_PATTERN = r'^(?:0$|-?\d+\.|"?-?Infinity|[\[{])'

# Captures everything before the next number that is not a plain integer, then the number itself.
_NEXT_FLOAT_PATTERN = rf"""(?x)
    \G ( (?: "{STRING_CONTENT}" | [^"\d-]++ | (?:-[1-9]|\d)\d*+(?![.eE]) )*+ )
    ( -?(?:0|[1-9]\d*) (?:\.\d+)? (?:[eE][-+]?\d+)? ) (?= \s* [,}}\]] )"""

# Pairs of Unicode noncharacters that tag literals to protect them from normalization.
_NUMBER_TAG = "\ufdd0\ufdd1"
_NON_BMP_TAG = "\ufdd0\ufdd2"


def string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with a string field for each of ``names``."""
    return StructType([StructField(name, StringType()) for name in names])


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. Never returns null."""
    return _parse_object(text, StructType()).isNotNull()


def json_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the top-level fields ``names`` as a struct of strings, or null for malformed JSON.

    Strings are unquoted, numbers and booleans keep their literals, and objects and arrays are
    returned as JSON.
    """
    return _parse_object(preserve_literals(text), string_schema(names))


def json_field(text: Column, name: str) -> Column:
    """Extract a top-level field as a string; null if missing, null, or the JSON is malformed.

    The full input is only rescanned if the value may have been normalized, which is uncommon.
    """

    def restore_literal(value: Column) -> Column:
        needs_reparse = (
            value.isNotNull()
            & value.rlike(_MAYBE_NORMALIZED_PATTERN)
            & _may_be_normalized(text)
        )
        reparsed = _parse_object(_with_quoted_values(text), string_schema([name]))[name]
        return when(needs_reparse, reparsed).otherwise(value)

    return bind_once(_parse_object(text, string_schema([name]))[name], restore_literal)


def json_map(text: Column) -> Column:
    """Parse all top-level fields, including nulls, into a string map; null for malformed JSON."""

    def deduplicate_keys(fields: Column) -> Column:
        keys, size = map_keys(fields), F.size(fields)
        last_entries = F.filter(
            map_entries(fields),
            lambda entry, index: ~array_contains(
                F.slice(keys, index + 2, size), entry["key"]
            ),
        )
        has_duplicates = F.size(array_distinct(keys)) < size
        return when(has_duplicates, map_from_entries(last_entries)).otherwise(fields)

    return bind_once(_parse_object(text, _STRING_MAP_TYPE), deduplicate_keys)


def json_struct(text: Column, schema: str) -> Column:
    """Parse a JSON object into a nested struct. Fields that do not match ``schema`` are null."""
    partial_result = when(
        is_json_object(text), from_json(text, schema, _STRICT_PARSER_OPTIONS)
    )
    return coalesce(_parse_object(text, StructType.fromDDL(schema)), partial_result)


def json_boolean(text: Column, name: str) -> Column:
    """Extract a top-level boolean field. A quoted ``"true"`` or ``"false"`` yields null."""
    return json_struct(text, f"{quoted(name)} boolean")[name]


def preserve_literals(text: Column) -> Column:
    """Return JSON whose fields keep their original numbers and emoji when parsed as strings.

    Most inputs are returned unchanged. Those the parser would normalize are rewritten so that all
    top-level values are strings, which it preserves.
    """
    return when(_may_be_normalized(text), _with_quoted_values(text)).otherwise(text)


def _may_be_normalized(text: Column) -> Column:
    """Check whether the parser might normalize any literal in ``text``."""
    return contains(text.cast("binary"), lit(_NON_BMP_LEAD_BYTE)) | text.rlike(
        _LOSSY_NUMBER_PATTERN
    )


def _with_quoted_values(text: Column) -> Column:
    """Rewrite each top-level value as a JSON string that preserves its original literals."""
    tagged = regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_TAG}$2"')
    tagged = regexp_replace(tagged, _NON_BMP_PATTERN, f"{_NON_BMP_TAG}$0")
    string_map = transform_values(
        _parse_object(tagged, _STRING_MAP_TYPE),
        lambda _, value: regexp_replace(value, f'"?{_NUMBER_TAG}([^"]*)"?', "$1"),
    )
    # Remove one level of escaping so the next parse decodes non-BMP surrogate pairs.
    return regexp_replace(
        to_json(string_map), rf"{_NON_BMP_TAG}(?:\\(\\u....)\\)?", "$1"
    )


def _parse_object(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as the first element of a wrapper array to detect trailing content.

    The array is keyed by the sentinel and must end with it, so the input cannot close it early.
    """
    envelope = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}'))
    is_struct = isinstance(data_type, StructType)
    item_type = (
        StructType([*data_type, *string_schema([_SENTINEL])])
        if is_struct
        else data_type
    )
    schema = (
        StructType()
        .add(_SENTINEL, ArrayType(item_type))
        .add("_parse_error", StringType())
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        is_single_value = (F.size(items) == 2) & isnotnull(get(items, 1)[_SENTINEL])
        item = get(items, 0)
        item = item.dropFields(_SENTINEL) if is_struct and data_type.names else item
        return when(isnull(parsed["_parse_error"]) & is_single_value, item)

    return bind_once(
        from_json(envelope, schema, _STRICT_PARSER_OPTIONS), unwrap_envelope
    )
