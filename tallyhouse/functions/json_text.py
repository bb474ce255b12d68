"""Strict parsing of individual JSON lines.

Spark's JSON file reader discards the raw text of valid lines, but the quarantine needs it. Lines
are therefore read as text and parsed here against an explicit schema.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tallyhouse.schemas import MONEY, MONEY_TOTAL, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_PLAIN_AMOUNT_PATTERN = r"^-?(0|[1-9]\d{0,11})(\.\d\d?)?\z"
_NUMBER_PATTERN = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d{1,4})?\z"
# The capture groups hold the parts of each token that are preserved in the skeleton.
_STRING_VALUE_PATTERN = (
    r'(")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(")(?!\s*:)'
)
_KEY_OR_MALFORMED_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+")'
_TRAILING_DIGITS_PATTERN = r"(?<=[1-9])\d+"
# Matches values the parser may have reserialized: nested values, doubles and zero.
_MAYBE_RESERIALIZED_PATTERN = r'\n(?:[\[{"]|-?(?:0|\d++\.\d++(?:E-?\d++)?)\n)'
# Rewrites a well-formed object so that each non-null value is a string of its raw text. The line
# is scanned token by token to find its top-level braces, colons and commas (``edges``).
_QUOTE_VALUES_SQL = r"""aggregate(
    regexp_extract_all(raw_line, r'(?s)"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^"{}\[\],:]++', 0),
    named_struct('depth', 0, 'at', 0, 'edges', CAST(array() AS ARRAY<INT>)),
    (s, token) -> named_struct(
        'depth', s.depth + int(token IN ('{', '[')) - int(token IN ('}', ']')),
        'at', s.at + length(token),
        'edges', IF(
            s.depth = 0 AND token = '{' OR s.depth = 1 AND token IN (':', ',', '}'),
            array_append(s.edges, s.at + 1),
            s.edges
        )
    ),
    s -> array_join(zip_with(
        transform(s.edges, (edge, n) -> btrim(
            substr(left(raw_line, edge - 1), get(s.edges, n - 1) + 1), ' \t\r\n'
        )),
        s.edges,
        (text, edge) -> concat_ws(
            '',
            IF(text NOT LIKE '"%' AND text <> 'null', btrim(to_json(array(text)), '[]'), text),
            substr(raw_line, edge, 1)
        )
    ), '')
)"""


def decode_object(line: Column, schema: DataType) -> Column:
    """Parse a line into a struct or map, wrapped in an envelope for :func:`decoded_value`.

    ``from_json`` stops after the first value, so it would accept an object followed by trailing
    garbage or a second record. The envelope forces the parser to consume the whole line.
    """
    # An unmatched bracket could close the envelope early, but is a syntax error inside braces.
    wrapped_line = concat(lit('{"line":'), line, lit("}"))
    is_safe_to_wrap = ~line.contains("]") | json_object_keys(wrapped_line).isNotNull()
    envelope = when(is_safe_to_wrap, concat(lit('{"items":['), line, lit(",null]}")))
    return from_json(
        envelope,
        build_schema(items=ArrayType(schema), unparsed=StringType()),
        _STRICT_JSON_OPTIONS,
    )


def decoded_value(envelope: Column) -> Column:
    """Return the parsed object, or null unless the line was exactly one well-formed JSON object."""
    items = envelope["items"]
    return when(envelope["unparsed"].isNull() & (size(items) == 2), get(items, 0))


def with_raw_field_text(
    record: Column, schema: StructType, field_names: list[str]
) -> Column:
    """Restore the raw text of ``field_names`` in an all-string record parsed from ``raw_line``.

    The parser reserializes non-string values, so 1.10 becomes 1.1. The rare lines that may be
    affected are parsed again with those values quoted.
    """
    joined_values = concat_ws(
        "\n", lit(""), *[record[name] for name in field_names], lit("")
    )
    reparsed = from_json(expr(_QUOTE_VALUES_SQL), schema)
    return when(joined_values.rlike(_MAYBE_RESERIALIZED_PATTERN), reparsed).otherwise(
        record
    )


def parse_exact_amount(text: Column, line: Column) -> Column:
    """Parse a line's ``amount`` to the cent from its decoded text; return null if it is invalid.

    Decoding a number as a string converts it through a double. That is safe for typical amounts;
    the rare large or high-precision amount is reparsed from the line as a decimal.
    """
    # Reparsing must not overflow, or an earlier value of a duplicate key would be retained.
    may_fit = text.rlike(_NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < 1e17)
    reparsed = from_json(line, build_schema(amount=MONEY_TOTAL))["amount"].try_cast(
        MONEY
    )
    return when(text.rlike(_PLAIN_AMOUNT_PATTERN), text.try_cast(MONEY)).when(
        may_fit, reparsed
    )


def skeleton(line: Column) -> Column:
    """Reduce a line to its structure by emptying string values and truncating numbers.

    The result preserves keys and value types, and is well-formed if and only if the line is.
    A feed has few distinct skeletons, so schema checks only need to run on those.
    """
    token_pattern = "|".join(
        [
            _STRING_VALUE_PATTERN,
            _KEY_OR_MALFORMED_STRING_PATTERN,
            _TRAILING_DIGITS_PATTERN,
        ]
    )
    return regexp_replace(line, f"(?s){token_pattern}", "$1$2$3")


def decode_members(skeleton_line: Column) -> Column:
    """Parse a :func:`skeleton` as a map with :func:`decode_object`, for :func:`member_types`."""
    return decode_object(skeleton_line, MapType(StringType(), StringType()))


def member_types(members: Column) -> Column:
    """Return an array of ``(field_name, json_type)``, keeping the last occurrence of each key."""
    keys = map_keys(members)
    deduplicated_entries = F.filter(
        map_entries(members),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return transform(
        deduplicated_entries,
        lambda entry: struct(
            entry["key"].alias("field_name"),
            _json_type(entry["value"]).alias("json_type"),
        ),
    )


def _json_type(skeleton_value: Column) -> Column:
    first_char = substring(skeleton_value, 1, 1)
    return (
        when(skeleton_value.isNull(), "null")
        .when(first_char == "", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
