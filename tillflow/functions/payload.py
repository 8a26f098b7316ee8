"""Serialize and parse the wire format: one UTF-8 JSON object per event."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schema import EVENT_COLUMNS, Columns

# Write timestamps as ISO-8601 UTC with no zone suffix. Spark's default truncates microseconds.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_READ_OPTIONS = {"allowSingleQuotes": "false"}

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Values that are always valid JSON: strings without escapes and numbers without an exponent.
_PLAIN_VALUE = r'(?:(")[^"\\\x00-\x1f]*+"|([1-9])\d*+(?:\.\d++)?+(?=[,}]))'


def encode_payload(columns: Columns = EVENT_COLUMNS) -> Column:
    """Serialize the row's event fields to JSON, including null fields."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def parse_object(payload: Column | str, data_type: str) -> Column:
    """Parse binary or string data as a struct or map; null unless it is one UTF-8 JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that content,
    the payload is wrapped in an array whose only other element must be an appended null sentinel.
    """
    envelope = F.concat(F.lit("["), F.try_validate_utf8(payload), F.lit(",null]"))

    def unwrap(elements: Column) -> Column:
        return F.when(
            (F.size(elements) == 2) & F.get(elements, 1).isNull(), elements[0]
        )

    # Bind the result to a lambda argument so that repeated references parse the envelope only once.
    parsed = F.from_json(envelope, f"array<{data_type}>", _READ_OPTIONS)
    return F.transform(F.array(parsed), unwrap)[0]


def outline(payload: Column | str) -> Column:
    """Normalize a payload by emptying plain strings and truncating plain numbers to one digit.

    The result has the same fields and types, and is valid only if the payload is. Millions of
    payloads reduce to a few thousand distinct outlines, so schema checks only need to parse those.
    """
    field_pattern = rf"{_JSON_STRING}(?: ?(:) ?{_PLAIN_VALUE})?"
    return F.regexp_replace(F.try_validate_utf8(payload), field_pattern, '"$1"$2$3$3$4')


def field_types(payload: Column | str) -> Column:
    """Return the top-level fields of a JSON object as an array of ``(field_name, json_type)``.

    The object is parsed as a map of strings, where a quoted number would look like a number. Every
    JSON string is therefore prefixed with ``$`` first, so that the first character identifies each
    value's type. Duplicate keys are listed once per occurrence.
    """
    prefixed = F.regexp_replace(F.try_validate_utf8(payload), _JSON_STRING, r'"\$$1"')

    def describe_field(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith("$"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    return F.transform(
        F.map_entries(parse_object(prefixed, "map<string, string>")), describe_field
    )
