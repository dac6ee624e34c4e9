"""Column expressions for JSON payloads carried as bytes or text.

All decoding uses Spark's own JSON parser (``from_json``, ``json_object_keys``,
``get_json_object``), so payloads are parsed inside whole-stage code generation
on the executors; no per-row Python is involved.

A value counts as a *JSON object* when it is one complete object and nothing else:
null input, invalid or cut-short JSON, several values in a row and any JSON that
is not an object (a string, a number, an array, ``null``) do not count.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: str | Column) -> Column:
    """Binary payload as UTF-8 text (null stays null)."""
    return _col(c).cast("string")


_END_FIELD = "nothing follows the value"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _framed(text: Column) -> Column:
    """The text as the value of a field, with another field behind it.

    Spark's parser stops at the end of the first value. The last field is only read, and the frame only has two fields, if
    nothing but one value stands before it.
    """
    return F.concat(F.lit('{"value":'), text, F.lit(f',"{_END_FIELD}":true}}'))


def _is_whole_object(text: Column, parsed: Column) -> Column:
    return F.coalesce(text.rlike(r"^\s*\{") & parsed[_END_FIELD] & (F.size(F.json_object_keys(_framed(text))) == 2), F.lit(False))


def is_json_object(text: str | Column) -> Column:
    """True when the text is exactly one JSON object; false otherwise (never null)."""
    t = _col(text)
    return _is_whole_object(t, F.from_json(_framed(t), f"value string, `{_END_FIELD}` boolean", _STRICT))


def payload_keys(text: str | Column) -> Column:
    """Distinct top-level keys of a JSON object in document order, or null for non-objects."""
    t = _col(text)
    return F.when(is_json_object(t), F.array_distinct(F.json_object_keys(t)))


def decode_object(text: str | Column, schema: T.StructType) -> Column:
    """Parse a JSON object into a struct by exact key names.

    Absent keys and JSON nulls give null fields; a value that is not a JSON
    object gives a null struct, so every field reads null.
    """
    t = _col(text)
    frame = T.StructType([T.StructField("value", schema), T.StructField(_END_FIELD, T.BooleanType())])
    parsed = F.from_json(_framed(t), frame, _STRICT)
    return F.when(_is_whole_object(t, parsed), parsed["value"])


def unwrap_json_string(text: str | Column) -> Column:
    """Undo one level of JSON string encoding.

    When the text is itself a JSON string (a producer serialized an already
    serialized object), return the string's content; any other text is
    returned unchanged.
    """
    t = _col(text)
    inner = F.get_json_object(t, "$")
    is_string = F.ltrim(t).startswith('"') & ~is_json_object(t)
    return F.when(is_string, inner).otherwise(t)


def sorted_key_set(text: str | Column, sep: str = ",") -> Column:
    """Top-level keys sorted by code point and joined, or null for non-objects."""
    return F.array_join(F.array_sort(payload_keys(text)), sep)


def display_key_to_field(key: Column) -> Column:
    """'Original Crime Type Name' -> 'original_crime_type_name'."""
    return F.replace(F.lower(key), F.lit(" "), F.lit("_"))


def _key_matcher(name: str):
    def matcher(k: Column, v: Column) -> Column:
        return display_key_to_field(k) == F.lit(name)

    return matcher


def reconciled_fields(text: str | Column, fields: Iterable[str]) -> dict[str, Column]:
    """Read declared snake_case fields from objects that may use display-style keys.

    A key matches a field when lower-casing it and turning spaces into
    underscores gives the field name. When the exact field name is present it
    wins over any display-style spelling. Values are read as text.
    """
    t = _col(text)
    as_map = F.when(is_json_object(t), F.from_json(t, T.MapType(T.StringType(), T.StringType())))
    out = {}
    for name in fields:
        exact_present = F.array_contains(F.map_keys(as_map), F.lit(name))
        matches = F.map_filter(as_map, _key_matcher(name))
        out[name] = F.when(exact_present, as_map[name]).otherwise(F.try_element_at(F.map_values(matches), F.lit(1)))
    return out


def missing_required_keys(text: str | Column, required: Iterable[str], one_of: Mapping[str, Iterable[str]] | None = None) -> Column:
    """Sorted list (joined by ',') of required keys absent from a JSON object.

    ``one_of`` maps a reported name to alternative spellings any one of which
    satisfies the requirement (for example ``{'email': ['email', 'user_email']}``).
    Returns null when nothing is missing or the text is not an object.
    """
    keys = payload_keys(text)
    absent = [F.when(~F.array_contains(keys, F.lit(k)), F.lit(k)) for k in required]
    for name, spellings in (one_of or {}).items():
        present = F.lit(False)
        for s in spellings:
            present = present | F.array_contains(keys, F.lit(s))
        absent.append(F.when(~present, F.lit(name)))
    listed = F.array_sort(F.filter(F.array(*absent), lambda x: x.isNotNull()))
    return F.when(keys.isNotNull() & (F.size(listed) > 0), F.array_join(listed, ","))


def to_json_keep_nulls(struct_col: Column, time_zone: str = "UTC") -> Column:
    """Serialize a struct to JSON text with null fields written as JSON null.

    Timestamps are written as ISO-8601 text in ``time_zone``.
    """
    return F.to_json(
        struct_col,
        {"ignoreNullFields": "false", "timeZone": time_zone, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def is_json_string_field(text: str | Column, name: str) -> Column:
    """True when the field of a JSON object is a string, not a number, a boolean or an object written as one."""
    field = F.from_json(_col(text), T.StructType([T.StructField(name, T.VariantType())]))[name]
    return F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))
