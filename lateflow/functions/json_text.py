"""Strict JSON parsing on top of ``from_json``.

By itself ``from_json`` accepts single quotes and trailing content, and cannot distinguish ``{}``
from malformed input. This module wraps the input in an envelope object with a trailing sentinel
field, which the parser only reaches if the entire input is well formed.
"""

import operator
import re
import secrets
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# The envelope's last field. Its name is random so that input cannot inject it and close the envelope early.
_END_SENTINEL = f"end_{secrets.token_hex(6)}"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_STARTING_WITH_BRACE = r'"(\{|\\u007[bB])'
_INEXACT_NUMBER = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0"
# Matches an inexact number after ``from_json`` has normalized it into a string field.
_NORMALIZED_NUMBER = r'^(?:-?\d++\.\d++(?:E-?\d++)?|0|"?-?Infinity"?)\z'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct, or return null if it is not exactly one JSON object.

    String fields accept any JSON value as text. Numeric fields accept only numbers and boolean
    fields only true or false; a type mismatch nulls just that field. Duplicate keys keep the last
    value. Input is normally parsed once. It is reparsed only after an error, to distinguish a type
    mismatch from invalid syntax, or when a string field holds a fractional number, to preserve its formatting.
    """
    typed_fields = {
        field.name: field.dataType for field in schema if field.dataType != StringType()
    }

    def null_if_normalized(parsed: Column) -> Column:
        maybe_normalized = (
            parsed[name].rlike(_NORMALIZED_NUMBER)
            for name in schema.names
            if name not in typed_fields
        )
        return F.when(
            reduce(operator.or_, maybe_normalized, F.lit(False)), None
        ).otherwise(parsed)

    fast_path = _bind(_parse_value(text, schema), null_if_normalized)
    quoted = _quote_numbers(text, schema)
    if not typed_fields:
        return F.coalesce(fast_path, _parse_value(quoted, schema))

    def cast_fields(parsed: Column) -> Column:
        plain, tagged = parsed["plain"], parsed["tagged"]
        values = {name: plain[name] for name in schema.names}
        values |= {
            name: _cast_tagged_value(tagged[f"s{name}"], data_type)
            for name, data_type in typed_fields.items()
        }
        return F.when(
            plain.isNotNull(),
            F.struct(*(value.alias(name) for name, value in values.items())),
        )

    parsed_as_strings = F.struct(
        _parse_value(quoted, _build_string_schema(schema.names)).alias("plain"),
        _parse_value(
            _tag_strings(text),
            _build_string_schema(f"s{name}" for name in typed_fields),
        ).alias("tagged"),
    )
    return F.coalesce(fast_path, _bind(parsed_as_strings, cast_fields))


def starts_like_object(text: Column) -> Column:
    """Check whether ``text`` starts like a JSON object, without validating the rest."""
    return text.rlike(r"^\s*\{")


def extract_objects(document: Column, schema: StructType = StructType()) -> Column:
    """Return each object in ``document`` as a JSON string, or null unless it is a single object or an array.

    Numbers in the string fields of ``schema`` keep their original formatting for :func:`parse_object`.
    """
    single_object = F.when(
        _parse_value(document, StringType()).isNotNull(), F.array(document)
    )
    return F.when(starts_like_object(document), single_object).otherwise(
        extract_array_objects(document, schema)
    )


def extract_array_objects(
    document: Column, schema: StructType = StructType()
) -> Column:
    """Like :func:`extract_objects`, but return null for anything except an array. Non-object elements are dropped."""
    return _bind(_quote_numbers(document, schema), _extract_array_objects)


def _extract_array_objects(document: Column) -> Column:
    def parse_elements(text: Column) -> Column:
        return _parse_array(text, StringType())

    def keep_if_object(value: Column, tagged: Column) -> Column:
        return F.when(tagged.startswith("{"), value)

    # Parsed elements lose their quotes, so a string containing JSON looks like an object.
    unambiguous = F.filter(
        parse_elements(document), lambda value: value.startswith("{")
    )
    disambiguated = F.array_compact(
        F.zip_with(
            parse_elements(document),
            parse_elements(_tag_strings(document)),
            keep_if_object,
        )
    )
    return F.when(document.rlike(_STRING_STARTING_WITH_BRACE), disambiguated).otherwise(
        unambiguous
    )


def extract_object_members(text: Column) -> Column:
    """Return the top-level members of a JSON object, for :func:`member_name` and :func:`member_type`.

    Duplicate keys keep the last value. Returns null if ``text`` is not exactly one JSON object.
    """

    def deduplicate_keys(members: Column) -> Column:
        keys = F.map_keys(members)
        entries = F.map_entries(members)
        reversed_keys = F.reverse(keys)
        unique = F.filter(
            F.reverse(entries),
            lambda entry, i: F.array_position(reversed_keys, entry["key"]) == i + 1,
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(unique)

    return _bind(
        _parse_value(_tag_strings(text), MapType(StringType(), StringType())),
        deduplicate_keys,
    )


def member_name(member: Column) -> Column:
    """Return the name of a member from :func:`extract_object_members`."""
    return F.substr(member["key"], F.lit(2))


def member_type(member: Column) -> Column:
    """Return the JSON type of a member from :func:`extract_object_members`."""
    value = member["value"]
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _parse_array(text: Column, element_type: DataType) -> Column:
    """Parse a JSON array, returning null on any syntax or type error."""
    return _parse_enveloped(
        ('{"values":', f',"{_END_SENTINEL}":true}}'),
        text,
        element_type,
        lambda values: values,
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    """Parse exactly one JSON value, returning null on any syntax or type error."""
    envelope = ('{"values":[', f'],"{_END_SENTINEL}":true}}')
    return _parse_enveloped(
        envelope, text, data_type, lambda values: F.when(F.size(values) == 1, values[0])
    )


def _parse_enveloped(
    envelope: tuple[str, str],
    text: Column,
    element_type: DataType,
    extract: Callable[[Column], Column],
) -> Column:
    schema = (
        StructType()
        .add("values", ArrayType(element_type))
        .add(_END_SENTINEL, BooleanType())
        .add("error", StringType())
    )
    prefix, suffix = map(F.lit, envelope)
    return _bind(
        F.from_json(F.concat(prefix, text, suffix), schema, _OPTIONS),
        lambda parsed: F.when(
            parsed[_END_SENTINEL] & parsed["error"].isNull(), extract(parsed["values"])
        ),
    )


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_tagged_value(tagged: Column, data_type: DataType) -> Column:
    """Cast JSON text to a number or boolean. Other types return null, since a tagged string always fails the cast."""
    return F.when(
        tagged.isin("true", "false") == (data_type == BooleanType()),
        tagged.try_cast(data_type),
    )


def _quote_numbers(text: Column, schema: StructType) -> Column:
    """Quote numbers in string fields that parsing as a double would alter, such as ``1.50`` or a long id."""
    name_pattern = "|".join(
        re.escape(field.name) for field in schema if field.dataType == StringType()
    )
    member_pattern = rf'"({name_pattern})"(\s*+:\s*+)({_INEXACT_NUMBER})(?=\s*+[,}}])'
    return (
        F.regexp_replace(text, member_pattern, '"$1"$2"$3"') if name_pattern else text
    )


def _tag_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with ``s``, which no other JSON value starts with."""
    return F.regexp_replace(text, _JSON_STRING, '"s$1"')
