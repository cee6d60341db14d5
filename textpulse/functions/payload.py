"""Decoding, parsing and serializing message payloads.

All of these are built-in column expressions, so they run inside the JVM and
work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.schemas import POST_FIELDS, POST_SCHEMA, SCORED_SCHEMA, STRING_FIELDS

# Every top-level field of a readable JSON object, with its JSON value kept.
_OBJECT_SCHEMA = T.MapType(T.StringType(), T.VariantType())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: str | Column) -> Column:
    """Message bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_payload(payload: str | Column, schema: T.StructType = POST_SCHEMA) -> Column:
    """Parses JSON text against a fixed schema without rejecting anything.

    Unknown keys are ignored, the last of repeated keys wins, single quotes are
    accepted and text after the first object is ignored. A non-string value in
    a string field becomes its compact JSON text; a non-numeric timestamp
    becomes null while the other fields survive. Unreadable payloads give a
    null struct.
    """
    record = F.from_json(_col(payload), schema, {"mode": "PERMISSIVE"})
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    # Spark also reads the strings "NaN" and "Infinity" as numbers. Such a payload can still be read
    # where these bare words are forbidden; the few payloads that come this far are read once more.
    quoted = F.from_json(_col(payload), "map<string,string>", {"allowNonNumericNumbers": "false"}).isNotNull()
    for name in numbers:
        number = record[name]
        record = record.withField(name, F.when(F.isnan(number) | (F.abs(number) == float("inf")), F.when(~quoted, number)).otherwise(number))
    return record


def parse_post(payload: str | Column) -> Column:
    return parse_payload(payload, POST_SCHEMA)


def parse_scored(payload: str | Column) -> Column:
    return parse_payload(payload, SCORED_SCHEMA)


def json_object(payload: str | Column) -> Column:
    """The payload's top-level object as a map of JSON values, or null.

    Null exactly when the payload is not a readable JSON object under the same
    rules as :func:`parse_payload`, if ``spark.sql.variant.allowDuplicateKeys`` is on; else
    also when an object inside it repeats a key.
    """
    return F.from_json(_col(payload), _OBJECT_SCHEMA)


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: STRING, BIGINT, DOUBLE, OBJECT<...>, VOID..."""
    return F.schema_of_variant(value)


def serialize_record(*columns: str | Column) -> Column:
    """The given columns as one JSON object in column order, omitting nulls.

    A timestamp or score that is not a finite number is written bare, as the
    parsing rules accept it, and not as a string.
    """
    record = F.to_json(F.struct(*[_col(c) for c in columns]))
    return F.regexp_replace(record, r'(?<!\\)"(timestamp|sentiment_score)":"(NaN|-?Infinity)"', '"$1":$2')


def post_columns(struct: Column) -> list[Column]:
    return [struct[name].alias(name) for name in POST_FIELDS]


__all__ = [
    "decode_payload",
    "parse_payload",
    "parse_post",
    "parse_scored",
    "json_object",
    "json_type",
    "serialize_record",
    "post_columns",
    "STRING_FIELDS",
]
