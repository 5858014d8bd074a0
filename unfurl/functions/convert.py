"""Value conversions used when results are fitted to typed target columns.

Each conversion is a pure column expression (no Python per row) and comes with a matching
``*_failed`` predicate, so the same rule decides both the stored value and what is quarantined.
Strict callers turn a failure into ``raise_error``; lenient callers store NULL instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number as text: optional sign, digits with an optional fraction (or a bare fraction),
# an optional exponent, and any surrounding white space.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: How nested values are written as JSON. Spark's own time format would cut microseconds.
JSON_TEXT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def decimal_from_text(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """The number that ``text`` writes, rounded half up to ``scale`` places; NULL if it is not one.

    NULL also when the number needs more than ``precision - scale`` digits before the point.
    """
    core = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.when(core != "", core.try_cast(T.DecimalType(precision, scale)))


def decimal_failed(text: Column, converted: Column) -> Column:
    """True when a non-NULL input did not convert."""
    return text.isNotNull() & converted.isNull()


def to_decimal(value: Column, dtype: T.DataType, precision: int, scale: int) -> Column:
    """Convert any scalar to ``decimal(precision, scale)`` by the number it writes."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return value.try_cast(T.DecimalType(precision, scale))
    if isinstance(dtype, T.StringType):
        return decimal_from_text(value, precision, scale)
    return decimal_from_text(value.cast("string"), precision, scale)


def bounded_text(text: Column, max_length: int) -> Column:
    """The text when it has at most ``max_length`` characters (Unicode code points), else NULL."""
    return F.when(F.char_length(text) <= max_length, text)


def text_too_long(text: Column, max_length: int) -> Column:
    return text.isNotNull() & (F.char_length(text) > max_length)


def as_text(value: Column, dtype: T.DataType) -> Column:
    """Text form of any value: strings unchanged, nested values as JSON, scalars cast."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return json_text(value)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(value, TIMESTAMP_TEXT_FORMAT)
    return value.cast("string")


def json_text(value: Column) -> Column:
    """Compact JSON text of a struct, array or map: NULL members are ``null``, times keep their microseconds."""
    return F.to_json(value, JSON_TEXT)


def wall_clock(instant: Column, dtype: T.DataType, zone: str = "UTC") -> Column:
    """The zone-less wall-clock time of an instant in ``zone`` (a region or fixed offset).

    A ``timestamp`` is an instant; a ``timestamp_ntz`` is taken as UTC wall-clock time already. Text that
    is no timestamp gives NULL. The session's time zone plays no part, except for text without offset.
    """
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        utc = instant.cast(T.TimestampNTZType())
    else:
        if isinstance(dtype, T.StringType):
            instant = F.try_to_timestamp(instant)
        utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def format_timestamp(value: Column) -> Column:
    """Fixed text ``yyyy-MM-dd HH:mm:ss.ffffff`` of a wall-clock time (six fraction digits)."""
    return F.date_format(value, TIMESTAMP_TEXT_FORMAT)


def parse_target_type(type_text: str) -> tuple[str, tuple[int, ...]]:
    """Split a declared target type into a family and its numbers.

    ``varchar(n)``/``char(n)``/``string``/``text`` are ``text``; ``NUMBER(p,s)``/``decimal(p,s)``
    are ``decimal``; ``TIMESTAMP_NTZ(k)`` is ``timestamp_ntz``; ``object``/``variant`` are
    ``object``; anything else is handed to Spark as a type name.
    """
    t = type_text.strip().lower()
    m = re.fullmatch(r"(var)?char(?:acter)?(?: varying)?\s*\(\s*(\d+)\s*\)", t)
    if m:
        return "text", (int(m.group(2)),)
    if t in ("string", "text", "varchar"):
        return "text", ()
    m = re.fullmatch(r"(?:number|numeric|decimal)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", t)
    if m:
        return "decimal", (int(m.group(1)), int(m.group(2) or 0))
    if re.fullmatch(r"timestamp_ntz(\(\d+\))?|datetime", t):
        return "timestamp_ntz", ()
    if re.fullmatch(r"timestamp(_ltz|_tz)?(\(\d+\))?", t):
        return "timestamp", ()
    if t in ("object", "variant"):
        return "object", ()
    return "spark", ()


def spark_type_of(type_text: str) -> T.DataType:
    """The Spark type that stores a declared target type."""
    family, args = parse_target_type(type_text)
    if family == "text" or family == "object":
        return T.StringType()
    if family == "decimal":
        return T.DecimalType(*args)
    if family == "timestamp_ntz":
        return T.TimestampNTZType()
    if family == "timestamp":
        return T.TimestampType()
    return T._parse_datatype_string(type_text)


def ddl_type_of(type_text: str) -> str:
    """The Spark DDL type text for a declared target type (keeps varchar bounds)."""
    family, args = parse_target_type(type_text)
    if family == "text":
        return f"VARCHAR({args[0]})" if args else "STRING"
    return spark_type_of(type_text).simpleString()
