"""Column expressions for serialising fields, splitting lines and parsing fields in delimited files."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    rpad,
    split,
    startswith,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablehaul.functions.text import scrub
from tablehaul.functions.times import to_utc_timestamp_ntz

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d(\.\d{1,6})?"
INTEGER_PATTERN = r"[-+]?\d+"
FLOAT_PATTERN = r"[-+]?((\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|(?i:inf|infinity|nan))"
BOOLEAN_PATTERN = r"(?i:0|1|t|f|true|false)"

TIMESTAMP_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")
TIMESTAMP_MICROS_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSSSSS")


@dataclass(frozen=True)
class TextFormat:
    """Format options for headerless UTF-8 delimited files with one row per line.

    Attributes:
        delimiter: Single-character field separator. Defaults to a pipe, as in bulk loaders.
        gzip: Whether the files are gzip-compressed, regardless of file extension.
        quoted: Whether fields may be quoted. A delimiter inside quotes is treated as data.
        doubled_quotes: Whether a doubled quote in a quoted field is an escaped quote. If not, the line is malformed.
        null_marker: Field value that represents null.
        shapes: Validation regexes by column name, for producers whose rules are stricter than the column type.
        trusted: Whether to skip regex validation because the files were written from typed values.
        quote: Character used to quote fields.
    """

    delimiter: str = "|"
    gzip: bool = False
    quoted: bool = False
    doubled_quotes: bool = True
    null_marker: str = "None"
    shapes: Mapping[str, str] = field(default_factory=dict, hash=False)
    trusted: bool = False
    quote: str = '"'

    def __post_init__(self):
        if len(self.quote) != 1 or self.quote in "\r\n" + self.null_marker:
            raise ValueError(f"{self.quote!r} cannot be the quote character")
        reserved_chars = "\r\n" + (self.quote if self.quoted else "") + self.null_marker
        if len(self.delimiter) != 1 or self.delimiter in reserved_chars:
            raise ValueError(f"{self.delimiter!r} cannot be the delimiter")


EXTRACT_FORMAT = TextFormat(delimiter="\t", gzip=True)


def cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast a value to a string: booleans as 1 or 0, binary as hex, nested types as JSON, zoned timestamps as UTC."""
    match data_type:
        case StringType():
            return value
        case BooleanType():
            return value.cast("smallint").cast("string")
        case BinaryType():
            return F.hex(value)
        case ArrayType() | MapType() | StructType():
            return to_json(value, {"timeZone": "UTC"})
        case TimestampType():
            return cast_to_string(to_utc_timestamp_ntz(value), TimestampNTZType())
        case TimestampNTZType():
            text = value.cast("string")
            length = F.length(text)
            return rpad(
                text,
                when(
                    length > TIMESTAMP_SECONDS_LENGTH, TIMESTAMP_MICROS_LENGTH
                ).otherwise(length),
                "0",
            )
        case _:
            return value.cast("string")


def serialize_field(
    value: Column, data_type: DataType, text_format: TextFormat
) -> Column:
    """Serialise a value as a field of a delimited file. The result is never null."""
    text = cast_to_string(value, data_type)
    is_free_text = isinstance(data_type, StringType | ArrayType | MapType | StructType)
    if is_free_text:
        text = scrub(text)
    if is_free_text and text_format.quoted:
        quote_char = lit(text_format.quote)
        text = concat(
            quote_char,
            replace(text, quote_char, lit(text_format.quote * 2)),
            quote_char,
        )
    return coalesce(text, lit(text_format.null_marker))


def split_line(line: Column, text_format: TextFormat) -> Column:
    """Split a line into fields, preserving quotes. A field with malformed quotes consumes the rest of the line."""
    delimiter = re.escape(text_format.delimiter)
    if not text_format.quoted:
        return split(line, delimiter, -1)
    field_pattern = rf"(?s)\G({_build_valid_field_pattern(text_format)}|.*){delimiter}"
    return regexp_extract_all(
        concat(line, lit(text_format.delimiter)), lit(field_pattern), 1
    )


def has_malformed_quotes(fields: Column, text_format: TextFormat) -> Column:
    """Check whether the last field from ``split_line`` has a missing or misplaced closing quote."""
    return ~_full_match(
        try_element_at(fields, lit(-1)), _build_valid_field_pattern(text_format)
    )


def unquote(text: Column, text_format: TextFormat) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    if not text_format.quoted:
        return text
    quote_char = lit(text_format.quote)
    unquoted = replace(
        substring(text, 2, F.length(text) - 2), lit(text_format.quote * 2), quote_char
    )
    return when(startswith(text, quote_char), unquoted).otherwise(text)


def parse_null_marker(
    text: Column, data_type: DataType, text_format: TextFormat
) -> Column:
    """Convert the null marker to null. Empty fields also become null, except in string and binary columns."""
    allows_empty = isinstance(data_type, StringType | BinaryType)
    return when(
        ~text.isin([text_format.null_marker] + ([] if allows_empty else [""])), text
    )


def parse_field(
    text: Column, target_field: StructField, text_format: TextFormat
) -> Column:
    """Parse a field as the data type of ``target_field``, returning null if it is invalid.

    A cast alone is too lenient for a loader: it accepts ``2020`` as a date and drops extra decimal places.
    Untrusted text must therefore match the column's regex, which defaults to the serialised form of its type.
    """
    data_type = target_field.dataType
    match data_type:
        case StringType():
            value = text
        case BinaryType():
            value = unhex(text)
        case ArrayType() | MapType() | StructType():
            value = try_parse_json(text).try_cast(data_type.simpleString())
        case TimestampType():
            value = concat(
                text.try_cast("timestamp_ntz").cast("string"), lit("Z")
            ).try_cast("timestamp")
        case _:
            value = text.try_cast(data_type.simpleString())
    pattern = (
        None
        if text_format.trusted
        else text_format.shapes.get(target_field.name, _get_default_pattern(data_type))
    )
    return when(_full_match(text, pattern), value) if pattern else value


def _get_default_pattern(data_type: DataType) -> str | None:
    match data_type:
        case IntegralType():
            return INTEGER_PATTERN
        case DecimalType(scale=scale):
            # Java and Python format decimals below 1e-6 in scientific notation.
            return rf"{INTEGER_PATTERN}(\.\d{{0,{scale}}}0*)?" + (
                r"(E-\d+)?" if scale > 6 else ""
            )
        case FloatType() | DoubleType():
            return FLOAT_PATTERN
        case BooleanType():
            return BOOLEAN_PATTERN
        case DateType():
            return DATE_PATTERN
        case TimestampNTZType() | TimestampType():
            return f"{DATE_PATTERN}( {TIME_PATTERN})?"
    return None


def _build_valid_field_pattern(text_format: TextFormat) -> str:
    quote_char = re.escape(text_format.quote)
    content_pattern = (
        f"(?:[^{quote_char}]++|{quote_char}{quote_char})*+"
        if text_format.doubled_quotes
        else f"[^{quote_char}]*+"
    )
    return f"{quote_char}{content_pattern}{quote_char}|(?!{quote_char})[^{re.escape(text_format.delimiter)}]*+"


def _full_match(text: Column, pattern: str) -> Column:
    return rlike(text, lit(rf"\A(?:{pattern})\z"))
