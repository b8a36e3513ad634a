r"""Parse and serialize the fields of a tab-separated text dump.

``\N`` is null, control characters and backslashes are backslash-escaped, booleans are ``t`` and
``f``, binary values are ``\x`` followed by hex digits, and arrays are written ``{a,"b, c",NULL}``.
Spark's casts are lenient (they accept whitespace, exponents and missing seconds), so each field is
validated against a strict pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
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
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

NULL_MARKER = r"\N"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    BooleanType: r"[tf]",
    IntegerType: r"-?[0-9]+",
    LongType: r"-?[0-9]+",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN
    + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
}

# Use possessive quantifiers because long backtracking groups overflow the JVM stack.
_ARRAY_ELEMENT_PATTERN = r'"(?:[^"\\]++|\\["\\])*+"|[^ ,{}"\\]++'
_ARRAY_PATTERN = (
    rf"\{{(?:(?:{_ARRAY_ELEMENT_PATTERN})(?:,(?:{_ARRAY_ELEMENT_PATTERN}))*+)?\}}"
)

# Applied in order. Fields never contain a raw tab, so escaped backslashes and tabs are swapped for
# tab-plus-digit placeholders and restored last, which prevents double unescaping.
_UNESCAPE_REPLACEMENTS = (
    ("\\\\", "\t0"),
    (r"\t", "\t1"),
    (r"\n", "\n"),
    (r"\r", "\r"),
    (r"\b", "\b"),
    (r"\f", "\f"),
    (r"\v", "\v"),
    ("\t0", "\\"),
    ("\t1", "\t"),
)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``; return null for the null marker, bad input or overflow."""
    if isinstance(data_type, StringType):
        return when(field != NULL_MARKER, _unescape_field(field))
    if isinstance(data_type, BinaryType):
        return _parse_binary(field)
    if isinstance(data_type, ArrayType):
        return _parse_array(_unescape_field(field))
    pattern = _PATTERNS_BY_TYPE.get(type(data_type), r"[^\\]+")
    if isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]+(?:\.[0-9]{{1,{max(data_type.scale, 1)}}})?"
    return when(_matches_pattern(field, pattern), field.try_cast(data_type))


def format_field(value: Column, data_type: DataType) -> Column:
    """Serialize ``value`` as a dump field. This is the inverse of ``parse_field``."""
    if isinstance(data_type, BooleanType):
        text = left(value.cast("string"), lit(1))
    elif isinstance(data_type, BinaryType):
        text = concat(lit(r"\\x"), F.hex(value))
    elif isinstance(data_type, ArrayType):
        elements = transform(value.cast("array<string>"), _quote_array_element)
        text = _escape_text(
            concat(lit("{"), array_join(elements, ",", "NULL"), lit("}"))
        )
    elif isinstance(data_type, StringType):
        text = _escape_text(value)
    else:
        text = value.cast("string")
    return coalesce(text, lit(NULL_MARKER))


def _escape_text(text: Column) -> Column:
    for character, escape_code in zip("\\\t\n\r\b\f\v", "\\tnrbfv"):
        text = replace(text, lit(character), lit(f"\\{escape_code}"))
    return text


def _quote_array_element(element: Column) -> Column:
    return concat(lit('"'), regexp_replace(element, r'["\\]', r"\\$0"), lit('"'))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _unescape_field(field: Column) -> Column:
    text = field
    for escape, replacement in _UNESCAPE_REPLACEMENTS:
        text = replace(text, lit(escape), lit(replacement))
    return when(field.contains("\\"), text).otherwise(field)


def _parse_binary(field: Column) -> Column:
    digits = substring_index(field, "x", -1)
    is_valid = _matches_pattern(field, r"\\{1,2}x[0-9a-fA-F]*+") & (
        octet_length(digits) % 2 == 0
    )
    return when(is_valid, unhex(digits))


def _parse_array(text: Column) -> Column:
    elements = regexp_extract_all(text, lit(_ARRAY_ELEMENT_PATTERN), 0)
    return when(
        _matches_pattern(text, _ARRAY_PATTERN),
        transform(elements, _parse_array_element),
    )


def _parse_array_element(element: Column) -> Column:
    return when(element != "NULL", regexp_replace(element, r'\\(.)|"', "$1"))
