"""Column expressions for name formatting, case conversion, tokenization and string aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collate,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    substr,
    substring,
    trim,
    upper,
    when,
)

# A word is a maximal sequence of letters, combining marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]++"


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space; return null if either is null."""
    return concat(first, lit(" "), last)


def unicode_lower(text: Column) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def unicode_upper(text: Column) -> Column:
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def capitalize_first(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, including any subsequent words."""
    return concat(
        unicode_upper(substring(text, 1, 1)), unicode_lower(substr(text, lit(2)))
    )


def normalize_for_matching(text: Column | str) -> Column:
    """Trim and lowercase text for matching against user input."""
    return unicode_lower(trim(text))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text`` into an array of lowercase words, preserving their order."""
    return regexp_extract_all(unicode_lower(text), lit(pattern), 0)


def sorted_string_agg(text: Column | str, *, distinct: bool = False) -> Column:
    """Aggregate function: join non-null strings with ``", "`` in code-point order; null if none."""
    sorted_values = sort_array(collect_set(text) if distinct else collect_list(text))
    return when(count(text) > 0, array_join(sorted_values, ", "))
