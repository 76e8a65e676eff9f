"""Column expressions for parsing and formatting CSV text.

Spark's CSV source maps columns by position and doesn't number records, so it can't read files with
different headers in one scan. These expressions follow RFC 4180: quotes are doubled, never backslash-escaped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

# A quote is special only at the start of a field, and an unterminated quote extends to the end of the
# file. Possessive quantifiers prevent a stack overflow on long fields.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'


def records(content: Column) -> Column:
    """Split a UTF-8 file into non-empty records, header first, preserving line breaks inside quotes."""
    text = make_valid_utf8(content.cast("string"))
    record_pattern = rf"\G(?:\A\ufeff)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(text, lit(record_pattern), 1), "")


def fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return regexp_extract_all(concat(lit(","), record), lit(rf"\G,({_FIELD})"), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Return '' for a missing field."""
    quoted_text, suffix = (
        regexp_extract(field, f'(?s)"({_INSIDE_QUOTES})"?+(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return coalesce(when(field.startswith('"'), unquoted), field, lit(""))


def quote_field(text: Column) -> Column:
    """Encode text as a CSV field ('' for null). Surrounding whitespace is quoted because some readers trim it."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(when(text.rlike(r'[",\r\n]|\A\s|\s\z'), quoted), text, lit(""))
