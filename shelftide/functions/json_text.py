"""Strict, lossless JSON parsing with `from_json`.

On its own, `from_json` ignores trailing content after the first value and parses numbers as doubles,
which turns the price 19999999.5 into '1.99999995E7'. `normalize_document` validates the whole text and
encodes such numbers as marker-prefixed strings before parsing; `leaf` strips the markers from extracted values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    rlike,
    transform,
    when,
)

# Two noncharacters, which Unicode reserves for internal use. A marker already present in the input,
# literally or as an escape sequence, is escaped by appending the second character.
_MARK, _LITERALLY = "\ufdd0", "\ufdd1"
_EXISTING_MARKER = rf"{_MARK}|(?<!\\)(?:\\\\)*+\\u(?i:fdd0)"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Most pages quote their prices, so this pre-check usually skips the full scan at a third of its cost.
_MAY_HOLD_FRACTION = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"

# From the end of the last match, skip punctuation, strings and integers up to the next non-integer literal or -0.
_NEXT_FRACTION = r"""(?x) \G
    ( (?: [^"0-9-]++ | "[^"\\]*+(?:\\.[^"\\]*+)*+" | (?!-0)-?\d++(?![.eE]) )*+ )
    ( -?(?:0|[1-9]\d*+) (?:\.\d++)?+ (?:[eE][-+]?\d++)?+ ) (?=\s*+[,\]}])"""


def normalize_document(text: Column | str) -> Column:
    """Return a JSON object as compact text with markers, '' for other valid JSON, or null for invalid JSON.

    Strings that start with '{' also get a marker, so that `is_object` works on extracted values too.
    """
    text = col(text) if isinstance(text, str) else text
    may_contain_marker = (
        text.contains(_MARK) | text.contains("\\uf") | text.contains("\\uF")
    )
    escaped = when(
        may_contain_marker, regexp_replace(text, _EXISTING_MARKER, f"$0{_LITERALLY}")
    ).otherwise(text)
    quoted = regexp_replace(escaped, _NEXT_FRACTION, f'$1"{_MARK}$2"')
    marked = when(rlike(text, lit(_MAY_HOLD_FRACTION)), quoted).otherwise(escaped)
    # The parser only reaches the trailing sentinel element if everything before it is valid.
    values = from_json(
        concat(lit("["), marked, lit(f',"{_MARK}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    starts_as_object = rlike(text, lit(r"\A\s*+\{"))

    def extract_single_value(parsed: Column) -> Column:
        compact_json = replace(get(parsed, 0), lit('"{'), lit(f'"{_MARK}{{'))
        return when(
            get(parsed, 1) == _MARK, when(starts_as_object, compact_json).otherwise("")
        )

    # Bind the parsed values to a lambda variable so Spark doesn't re-parse the JSON for each reference.
    return transform(array(values), extract_single_value)[0]


def is_object(value: Column) -> Column:
    """Check whether a `normalize_document` result, or a value extracted from it, is a JSON object. Never null."""
    return value.startswith("{").eqNullSafe(True)


def leaf(sql_expr: str) -> Column:
    """Strip markers from the string `sql_expr` extracts from a normalized document, keeping numbers as written."""
    unmarked = f"""regexp_replace({sql_expr}, '"{_MARK}([-+.0-9eE]++)"|({_MARK}){_LITERALLY}|{_MARK}', '$1$2')"""
    return expr(f"IF(contains({sql_expr}, '{_MARK}'), {unmarked}, {sql_expr})")
