"""Parse typed values from free-form marketplace text. Unparseable text returns null.

Text is validated with a regex before casting, because Spark's casts are too lenient ('7d', 'nan', '2025-4')
and every failed cast incurs the overhead of an exception.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rlike,
    str_to_map,
    translate,
    try_element_at,
    when,
)

from shelftide.functions.numbers import round_scaled
from shelftide.functions.text import SPACE_CLASS

THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
_DIGITS = "0-9๐-๙"

# Strings that parse as boolean true.
TRUE_VALUES = ["true", "yes", "y", "1"]

# Count suffixes on sold badges, as powers of ten.
COUNT_SUFFIXES = {"k": 3, "m": 6, "พัน": 3, "หมื่น": 4, "แสน": 5, "ล้าน": 6}

_PADDED = rf"\A[{SPACE_CLASS}]*+(%s)[{SPACE_CLASS}]*+\z"
_NUMBER = _PADDED % r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?"
_ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_WIDE_DECIMAL = "decimal(38,18)"


def _extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of an anchored pattern, returning null rather than '' if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def _normalize_digits(digits: Column) -> Column:
    """Convert Thai digits to ASCII and remove thousands separators."""
    return translate(digits, THAI_DIGITS + ",", "0123456789")


def price(text: Column | str) -> Column:
    """Parse the first amount in a price string, stopping at a second dot. Zero is treated as a missing price."""
    nonzero_lookahead = r"(?=[0๐,]*+\.?[0๐,]*+[1-9๑-๙])"
    amount = _extract_or_null(
        text, rf"\A[^{_DIGITS}.,]*+{nonzero_lookahead}([{_DIGITS},]*+\.?[{_DIGITS},]*+)"
    )
    return nullif(_normalize_digits(amount).try_cast("double"), lit(math.inf))


def sold_count(badge: Column | str) -> Column:
    """Parse units sold from a cleaned badge such as '1.2K sold', rounding half-even."""
    pattern = rf"(?i)\A[^{_DIGITS},]*+([{_DIGITS},]++(?:\.[{_DIGITS}]++)?) ?({'|'.join(COUNT_SUFFIXES)})?"
    exponents = str_to_map(
        lit(
            ",".join(
                [
                    ":",
                    *(f"{suffix}:E{power}" for suffix, power in COUNT_SUFFIXES.items()),
                ]
            )
        )
    )
    exponent = try_element_at(exponents, lower(_extract_or_null(badge, pattern, 2)))
    scientific = concat(_normalize_digits(_extract_or_null(badge, pattern)), exponent)
    return bround(scientific.try_cast(_WIDE_DECIMAL)).try_cast("bigint")


def count(text: Column | str) -> Column:
    """Parse the first integer in the text, allowing commas as thousands separators."""
    return _normalize_digits(
        _extract_or_null(text, rf"\A[^{_DIGITS}]*+([{_DIGITS},]++)")
    ).try_cast("bigint")


def rating(text: Column | str) -> Column:
    """Parse a star rating, rounded to two decimals. The text must contain only a number in (0, 5]."""
    stars = _normalize_digits(
        _extract_or_null(text, _NUMBER.replace(r"\d", f"[{_DIGITS}]"))
    ).try_cast("double")
    return when(ceil(stars).isin(1, 2, 3, 4, 5), round_scaled(stars, 2))


def flag(text: Column | str) -> Column:
    """Return true for strings in `TRUE_VALUES` and false for anything else, including '0' and null."""
    return rlike(text, lit("(?i)" + _PADDED % "|".join(TRUE_VALUES))).eqNullSafe(True)


def to_absolute_url(url: Column, base_url: Column) -> Column:
    """Convert a cleaned protocol-relative or root-relative URL to an absolute URL."""
    prefix = when(url.startswith("//"), "https:").when(url.startswith("/"), base_url)
    return concat_ws("", prefix, url)


def number(text: Column | str) -> Column:
    """Parse a finite double from text in decimal or scientific notation."""
    value = _extract_or_null(text, _NUMBER).try_cast("double")
    return when(F.abs(value) < math.inf, value)


def whole_number(text: Column | str) -> Column:
    """Parse integer-valued text as a bigint. Accepts '340.0', which is how spreadsheets save 340."""
    digits = _extract_or_null(text, _NUMBER)
    return when(
        digits.try_cast("double") % 1 == 0,
        digits.try_cast(_WIDE_DECIMAL).try_cast("bigint"),
    )


def iso_date(text: Column | str) -> Column:
    """Parse a valid YYYY-MM-DD date, allowing only whitespace around it."""
    return _extract_or_null(text, _PADDED % _ISO_DATE).try_cast("date")


def iso_timestamp(text: Column | str) -> Column:
    """Parse a local timestamp formatted exactly as YYYY-MM-DDTHH:MM:SS."""
    return _extract_or_null(text, rf"\A({_ISO_DATE}T\d\d:\d\d:\d\d)\z").try_cast(
        "timestamp_ntz"
    )
