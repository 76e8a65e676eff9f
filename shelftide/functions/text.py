"""Normalization functions and predicates for Thai and Latin text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    reflect,
    regexp_replace,
    rlike,
    trim,
)

# Whitespace is defined as Unicode's White_Space property plus the separators U+001C to U+001F.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

THAI_CLASS = r"\u0e01-\u0e59"


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise. Never null."""
    return rlike(text, lit(f"[^{SPACE_CLASS}]")).eqNullSafe(True)


def has_thai(text: Column | str) -> Column:
    """Check whether the text contains a Thai letter or digit."""
    return rlike(text, lit(f"[{THAI_CLASS}]"))


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace; Spark's `trim` removes only U+0020."""
    return btrim(text, lit(SPACE_CHARACTERS))


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase text so that manually entered names and flags can be compared."""
    return lower(strip(text))


def clean(text: Column | str) -> Column:
    """Apply NFKC normalization and collapse whitespace, so that the same name matches across pages.

    Null becomes ''. Spark has no built-in normalization function, but it bundles ICU for collations,
    and calling ICU keeps the text in the JVM. Spark never reuses or reorders a `reflect` call, so
    project the result to a column before using it twice, and filter rows before cleaning them.
    """
    use_compatibility = lit(True)
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        coalesce(text, lit("")),
        use_compatibility,
    )
    return trim(regexp_replace(normalized, f"[{SPACE_CLASS}]+", " "))
