"""Extract product attributes from listing titles: tokens, unit size and pack count.

All expressions expect a cleaned, lowercase title.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    greatest,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    str_to_map,
    transform,
    try_element_at,
)

from shelftide.functions.text import THAI_CLASS

# Maps each unit alias to its base unit and conversion factor.
UNITS = {
    "kg": ("g", 1000),
    "g": ("g", 1),
    "mg": ("g", 0.001),
    "กิโลกรัม": ("g", 1000),
    "กรัม": ("g", 1),
    "l": ("ml", 1000),
    "ml": ("ml", 1),
    "ลิตร": ("ml", 1000),
    "มล": ("ml", 1),
}

# Maps each alias to its canonical dosage form. Thai uses one classifier for all pills, and most are capsules.
FORMS = {
    **dict.fromkeys(["capsule", "cap", "softgel", "แคปซูล", "เม็ด"], "capsule"),
    **dict.fromkeys(["tablet", "tab"], "tablet"),
    "sachet": "sachet",
}

# The leading lookaheads reject most positions before any lookbehind or alternation is evaluated.
_SIZE = rf"(?=\d)(?<![\d.,])(\d{{1,6}}(?:,\d{{3}})?(?:\.\d{{1,3}})?) ?({'|'.join(UNITS)})(?![a-wyz])"
_COUNT_AFTER = r"(?:(?<![a-z])x|pack of|แพ็ค) ?\d{1,4}(?!\d)"
_COUNT_BEFORE = r"(?<![\d.,a-z])\d{1,4}[ -]?(?:pcs|pc|pieces|packs|pack|ชิ้น|แพ็ค|กล่อง|ซอง|x)(?![a-z]| of)"
_PACK = rf"(?=[xpแ\d])(?:{_COUNT_AFTER}|{_COUNT_BEFORE})"
_PIECES = (
    rf"(?=\d)(?<![\d.,])(\d{{1,5}})[ -]?({'|'.join(FORMS)})(?:(?<![a-z])|s?(?![a-wyz]))"
)

# Digits and lowercase Latin letters, including accented letters.
_LATIN = r"[a-z0-9ß-öø-ɏ]"
_THAI = f"[{THAI_CLASS}]"
# A Thai syllable starts at a leading vowel, or otherwise at a consonant followed by a vowel or diacritic.
_SYLLABLE_START = r"(?=[เ-ไ])|(?<![เ-ไ])(?=[ก-ฮ][\u0e30-\u0e3a\u0e47-\u0e4d])"


def _unit_lookup(title: Column | str, field_index: int) -> Column:
    unit_map = str_to_map(
        lit(
            ",".join(
                f"{alias}:{conversion[field_index]}"
                for alias, conversion in UNITS.items()
            )
        )
    )
    return try_element_at(unit_map, regexp_extract(title, _SIZE, 2))


def unit(title: Column | str) -> Column:
    """Return the base unit ('g' or 'ml') of the first size in the title, or null if there is none."""
    return _unit_lookup(title, 0)


def unit_size(title: Column | str) -> Column:
    """Return the first size in the title converted to its base `unit`, so '0.5 kg' and '500g' are both 500."""
    amount = replace(regexp_extract(title, _SIZE, 1), lit(",")).try_cast(
        "decimal(12,3)"
    )
    return nullifzero(
        (amount * _unit_lookup(title, 1).cast("decimal(7,3)")).cast("double")
    )


def sizes(title: Column | str) -> Column:
    """Return all distinct sizes in the title (e.g. a strength and a volume), converted to base units and sorted."""
    normalized_sizes = transform(
        regexp_extract_all(title, lit(_SIZE), 0),
        lambda size: concat(unit_size(size), unit(size)),
    )
    return sort_array(array_distinct(normalized_sizes))


def piece_count(title: Column | str) -> Column:
    """Extract the number of capsules, tablets or sachets per unit, or null if the title doesn't specify it."""
    return regexp_extract(title, _PIECES, 1).try_cast("int")


def piece_form(title: Column | str) -> Column:
    """Return the canonical dosage form (see `FORMS`) that `piece_count` refers to."""
    form_map = str_to_map(lit(",".join(map(":".join, FORMS.items()))))
    return try_element_at(form_map, regexp_extract(title, _PIECES, 2))


def _remove_sizes(title: Column | str) -> Column:
    return regexp_replace(regexp_replace(title, _SIZE, " "), _PIECES, " ")


def pack_count(title: Column | str) -> Column:
    """Extract the number of units per pack from phrases like 'x3', 'pack of 3' or '(3 pcs)'. Defaults to 1."""
    phrase = regexp_extract(_remove_sizes(title), _PACK, 0)
    return greatest(regexp_extract(phrase, r"\d+", 0).try_cast("int"), lit(1))


def remove_quantities(title: Column | str) -> Column:
    """Remove sizes, piece counts and pack counts from the title."""
    return regexp_replace(_remove_sizes(title), _PACK, " ")


def extract_latin_words(title: Column | str) -> Column:
    """Extract distinct Latin words and numbers in order of appearance."""
    return array_distinct(
        regexp_extract_all(title, lit(rf"{_LATIN}+(?:(?<=\d)[.,]\d{_LATIN}*)*"), 0)
    )


def extract_non_latin_words(title: Column | str) -> Column:
    """Extract non-Latin words. Thai spacing is inconsistent, so Thai text is joined and then split into syllables."""
    syllables = regexp_replace(
        regexp_replace(title, f"(?<={_THAI}) +(?={_THAI})", ""), _SYLLABLE_START, " "
    )
    return regexp_extract_all(
        syllables, lit(rf"[[\p{{L}}\p{{M}}\p{{N}}]&&[^{_LATIN}]]+"), 0
    )


def terms(title: Column | str) -> Column:
    """Tokenize into distinct Latin words and Thai character 4-grams, since Thai has no spaces between words."""
    term_pattern = f"(?<!{_LATIN}){_LATIN}+|{_THAI}{{4}}|(?<!{_THAI}){_THAI}+"
    # A match consumes a whole Latin word but advances one character in Thai, so the 4-grams overlap.
    return array_distinct(
        regexp_extract_all(title, lit(f"(?=({term_pattern})){_LATIN}*+"), 1)
    )
