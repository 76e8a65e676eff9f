"""Fuzzy match misspelled brands with an edit-distance join that uses blocking to avoid a cross join.

Each name is split into segments. An edit affects one segment, so a spelling within two edits equals the name once
two segments are deleted from both. The remainder after each possible deletion is used as a blocking key, and edit
distance is only computed for pairs that share a key. No matches are missed. Unlike single-character deletion, this
needs the same few dozen keys regardless of name length.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    levenshtein,
    lit,
    lower,
    nullif,
    split,
    struct,
    when,
)

from shelftide.functions.text import clean
from shelftide.schema import LISTING_KEY, UNBRANDED
from shelftide.session import checkpoint, materialize_small_table

# Minimum name lengths at which one edit and two edits are allowed.
ONE_EDIT_LENGTH, TWO_EDITS_LENGTH = 5, 9

# Names such as "<x> official store" share blocking keys. Names in oversized blocks are split into more segments.
PIECES = (5, 12, 32)
MAX_BLOCK_SIZE = 50


def suggest_brands(
    listings: DataFrame, aliases: DataFrame, min_listings: int = 3
) -> DataFrame:
    """Suggest the closest known name, if any, for each listing with a missing or unknown brand.

    `listings` has one row per listing, with `brand_name` and `product_name`. Known names are those from
    `build_alias_table` plus brands with at least `min_listings` listings. Unbranded listings are matched on title
    unigrams and bigrams. Matches rank by lowest `distance`, then longest name, then name and spelling by code point.
    """
    brand = nullif(nullif("brand", lit("")), lit(UNBRANDED.lower()))
    cleaned = listings.select(
        *LISTING_KEY, lower(clean("brand_name")).alias("brand"), "product_name"
    )
    normalised = checkpoint(cleaned.withColumn("brand", brand))
    frequent_brands = (
        normalised.dropna(subset="brand")
        .groupBy("brand")
        .count()
        .filter(col("count") >= min_listings)
    )
    names = frequent_brands.selectExpr("brand AS alias").join(aliases, "alias", "full")
    known_names = materialize_small_table(
        names.selectExpr(
            "alias AS known_name", "coalesce(canonical, alias) AS suggested_brand"
        )
    )

    unmatched = normalised.dropna(subset="brand").join(
        known_names, col("brand") == col("known_name"), "left_anti"
    )
    titles = normalised.filter("brand IS NULL").withColumn(
        "words", split(lower(clean("product_name")), " ")
    )
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    ngrams = titles.selectExpr(
        *LISTING_KEY,
        f"explode(array_union(words, array_compact({bigrams}))) AS spelling",
    )
    spellings = checkpoint(ngrams.union(unmatched.select(*LISTING_KEY, "brand")))

    output_cols = ["spelling", "known_name", "distance", "suggested_brand"]
    sort_key = struct(
        "distance", -F.length("known_name"), "known_name", "spelling", "suggested_brand"
    )
    matches = materialize_small_table(
        fuzzy_match_names(spellings, known_names)
        .groupBy("spelling")
        .agg(F.min(sort_key).alias("fit"))
    )
    best_matches = (
        spellings.join(matches, "spelling", "left")
        .groupBy(*LISTING_KEY)
        .agg(F.min("fit").alias("fit"))
    )
    return best_matches.select(*LISTING_KEY, *[f"fit.{name}" for name in output_cols])


def fuzzy_match_names(
    spellings: DataFrame, known_names: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Join each distinct `spelling` to every `known_name` within the allowed number of edits, adding `distance`.

    The distance is the Levenshtein distance over code points. `max_block_size` doesn't affect the result.
    """
    distance = levenshtein("spelling", "known_name", threshold=2)
    scored = candidate_pairs(spellings, known_names, max_block_size).withColumn(
        "distance", distance
    )
    return (
        scored.filter("distance BETWEEN 0 AND edits")
        .select("spelling", *known_names.columns, "distance")
        .distinct()
    )


def candidate_pairs(
    spellings: DataFrame, known_names: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Generate candidate pairs for `fuzzy_match_names`, with one row per shared blocking key."""
    length = F.length("known_name")
    names = known_names.filter(length >= ONE_EDIT_LENGTH).withColumns(
        {"length": length, "edits": when(length >= TWO_EDITS_LENGTH, 2).otherwise(1)}
    )
    index = _build_blocking_index(names, max_block_size)
    # Each deleted segment may be one character longer or shorter in the spelling. The first shifts the middle's offset.
    patterns = (
        _generate_deletions(index.select("length", "edits", "pieces").distinct())
        .selectExpr("*", "explode(sequence(-edits, edits)) AS growth")
        .selectExpr("*", "explode(IF(middle = 0, array(0), array(-1, 0, 1))) AS shift")
        .filter("middle = 0 OR abs(growth - shift) <= 1")
    )
    distinct_spellings = spellings.select("spelling").distinct()
    probes = distinct_spellings.join(
        materialize_small_table(patterns),
        F.length("spelling") == col("length") + col("growth"),
    )
    return probes.select("spelling", _remainder_hash("spelling", "shift")).join(
        index, "remainder"
    )


def _build_blocking_index(names: DataFrame, max_block_size: int) -> DataFrame:
    """Index each name by its blocking keys, using the first `PIECES` value with no oversized block, or else the last."""
    levels = []
    for num_segments in PIECES:
        segmented = names.withColumn("pieces", least("length", lit(num_segments)))
        entries = checkpoint(
            _generate_deletions(segmented).select(
                *segmented.columns, _remainder_hash("known_name", "0")
            )
        )
        oversized_blocks = materialize_small_table(
            entries.groupBy("remainder").count().filter(col("count") > max_block_size)
        )
        if num_segments == PIECES[-1] or oversized_blocks.isEmpty():
            break
        names = checkpoint(
            entries.join(oversized_blocks, "remainder", "left_semi")
            .select(*names.columns)
            .distinct()
        )
        levels.append(entries.join(names, "known_name", "left_anti"))
    return reduce(DataFrame.unionByName, levels, entries)


def _generate_deletions(names: DataFrame) -> DataFrame:
    """Return one row per way of deleting `edits` segments, with the remaining `head`, `middle` and `tail` lengths."""

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * length div pieces)"

    return (
        names.selectExpr("*", "explode(sequence(0, pieces - edits)) AS one")
        .selectExpr(
            "*",
            "explode(IF(edits = 1, array(one), sequence(one + 1, pieces - 1))) AS other",
        )
        .selectExpr(
            *names.columns,
            f"{segment_start('one')} AS head",
            f"{segment_start('one + 1')} AS middle_start",
            f"greatest({segment_start('other')} - {segment_start('one + 1')}, 0) AS middle",
            f"length - {segment_start('other + 1')} AS tail",
        )
    )


def _remainder_hash(column: str, shift: str) -> Column:
    parts = f"left({column}, head), substr({column}, middle_start + {shift} + 1, middle), right({column}, tail)"
    return expr(
        f"xxhash64(length, head, middle_start, middle, tail, {parts}) AS remainder"
    )
