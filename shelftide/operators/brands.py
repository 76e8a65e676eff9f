"""Brand resolution using a manually maintained alias list.

Known aliases map to their canonical name, and other brands pass through unchanged. If the seller gave
only a placeholder, the title is searched for a known alias, so brand names are never guessed.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    split,
    transform,
    try_element_at,
    when,
)

from shelftide.functions import parsing
from shelftide.functions.text import clean, has_text
from shelftide.operators.ranking import first_row_per_key
from shelftide.schema import ITEM_FIRST_KEY, UNBRANDED
from shelftide.session import checkpoint, materialize_small_table

# Values that sellers enter when a product has no brand.
PLACEHOLDERS = [
    "",
    "no brand",
    "nobrand",
    "none",
    "null",
    "n/a",
    "-",
    "ไม่ระบุ",
    "ไม่ระบุแบรนด์",
    "ไม่มีแบรนด์",
]

# Shorter aliases cause false positives in titles.
MIN_TITLE_ALIAS_LENGTH = 3

# Up to this many aliases, titles are matched with a single regex; larger lists use a join.
MAX_PATTERN_ALIASES = 2_000

# Thai has no spaces between words, so only an adjacent ASCII letter or digit prevents a match.
_WORD_START = "(?<![a-z0-9])"
_WORD_END = "(?![a-z0-9])"


def build_alias_table(brand_aliases: DataFrame) -> DataFrame:
    """Return one row per valid, lowercased alias. Duplicate aliases use the values of their last entry."""
    entries = brand_aliases.select(
        "alias_order",
        lower(clean("alias")).alias("alias"),
        clean("canonical").alias("canonical"),
        parsing.flag("is_mine").alias("is_mine"),
    )
    return materialize_small_table(
        entries.filter("alias <> '' AND canonical <> ''")
        .groupBy("alias")
        .agg(
            max_by("canonical", "alias_order").alias("canonical"),
            max_by("is_mine", "alias_order").alias("is_mine"),
            F.min("alias_order").alias("first_listed"),
        )
    )


def map_aliases(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Set `brand_name` from a cleaned `brand_raw`; `resolved_by` is 'alias', 'passthrough' or 'placeholder'."""
    is_alias = isnotnull("canonical")
    is_placeholder = col("alias").isin(PLACEHOLDERS)
    brand_columns = {
        "brand_name": coalesce("canonical", when(~is_placeholder, col("brand_raw"))),
        "resolved_by": when(is_alias, "alias")
        .when(is_placeholder, "placeholder")
        .otherwise("passthrough"),
    }
    with_join_key = listings.withColumn("alias", lower("brand_raw"))
    joined = with_join_key.join(aliases.select("alias", "canonical"), "alias", "left")
    return joined.withColumns(brand_columns).drop("alias", "canonical")


def resolve_brands(
    listings: DataFrame,
    aliases: DataFrame,
    every_title: bool = False,
    max_pattern: int = MAX_PATTERN_ALIASES,
) -> DataFrame:
    """Apply `map_aliases`, then resolve placeholders from the `matched_alias` in the cleaned `product_name`.

    The longest matching alias is used, with ties broken by list order. With no match, the brand is 'Unbranded'.
    With `every_title`, `matched_alias` is also set for branded listings, whose brand is left unchanged.
    """
    searchable = aliases.filter(length("alias") >= MIN_TITLE_ALIAS_LENGTH)
    title = when(lit(every_title) | isnull("brand_name"), lower("product_name"))
    mapped = map_aliases(listings, aliases).withColumn("_title", title)
    alias_rows = searchable.take(max_pattern + 1)
    matched = (
        _search_by_pattern(mapped, alias_rows)
        if len(alias_rows) <= max_pattern
        else _search_by_join(mapped, searchable)
    )
    brand = coalesce("brand_name", "_title_brand", lit(UNBRANDED))
    return matched.withColumn("brand_name", brand).drop("_title", "_title_brand")


def _search_by_pattern(listings: DataFrame, aliases: list) -> DataFrame:
    ranked = sorted(aliases, key=lambda entry: (-len(entry.alias), entry.first_listed))
    names = [entry.alias for entry in ranked]

    # Branching on the first character avoids most comparisons. The lookahead allows overlapping matches.
    branches = [
        rf"\Q{first_char}\E(?:" + "|".join(rf"\Q{name[1:]}\E" for name in group) + ")"
        for first_char, group in groupby(
            sorted(names, key=lambda name: name[0]), key=lambda name: name[0]
        )
    ]
    pattern = f"{_WORD_START}(?=({'|'.join(branches) or '(?!)'}){_WORD_END})"

    def build_array_literal(values: list[str]) -> Column:
        return split(lit("\n".join(values)), "\n")

    matches = regexp_extract_all("_title", lit(pattern), 1)
    best_rank = array_min(
        transform(
            matches, lambda match: array_position(build_array_literal(names), match)
        )
    )
    match_columns = {
        "matched_alias": try_element_at(build_array_literal(names), col("_best")),
        "_title_brand": try_element_at(
            build_array_literal([entry.canonical for entry in ranked]), col("_best")
        ),
    }
    return (
        listings.withColumn("_best", best_rank.cast("int"))
        .withColumns(match_columns)
        .drop("_best")
    )


def _search_by_join(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match aliases by joining on candidate title substrings that start and end at a word boundary."""
    listings = checkpoint(listings)
    max_length = aliases.agg(F.max(length("alias"))).first()[0]
    fragments = regexp_extract_all(
        "_title",
        lit(f"(?s){_WORD_START}(?=(.{{{MIN_TITLE_ALIAS_LENGTH},{max_length + 1}}}))"),
        1,
    )
    substrings = (
        listings.select("_title")
        .distinct()
        .withColumn("rest", explode(fragments))
        .selectExpr(
            "*",
            f"explode(sequence({MIN_TITLE_ALIAS_LENGTH}, least(length(rest), {max_length}))) AS size",
        )
        .filter(expr("substr(rest, size + 1, 1)").rlike(rf"\A{_WORD_END}"))
        .selectExpr("_title", "left(rest, size) AS alias")
    )
    best_matches = first_row_per_key(
        substrings.join(aliases, "alias"),
        ["_title"],
        [desc(length("alias")), "first_listed"],
    )
    title_brands = best_matches.selectExpr(
        "_title", "alias AS matched_alias", "canonical AS _title_brand"
    )
    # Most rows have no title to look up. They bypass the join to avoid skew on the null join key.
    joined = listings.filter("_title IS NOT NULL").join(
        checkpoint(title_brands), "_title", "left"
    )
    return joined.unionByName(
        listings.filter("_title IS NULL"), allowMissingColumns=True
    )


def flag_own_brands(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `is_mine`: whether any alias of the listing's brand is marked as ours, ignoring case."""
    own_brands = (
        aliases.filter("is_mine")
        .selectExpr("lower(canonical) AS _brand", "is_mine")
        .distinct()
    )
    flagged = listings.withColumn("_brand", lower(clean("brand_name"))).join(
        own_brands, "_brand", "left"
    )
    return flagged.drop("_brand").fillna(False, "is_mine")


def restate_brands(observations_df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Report the brand renames from applying the current aliases to the full history, with their impact.

    Titles rarely change, so each listing's daily rows are aggregated before titles are searched.
    """
    date_range_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    listing_versions = (
        observations_df.selectExpr(
            "*", "brand_name AS old_brand", "date AS first_date", "date AS last_date"
        )
        .groupBy(*ITEM_FIRST_KEY, "old_brand", "brand_raw", "product_name")
        .agg(count("*").alias("history_rows"), *date_range_aggs)
        .withColumns({name: clean(name) for name in ("brand_raw", "product_name")})
    )
    return (
        resolve_brands(listing_versions, aliases)
        .groupBy("old_brand", col("brand_name").alias("new_brand"))
        .agg(
            F.sum("history_rows").alias("history_rows"),
            count_distinct(*ITEM_FIRST_KEY).alias("listings"),
            *date_range_aggs,
        )
        .filter("old_brand <> new_brand")
    )


def discover_aliases(
    listings: DataFrame, aliases: DataFrame, min_branded: int = 3
) -> DataFrame:
    """Suggest new aliases: words in unbranded titles whose branded occurrences mostly belong to one brand."""
    words = array_distinct(
        regexp_extract_all(
            lower("product_name"), lit(f"[a-z0-9]{{{MIN_TITLE_ALIAS_LENGTH},}}"), 0
        )
    )
    word_counts = (
        listings.filter(has_text("brand_name"))
        .select("brand_name", explode(words).alias("word"))
        .groupBy("word", "brand_name")
        .agg(count("*").alias("listings"))
    )
    is_branded = col("brand_name") != UNBRANDED
    branded_count = when(is_branded, col("listings"))
    candidates = word_counts.groupBy("word").agg(
        max_by("brand_name", branded_count).alias("brand_name"),
        F.sum(branded_count).alias("branded_listings"),
        F.max(branded_count).alias("agreeing_listings"),
        F.sum(when(~is_branded, col("listings"))).alias("unbranded_listings"),
    )
    return (
        candidates.filter(
            "unbranded_listings > 0 AND 2 * agreeing_listings > branded_listings"
        )
        .filter(col("branded_listings") >= min_branded)
        .join(aliases.selectExpr("alias AS word"), "word", "left_anti")
    )
