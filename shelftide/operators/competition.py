"""Price comparisons within a subcategory and between listings of the same product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    md5,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from shelftide.functions import titles
from shelftide.functions.text import clean, has_text
from shelftide.operators.brands import resolve_brands
from shelftide.operators.ranking import add_running_total
from shelftide.operators.rollups import filter_organic
from shelftide.operators.summaries import Quantile, summarise
from shelftide.schema import LISTING_KEY
from shelftide.session import checkpoint

# Marketing terms that don't identify a product. Words such as "hot" can be descriptive, so they appear only in phrases.
MARKETING_STOPWORDS = (
    *(
        "sale",
        "promo",
        "official",
        "genuine",
        "authentic",
        "premium",
        "fragrant",
        "delicious",
    ),
    *(
        "hot sale",
        "flash sale",
        "hot deal",
        "top pick",
        "best seller",
        "new arrival",
        "free shipping",
        "ready to ship",
    ),
    *(
        "[hot]",
        "[new]",
        "ของแท้",
        "พร้อมส่ง",
        "ส่งฟรี",
        "ราคาพิเศษ",
        "ลดราคา",
        "แนะนํา",
        "ขายดี",
    ),
)


def own_price_gaps(listings: DataFrame) -> DataFrame:
    """Compare the price of each own-brand listing with competitors in the same platform and subcategory.

    `listings` holds one date's observations with `is_mine`. A running total of competitor counts
    per price point avoids a pairwise self-join of listings.
    """
    group_keys = ["platform", "subcategory"]
    output_columns = [*LISTING_KEY, "brand_name", "subcategory", "promo_price"]
    priced = filter_organic(listings).filter(
        (col("promo_price") > 0) & has_text("subcategory")
    )
    offers = checkpoint(priced.select(*output_columns, "is_mine"))

    counts = offers.groupBy(*group_keys, "promo_price").agg(
        expr("count_if(NOT is_mine) AS rivals"), bool_or("is_mine").alias("has_ours")
    )
    price_points = (
        add_running_total(counts, group_keys, "promo_price", "rivals")
        .filter("has_ours")
        .selectExpr(*group_keys, "promo_price", "up_to - rivals AS cheaper_rivals")
    )
    medians = summarise(
        offers.filter("NOT is_mine"),
        group_keys,
        {"rival_median": Quantile("promo_price", 0.5, digits=None)},
    )
    competitor_stats = price_points.join(medians, group_keys, "left")
    return (
        offers.filter("is_mine")
        .join(competitor_stats, [*group_keys, "promo_price"])
        .selectExpr(
            *output_columns,
            "zeroifnull(rows) AS rivals",
            "cheaper_rivals",
            "rival_median",
            "promo_price / rival_median AS price_ratio",
        )
    )


def _add_matching_features(
    listings: DataFrame, aliases: DataFrame | None, stopwords: Sequence[str]
) -> DataFrame:
    """Add the normalised `brand`, pack attributes and sorted title tokens (`words`) used to match products."""
    branded = listings.withColumns(
        {"product_name": clean("product_name"), "matched_alias": lit("")}
    )
    if aliases is not None:
        cleaned = branded.drop("matched_alias").withColumn(
            "brand_raw", clean("brand_raw")
        )
        branded = resolve_brands(cleaned, aliases, every_title=True)
    normalised = branded.withColumns(
        {"title": lower("product_name"), "brand": lower(clean("brand_name"))}
    )
    unbranded_title = expr("replace(title, coalesce(matched_alias, ''), ' ')")
    phrases = sorted(stopwords, key=len, reverse=True)
    stopword_pattern = "|".join(
        rf"(?<![a-z0-9])\Q{text}\E(?![a-z0-9])" if text.isascii() else rf"\Q{text}\E"
        for text in phrases
    )
    stripped_title = regexp_replace(
        titles.remove_quantities(unbranded_title), stopword_pattern or "$", " "
    )
    latin_words = array_except(
        titles.extract_latin_words("wording"), titles.extract_latin_words("brand")
    )
    return normalised.withColumn("wording", stripped_title).withColumns(
        {
            "sizes": titles.sizes("title"),
            "unit_size": titles.unit_size("title"),
            "unit": titles.unit("title"),
            "piece_count": titles.piece_count("title"),
            "piece_form": titles.piece_form("title"),
            "pack_count": titles.pack_count("title"),
            "words": sort_array(
                concat(
                    latin_words,
                    titles.extract_non_latin_words(replace("wording", "brand")),
                )
            ),
        }
    )


def match_products(
    listings: DataFrame,
    aliases: DataFrame | None = None,
    stopwords: Sequence[str] = MARKETING_STOPWORDS,
) -> DataFrame:
    """Group listings by product and pack, and compare each listing's price with the group minimum.

    Listings match on brand, sizes, pieces, pack count and title tokens, ignoring word order and Thai spacing.
    Only `stopwords`, which must be cleaned and lowercase, are ignored, so any other differing word or number
    indicates a different product. If `aliases` is given, brands are resolved again, including from titles.
    The grouping key is derived from each listing alone, so matches never depend on other listings.
    """
    pack_columns = ["unit_size", "unit", "piece_count", "piece_form", "pack_count"]
    output_columns = [
        *LISTING_KEY,
        "product_name",
        "brand_name",
        "seller_name",
        *pack_columns,
        "promo_price",
    ]
    # A listing with no title tokens falls back to its listing key, so it matches no other listing.
    product_json = to_json(
        struct("brand", "sizes", "piece_count", "piece_form", "pack_count", "words")
    )
    product_key = md5(
        when(size("words") > 0, product_json).otherwise(to_json(struct(*LISTING_KEY)))
    )
    matched = checkpoint(
        _add_matching_features(listings, aliases, stopwords).select(
            product_key.alias("product_key"), *output_columns
        )
    )
    product_stats = matched.groupBy("product_key").agg(
        count("*").alias("listings"),
        count_distinct(when(has_text("seller_name"), col("seller_name"))).alias(
            "sellers"
        ),
        count_distinct("platform").alias("platforms"),
        expr("min(promo_price) FILTER (WHERE promo_price > 0) AS lowest_price"),
    )
    price_ratio = expr("IF(promo_price > 0, promo_price / lowest_price, NULL)")
    return matched.join(checkpoint(product_stats), "product_key").withColumn(
        "price_ratio", price_ratio
    )
