"""Transform raw listing sightings from result pages into snapshot rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    lower,
    min_by,
    replace,
    sort_array,
    struct,
    zeroifnull,
)

from shelftide.functions import parsing
from shelftide.functions.numbers import round_scaled
from shelftide.functions.text import clean
from shelftide.operators.brands import resolve_brands
from shelftide.operators.calendar import platform_days
from shelftide.operators.history import listing_window
from shelftide.operators.pages import extract_raw_sightings
from shelftide.operators.ranking import first_row_per_key
from shelftide.schema import (
    ITEM_FIRST_KEY,
    LISTING_KEY,
    OBSERVATION_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_COLUMNS,
)
from shelftide.session import checkpoint, materialize_small_table

CURRENCY = "THB"

# Base URL for relative links; %s is replaced with the lowercase platform name.
SITE_TEMPLATE = "https://www.%s.example"

ARCHIVE_KEY = [*ITEM_FIRST_KEY, "date"]

# Specific shelves are listed before the catch-all search, so the first sighting has the most specific shelf.
ARCHIVE_ORDER = ["priority", "page", "pos", "file_name"]

# Snapshot columns, excluding the run timestamp that is added later.
LISTING_COLUMNS = [name for name in SNAPSHOT_COLUMNS if name != "collected_at"]

# Maps each snapshot text column to its raw source column.
_TEXT_SOURCES = {
    "sku_id": "sku_id",
    "product_name": "name",
    "brand_raw": "brand_name",
    "seller_name": "seller_name",
    "seller_id": "seller_id",
    "location": "location",
}


def clean_texts(raw: DataFrame) -> DataFrame:
    """Normalise the title, brand, seller, SKU and location columns."""
    return raw.withColumns(
        {name: clean(source) for name, source in _TEXT_SOURCES.items()}
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """Parse `price` and `original_price` as numbers."""
    return raw.withColumns(
        {name: parsing.price(name) for name in ("price", "original_price")}
    )


def reconcile_prices(priced: DataFrame) -> DataFrame:
    """Add `promo_price`, `retail_price` (never below the promo price) and `discount_pct`."""
    prices = priced.withColumns(
        {
            "promo_price": col("price"),
            "retail_price": greatest("price", "original_price"),
        }
    )
    discount = round_scaled(
        expr("try_divide(100 * (retail_price - promo_price), retail_price)"), 1
    )
    return prices.withColumn("discount_pct", zeroifnull(discount))


def clean_sold_counts(raw: DataFrame) -> DataFrame:
    """Add the cleaned text of the units-sold badge and its parsed count."""
    with_sold_text = raw.withColumn("units_sold_raw", clean("item_sold_cnt_show"))
    return with_sold_text.withColumn("units_sold", parsing.sold_count("units_sold_raw"))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Parse the star rating and review count. A missing count defaults to 0."""
    return raw.withColumns(
        {
            "rating": parsing.rating("rating_score"),
            "review_count": zeroifnull(parsing.count("review")),
        }
    )


def clean_flags(raw: DataFrame) -> DataFrame:
    """Parse the stock and sponsored flags as booleans. Platforms mark ads in either `is_sponsored` or `ad_flag`."""
    is_sponsored = parsing.flag("is_sponsored") | parsing.flag("ad_flag")
    return raw.withColumns(
        {"in_stock": parsing.flag("in_stock"), "is_sponsored": is_sponsored}
    )


def clean_urls(raw: DataFrame, site_template: str = SITE_TEMPLATE) -> DataFrame:
    """Add the listing's absolute `url`."""
    base_url = replace(lit(site_template), lit("%s"), lower("platform"))
    return raw.withColumn("url", clean("item_url")).withColumn(
        "url", parsing.to_absolute_url(col("url"), base_url)
    )


def normalise(
    raw: DataFrame,
    aliases: DataFrame,
    currency: str = CURRENCY,
    site_template: str = SITE_TEMPLATE,
) -> DataFrame:
    """Add the item-level snapshot columns by applying all cleaning steps and resolving brands."""
    cleaned = (
        clean_urls(raw, site_template)
        .transform(clean_texts)
        .transform(clean_sold_counts)
        .transform(clean_prices)
        .transform(reconcile_prices)
        .transform(clean_reviews)
        .transform(clean_flags)
    )
    category_ids = expr("IF(categories = '', array(), split(categories, '[|]'))")
    extra_cols = {"platform_category_ids": category_ids, "currency": lit(currency)}
    return resolve_brands(cleaned, aliases).withColumns(extra_cols)


def filter_with_item_id(raw: DataFrame) -> DataFrame:
    """Clean `item_id` and drop sightings where it is null or empty."""
    return raw.withColumn("item_id", clean("item_id")).filter("item_id <> ''")


def archive_sightings(pages: DataFrame, reshaped: bool = False) -> DataFrame:
    """Extract sightings with an `item_id` from the `match_pages` rows that matched a target."""
    page_cols = [
        "file_name",
        *SNAPSHOT_KEY,
        "page",
        "priority",
        "category",
        "subcategory",
        "bucket",
    ]
    return filter_with_item_id(
        extract_raw_sightings(pages.filter("priority IS NOT NULL"), page_cols, reshaped)
    )


def first_per_bucket(
    sightings: DataFrame,
    key: Sequence[str] = ARCHIVE_KEY,
    order_by: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Return the first sighting per listing and bucket, which is all `merge_sightings` needs apart from the count."""
    return first_row_per_key(sightings, [*key, "bucket"], order_by)


def merge_sightings(
    sightings: DataFrame,
    key: Sequence[str] = ARCHIVE_KEY,
    order_by: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Deduplicate to each listing's first sighting, adding its `sightings` count and all buckets it appeared in.

    Run this before `normalise` to avoid cleaning duplicates. The first `order_by` column must determine
    the bucket, so the collected set has one entry per value of that column rather than one per sighting.
    """
    value_cols = [name for name in sightings.columns if name not in key]
    ordered_buckets = sort_array(collect_set(struct(order_by[0], "bucket")))["bucket"]
    merged = sightings.groupBy(*key).agg(
        min_by(struct(*value_cols), struct(*order_by)).alias("first"),
        count("*").alias("sightings"),
        array_distinct(ordered_buckets).alias("query_bucket"),
    )
    return merged.select(*key, "first.*", "sightings", "query_bucket")


def bucket_yield(pages: DataFrame) -> DataFrame:
    """Count the sightings and first-seen listings for each `match_pages` row that matched a target."""
    # Each page is parsed by a single task, so most of this aggregation happens map-side.
    page_listings = (
        archive_sightings(pages)
        .groupBy(*ARCHIVE_KEY, "priority", "page", "file_name")
        .agg(F.min("pos").alias("pos"), count("*").alias("rows_seen"))
    )
    page_listings = checkpoint(page_listings)
    first_seen = first_row_per_key(
        page_listings, ARCHIVE_KEY, ARCHIVE_ORDER
    ).selectExpr("file_name", "1 AS new_listings")
    counts = (
        page_listings.select("file_name", "rows_seen")
        .unionByName(first_seen, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*[F.sum(name).alias(name) for name in ("rows_seen", "new_listings")])
    )
    matched = pages.filter("priority IS NOT NULL").select(
        "file_name", *SNAPSHOT_KEY, "priority", "bucket", "page"
    )
    return matched.join(counts, "file_name", "left").fillna(
        0, ["rows_seen", "new_listings"]
    )


def departure_causes(sightings: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Classify why listings from `archive_sightings` are missing on the platform's next date, using `sweep_coverage`.

    The cause is 'left_results' if a target that previously returned the listing was read to the end. Otherwise the
    listing may just have been missed: 'sweep_cut_short' if any of its sweeps was incomplete, or else 'page_limit'.
    """
    listing_days = checkpoint(
        sightings.groupBy(*ARCHIVE_KEY).agg(collect_set("priority").alias("priorities"))
    )
    next_date = lead("date").over(Window.partitionBy("platform").orderBy("date"))
    departures = (
        listing_days.withColumn("returned_on", lead("date").over(listing_window()))
        .join(
            materialize_small_table(
                platform_days(listing_days).withColumn("next_date", next_date)
            ),
            SNAPSHOT_KEY,
        )
        .filter("next_date IS DISTINCT FROM returned_on")
        .withColumn("priority", explode("priorities"))
        .selectExpr(
            "next_date AS date",
            *LISTING_KEY,
            "date AS prev_date",
            "returned_on",
            "priority"
        )
    )
    count_cols = ["targets", "exhausted_targets", "cut_targets"]
    cause = "IF(exhausted_targets > 0, 'left_results', IF(cut_targets > 0, 'sweep_cut_short', 'page_limit')) AS cause"
    return (
        departures.join(sweeps, [*SNAPSHOT_KEY, "priority"], "left")
        .groupBy(*OBSERVATION_KEY, "prev_date", "returned_on")
        .agg(
            count("*").alias("targets"),
            expr("count_if(outcome = 'exhausted') AS exhausted_targets"),
            expr("count_if(status IS DISTINCT FROM 'complete') AS cut_targets"),
        )
        .selectExpr(*OBSERVATION_KEY, "prev_date", *count_cols, cause, "returned_on")
    )
