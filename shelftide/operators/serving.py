"""Dashboard serving tables: listing cards, price series, the price histogram, leaderboards and search."""

import math
from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    bround,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from shelftide.functions.text import normalize_text, has_text
from shelftide.operators.ranking import add_row_numbers, top
from shelftide.operators.rollups import ROLLUP_MEASURES, filter_organic, build_rollup
from shelftide.operators.summaries import Quantile, summarise
from shelftide.schema import LISTING_KEY

# Maps each leaderboard to its grouping column.
LEADERBOARD_KEYS = {
    "brands": "brand_name",
    "sellers": "seller_name",
    "subcats": "subcategory",
}
TOP_SELLERS = 60

SEARCHED_FIELDS = ["product_name", "brand_name", "seller_name"]
MIN_HISTOGRAM_PRICES = 5


def listing_cards(latest: DataFrame) -> DataFrame:
    """Format the latest history rows for the listing explorer, with short column names and rounded values."""
    return latest.selectExpr(
        "item_id AS id",
        "platform AS plat",
        "product_name AS name",
        "brand_name AS brand",
        "seller_name AS seller",
        "subcategory AS subcat",
        "bround(retail_price, 2) AS retail",
        "bround(promo_price, 2) AS promo",
        "bround(discount_pct, 1) AS disc",
        "units_sold AS sold",
        "units_sold_delta AS sold_d",
        "bround(rating, 2) AS rating",
        "review_count AS reviews",
        "is_sponsored AS spon",
        "in_stock AS stock",
        "url",
    )


def price_series(observations_df: DataFrame, start: date) -> DataFrame:
    """Return each listing's price time series from `start` onwards, if it has at least two points to plot."""
    point = struct(
        "date",
        *[
            bround(price_col, 2).alias(price_col)
            for price_col in ("promo_price", "retail_price")
        ],
    )
    return (
        observations_df.filter(col("date") >= start)
        .groupBy(*LISTING_KEY)
        .agg(
            count("*").alias("observations"),
            sort_array(collect_list(point)).alias("points"),
        )
        .filter("observations >= 2")
    )


def variant_switches(history: DataFrame, start: date) -> DataFrame:
    """Count variant changes per listing from `start` onwards, to identify price jumps caused by a new pack size."""
    switches = history.filter((col("date") >= start) & col("variant_changed"))
    return switches.groupBy(*LISTING_KEY).agg(
        count("*").alias("switches"), F.max("date").alias("last_switch_date")
    )


def price_histogram(
    latest: DataFrame, bins: int = 12, span: tuple[float, float] = (0.02, 0.98)
) -> DataFrame:
    """Count selling prices in equal-width bins between the `span` quantiles, clipping outliers into the end bins."""
    prices = latest.select("promo_price").dropna()
    quantiles = {
        name: Quantile("promo_price", fraction, digits=None)
        for name, fraction in zip(("low", "high"), span)
    }
    bounds = summarise(prices, [], quantiles).fillna(0).first()
    low = Fraction(str(bounds.low))
    high = Fraction(str(bounds.high))
    start, width = (
        (low, high - low) if low < high else (low - Fraction(1, 2), Fraction(1))
    )
    edges = [start + width * i / bins for i in range(bins + 1)]

    clipped = least(greatest("promo_price", lit(bounds.low)), lit(bounds.high))
    bin_index = sum(
        ((clipped >= _ceil_to_double(edge)).cast("int") for edge in edges[1:-1]), lit(1)
    )
    empty_bins = latest.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "int(id) AS bin", "0 AS listings"
    )
    histogram = (
        empty_bins.union(prices.select(bin_index, lit(1)))
        .filter(lit(bounds.rows >= MIN_HISTOGRAM_PRICES))
        .groupBy("bin")
        .agg(F.sum("listings").alias("listings"))
    )
    rounded_edges = array(*[lit(str(round(edge))).try_cast("bigint") for edge in edges])
    lower = get(rounded_edges, col("bin") - 1)
    upper = get(rounded_edges, "bin")
    return histogram.select(
        "bin", lower.alias("lower_edge"), upper.alias("upper_edge"), "listings"
    )


def _ceil_to_double(edge: Fraction) -> float:
    """Return the smallest double whose decimal string representation is at least `edge`."""
    nearest = float(edge)
    return (
        nearest if Fraction(str(nearest)) >= edge else math.nextafter(nearest, math.inf)
    )


def _rank_boards(boards: DataFrame, max_sellers: int) -> DataFrame:
    """Rank each leaderboard by listing count. Sellers have high cardinality, so take their top N to avoid a full sort."""
    order_by = [desc("sku_count"), "name"]
    sellers = boards.filter("board = 'sellers'").orderBy(*order_by).limit(max_sellers)
    entries = boards.filter("board <> 'sellers'").union(sellers)
    return add_row_numbers(entries, ["board", *order_by], {"rank": ["board"]}).select(
        "board", "rank", "name", *ROLLUP_MEASURES
    )


def leaderboards(latest: DataFrame, max_sellers: int = TOP_SELLERS) -> DataFrame:
    """Rank all brands, all subcategories and the top sellers by listing count, in one pass over the latest rows."""
    stack_args = ", ".join(
        f"'{board}', {column}" for board, column in LEADERBOARD_KEYS.items()
    )
    stacked = latest.selectExpr(
        "*", f"stack({len(LEADERBOARD_KEYS)}, {stack_args}) AS (board, name)"
    )
    return _rank_boards(build_rollup(stacked, "name", within=["board"]), max_sellers)


def leaderboard(
    daily_rollup: DataFrame, board: str, day: date, max_sellers: int = TOP_SELLERS
) -> DataFrame:
    """Build one of the `leaderboards` from its precomputed daily rollup."""
    entries = daily_rollup.filter(col("date") == day).withColumns(
        {"board": lit(board), "name": col(LEADERBOARD_KEYS[board])}
    )
    return _rank_boards(entries, max_sellers)


def largest_brands(latest: DataFrame, limit: int = 8) -> list[str]:
    """Return the names of the brands with the most organic listings in a single date's observations."""
    brand_counts = (
        filter_organic(latest)
        .filter(has_text("brand_name"))
        .groupBy("brand_name")
        .count()
    )
    return [
        row.brand_name
        for row in brand_counts.orderBy(desc("count"), "brand_name").take(limit)
    ]


def top_brand_trend(brand_daily: DataFrame, day: date, limit: int = 8) -> DataFrame:
    """Return all daily rows for the brands with the most listings on `day`."""
    top_brands = top(
        brand_daily.filter(col("date") == day),
        [desc("sku_count"), "brand_name"],
        limit,
        "latest_rank",
    )
    trend = brand_daily.join(
        broadcast(top_brands.select("brand_name", "latest_rank")), "brand_name"
    )
    return trend.select("date", "brand_name", "latest_rank", *ROLLUP_MEASURES)


def search_listings(
    latest: DataFrame,
    text: str = "",
    brand: str | None = None,
    subcategory: str | None = None,
    sort_by: str = "promo_price",
    descending: bool = False,
) -> DataFrame:
    """Return all listings whose title, brand or seller contains `text`, ranked by `sort_by` with nulls last.

    The text is matched literally, ignoring case and surrounding spaces; `brand` and `subcategory` must match exactly.
    """
    search_term = normalize_text(lit(text))
    matches = latest.filter(
        reduce(
            lambda a, b: a | b,
            [F.lower(field).contains(search_term) for field in SEARCHED_FIELDS],
        )
    )
    for column, filter_value in (("brand_name", brand), ("subcategory", subcategory)):
        if filter_value is not None:
            matches = matches.filter(col(column) == filter_value)
    output_cols = [*LISTING_KEY, *SEARCHED_FIELDS, "subcategory", "promo_price"]
    order_by = [
        desc_nulls_last("_sort") if descending else asc_nulls_last("_sort"),
        *LISTING_KEY,
    ]
    return add_row_numbers(
        matches.select(*output_cols, col(sort_by).alias("_sort")),
        order_by,
        {"rank": []},
    ).select("rank", *output_cols)
