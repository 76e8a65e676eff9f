"""Regular price and daily sales estimates from each listing's full time series.

A series has at most one value per date, so group sizes are bounded by the number of dates, even with duplicate deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from shelftide.functions.labels import PRICE_STEP
from shelftide.functions.sequences import cumulative_counter_increase, fit_step_function
from shelftide.functions.text import has_text
from shelftide.schema import ITEM_FIRST_KEY, LISTING_KEY, OBSERVATION_KEY


def estimate_regular_prices(
    observations: DataFrame, change_penalty: float = 2
) -> DataFrame:
    """Estimate the regular price for each priced observation of a known variant.

    Sellers set their own list prices, so advertised discounts are unreliable. `regular_price` applies `fit_step_function`
    to the variant's selling prices: with the default penalty, a temporary price cut must last five observations to count
    as the regular price. `real_discount_pct` is the selling price's discount from the regular price, and
    `list_markup_pct` is the list price's markup over it.
    """
    priced = observations.filter((col("promo_price") > 0) & has_text("sku_id"))
    daily_prices = sort_array(
        collect_list(struct("date", "promo_price", "discount_pct", "retail_price"))
    )
    variant_series = priced.groupBy(*ITEM_FIRST_KEY, "sku_id").agg(
        daily_prices.alias("day")
    )
    fitted = variant_series.withColumn(
        "regular_price",
        fit_step_function(col("day.promo_price"), PRICE_STEP, change_penalty),
    )
    return (
        fitted.select(
            *LISTING_KEY, "sku_id", inline(arrays_zip("day", "regular_price"))
        )
        .select("*", "day.*")
        .selectExpr(
            *OBSERVATION_KEY,
            "sku_id",
            "promo_price",
            "discount_pct",
            "regular_price",
            "100 * (regular_price - promo_price) / regular_price AS real_discount_pct",
            "100 * (retail_price - regular_price) / regular_price AS list_markup_pct",
        )
    )


def estimate_daily_sales(
    observations: DataFrame, reset_share: float = 0.5
) -> DataFrame:
    """Estimate each listing's `units` sold per calendar day, from the day after its first reading through its last.

    The cumulative sales counter can dip temporarily or reset. Clipping negative deltas would count the recovery from a
    dip as sales, so `cumulative_counter_increase` is used instead, with each increase spread evenly over the days between
    two readings. These days have the `basis` 'counter'. Days in an interval that ends in a reset have the basis 'reset'
    and are imputed with the listing's mean rate on its other days, or null if it has none.
    """
    readings = sort_array(collect_list(struct("date", "units_sold"))).alias("readings")
    counter_series = (
        observations.filter("units_sold >= 0")
        .groupBy(*ITEM_FIRST_KEY)
        .agg(readings)
        .filter("size(readings) > 1")
    )
    increases = cumulative_counter_increase(
        col("readings.units_sold"), reset_share
    ).alias("gains")
    intervals = """transform(sequence(1, size(dates) - 1), i -> named_struct(
        'after', dates[i - 1], 'days', datediff(dates[i], dates[i - 1]), 'gain', gains[i])) AS spans"""
    mean_rate = """try_divide(
        aggregate(spans, 0d, (units, span) -> units + zeroifnull(span.gain)),
        aggregate(spans, 0, (days, span) -> days + nvl2(span.gain, span.days, 0))) AS mean_rate"""
    return (
        counter_series.select(
            *LISTING_KEY, col("readings.date").alias("dates"), increases
        )
        .selectExpr(*LISTING_KEY, intervals)
        .selectExpr("*", mean_rate)
        .selectExpr(*LISTING_KEY, "mean_rate", "inline_outer(spans)")
        .selectExpr("*", "explode(sequence(1, days)) AS day")
        .selectExpr(
            *LISTING_KEY,
            "date_add(after, day) AS date",
            "nvl2(gain, 'counter', 'reset') AS basis",
            "coalesce(gain / days, mean_rate) AS units",
        )
    )
