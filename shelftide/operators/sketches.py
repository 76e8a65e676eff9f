"""Approximate metrics using mergeable sketches, whose size is independent of data volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from shelftide.functions.text import has_text
from shelftide.operators.rollups import filter_organic
from shelftide.schema import LISTING_KEY, SNAPSHOT_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
_SKETCH_BITS = 14


def _distinct_sketch(column: Column) -> Column:
    return hll_sketch_agg(column, _SKETCH_BITS)


def approximate_market(
    observations: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Compute the market time series with approximate quartiles and distinct counts in a single aggregation."""
    aggregated = (
        filter_organic(observations)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("skus"),
            percentile_approx(
                "promo_price", [0.25, 0.5, 0.75], round(1 / relative_error)
            ).alias("quartiles"),
            # Hash the values first: the sketch ignores empty strings, which must be counted here.
            hll_sketch_estimate(_distinct_sketch(xxhash64("brand_name"))).alias(
                "brands"
            ),
            hll_sketch_estimate(_distinct_sketch(xxhash64("seller_name"))).alias(
                "sellers"
            ),
        )
    )
    return aggregated.selectExpr(
        *SNAPSHOT_KEY,
        "skus",
        "quartiles[0] AS p25_promo_price",
        "quartiles[1] AS median_promo_price",
        "quartiles[2] AS p75_promo_price",
        "brands",
        "sellers",
    )


def estimate_shelf_reach(observations: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct listings and sellers per shelf over a rolling window, as each day shows only a rotating subset.

    Each row is added to one daily sketch, and the window merges sketches instead of rescanning rows.
    """
    daily_sketches = (
        filter_organic(observations)
        .filter(has_text("subcategory"))
        .groupBy("date", "subcategory")
        .agg(
            count("*").alias("listings_today"),
            _distinct_sketch(xxhash64(*LISTING_KEY)).alias("listings"),
            _distinct_sketch(
                when(has_text("seller_name"), xxhash64("seller_name"))
            ).alias("sellers"),
        )
    )
    rolling_window = (
        Window.partitionBy("subcategory")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    distinct_counts = [
        hll_sketch_estimate(hll_union_agg(name).over(rolling_window)).alias(
            f"{name}_{window_days}d"
        )
        for name in ("listings", "sellers")
    ]
    return daily_sketches.select(
        "date", "subcategory", "listings_today", *distinct_counts
    )
