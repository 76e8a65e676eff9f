"""Daily aggregates per brand, seller, subcategory and platform.

Sponsored listings are excluded so that paid placement doesn't inflate market presence. They are filtered after
the history is built, because a sponsored row's sold counter is still the baseline for the listing's next observation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from shelftide.functions.numbers import percent, sum_components, total
from shelftide.functions.text import has_text
from shelftide.operators.summaries import Quantile, summarise, summarise_stored
from shelftide.schema import LISTING_KEY, SNAPSHOT_KEY
from shelftide.session import checkpoint, materialize_small_table

ROLLUP_MEASURES = [
    "sku_count",
    "median_promo_price",
    "min_promo_price",
    "avg_discount_pct",
    "promo_sku_count",
    "avg_rating",
    "total_reviews",
    "units_sold_total",
    "units_sold_delta",
    "revenue_proxy",
    "share_of_shelf_pct",
    "promo_penetration_pct",
]

_ROLLUP_INPUTS = [
    "promo_price",
    "discount_pct",
    "rating",
    "review_count",
    "units_sold",
    "units_sold_delta",
]
_DISTINCT_COUNT_COLUMNS = {"brands": "brand_name", "sellers": "seller_name"}


def filter_organic(history: DataFrame) -> DataFrame:
    """Filter out sponsored rows."""
    return history.filter("is_sponsored IS NOT TRUE")


def _sales() -> dict[str, Column]:
    """Return sum components for price times units sold since the last observation, ignoring counter resets."""
    return sum_components(
        "sales",
        expr("IF(units_sold_delta > 0, promo_price, NULL)"),
        col("units_sold_delta"),
    )


def _revenue() -> Column:
    return zeroifnull(total("sales", 2)).alias("revenue_proxy")


def _mean_parts(column: str) -> dict[str, Column]:
    return {
        **sum_components(column, col(column)),
        f"{column}_count": expr(f"int({column} IS NOT NULL)"),
    }


def _mean(column: str, digits: int) -> Column:
    return total(column, digits, col(f"{column}_count"))


def _discount_parts() -> dict[str, Column]:
    return {
        **_mean_parts("discount_pct"),
        "promoted": expr("IF(discount_pct > 0, 1, 0)"),
    }


def _with_share(
    groups: DataFrame, key: str, within: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Add `share_of_shelf_pct` relative to total `sku_count` in `counts`. Blank keys count in the total but are dropped."""
    totals = materialize_small_table(
        counts.groupBy(*within).agg(F.sum("sku_count").alias("whole"))
    )
    named_groups = groups.filter(has_text(key)).join(totals, list(within))
    return named_groups.withColumn(
        "share_of_shelf_pct", percent("sku_count", "whole")
    ).drop("whole")


def share_of_shelf(observations_df: DataFrame, key: str) -> DataFrame:
    """Return the percentage of each date's organic listings held by each value of `key`."""
    groups = checkpoint(
        filter_organic(observations_df)
        .groupBy("date", key)
        .agg(count("*").alias("sku_count"))
    )
    return _with_share(groups, key, ["date"], groups)


def build_rollup(
    history: DataFrame,
    key: str,
    within: Sequence[str] = ("date",),
    is_materialized: bool = False,
) -> DataFrame:
    """Aggregate prices, promotions, demand and share of shelf per date and `key`, across all platforms.

    Set `is_materialized` if the history is cheap to rescan. Otherwise the required columns are checkpointed first.
    """
    organic = filter_organic(history).select(*within, key, *_ROLLUP_INPUTS)
    organic = organic if is_materialized else checkpoint(organic)
    groups = summarise_stored(
        organic,
        [*within, key],
        quantiles={
            "median_promo_price": Quantile("promo_price", 0.5),
            "min_promo_price": Quantile("promo_price", 0),
        },
        sums={
            **_discount_parts(),
            **_mean_parts("rating"),
            "total_reviews": zeroifnull("review_count"),
            "units_sold_total": zeroifnull("units_sold"),
            "units_sold_delta": zeroifnull("units_sold_delta"),
            **_sales(),
        },
    )
    measures = groups.select(
        *within,
        key,
        col("rows").alias("sku_count"),
        "median_promo_price",
        "min_promo_price",
        _mean("discount_pct", 1).alias("avg_discount_pct"),
        col("promoted").alias("promo_sku_count"),
        _mean("rating", 2).alias("avg_rating"),
        "total_reviews",
        "units_sold_total",
        "units_sold_delta",
        _revenue(),
        percent("promoted", "rows").alias("promo_penetration_pct"),
    )
    counts = organic.withColumn("sku_count", lit(1))
    return _with_share(measures, key, within, counts).select(
        *within, key, *ROLLUP_MEASURES
    )


def build_rollup_for_names(
    history: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    """Run `build_rollup` for `names` only. Other rows get a blank key and count only towards the share denominator."""
    is_selected = col(key).isin(list(names))
    masked_cols = {
        name: when(is_selected, col(name))
        for name in (key, "promo_price", "discount_pct", "rating")
    }
    return build_rollup(history.withColumns(masked_cols).fillna("", key), key)


def market_daily(
    observations_df: DataFrame, is_materialized: bool = False
) -> DataFrame:
    """Aggregate price quartiles, discounts and coverage per date and platform. See `build_rollup` for `is_materialized`."""
    quantiles = {
        "median_promo_price": Quantile("promo_price", 0.5),
        "median_retail_price": Quantile("retail_price", 0.5),
        "p25_promo_price": Quantile("promo_price", 0.25),
        "p75_promo_price": Quantile("promo_price", 0.75),
    }
    summarise_fn = summarise_stored if is_materialized else summarise
    return summarise_fn(
        filter_organic(observations_df),
        SNAPSHOT_KEY,
        quantiles,
        _discount_parts(),
        _DISTINCT_COUNT_COLUMNS,
    ).select(
        *SNAPSHOT_KEY,
        col("rows").alias("skus"),
        *quantiles,
        _mean("discount_pct", 1).alias("avg_discount_pct"),
        percent("promoted", "rows").alias("promo_penetration_pct"),
        *_DISTINCT_COUNT_COLUMNS,
    )


def market_kpis(latest: DataFrame) -> DataFrame:
    """Return one row of market-level KPIs. Only `n_skus` includes sponsored listings."""
    is_organic = ~col("is_sponsored")
    measure_cols = [
        "promo_price",
        "retail_price",
        "discount_pct",
        "rating",
        "review_count",
        *_DISTINCT_COUNT_COLUMNS.values(),
    ]
    masked = latest.select(
        "is_sponsored",
        *[when(is_organic, col(name)).alias(name) for name in measure_cols],
    )
    medians = {
        "median_promo": Quantile("promo_price", 0.5),
        "median_retail": Quantile("retail_price", 0.5),
    }
    sums = {
        **_discount_parts(),
        **_mean_parts("rating"),
        "n_organic": is_organic.cast("int"),
        "total_reviews": col("review_count"),
    }
    totals = summarise(masked, [], medians, sums, _DISTINCT_COUNT_COLUMNS)
    return totals.fillna(
        0, ["rows", "n_organic", "total_reviews", *_DISTINCT_COUNT_COLUMNS]
    ).select(
        col("rows").alias("n_skus"),
        "n_organic",
        col("brands").alias("n_brands"),
        col("sellers").alias("n_sellers"),
        *medians,
        _mean("discount_pct", 1).alias("avg_discount"),
        percent("promoted", "n_organic").alias("promo_penetration"),
        _mean("rating", 2).alias("avg_rating"),
        "total_reviews",
    )


def platform_kpis(latest: DataFrame) -> DataFrame:
    """Return KPIs per platform, including sponsored listings."""
    median = {"median_promo": Quantile("promo_price", 0.5)}
    return summarise(
        latest,
        ["platform"],
        median,
        _mean_parts("discount_pct"),
        _DISTINCT_COUNT_COLUMNS,
    ).select(
        "platform",
        col("rows").alias("skus"),
        *median,
        _mean("discount_pct", 1).alias("avg_discount"),
        *_DISTINCT_COUNT_COLUMNS,
    )


def listing_revenue(history: DataFrame) -> DataFrame:
    """Estimate each listing's revenue over the full history from its sold counter."""
    return (
        filter_organic(history)
        .groupBy(*LISTING_KEY)
        .agg(
            count("*").alias("observations"),
            expr("sum(greatest(units_sold_delta, 0)) AS units_moved"),
            expr("count_if(units_sold_delta < 0) AS counter_resets"),
            *[F.sum(component).alias(name) for name, component in _sales().items()],
        )
        .select(
            *LISTING_KEY, "observations", "units_moved", "counter_resets", _revenue()
        )
    )


def discount_inflation(observations_df: DataFrame) -> DataFrame:
    """Summarise advertised discounts per snapshot. Sellers set their own list prices, so these may be inflated."""
    median = {"median_discount_pct": Quantile("discount_pct", 0.5, digits=None)}
    threshold_flags = {
        f"over_{threshold}": expr(f"int(discount_pct > {threshold})")
        for threshold in (50, 80)
    }
    return summarise(
        observations_df.filter("discount_pct > 0"),
        SNAPSHOT_KEY,
        median,
        threshold_flags,
    ).select(
        *SNAPSHOT_KEY,
        col("rows").alias("promoted"),
        *median,
        *[percent(flag, "rows").alias(f"{flag}_pct") for flag in threshold_flags],
    )
