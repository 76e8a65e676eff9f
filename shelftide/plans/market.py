"""Daily market aggregates and KPIs."""

from pyspark.sql import DataFrame, SparkSession

from shelftide.operators import rollups, sketches, trends
from shelftide.plans import inputs


def brand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, promotions, demand and share of shelf by date and brand."""
    return rollups.build_rollup(inputs.history(spark, data_dir), "brand_name")


def seller_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, promotions, demand and share of shelf by date and seller name."""
    return rollups.build_rollup(inputs.history(spark, data_dir), "seller_name")


def subcategory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, promotions, demand and share of listings by date and subcategory."""
    return rollups.build_rollup(inputs.history(spark, data_dir), "subcategory")


def share_of_shelf(
    spark: SparkSession, data_dir: str, key: str = "brand_name"
) -> DataFrame:
    """Compute only the daily share of organic listings by `key`, skipping deltas and medians."""
    return rollups.share_of_shelf(inputs.observed(spark, data_dir), key)


def market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles, discounts and coverage by date and platform."""
    return rollups.market_daily(inputs.observed(spark, data_dir))


def market_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and coverage by date and platform."""
    return sketches.approximate_market(inputs.observed(spark, data_dir))


def market_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily market series, gap-filled with an empty row for each missing date."""
    return trends.fill_calendar_gaps(market_daily(spark, data_dir))


def listing_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shelf's distinct listing count over a trailing 30-day window."""
    return sketches.estimate_shelf_reach(inputs.observed(spark, data_dir))


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide KPIs for the latest date."""
    return rollups.market_kpis(inputs.observed_latest(spark, data_dir))


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-platform KPIs for the latest date."""
    return rollups.platform_kpis(inputs.observed_latest(spark, data_dir))


def revenue_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's revenue over the full history."""
    return rollups.listing_revenue(inputs.history(spark, data_dir))


def discount_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how overstated the advertised discounts are, by date and platform."""
    return rollups.discount_inflation(inputs.observed(spark, data_dir))
