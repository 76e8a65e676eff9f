"""Price movement, assortment churn and campaign queries over the full history."""

from pyspark.sql import DataFrame, SparkSession

from shelftide.operators import (
    indexes,
    joint_cuts,
    population,
    resampling,
    timelines,
    trends,
)
from shelftide.operators.calendar import platform_days
from shelftide.operators.history import build_history
from shelftide.plans import inputs


def listing_movement(
    spark: SparkSession, data_dir: str, changed_only: bool = False
) -> DataFrame:
    """Return each listing's first, latest, minimum and maximum price."""
    return trends.listing_movement(inputs.history(spark, data_dir), changed_only)


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which a listing's price and variant were unchanged."""
    return trends.price_spells(inputs.history(spark, data_dir))


def matched_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price changes for listings and variants matched across consecutive collections."""
    return trends.matched_cohort(inputs.history(spark, data_dir))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily listing departures and arrivals, distinguishing new listings from returning ones."""
    return trends.assortment_churn(inputs.history(spark, data_dir))


def campaign_detection(
    spark: SparkSession, data_dir: str, min_share_pct: float = 10, min_listings: int = 3
) -> DataFrame:
    """Detect platform-wide sale periods without a predefined campaign calendar."""
    return trends.detect_campaigns(
        matched_cohort(spark, data_dir), min_share_pct, min_listings
    )


def campaign_reversion(
    spark: SparkSession, data_dir: str, length: int = 3
) -> DataFrame:
    """Report whether each day's price cuts had reverted `length` days later."""
    scoped_df = inputs.scoped_rows(spark, data_dir)
    return trends.campaign_reversion(
        build_history(scoped_df), platform_days(scoped_df), length
    )


def campaign_effect(
    spark: SparkSession, data_dir: str, min_share_pct: float = 10, min_listings: int = 3
) -> DataFrame:
    """Compare discounts and sales around each campaign for listings with and without a price cut."""
    return trends.campaign_effect(
        inputs.history(spark, data_dir), min_share_pct, min_listings
    )


def absence_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an absent listing has returned, by number of missed collections."""
    return trends.absence_return_curve(inputs.scoped_rows(spark, data_dir))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index from the day-over-day price changes of matched listings."""
    return indexes.chained_price_index(inputs.history(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a time-product dummy price index to all observations of every product."""
    return indexes.time_product_index(inputs.observed(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of listings' daily sales for each shelf."""
    return indexes.price_elasticity(inputs.history(spark, data_dir))


def price_move_intervals(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for daily matched price changes to separate market-wide from isolated repricing."""
    return resampling.price_move_intervals(_load_matched_pairs(spark, data_dir), level)


def joint_price_cuts(
    spark: SparkSession,
    data_dir: str,
    min_sellers: int = 3,
    min_days: int = 3,
    min_overlap_pct: int = 60,
) -> DataFrame:
    """Find groups of sellers that repeatedly cut prices on the same days, returning one row per member."""
    cuts_df = joint_cuts.find_price_cut_days(_load_matched_pairs(spark, data_dir))
    return joint_cuts.find_joint_cut_groups(
        cuts_df, min_sellers, min_days, min_overlap_pct
    )


def regular_prices(
    spark: SparkSession, data_dir: str, change_cost: float = 2
) -> DataFrame:
    """Estimate each product's regular price and compare its actual discount with the advertised one."""
    return timelines.estimate_regular_prices(
        inputs.observed(spark, data_dir), change_cost
    )


def daily_sales_estimate(
    spark: SparkSession, data_dir: str, reset_share: float = 0.5
) -> DataFrame:
    """Estimate each listing's sales per calendar day from a units-sold counter with decreases, resets and gaps."""
    return timelines.estimate_daily_sales(inputs.observed(spark, data_dir), reset_share)


def shelf_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shelf's true size per collection date, distinguishing real departures from result rotation."""
    return population.estimate_shelf_population(inputs.observed(spark, data_dir))


def _load_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    scoped_df = inputs.scoped_rows(spark, data_dir)
    return indexes.matched_pairs(build_history(scoped_df), platform_days(scoped_df))
