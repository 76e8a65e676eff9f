"""Data-quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftide.operators import quality, rollups, scope
from shelftide.operators.calendar import latest_date
from shelftide.operators.snapshots import deduplicate, observations
from shelftide.plans import inputs


def quality_report(
    spark: SparkSession, data_dir: str, as_of: date = inputs.AS_OF
) -> DataFrame:
    """Build a single report covering volume, duplicates, freshness and missing fields."""
    raw_df = inputs.raw_rows(spark, data_dir)
    is_allowed = scope.is_allowed(inputs.allow_list(spark, data_dir))
    return quality.quality_report(
        raw_df.filter(is_allowed), scope.delivery_counts(raw_df, is_allowed), as_of
    )


def freshness(
    spark: SparkSession, data_dir: str, as_of: date = inputs.AS_OF
) -> DataFrame:
    """Report the age of the data on `as_of` and whether a previous date exists for comparison."""
    return quality.freshness(inputs.scoped_rows(spark, data_dir), as_of)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of required and optional fields in each snapshot."""
    return quality.field_completeness(
        quality.profile_snapshots(deduplicate(inputs.raw_rows(spark, data_dir)))
    )


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows, runs, listings, sponsored listings and promotions in each snapshot."""
    return quality.snapshot_summary(inputs.raw_rows(spark, data_dir))


def title_script_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of Thai titles in each snapshot."""
    return quality.title_script_share(deduplicate(inputs.raw_rows(spark, data_dir)))


def unparsed_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the units-sold badges that could not be parsed into a count."""
    scoped_df = inputs.scoped_rows(spark, data_dir)
    return quality.find_unparsed_badges(observations(scoped_df), latest_date(scoped_df))


def run_summary(
    spark: SparkSession, data_dir: str, shrink_pct: float = 25
) -> DataFrame:
    """Compare each collection with the previous one and warn if the listing count fell by more than `shrink_pct`."""
    return quality.run_summary(
        rollups.market_daily(inputs.observed(spark, data_dir)), shrink_pct
    )
