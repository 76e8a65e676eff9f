"""Collection date utilities. Runs get missed, so the previous collection is rarely the previous day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    desc,
    lead,
    posexplode,
    sort_array,
)

from shelftide.schema import SNAPSHOT_KEY

CHART_WINDOW_DATES = 90


def get_recent_dates(df: DataFrame, count: int) -> list[date]:
    """Return up to `count` of the latest dates in `df`, oldest first, for use as filter literals.

    Empty input returns `[date.max]`, so filters built from the result match no rows.
    """
    date_rows = df.select("date").distinct().orderBy(desc("date")).take(count)
    return sorted(row.date for row in date_rows) or [date.max]


def latest_date(df: DataFrame) -> date:
    """Return the latest date across all platforms."""
    return get_recent_dates(df, 1)[0]


def filter_latest_date(df: DataFrame) -> DataFrame:
    """Filter to the latest date overall, excluding listings that were last seen earlier."""
    return df.filter(col("date") == latest_date(df))


def collection_dates(df: DataFrame) -> DataFrame:
    """Return each distinct date with `prev_date`, `next_date` and `recency` (1 for the latest).

    The dates are collected into a single array, which stays small at one element per calendar day at most.
    """
    dates = (
        df.select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("dates"))
    )
    return dates.select("dates", posexplode("dates").alias("place", "date")).selectExpr(
        "date",
        "get(dates, place - 1) AS prev_date",
        "get(dates, place + 1) AS next_date",
        "size(dates) - place AS recency",
    )


def platform_days(df: DataFrame) -> DataFrame:
    """Return the distinct collection dates for each platform."""
    return df.select(*SNAPSHOT_KEY).distinct()


def consecutive_collections(platform_dates: DataFrame) -> DataFrame:
    """Keep `platform_days` rows whose platform also has data on the next collection date, and add `next_date`."""
    next_date = lead("date").over(Window.partitionBy("platform").orderBy("date"))
    return platform_dates.withColumn("next_date", next_date).join(
        collection_dates(platform_dates), ["date", "next_date"], "left_semi"
    )


def collection_calendar(
    df: DataFrame, window_size: int = CHART_WINDOW_DATES
) -> DataFrame:
    """Return each collection date with its previous date, the gap in days and whether it is in the chart window."""
    platform_dates = platform_days(df)
    platform_counts = platform_dates.groupBy("date").agg(
        F.count("*").alias("platforms")
    )
    return platform_counts.join(collection_dates(platform_dates), "date").select(
        "date",
        "prev_date",
        datediff("date", "prev_date").alias("gap_days"),
        "recency",
        (col("recency") <= window_size).alias("in_window"),
        "platforms",
    )
