"""Estimate the total number of listings on a shelf, given that each sweep sees only those currently in rotation.

Each collection is a capture occasion in an open-population capture-recapture model (Jolly, 1965; Seber, 1965).
Listings that skip a collection and reappear show how many a sweep misses, which separates rotation from delisting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lead,
    max_by,
    when,
)

from shelftide.functions.text import has_text
from shelftide.operators.calendar import platform_days
from shelftide.schema import ITEM_FIRST_KEY
from shelftide.session import checkpoint, materialize_small_table

SHELF_KEY = ["platform", "subcategory"]


def estimate_shelf_population(observations: DataFrame) -> DataFrame:
    """Return Jolly-Seber estimates per shelf and platform collection date, from the shelf's first sighting to its last:

    - the counts: `seen`; of those, `seen_before` and `seen_again`; and `missed`, seen before and after but not that day;
    - `population`, the estimated number of listings on the shelf, with its standard error `population_se`;
    - `survival`, the share still on the shelf at the next collection, and `arrivals`, the listings added by then.

    The estimates use Seber's small-sample correction. They need earlier and later sightings, so they are null near a
    shelf's first and last date. Each listing is assigned to its latest non-blank shelf, and sponsored listings are
    included. Listings with a lower capture probability are undercounted, so `population` is biased downwards.
    """
    date_window = Window.partitionBy(*SHELF_KEY).orderBy("date")
    marked_sql = "seen_before + (seen + 1d) * missed / (seen_again + 1)"
    population_sql = "greatest((seen + 1) * marked / (seen_before + 1), seen + missed)"
    variance_sql = """population * (population - seen) * (
        released / marked * (1 / seen_again - 1 / seen) + (population - marked) / population / seen_before)"""
    survival = lead(when(col("seen_again") > 0, col("marked"))).over(date_window) / col(
        "released"
    )
    counts = capture_counts(observations)
    return (
        counts.withColumn("marked", expr(marked_sql))
        .withColumn("released", expr("marked - seen_before + seen"))
        .withColumn(
            "population",
            expr(f"IF(seen_before > 0 AND seen_again > 0, {population_sql}, NULL)"),
        )
        .withColumn(
            "population_se",
            expr(f"IF(population IS NULL, NULL, sqrt(greatest({variance_sql}, 0)))"),
        )
        .withColumn("survival", when(col("seen_again") > 0, survival))
        .withColumn(
            "arrivals",
            lead("population").over(date_window) - col("survival") * col("population"),
        )
        .select(*counts.columns, "population", "population_se", "survival", "arrivals")
    )


def capture_counts(observations: DataFrame) -> DataFrame:
    """Compute the counts for `estimate_shelf_population`. `missed` uses running totals to avoid a row per absence."""
    latest_shelf = max_by(
        "subcategory", when(has_text("subcategory"), col("date"))
    ).alias("subcategory")
    listings = observations.groupBy(*ITEM_FIRST_KEY).agg(
        latest_shelf,
        collect_list("date").alias("dates"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    captures = checkpoint(
        listings.withColumn("date", explode("dates"))
        .groupBy("date", *SHELF_KEY)
        .agg(
            count("*").alias("seen"),
            expr("count_if(date > first) AS seen_before"),
            expr("count_if(date < last) AS seen_again"),
        )
    )
    calendars = materialize_small_table(
        platform_days(captures)
        .groupBy("platform")
        .agg(collect_list("date").alias("dates"))
    )
    date_ranges = (
        captures.dropna(subset="subcategory")
        .groupBy(*SHELF_KEY)
        .agg(F.min("date"), F.max("date"))
    )
    date_spine = (
        date_ranges.toDF(*SHELF_KEY, "first", "last")
        .join(calendars, "platform")
        .selectExpr(
            "explode(filter(dates, day -> day >= first AND day <= last)) AS date",
            *SHELF_KEY,
        )
    )
    pending_recaptures = F.sum(col("seen_again") - col("seen_before")).over(
        Window.partitionBy(*SHELF_KEY).orderBy("date")
    )
    daily_counts = date_spine.join(captures, ["date", *SHELF_KEY], "left").fillna(0)
    return daily_counts.withColumn("missed", pending_recaptures - col("seen_again"))
