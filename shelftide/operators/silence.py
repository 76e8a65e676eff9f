"""Detect platforms that stop delivering data. Alerts are urgent because missed days cannot be backfilled."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    lead,
    lit,
    when,
)

from shelftide.operators.snapshots import is_late
from shelftide.schema import SNAPSHOT_KEY

ALERT_KEY = ["platform", "silent_from"]


def delivery_days(raw: DataFrame) -> DataFrame:
    """Return whether any row arrived on time (`heard`) and the last load date (`last_arrival`) per date and platform.

    This is a single aggregation, so it also supports streaming and never shuffles all of a platform's rows to one task.
    """
    last_arrival = F.max(col("loaded_at").cast("date")).alias("last_arrival")
    return raw.groupBy(*SNAPSHOT_KEY).agg(
        bool_or(~is_late()).alias("heard"), last_arrival
    )


def find_collection_gaps(deliveries: DataFrame, end_date: date) -> DataFrame:
    """Return one row per run of consecutive days with no on-time data, from a platform's first date through `end_date`.

    `resumed_on` is null while the gap is open. Late rows don't shorten a gap, but `lost_days` only counts days with
    no rows at all. Gaps are derived directly from the `delivery_days` output, so no date spine is needed.
    """
    window = Window.partitionBy("platform").orderBy("date")
    last_on_time_date = F.max(when(col("heard"), col("date"))).over(window)
    gaps = (
        deliveries.filter(col("date") <= lit(end_date))
        .withColumn(
            "silent_from",
            coalesce(date_add(last_on_time_date, 1), F.min("date").over(window)),
        )
        .groupBy(*ALERT_KEY)
        .agg(F.min("date").alias("date"), expr("int(count_if(NOT heard)) AS late_days"))
        .withColumn("resumed_on", lead("date").over(window))
        .withColumn(
            "silent_days",
            datediff(coalesce("resumed_on", date_add(lit(end_date), 1)), "silent_from"),
        )
    )
    output_cols = [
        *ALERT_KEY,
        "silent_days",
        "resumed_on",
        "silent_days - late_days AS lost_days",
    ]
    return gaps.filter("silent_days > 0").selectExpr(*output_cols)


def alert_events(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two `find_collection_gaps` results and return alert state changes. A gap that only grows emits none."""
    event = """CASE WHEN was_open IS NULL THEN 'raised'
                    WHEN silent_days IS NULL THEN 'withdrawn'
                    WHEN was_open AND resumed_on IS NOT NULL THEN 'closed' END AS event"""
    joined = current.join(
        previous.selectExpr(*ALERT_KEY, "resumed_on IS NULL AS was_open"),
        ALERT_KEY,
        "full",
    )
    return joined.selectExpr(event, *current.columns).filter("event IS NOT NULL")
