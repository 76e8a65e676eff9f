"""Change detection: listings that changed, appeared or disappeared between two collections."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    find_in_set,
    lead,
    least,
    lit,
    row_number,
    zeroifnull,
)

from shelftide.functions.labels import price_status, promo_event
from shelftide.functions.numbers import percent
from shelftide.operators.calendar import (
    consecutive_collections,
    platform_days,
    get_recent_dates,
)
from shelftide.operators.history import build_history, listing_window, history_since
from shelftide.operators.ranking import top
from shelftide.operators.snapshots import observations
from shelftide.schema import CHANGE_COLUMNS, LISTING_KEY, OBSERVATION_KEY, SNAPSHOT_KEY
from shelftide.session import materialize_small_table

# Change log statuses, from highest to lowest priority.
STATUS_ORDER = [
    "price_drop",
    "promo_started",
    "price_rise",
    "promo_ended",
    "new",
    "gone",
    "variant_switch",
]
FEED_LENGTH = 400

# SQL expressions that derive a 'gone' row from the listing's last observation. Other columns are unchanged.
_GONE_COLUMN_SOURCES = {
    "date": "next_date",
    "prev_date": "date",
    "prev_promo": "promo_price",
    "prev_retail": "retail_price",
    "prev_discount_pct": "discount_pct",
    "promo_price": "NULL",
    "retail_price": "NULL",
    "discount_pct": "NULL",
    "promo_change": "NULL",
    "promo_change_pct": "NULL",
    "discount_pct_change": "NULL",
    "units_sold_delta": "NULL",
    "status": "'gone'",
    "promo_event": "'n/a'",
}


def label(history: DataFrame) -> DataFrame:
    """Add `status` and `promo_event` to history rows."""
    return history.withColumns({"status": price_status(), "promo_event": promo_event()})


def build_change_log(history: DataFrame, next_collections: DataFrame) -> DataFrame:
    """Build the change log for every date in `history`.

    `next_collections` is the output of `consecutive_collections`. A listing is gone only if it is missing from
    its platform's snapshot on the next collection date, so a failed collection produces no 'gone' events.
    Change events and 'gone' events are generated in a single pass over the history.
    """
    with_next_dates = (
        label(history)
        .withColumn("seen_next", lead("date").over(listing_window()))
        .join(materialize_small_table(next_collections), SNAPSHOT_KEY, "left")
    )
    events = with_next_dates.selectExpr(
        "*", "explode(array(false, true)) AS is_gone"
    ).filter(
        "IF(is_gone, next_date IS NOT NULL AND seen_next IS DISTINCT FROM next_date, status <> 'unchanged')"
    )
    return events.selectExpr(
        *[
            (
                f"IF(is_gone, {_GONE_COLUMN_SOURCES[name]}, {name}) AS {name}"
                if name in _GONE_COLUMN_SOURCES
                else name
            )
            for name in CHANGE_COLUMNS
        ]
    )


def replay_changes(raw_df: DataFrame) -> DataFrame:
    """Rebuild the change log for every collection date from raw snapshot rows."""
    return build_change_log(
        build_history(raw_df), consecutive_collections(platform_days(raw_df))
    )


def _build_latest_change_log(
    df: DataFrame, get_history_since: Callable[[date], DataFrame]
) -> DataFrame:
    dates = get_recent_dates(df, 2)
    previous, latest = dates[0], dates[-1]
    next_collections = platform_days(df.filter(col("date") > previous)).select(
        lit(previous).alias("date"), "platform", col("date").alias("next_date")
    )
    return build_change_log(get_history_since(previous), next_collections).filter(
        col("date") == latest
    )


def latest_changes(raw_df: DataFrame) -> DataFrame:
    """Build the latest date's change log from raw snapshot rows. Only two dates are read in full."""
    return _build_latest_change_log(raw_df, lambda start: history_since(raw_df, start))


def changes_from_history(history: DataFrame, platform_dates: DataFrame) -> DataFrame:
    """Build the latest date's change log from a stored history and its `platform_dates`."""
    return _build_latest_change_log(
        platform_dates, lambda start: history.filter(col("date") >= start)
    )


def _last_two_collections(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the previous observations, re-dated to the latest date with `prev_date` set, and the latest raw rows."""
    dates = get_recent_dates(raw_df, 2)
    is_latest = col("date") == dates[-1]
    previous_df = observations(raw_df.filter((col("date") == dates[0]) & ~is_latest))
    return previous_df.withColumns(
        {"prev_date": col("date"), "date": lit(dates[-1])}
    ), raw_df.filter(is_latest)


def gone_listings(raw_df: DataFrame) -> DataFrame:
    """Return listings that disappeared since the previous collection, for platforms with data on the latest date."""
    previous_df, latest_df = _last_two_collections(raw_df)
    return (
        previous_df.join(
            materialize_small_table(latest_df.select("platform").distinct()),
            "platform",
            "left_semi",
        )
        .join(latest_df.select(*LISTING_KEY).distinct(), LISTING_KEY, "left_anti")
        .selectExpr(
            *LISTING_KEY,
            "date",
            "prev_date",
            "product_name",
            "brand_name",
            "seller_name",
            "promo_price AS prev_promo",
        )
    )


def lapsed_platforms(raw_df: DataFrame) -> DataFrame:
    """Return platforms with data on the previous date but not the latest, with their listing counts."""
    previous_df, latest_df = _last_two_collections(raw_df)
    listing_counts = previous_df.groupBy("platform", "date", "prev_date").agg(
        count("*").alias("listings_held_out")
    )
    return listing_counts.join(
        materialize_small_table(latest_df.select("platform").distinct()),
        "platform",
        "left_anti",
    )


def urgency_order() -> list[Column | str]:
    """Return the change log sort order: status priority, then largest percentage price drop first."""
    return [
        find_in_set("status", lit(",".join(STATUS_ORDER))),
        asc_nulls_last("promo_change_pct"),
        *LISTING_KEY,
    ]


def change_feed(changes: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return up to `limit` of the highest-priority changes."""
    return top(changes, urgency_order(), limit)


def change_counts(changes: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Count all changes per status. Counting the truncated feed would undercount lower-priority statuses."""
    total = F.sum("listings").over(Window.partitionBy())
    counts = changes.groupBy("status").agg(count("*").alias("listings"))
    return counts.withColumns(
        {"changes_total": total, "changes_shown": least(total, lit(limit))}
    )


def top_movers(history: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` price drops and top `k` price rises, by percentage, from one date's history rows."""
    price_changes = label(history).filter(
        "status IN ('price_drop', 'price_rise') AND promo_change_pct IS NOT NULL"
    )
    rank_window = Window.partitionBy("status").orderBy(
        desc(F.abs("promo_change_pct")), *LISTING_KEY
    )
    return price_changes.select(
        "status",
        row_number().over(rank_window).alias("rank"),
        *LISTING_KEY,
        "product_name",
        "brand_name",
        "prev_promo",
        "promo_price",
        "promo_change",
        "promo_change_pct",
    ).filter(col("rank") <= k)


def price_alerts(history: DataFrame, min_drop_pct: float = 10.0) -> DataFrame:
    """Return price drops of at least `min_drop_pct` percent, excluding variant switches."""
    is_large_drop = (price_status() == "price_drop") & (
        col("promo_change_pct") <= -min_drop_pct
    )
    return history.filter(is_large_drop).select(
        *OBSERVATION_KEY,
        "brand_name",
        "seller_name",
        "prev_date",
        "prev_promo",
        "promo_price",
        "promo_change_pct",
    )


def variant_switch_share(history: DataFrame) -> DataFrame:
    """For each snapshot with price changes, compute the share caused by a switch in the displayed pack size."""
    totals = status_totals(history).withColumn(
        "apparent_moves", expr("price_drops + price_rises + variant_switches")
    )
    return totals.filter("apparent_moves > 0").select(
        *SNAPSHOT_KEY,
        "apparent_moves",
        "variant_switches",
        percent("variant_switches", "apparent_moves").alias("switch_pct"),
    )


def status_totals(history: DataFrame) -> DataFrame:
    """Aggregate each snapshot's listing count, main status counts and net change in units sold."""
    return (
        history.withColumn("status", price_status())
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("listings"),
            expr("count_if(status = 'new') AS new_listings"),
            expr("count_if(status = 'price_drop') AS price_drops"),
            expr("count_if(status = 'price_rise') AS price_rises"),
            expr("count_if(status = 'variant_switch') AS variant_switches"),
            F.sum(zeroifnull("units_sold_delta")).alias("units_sold_delta"),
        )
    )
