"""Trends over time: per listing, per matched cohort and around sale campaigns.

About a fifth of the listings drop off the scraped pages every day, so the daily median mostly reflects
changes in the listing mix. These analyses track the same listings over time instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from shelftide.functions.labels import PRICE_STEP, price_change, price_status
from shelftide.functions.numbers import difference, percent, relative_change
from shelftide.functions.text import has_text
from shelftide.operators.calendar import collection_dates, platform_days
from shelftide.operators.history import listing_window
from shelftide.schema import LISTING_KEY, OBSERVATION_KEY, SNAPSHOT_KEY
from shelftide.session import checkpoint, materialize_small_table


def same_variant() -> Column:
    """Check whether a history row has the same non-blank `sku_id` as the previous observation."""
    return expr("sku_id = prev_sku_id") & has_text("sku_id")


def aggregate_retained_listings(
    history: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per snapshot, with `measures` aggregated over the rows with the latest `prev_date`.

    The output `prev_date` is the maximum over the snapshot's rows. Callers compare it with their
    own previous collection date, which avoids joining the full history to a calendar.
    `listings` and `never_seen` are computed over all of the snapshot's rows.
    """
    by_prev_date = history.groupBy(*SNAPSHOT_KEY, "prev_date").agg(
        count("*").alias("rows"),
        struct(*[value.alias(name) for name, value in measures.items()]).alias(
            "measures"
        ),
    )
    snapshots = by_prev_date.groupBy(*SNAPSHOT_KEY).agg(
        F.max("prev_date").alias("prev_date"),
        F.sum("rows").alias("listings"),
        expr("sum(IF(prev_date IS NULL, rows, 0)) AS never_seen"),
        max_by("measures", "prev_date").alias("measures"),
    )
    return snapshots.select(
        *SNAPSHOT_KEY, "prev_date", "listings", "never_seen", "measures.*"
    )


def matched_cohort(history: DataFrame) -> DataFrame:
    """Count flat, falling and rising prices among listings with the same variant on two consecutive collections."""
    price_delta = when(same_variant(), price_change())
    measures = {
        "cohort": count(price_delta),
        "falling": count_if(price_delta <= -PRICE_STEP),
        "rising": count_if(price_delta >= PRICE_STEP),
    }
    snapshots = materialize_small_table(aggregate_retained_listings(history, measures))
    matched = snapshots.filter("cohort > 0").join(
        collection_dates(snapshots), ["date", "prev_date"], "left_semi"
    )
    count_columns = ["cohort", "cohort - falling - rising AS flat", "falling", "rising"]
    return matched.selectExpr(*SNAPSHOT_KEY, "prev_date", *count_columns)


def assortment_churn(history: DataFrame) -> DataFrame:
    """Count listings added and removed between consecutive collections, for platforms present in both."""
    snapshots = materialize_small_table(
        aggregate_retained_listings(history, {"carried": count("*")})
    )
    prev_snapshots = snapshots.selectExpr(
        "date AS prev_date", "platform", "listings AS prev_listings"
    )
    return (
        snapshots.withColumnRenamed("prev_date", "carried_from")
        .join(collection_dates(snapshots), "date")
        .join(prev_snapshots, ["prev_date", "platform"])
        .withColumn("stayed", expr("IF(carried_from = prev_date, carried, 0)"))
        .selectExpr(
            *SNAPSHOT_KEY,
            "prev_date",
            "listings",
            "prev_listings",
            "prev_listings - stayed AS departures",
            "listings - stayed AS arrivals",
            "never_seen",
            "listings - stayed - never_seen AS returned",
        )
    )


def detect_campaigns(
    cohorts: DataFrame, min_share_pct: float = 10, min_listings: int = 3
) -> DataFrame:
    """Find dates with widespread price drops in a `matched_cohort`, each with the next date of widespread increases."""

    def meets_thresholds(column: str) -> Column:
        return (col(column) >= min_listings) & (
            col(column) * 100 >= col("cohort") * min_share_pct
        )

    later_dates_window = (
        Window.partitionBy("platform")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_rebound = F.min(
        when(meets_thresholds("rising"), struct("date", "rising"))
    ).over(later_dates_window)
    return (
        cohorts.withColumn("rebound", next_rebound)
        .filter(meets_thresholds("falling"))
        .selectExpr(
            "platform",
            "date AS start_date",
            "cohort",
            "falling",
            "rebound.date AS close_date",
            "rebound.rising",
            "datediff(rebound.date, date) AS days",
        )
    )


def campaign_reversion(
    history: DataFrame, platform_dates: DataFrame, duration_days: int = 3
) -> DataFrame:
    """Count how many of each day's price cuts had reverted `duration_days` later, and how many sellers took part.

    Cuts across many sellers that all revert to their previous prices indicate a platform campaign. `platform_dates` is
    the `platform_days` output for the history. Cut dates with no collection on their end date are excluded.
    """
    end_date_window = (
        listing_window()
        .orderBy(unix_date("date"))
        .rangeBetween(duration_days, duration_days)
    )
    end_price = F.max("promo_price").over(end_date_window)
    price_cuts = history.withColumn("end_price", end_price).filter(
        price_status() == "price_drop"
    )
    price_increased = f"end_price - promo_price >= {PRICE_STEP}"
    outcomes = price_cuts.groupBy("platform", col("date").alias("cut_date")).agg(
        count("*").alias("cut_listings"),
        count("end_price").alias("still_listed"),
        expr(f"count_if({price_increased}) AS rose"),
        expr(
            f"count_if({price_increased} AND abs(end_price - prev_promo) < {PRICE_STEP}) AS restored"
        ),
        count_distinct(when(has_text("seller_name"), col("seller_name"))).alias(
            "sellers"
        ),
        count_distinct(when(has_text("brand_name"), col("brand_name"))).alias("brands"),
    )
    end_dates = platform_dates.select(
        "platform",
        date_sub("date", duration_days).alias("cut_date"),
        col("date").alias("end_date"),
    )
    return outcomes.join(end_dates, ["platform", "cut_date"]).select(
        *end_dates.columns,
        "cut_listings",
        "still_listed",
        "rose",
        "restored",
        percent("rose", "still_listed").alias("rose_pct"),
        percent("restored", "rose").alias("restored_pct"),
        "sellers",
        "brands",
    )


def campaign_effect(
    history: DataFrame, min_share_pct: float = 10, min_listings: int = 3
) -> DataFrame:
    """Aggregate discounts and sales before, during and after each campaign, for the `cut` and `held` price cohorts.

    Only observations of the variant that a listing had at the start of the campaign are included.
    """
    comparison_columns = [
        "sku_id",
        "prev_sku_id",
        "prev_date",
        "promo_price",
        "prev_promo",
        "discount_pct",
        "units_sold_delta",
    ]
    history = checkpoint(history.select(*OBSERVATION_KEY, *comparison_columns))
    cohorts = matched_cohort(history)
    campaign_starts = detect_campaigns(cohorts, min_share_pct, min_listings).selectExpr(
        "*", "start_date AS date"
    )
    campaigns = materialize_small_table(
        campaign_starts.join(cohorts, SNAPSHOT_KEY).select(
            *SNAPSHOT_KEY, "prev_date", "start_date", "close_date"
        )
    )

    cohort_members = (
        history.filter(same_variant() & (price_change() < PRICE_STEP))
        .join(campaigns, [*SNAPSHOT_KEY, "prev_date"])
        .withColumn(
            "cohort", when(price_change() <= -PRICE_STEP, "cut").otherwise("held")
        )
        .selectExpr(
            *LISTING_KEY,
            "sku_id",
            "cohort",
            "prev_date AS eve",
            "start_date",
            "close_date",
        )
    )
    phase = expr("""
        CASE WHEN date = eve THEN 'before'
             WHEN date = close_date THEN 'after'
             WHEN date >= start_date AND (date > close_date) IS NOT TRUE THEN 'during' END
    """)
    units_sold = "greatest(units_sold_delta, 0)"
    elapsed_days = "IF(units_sold_delta IS NULL, NULL, datediff(date, prev_date))"
    return (
        history.join(cohort_members, [*LISTING_KEY, "sku_id"])
        .withColumn("phase", phase)
        .dropna(subset="phase")
        .groupBy("platform", "start_date", "cohort", "phase")
        .agg(
            count_distinct("item_id").alias("listings"),
            count("*").alias("observations"),
            avg("discount_pct").alias("avg_discount_pct"),
            expr(f"sum(double({units_sold})) / sum({elapsed_days}) AS units_per_day"),
        )
    )


def absence_return_curve(df: DataFrame) -> DataFrame:
    """Compute the return rate and cumulative returned share of absent listings, by platform and `missed` collections.

    Uses the Kaplan-Meier estimator. Ongoing absences are right-censored at their known duration, so recently
    removed listings don't bias the return rate downward. Only a platform's own collections are counted.
    """
    platform_window = Window.partitionBy("platform")
    collection_number = row_number().over(platform_window.orderBy("date"))
    collection_count = count("*").over(platform_window).cast("int")
    collections = materialize_small_table(
        platform_days(df).withColumns(
            {"number": collection_number, "last": collection_count}
        )
    )
    absences = (
        df.select(*OBSERVATION_KEY)
        .distinct()
        .join(collections, SNAPSHOT_KEY)
        .withColumn("back", lead("number").over(listing_window()))
        # Censor ongoing absences one collection early, since a return after the last collection can't be observed yet.
        .selectExpr("platform", "coalesce(back, last) - number - 1 AS watched", "back")
        .filter("watched > 0")
        .groupBy("platform", "watched")
        .agg(count("*").alias("absences"), count("back").alias("closed"))
    )
    survival_probability = product(1 - col("return_rate")).over(
        platform_window.orderBy("missed")
    )
    return (
        absences.withColumn("missed", expr("explode(sequence(1, watched))"))
        .groupBy("platform", "missed")
        .agg(
            F.sum("absences").alias("at_risk"),
            expr("sum(IF(missed = watched, closed, 0)) AS returned"),
        )
        .withColumn("return_rate", expr("returned / at_risk"))
        .withColumn("returned_share", 1 - survival_probability)
    )


def listing_movement(history: DataFrame, changed_only: bool = False) -> DataFrame:
    """Return the first, latest, minimum and maximum price of each listing with at least two priced observations.

    `changed_only` filters on `price_changed`, which is false for listings that ever switched variant.
    """
    priced_date = expr("IF(promo_price IS NOT NULL, date, NULL)")
    listings = (
        history.groupBy(*LISTING_KEY)
        .agg(
            count("promo_price").alias("days"),
            F.min(priced_date).alias("first_date"),
            F.max(priced_date).alias("last_date"),
            min_by("promo_price", priced_date).alias("first_price"),
            max_by("promo_price", priced_date).alias("latest_price"),
            F.min("promo_price").alias("low"),
            F.max("promo_price").alias("high"),
            bool_or("variant_changed").alias("variant_switched"),
        )
        .filter("days >= 2")
        .withColumn("change", difference("latest_price", "first_price", 2))
    )
    movement = listings.select(
        *LISTING_KEY,
        "days",
        "first_date",
        "last_date",
        "first_price",
        "latest_price",
        "change",
        when(col("first_price") > 0, relative_change("change", "first_price")).alias(
            "change_pct"
        ),
        "low",
        "high",
        "variant_switched",
        expr(f"abs(change) >= {PRICE_STEP} AND NOT variant_switched AS price_changed"),
    )
    return movement.filter("price_changed") if changed_only else movement


def price_spells(history: DataFrame) -> DataFrame:
    """Collapse the history into SCD Type 2 periods of constant price and variant. Missing days don't end a period."""
    is_period_start = expr(
        "prev_date IS NULL OR promo_price IS DISTINCT FROM prev_promo OR sku_id <> prev_sku_id"
    )
    with_boundaries = history.withColumns(
        {
            "valid_from": F.max(when(is_period_start, col("date"))).over(
                listing_window()
            ),
            "seen_next": lead("date").over(listing_window()),
        }
    )
    periods = with_boundaries.groupBy(
        *LISTING_KEY, "valid_from", "sku_id", "promo_price"
    ).agg(
        max_by("seen_next", "date").alias("valid_to"),
        F.max("date").alias("last_seen"),
        count("*").alias("observations"),
    )
    return periods.select(
        *LISTING_KEY,
        "valid_from",
        "valid_to",
        "last_seen",
        "sku_id",
        "promo_price",
        "observations",
    )


def fill_calendar_gaps(market: DataFrame) -> DataFrame:
    """Add a row of nulls to the `market_daily` series for each missing date, so that charts show a gap."""
    market = materialize_small_table(market)
    min_date, max_date = market.agg(F.min("date"), F.max("date")).first()
    all_dates = explode(
        sequence(lit(min_date).cast("date"), lit(max_date).cast("date"))
    ).alias("date")
    date_spine = market.select("platform").distinct().select(all_dates, "platform")
    measures = [name for name in market.columns if name not in SNAPSHOT_KEY]
    return date_spine.join(market, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY, isnotnull("skus").alias("collected"), *measures
    )
