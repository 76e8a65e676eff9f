"""Listing history and change detection queries for the allowlisted platforms."""

from pyspark.sql import DataFrame, SparkSession

from shelftide.jobs.history import (
    backfill,
    checked_scope,
    publish_changes,
    rebuild_history,
)
from shelftide.operators import calendar, changes, rollups, scope
from shelftide.operators.history import PREVIOUS_COLUMN_SOURCES, latest_history
from shelftide.operators.snapshots import is_late
from shelftide.plans import inputs
from shelftide.schema import HISTORY_COLUMNS, OBSERVATION_KEY
from shelftide.sources.store import Store


def scope_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's allowlist status and data volume. Fails if no platform matches the allowlist."""
    _, counts = checked_scope(
        inputs.raw_rows(spark, data_dir), inputs.allow_list(spark, data_dir)
    )
    return scope.platform_scope(counts)


def excluded_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collected platforms that the allowlist excludes."""
    is_allowed = scope.is_allowed(inputs.allow_list(spark, data_dir))
    counts = scope.delivery_counts(
        inputs.raw_rows(spark, data_dir).filter(~is_allowed), is_allowed
    )
    return scope.platform_scope(counts).drop("kept")


def collection_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection date, the previous collection date and whether it is in the chart window."""
    return calendar.collection_calendar(inputs.scoped_rows(spark, data_dir))


def history_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the history table: one row per listing and date, with deltas from the previous observation."""
    store = Store(spark, out_dir)
    rebuild_history(
        store, inputs.raw_rows(spark, data_dir), inputs.allow_list(spark, data_dir)
    )
    return store.read("history").select(*HISTORY_COLUMNS)


def history_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the history from on-time rows, merge in the late-arriving rows and return the changed rows."""
    raw_df = inputs.raw_rows(spark, data_dir)
    allowlist = inputs.allow_list(spark, data_dir)
    store = Store(spark, out_dir)
    backfill(store, raw_df.filter(~is_late()), allowlist)
    output_columns = [
        "action",
        "promo_price",
        "prev_date",
        "prev_promo",
        "promo_change",
        "units_sold_delta",
        "variant_changed",
    ]
    return backfill(store, raw_df.filter(is_late()), allowlist).select(
        *OBSERVATION_KEY, *output_columns
    )


def organic_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history without sponsored rows. Deltas may still be relative to a sponsored observation."""
    return rollups.filter_organic(inputs.history(spark, data_dir)).select(
        *HISTORY_COLUMNS
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows for the latest date across all platforms."""
    return latest_history(inputs.scoped_rows(spark, data_dir)).select(*HISTORY_COLUMNS)


def listing_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's previous values and the deltas from them."""
    delta_columns = [
        "promo_change",
        "promo_change_pct",
        "discount_pct_change",
        "units_sold_delta",
    ]
    return inputs.history(spark, data_dir).select(
        *OBSERVATION_KEY, *PREVIOUS_COLUMN_SOURCES, *delta_columns
    )


def variant_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each observation's variant differs from the previous observation's."""
    return inputs.history(spark, data_dir).select(
        *OBSERVATION_KEY, "prev_sku_id", "sku_id", "variant_changed"
    )


def variant_switch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's apparent price movement that is caused by variant switches."""
    return changes.variant_switch_share(inputs.history(spark, data_dir))


def price_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's status, which distinguishes price changes from variant switches."""
    labelled = changes.label(inputs.history(spark, data_dir))
    return labelled.select(
        *OBSERVATION_KEY, "prev_date", "promo_change", "variant_changed", "status"
    )


def promo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the change in each observation's advertised discount."""
    labelled = changes.label(inputs.history(spark, data_dir))
    return labelled.select(
        *OBSERVATION_KEY, "prev_discount_pct", "discount_pct", "promo_event"
    )


def price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the changes since the previous collection."""
    store = Store(spark, out_dir)
    publish_changes(store, inputs.scoped_rows(spark, data_dir))
    return store.read("price_changes")


def change_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the change log as of each collection date."""
    price_columns = ["prev_promo", "promo_price", "promo_change", "promo_change_pct"]
    replayed = changes.replay_changes(inputs.scoped_rows(spark, data_dir))
    return replayed.select(
        *OBSERVATION_KEY, "prev_date", "status", "promo_event", *price_columns
    )


def gone_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that have disappeared since the previous collection."""
    return changes.gone_listings(inputs.scoped_rows(spark, data_dir))


def lapsed_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platforms that have data for the previous collection date but not the latest."""
    return changes.lapsed_platforms(inputs.scoped_rows(spark, data_dir))
