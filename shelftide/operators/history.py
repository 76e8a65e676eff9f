"""Listing history: one row per listing and date, compared with that listing's previous observation.

Rows are deduplicated before comparison, so a listing's window holds at most one row per date,
regardless of how many times it was delivered.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    try_subtract,
    when,
)

from shelftide.functions.labels import price_change
from shelftide.functions.numbers import round_scaled
from shelftide.functions.text import has_text
from shelftide.operators import layout
from shelftide.operators.calendar import latest_date
from shelftide.operators.ranking import first_row_per_key
from shelftide.operators.snapshots import (
    VERSION_COLUMNS,
    normalise_missing_values,
    deduplicate,
    newest_first,
    observations,
    union_snapshots,
)
from shelftide.schema import (
    ITEM_FIRST_KEY,
    COMPARISON_COLUMNS,
    LISTING_KEY,
    OBSERVATION_KEY,
)

# Maps each lag column to its source column in the previous observation.
PREVIOUS_COLUMN_SOURCES = {
    "prev_date": "date",
    "prev_promo": "promo_price",
    "prev_retail": "retail_price",
    "prev_discount_pct": "discount_pct",
    "prev_units_sold": "units_sold",
    "prev_sku_id": "sku_id",
}
BASELINE_COLUMNS = [*LISTING_KEY, *PREVIOUS_COLUMN_SOURCES.values(), *VERSION_COLUMNS]

# All columns added by `compare`.
ALL_COMPARISON_COLUMNS = [*COMPARISON_COLUMNS, "prev_units_sold"]


def listing_window(partition_columns: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by listing and any extra `partition_columns`, ordered by date."""
    return Window.partitionBy(*ITEM_FIRST_KEY, *partition_columns).orderBy("date")


def is_latest_observation(partition_columns: Sequence[str] = ()) -> Column:
    """Flag each listing's latest observation. Adds no shuffle or sort when used alongside `compare`."""
    return lead("date").over(listing_window(partition_columns)).isNull()


def compare(
    observations_df: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the previous observation's values and the deltas from them to `observations` rows.

    A decrease in the units sold counter produces a negative delta, which is not clamped here.
    """
    window = listing_window(partition_columns)
    price_delta = price_change()
    lagged = observations_df.withColumns(
        {
            name: lag(source).over(window)
            for name, source in PREVIOUS_COLUMN_SOURCES.items()
        }
    )
    return lagged.withColumns(
        {
            "promo_change": round_scaled(price_delta, 2),
            "promo_change_pct": when(
                col("prev_promo") > 0,
                round_scaled(price_delta / col("prev_promo") * 100, 1),
            ),
            "discount_pct_change": round_scaled(
                expr("discount_pct - prev_discount_pct"), 1
            ),
            "units_sold_delta": try_subtract("units_sold", "prev_units_sold"),
            "variant_changed": expr("sku_id <> prev_sku_id")
            & has_text("sku_id")
            & has_text("prev_sku_id"),
        }
    )


def build_history(raw_df: DataFrame) -> DataFrame:
    """Build the full history from raw snapshot rows."""
    return compare(observations(raw_df))


def build_partitioned_history(
    raw_df: DataFrame, row_counts: Sequence[Row]
) -> DataFrame:
    """Build the history in one shuffle, using `row_counts` from `snapshot_sizes`. Each partition holds few platforms."""
    return compare(
        layout.partition_observations(raw_df, row_counts), [layout.PARTITION_ID_COLUMN]
    ).drop(layout.PARTITION_ID_COLUMN)


def build_history_with_counts(
    raw_df: DataFrame, row_counts: Sequence[Row]
) -> DataFrame:
    """Like `build_partitioned_history`, but add each listing's row count (`history_rows`) to its latest row only."""
    partition_columns = [layout.PARTITION_ID_COLUMN]
    history_count = when(
        is_latest_observation(partition_columns),
        row_number().over(listing_window(partition_columns)).cast("bigint"),
    )
    return compare(
        layout.partition_observations(raw_df, row_counts).withColumn(
            "history_rows", history_count
        ),
        partition_columns,
    ).drop(*partition_columns)


def baselines(df: DataFrame) -> DataFrame:
    """Return each listing's latest row, with only the columns needed to compare later observations."""
    return first_row_per_key(
        df.select(*BASELINE_COLUMNS),
        ITEM_FIRST_KEY,
        newest_first("date", *VERSION_COLUMNS),
    )


def get_baselines_with_counts(history: DataFrame) -> DataFrame:
    """Return each listing's baseline and `history_rows` count from the output of `build_history_with_counts`."""
    return history.dropna(subset="history_rows").select(
        *BASELINE_COLUMNS, "history_rows"
    )


def history_since(raw_df: DataFrame, start: date) -> DataFrame:
    """Return the `build_history` rows dated on or after `start`.

    Earlier dates only supply one narrow baseline row per listing, so their text columns are never read.
    """
    is_recent = col("date") >= start
    with_baselines = union_snapshots(
        deduplicate(raw_df.filter(is_recent)), baselines(raw_df.filter(~is_recent))
    )
    return compare(normalise_missing_values(with_baselines)).filter(is_recent)


def latest_history(raw_df: DataFrame) -> DataFrame:
    """Return the `build_history` rows for the latest date overall."""
    return history_since(raw_df, latest_date(raw_df))


def find_revisions(
    stored: DataFrame, stored_baselines: DataFrame, incoming: DataFrame, start: date
) -> DataFrame:
    """Return the history rows changed by merging `incoming` observations, none before `start`, into `stored`.

    Each has updated comparison columns and an `action`: 'inserted' for a new listing and date, 'replaced' if
    the incoming row supersedes a stored one, or 'recomputed' if only the previous observation changed.
    Redelivering a stored row is a no-op. Incoming rows keep all columns; recomputed rows have only baseline columns.

    Stored text columns and history before `start` are not read. A listing's last row before `start` is
    reconstructed from the lag columns of its next stored row or, if there is none, read from `stored_baselines`.
    """
    candidates = _build_merge_candidates(
        stored, BASELINE_COLUMNS, stored_baselines, incoming, start
    )
    # There are at most two candidates per listing and date, so all windows can share one shuffle by listing.
    revised = _resolve_merge_candidates(candidates.repartition(*ITEM_FIRST_KEY)).filter(
        "action IS NOT NULL"
    )
    return revised.selectExpr(*incoming.columns, *ALL_COMPARISON_COLUMNS, "action")


def upsert_history_since(
    stored: DataFrame,
    stored_baselines: DataFrame,
    incoming: DataFrame,
    start: date,
    row_counts: Sequence[Row],
) -> DataFrame:
    """Upsert `incoming` as in `find_revisions` and return all history from `start`; unchanged rows have a null `action`.

    `incoming` holds conformed rows and may contain duplicates. `row_counts` covers all three input tables.
    Each listing's latest row is flagged as `newest`.
    """
    candidates = _build_merge_candidates(
        stored, incoming.columns, stored_baselines, incoming, start
    )
    merged = _resolve_merge_candidates(
        layout.repartition_balanced(candidates, row_counts, ["platform"]),
        [layout.PARTITION_ID_COLUMN],
    )
    merged = merged.withColumn(
        "newest", is_latest_observation([layout.PARTITION_ID_COLUMN])
    )
    return merged.filter(col("date") >= start).selectExpr(
        *incoming.columns, *ALL_COMPARISON_COLUMNS, "action", "newest"
    )


def _build_merge_candidates(
    stored: DataFrame,
    columns: Sequence[str],
    stored_baselines: DataFrame,
    incoming: DataFrame,
    start: date,
) -> DataFrame:
    """Union the `columns` of stored rows from `start` on, each listing's last earlier row, and the `_incoming` rows."""
    recent = stored.filter(col("date") >= start)
    reconstructed = recent.filter(col("prev_date") < start).select(
        *LISTING_KEY,
        *[col(name).alias(source) for name, source in PREVIOUS_COLUMN_SOURCES.items()],
    )
    existing = union_snapshots(
        recent.select(*columns),
        reconstructed,
        stored_baselines.filter(col("date") < start),
    )
    return union_snapshots(existing, incoming.selectExpr("*", "true AS _incoming"))


def _resolve_merge_candidates(
    candidates: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate merge candidates by listing and date, assign each row's `action` and recompute comparisons."""
    key_window = Window.partitionBy(*ITEM_FIRST_KEY, *partition_columns, "date")
    rank_window = key_window.orderBy(
        *newest_first(*VERSION_COLUMNS), asc_nulls_first("_incoming")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dedup_columns = {
        "_place": row_number().over(rank_window),
        "_known": F.max(isnull("_incoming")).over(unbounded_window),
    }
    action = (
        when(col("_incoming") & ~col("_known"), "inserted")
        .when(col("_incoming"), "replaced")
        .when(lag("_incoming").over(listing_window(partition_columns)), "recomputed")
    )
    return compare(
        candidates.withColumns(dedup_columns)
        .filter("_place = 1")
        .withColumn("action", action),
        partition_columns,
    )


def extract_corrections(revisions: DataFrame) -> DataFrame:
    """Return the `find_revisions` rows that modify stored rows. An append-only batch has none."""
    return revisions.filter("action <> 'inserted'").selectExpr(
        *OBSERVATION_KEY, "action", *ALL_COMPARISON_COLUMNS
    )


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply `extract_corrections` output to `stored`: drop replaced rows and update recomputed comparison columns."""
    updates = corrections.selectExpr(
        *OBSERVATION_KEY,
        "action",
        f"struct({', '.join(ALL_COMPARISON_COLUMNS)}) AS _revised",
    )
    retained = stored.join(updates, OBSERVATION_KEY, "left").filter(
        "action IS DISTINCT FROM 'replaced'"
    )
    comparison_exprs = {
        name: f"IF(action IS NULL, {name}, _revised.{name}) AS {name}"
        for name in ALL_COMPARISON_COLUMNS
    }
    return retained.selectExpr(
        *[comparison_exprs.get(name, name) for name in stored.columns]
    )
