"""Deduplicate, normalise and combine raw snapshot rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    max_by,
    size,
    split,
    struct,
    zeroifnull,
)

from shelftide.operators.calendar import platform_days
from shelftide.operators.ranking import first_row_per_key, add_row_numbers
from shelftide.schema import (
    ITEM_FIRST_KEY,
    LIST_SEPARATORS,
    LISTING_KEY,
    OBSERVATION_KEY,
    SNAPSHOT_KEY,
)
from shelftide.session import materialize_small_table

# Deduplication keeps the row with the highest values in these columns: latest run, then latest delivery.
VERSION_COLUMNS = ["collected_at", "src_seq"]


def newest_first(*columns: str) -> list[Column]:
    return [desc(column) for column in columns]


def is_late() -> Column:
    """Return whether a raw row was loaded after its snapshot date."""
    return expr("date(loaded_at) > date")


def deduplicate(df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the latest row per listing and date, so reruns and redeliveries aren't double counted.

    Input already partitioned by `partition_cols` isn't shuffled again. Duplicates must agree on those columns.
    """
    return first_row_per_key(
        df, [*ITEM_FIRST_KEY, *partition_cols, "date"], newest_first(*VERSION_COLUMNS)
    )


def deduplicate_with_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from each row that `deduplicate` keeps, with the number of duplicates dropped."""
    latest = max_by(struct(*columns), struct(*VERSION_COLUMNS)).alias("kept")
    deduplicated = df.groupBy(*ITEM_FIRST_KEY, "date").agg(
        latest, (count("*") - 1).alias("rows_dropped")
    )
    return deduplicated.select(*OBSERVATION_KEY, "kept.*", "rows_dropped")


def join_lists(df: DataFrame) -> DataFrame:
    """Convert list columns to their published delimited format, skipping any that are already strings."""
    array_cols = [
        name
        for name, dtype in df.dtypes
        if name in LIST_SEPARATORS and dtype != "string"
    ]
    return df.withColumns(
        {name: concat_ws(LIST_SEPARATORS[name], name) for name in array_cols}
    )


def split_lists(df: DataFrame) -> DataFrame:
    """Split delimited list columns into arrays, skipping any that are already arrays."""
    string_cols = [
        name
        for name, dtype in df.dtypes
        if name in LIST_SEPARATORS and dtype == "string"
    ]
    return df.withColumns(
        {name: split(name, f"[{LIST_SEPARATORS[name]}]") for name in string_cols}
    )


def normalise_missing_values(df: DataFrame) -> DataFrame:
    """Standardise missing values: '' for strings, false for booleans and null (never NaN) for numbers."""
    sql_by_type = {
        "string": "coalesce({0}, '') AS {0}",
        "boolean": "{0} IS TRUE AS {0}",
        "double": "IF(abs({0}) < double('inf'), {0}, NULL) AS {0}",
    }
    df = join_lists(df)
    # Key columns are never null, and leaving them untouched preserves filter pushdown and partitioning.
    return df.selectExpr(
        *[
            (
                sql_by_type[dtype].format(name)
                if dtype in sql_by_type and name not in OBSERVATION_KEY
                else name
            )
            for name, dtype in df.dtypes
        ]
    )


def observations(df: DataFrame) -> DataFrame:
    """Deduplicate and normalise raw rows, producing the history without its comparison columns."""
    return normalise_missing_values(deduplicate(df))


def listing_states(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each listing's first and last dates, number of days seen and `columns` from its latest row.

    This is a single aggregation, so it also supports streaming. The date set is bounded by the number of calendar days.
    """
    states = df.groupBy(*ITEM_FIRST_KEY).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        size(collect_set("date")).cast("bigint").alias("days_seen"),
        max_by(struct(*columns), struct("date", *VERSION_COLUMNS)).alias("newest"),
    )
    return states.select(
        *LISTING_KEY, "first_date", "last_date", "days_seen", "newest.*"
    )


def filter_latest_runs(df: DataFrame) -> DataFrame:
    """Keep raw rows from the latest run per date and platform. Listings seen only in earlier runs are dropped."""
    latest_runs = materialize_small_table(
        df.groupBy(*SNAPSHOT_KEY).agg(F.max("collected_at").alias("collected_at"))
    )
    return df.join(latest_runs, latest_runs.columns, "left_semi").select(*df.columns)


def union_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Union snapshots by column name, filling missing columns with null."""
    combined, *remaining = snapshots
    for snapshot in remaining:
        combined = combined.unionByName(snapshot, allowMissingColumns=True)
    return combined


def overwrite_snapshots(existing: DataFrame, replacements: DataFrame) -> DataFrame:
    """Add the snapshots in `replacements`, replacing all `existing` rows with the same date and platform."""
    return union_snapshots(
        existing.join(
            materialize_small_table(platform_days(replacements)),
            SNAPSHOT_KEY,
            "left_anti",
        ),
        replacements,
    )


def shelf_sort_order() -> list[Column]:
    """Return the sort order within a snapshot: by shelf, best sellers first."""
    return [asc("subcategory"), desc(zeroifnull("units_sold")), asc("item_id")]


def shelf_positions(snapshots: DataFrame) -> DataFrame:
    """Rank each listing within its snapshot (`position`) and within its shelf (`shelf_rank`)."""
    listings = snapshots.select(*OBSERVATION_KEY, "subcategory", "units_sold").fillna(
        "", ["subcategory"]
    )
    rank_keys = {"position": SNAPSHOT_KEY, "shelf_rank": [*SNAPSHOT_KEY, "subcategory"]}
    return add_row_numbers(listings, [*SNAPSHOT_KEY, *shelf_sort_order()], rank_keys)
