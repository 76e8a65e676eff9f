"""Platform allowlist filtering.

A platform with a partial history inflates market totals on the days it was collected and looks like a mass
delisting on the others. The allowlist excludes it from analytics while retaining its raw rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    lit,
    lower,
    sort_array,
    when,
)

from shelftide.errors import NoDataError
from shelftide.functions.text import normalize_text
from shelftide.operators.calendar import get_recent_dates
from shelftide.operators.layout import snapshot_sizes
from shelftide.session import materialize_small_table

MAX_LITERAL_PLATFORMS = 1_000


def is_allowed(
    allowlist: DataFrame, max_literals: int = MAX_LITERAL_PLATFORMS
) -> Column:
    """Return whether a row's `platform` is in the allowlist, ignoring case. An empty list allows everything.

    A short list becomes a literal filter, which prunes partitions; a longer one becomes a semi join.
    """
    allowed_df = allowlist.select(normalize_text("platform").alias("allowed"))
    literals = [row.allowed for row in allowed_df.take(max_literals + 1)]
    if not literals:
        return lit(True)
    return lower("platform").isin(
        literals if len(literals) <= max_literals else allowed_df
    )


def delivery_counts(raw_df: DataFrame, platform_filter: Column) -> DataFrame:
    """Return `snapshot_sizes` per date and platform, with a `kept` flag for allowed platforms.

    The scope, calendar and lapsed platforms are all derived from this single scan.
    """
    return materialize_small_table(
        snapshot_sizes(raw_df).withColumn("kept", platform_filter)
    )


def platform_scope(counts: DataFrame) -> DataFrame:
    """Aggregate `delivery_counts` into row counts and date coverage per lowercased platform and `kept` flag."""
    return counts.groupBy(lower("platform").alias("platform"), "kept").agg(
        F.sum("raw_rows").alias("raw_rows"),
        count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def absent_platforms(counts: DataFrame) -> DataFrame:
    """Return one row with two sorted arrays of absent platforms, derived from `delivery_counts`.

    `lapsed_platforms` have data for the previous date but not the latest; `excluded_platforms` aren't allowlisted.
    """
    recent_dates = get_recent_dates(counts.filter("kept"), 2)
    is_lapsed = (
        col("kept")
        & (col("last_date") == recent_dates[0])
        & (col("last_date") < recent_dates[-1])
    )
    platform_exprs = {
        "lapsed_platforms": when(is_lapsed, col("platform")),
        "excluded_platforms": when(~col("kept"), lower("platform")),
    }
    platforms = counts.groupBy("platform", "kept").agg(F.max("date").alias("last_date"))
    return platforms.agg(
        *[
            sort_array(collect_set(expr)).alias(column)
            for column, expr in platform_exprs.items()
        ]
    )


def with_duplicate_counts(scope: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the duplicate count `repeated_rows` to `platform_scope`: raw rows minus the listings' total `history_rows`."""
    history_counts = listings.groupBy(lower("platform").alias("platform")).agg(
        F.sum("history_rows").alias("history_rows")
    )
    return scope.join(history_counts, "platform", "left").withColumn(
        "repeated_rows", F.expr("raw_rows - history_rows")
    )


def require_rows(counts: DataFrame) -> None:
    """Raise `NoDataError` unless `delivery_counts` has at least one in-scope row."""
    if not counts.filter("kept").isEmpty():
        return
    if counts.isEmpty():
        raise NoDataError("there are no snapshot rows")
    raise NoDataError(
        "the platform allow-list removes every row; widen it, or leave it empty to keep all"
    )
