"""Skew-resistant top-N selection, row numbering and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelftide.session import checkpoint, materialize_small_table

Order = Sequence[Column | str]

# Maximum group size for computing a running total in a single task.
MAX_WINDOW_ROWS = 200_000


def first_row_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark applies the limit on both sides of the shuffle, so even a heavily skewed key shuffles only one
    row per task. Unlike `min_by` over a struct, this form also allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top(
    df: DataFrame, order_by: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `limit` rows with a leading 1-based rank column. Each task keeps only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def add_row_numbers(
    df: DataFrame, order_by: Order, rank_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add `row_number` columns over groups of any size.

    `order_by` must define a total order. `rank_groups` maps each new column to its grouping columns, which
    must be a non-null prefix of `order_by`. Rows are sorted into range partitions, numbered within each
    partition, then offset by the group's row count in the preceding partitions.
    """
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    numbered = partitioned
    for rank_col, group_cols in rank_groups.items():
        sizes = partitioned.groupBy(*group_cols, "_range").agg(
            count("*").alias("size"), F.max("_row").alias("last_row")
        )
        cumulative_count = F.sum("size").over(
            Window.partitionBy(*group_cols).orderBy("_range")
        )
        offsets = materialize_small_table(
            sizes.select(
                *group_cols,
                "_range",
                (cumulative_count - col("last_row")).alias(rank_col),
            )
        )
        numbered = numbered.join(offsets, [*group_cols, "_range"]).withColumn(
            rank_col, col(rank_col) + col("_row")
        )
    return numbered.select(*df.columns, *rank_groups)


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    max_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add `up_to`, the running total of `weight_col` ordered by `order_col`, and `group_total`.

    `order_col` must be unique within each group, and `group_cols` must be non-null. If any group exceeds
    `max_rows` rows, all rows are range-partitioned and each partition is offset by the preceding total.
    """

    def build_window_sums(
        partition_cols: Sequence[str], sort_col: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        frame_ends = {
            "up_to": Window.currentRow,
            "group_total": Window.unboundedFollowing,
        }
        frames = {
            name: window.rowsBetween(Window.unboundedPreceding, end)
            for name, end in frame_ends.items()
        }
        return {name: F.sum(weight_col).over(frame) for name, frame in frames.items()}

    df = checkpoint(df)
    if df.groupBy(*group_cols).count().filter(col("count") > max_rows).isEmpty():
        return df.withColumns(build_window_sums(group_cols, order_col))

    range_key = [*group_cols, "_range"]
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = (
        partitioned.groupBy(*range_key)
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumns(build_window_sums(group_cols, "_range"))
    )
    offsets = materialize_small_table(
        totals.selectExpr(*range_key, f"up_to - {weight_col} AS _start", "group_total")
    )
    running_total = col("_start") + build_window_sums(range_key, order_col)["up_to"]
    return partitioned.join(offsets, range_key).select(
        *df.columns, running_total.alias("up_to"), "group_total"
    )
