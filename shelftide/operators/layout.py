"""Distribute raw rows across partitions of bounded size, so that a job shuffles their text only once.

Deduplicating, comparing with the previous day and grouping rows by output directory would each need a shuffle. One is
enough if it co-locates a listing's rows: windows whose keys include `PARTITION_ID_COLUMN` reuse that partitioning.
"""

import math
from collections import Counter
from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod

from shelftide.operators import blocks
from shelftide.operators.packing import pack, unpack
from shelftide.operators.snapshots import normalise_missing_values, deduplicate
from shelftide.schema import ITEM_FIRST_KEY, SNAPSHOT_KEY
from shelftide.session import split_scans

PARTITION_ID_COLUMN = "_task"

# Sorting this many full rows takes about 200 MB.
MAX_TASK_ROWS = 300_000
MIN_PARTITION_ROWS = 10_000

# Row count at which shuffling with `blocks` outweighs the cost of starting Python workers on the executors.
MIN_BLOCKED_ROWS = 300_000

# An extra shuffle is preferable to writing files with fewer rows than this.
MIN_FILE_ROWS = 1_000

# Skew tolerance: a task can easily handle this many duplicates of one row.
HARMLESS_COPIES = 1_000

_NUM_SLOTS = 256
_KEY_TYPES = {"date": pa.date32(), "platform": pa.string()}


def slot() -> Column:
    """Return a listing's hash bucket. Buckets fill evenly unless a row is heavily duplicated."""
    return pmod(F.hash("item_id"), lit(_NUM_SLOTS))


def is_skewed() -> Column:
    """Return an aggregate over a snapshot's per-slot `raw_rows` that checks whether any `slot` is oversized."""
    return (
        F.max("raw_rows") > 2 * F.sum("raw_rows") / _NUM_SLOTS + HARMLESS_COPIES
    ).alias("crowded")


def snapshot_sizes(rows: DataFrame) -> DataFrame:
    """Count `raw_rows` per date and platform, flagging snapshots skewed by duplicate listings as `crowded`."""
    slot_counts = rows.groupBy(*SNAPSHOT_KEY, slot()).agg(count("*").alias("raw_rows"))
    return slot_counts.groupBy(*SNAPSHOT_KEY).agg(
        is_skewed(), F.sum("raw_rows").alias("raw_rows")
    )


def deduplicate_if_skewed(rows: DataFrame, sizes: Sequence[Row]) -> DataFrame:
    """Deduplicate if `snapshot_sizes` reports skew. The extra shuffle keeps duplicates from overloading one task."""
    return deduplicate(rows) if any(size.crowded for size in sizes) else rows


def estimate_partition_count(spark: SparkSession, sizes: Sequence[Row]) -> int:
    """Estimate the partitions needed to sort the `raw_rows` of `sizes` in memory and, given enough rows, use all cores."""
    total_rows = sum(size.raw_rows for size in sizes)
    return max(
        math.ceil(total_rows / MAX_TASK_ROWS),
        min(total_rows // MIN_PARTITION_ROWS, spark.sparkContext.defaultParallelism),
        1,
    )


def size_scans_for_sort(
    rows: DataFrame, sizes: Sequence[Row]
) -> AbstractContextManager:
    """Return a context in which `rows` are scanned by `estimate_partition_count` tasks, so local sorts don't spill."""
    return split_scans(
        rows.sparkSession, estimate_partition_count(rows.sparkSession, sizes)
    )


def has_enough_rows_per_file(spark: SparkSession, sizes: Sequence[Row]) -> bool:
    """Check whether each of `estimate_partition_count` tasks has enough rows to write its own file for every date."""
    num_files = estimate_partition_count(spark, sizes) * len(
        {size.date for size in sizes}
    )
    return sum(size.raw_rows for size in sizes) >= num_files * MIN_FILE_ROWS


def repartition_balanced(
    rows: DataFrame, sizes: Sequence[Row], within: Sequence[str]
) -> DataFrame:
    """Shuffle the rows into evenly sized partitions and add `PARTITION_ID_COLUMN`.

    Each group of the snapshot columns `within` gets a contiguous range sized by its `raw_rows` in `sizes`, so small
    groups share a partition and large ones span several. Rows with the same `item_id` in a group are co-located.
    Unless `within` includes the date, evaluate the result inside `size_scans_for_sort`.
    """
    group_sizes = Counter()
    for size in sizes:
        group_sizes[tuple(size[column] for column in within)] += size.raw_rows
    num_partitions = estimate_partition_count(rows.sparkSession, sizes)
    key_columns = {
        f"_{name}": pa.array([key[i] for key in group_sizes], _KEY_TYPES[name])
        for i, name in enumerate(within)
    }
    range_columns = {
        "_size": group_sizes.values(),
        "_end": accumulate(group_sizes.values()),
    }
    group_ranges = pa.table(
        key_columns
        | {
            name: pa.array(list(values), pa.int64())
            for name, values in range_columns.items()
        }
    )

    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in within]
    with_ranges = rows.join(
        broadcast(rows.sparkSession.createDataFrame(group_ranges)),
        join_condition,
        "left",
    )
    partition_id = expr(
        f"int(zeroifnull(_end - 1 - pmod(xxhash64(item_id), _size)) * {num_partitions} DIV {max(group_sizes.total(), 1)})"
    )
    with_partition_id = with_ranges.select(
        *rows.columns, partition_id.alias(PARTITION_ID_COLUMN)
    )
    if group_sizes.total() >= MIN_BLOCKED_ROWS:
        return blocks.repartition_by_id(
            with_partition_id, num_partitions, PARTITION_ID_COLUMN
        )

    string_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in ITEM_FIRST_KEY
    ]
    with_partition_id = pack(with_partition_id, string_columns)
    if "date" not in within:
        # A listing repeats most of its text from day to day, so keeping its rows adjacent improves shuffle compression.
        with_partition_id = with_partition_id.sortWithinPartitions(
            *ITEM_FIRST_KEY, "date"
        )
    return unpack(
        with_partition_id.repartitionById(num_partitions, col(PARTITION_ID_COLUMN)),
        string_columns,
    ).select(*rows.columns, PARTITION_ID_COLUMN)


def partition_observations(rows: DataFrame, sizes: Sequence[Row]) -> DataFrame:
    """Build `observations` from rows with known `snapshot_sizes`, keeping each listing in a single partition."""
    return deduplicate(
        repartition_balanced(
            normalise_missing_values(deduplicate_if_skewed(rows, sizes)),
            sizes,
            ["platform"],
        ),
        [PARTITION_ID_COLUMN],
    )


def partition_snapshots(rows: DataFrame) -> DataFrame:
    """Deduplicate the rows and place each snapshot in as few partitions as can hold it, ready for writing."""
    sizes = snapshot_sizes(rows).collect()
    return deduplicate(
        repartition_balanced(deduplicate_if_skewed(rows, sizes), sizes, SNAPSHOT_KEY),
        [PARTITION_ID_COLUMN],
    ).drop(PARTITION_ID_COLUMN)
