"""Compute each shelf's skyline (Pareto frontier) over price, rating and sales without pairwise comparisons.

With offers sorted by ascending price, an offer is dominated exactly when an earlier one has at least its rating and
sales. Earlier offers can therefore be reduced to a 2D *frontier*: the maximum sales at or above each rating.

Each task first computes a local skyline, which prunes most of a large shelf. The remaining candidates are range
partitioned, and each partition is filtered against the frontiers of the shelf's cheaper partitions. A shelf never
has to fit in a single task, even if nearly all of its offers are non-dominated.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, zeroifnull

from shelftide.functions.text import has_text
from shelftide.operators.rollups import filter_organic
from shelftide.schema import OBSERVATION_KEY
from shelftide.session import checkpoint, materialize_small_table

# Pickle by value because the Arrow UDF runs on executors that may not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHELF_KEY = ["date", "subcategory"]
_SKYLINE_DIMENSIONS = ["promo_price", "stars", "sales"]


def best_offers(
    observations: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the non-dominated organic, priced offers per date and shelf, with the total `shelf_offers` count.

    An offer dominates another if it is at least as good on price, rating and sales, and strictly better on one.
    Missing ratings and sales count as 0, and tied offers are kept or dropped together. Offers are compared across
    platforms. `num_partitions` is chosen by Spark by default and doesn't affect the result.
    """
    output_cols = [
        *OBSERVATION_KEY,
        "subcategory",
        "promo_price",
        "rating",
        "units_sold",
    ]
    offers = checkpoint(
        filter_organic(observations)
        .filter((col("promo_price") > 0) & has_text("subcategory"))
        .select(*output_cols)
    )
    offers = offers.withColumns(
        {"stars": zeroifnull("rating") + 0.0, "sales": zeroifnull("units_sold")}
    )
    offer_counts = offers.groupBy(*SHELF_KEY).agg(count("*").alias("shelf_offers"))
    skyline = materialize_small_table(
        _skyline(offers.select(*SHELF_KEY, *_SKYLINE_DIMENSIONS), num_partitions).join(
            materialize_small_table(offer_counts), SHELF_KEY
        )
    )
    return offers.join(skyline, [*SHELF_KEY, *_SKYLINE_DIMENSIONS]).select(
        *output_cols, "shelf_offers"
    )


def _skyline(points: DataFrame, num_partitions: int | None) -> DataFrame:
    """Return the distinct non-dominated points per date and shelf."""
    order_by = ["promo_price", desc("stars"), desc("sales")]
    range_key = [*SHELF_KEY, "range"]
    candidates = checkpoint(
        points.sortWithinPartitions(*SHELF_KEY, *order_by).mapInArrow(
            _filter_dominated_points, points.schema
        )
    )
    partitioned = candidates.repartitionByRange(
        *([num_partitions] if num_partitions else []), *SHELF_KEY, *order_by
    )
    partitioned = checkpoint(partitioned.withColumn("range", spark_partition_id()))

    bounds = partitioned.groupBy(*SHELF_KEY).agg(
        F.min("range").alias("first_range"), F.max("range").alias("last_range")
    )
    cheaper_points = partitioned.join(
        materialize_small_table(bounds.filter("first_range < last_range")), SHELF_KEY
    ).filter("range < last_range")
    rating_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by[1:])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = cheaper_points.withColumn(
        "bar", F.max("sales").over(rating_window)
    ).filter("bar IS NULL OR sales > bar")
    # Replicate frontier points to later partitions with price 0, so they sort before each partition's own points.
    replicated = frontier.selectExpr(
        *SHELF_KEY,
        "0d AS promo_price",
        "stars",
        "sales",
        "explode(sequence(range + 1, last_range)) AS range"
    )
    combined = (
        partitioned.unionByName(replicated)
        .repartition(*range_key)
        .sortWithinPartitions(*range_key, *order_by)
    )
    return (
        combined.mapInArrow(_filter_dominated_points, combined.schema)
        .filter("promo_price > 0")
        .drop("range")
    )


def _filter_dominated_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop dominated and duplicate points from sorted batches, grouping by all non-dimension columns."""
    frontier = []
    for batch in batches:
        points = pa.concat_batches([*frontier, batch])
        keys = points.drop_columns(_SKYLINE_DIMENSIONS).columns
        is_new_group = np.any(
            [
                pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
                for key in keys
            ],
            axis=0,
        )
        group_ids = np.append(0, np.cumsum(is_new_group))
        rating_ranks, sales_ranks = (
            np.unique(points[name].to_numpy(), return_inverse=True)[1]
            for name in ("stars", "sales")
        )
        skyline_idx = _find_non_dominated(group_ids, rating_ranks, sales_ranks)
        yield points.take(skyline_idx[skyline_idx >= len(points) - len(batch)])

        last_group_idx = skyline_idx[group_ids[skyline_idx] == group_ids[-1]]
        last_group_idx = last_group_idx[
            np.lexsort((-sales_ranks[last_group_idx], -rating_ranks[last_group_idx]))
        ]
        frontier = [
            points.take(
                last_group_idx[
                    np.diff(
                        np.maximum.accumulate(sales_ranks[last_group_idx]), prepend=-1
                    )
                    > 0
                ]
            )
        ]


def _find_non_dominated(
    group_ids: np.ndarray, rating_ranks: np.ndarray, sales_ranks: np.ndarray
) -> np.ndarray:
    """Return the indices of rows with no earlier row in their group that ranks at least as high on rating and sales.

    Two rating ranks are either equal or first differ at some bit. Each case is checked with one running maximum.
    """
    keep_mask = np.ones(len(group_ids), bool)
    stride = len(group_ids) + 1
    for low_bits in range(int(rating_ranks.max()).bit_length() + 1):
        indices = np.flatnonzero(keep_mask)
        bucket_ids = group_ids[indices] * stride + (rating_ranks[indices] >> low_bits)
        order = np.argsort(bucket_ids, kind="stable")
        indices = indices[order]
        offsets = stride * np.cumsum(np.diff(bucket_ids[order], prepend=0) != 0)
        can_dominate = rating_ranks[indices] >> (low_bits - 1) & 1 if low_bits else 1
        running_max = np.maximum.accumulate(
            offsets + can_dominate * (sales_ranks[indices] + 1)
        )
        is_sales_dominated = (
            np.append(0, running_max[:-1]) > offsets + sales_ranks[indices]
        )
        keep_mask[
            indices[
                (
                    is_sales_dominated & (can_dominate == 0)
                    if low_bits
                    else is_sales_dominated
                )
            ]
        ] = False
    return np.flatnonzero(keep_mask)
