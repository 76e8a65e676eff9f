"""Confidence intervals for the matched price change, using a cluster bootstrap over sellers.

A seller reprices its listings together, so sellers are resampled, not listings. The resampling is exact, yet no
task has to hold all of a day's sellers: they are numbered and split into blocks. Each block uses a shared seed to
independently compute its share of each replicate's draws, then samples that many of its own sellers.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    exp,
    expr,
    lit,
    log,
    percentile,
    rint,
    sort_array,
    when,
    xxhash64,
)

from shelftide.functions.text import has_text
from shelftide.operators.ranking import add_row_numbers
from shelftide.schema import SNAPSHOT_KEY
from shelftide.session import materialize_small_table

# Pickle by value because sampling runs on executors, which may not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With this many replicates, the 2.5th percentile falls outside the true 1st to 5th about once in fifty million.
REPLICATES = 2_000
BLOCK_SELLERS = 1_024

# Log ratios are summed as integer multiples of 1 / _FIXED_POINT_SCALE, so sums don't depend on row order.
_FIXED_POINT_SCALE = 1e15
_FIXED_POINT_TYPE = "decimal(38,0)"


def price_move_intervals(
    pairs: DataFrame,
    level: float = 0.95,
    replicates: int = REPLICATES,
    seed: int = 0,
    block_sellers: int = BLOCK_SELLERS,
) -> DataFrame:
    """Compute the `link` and its bootstrap percentile interval per date and platform from `matched_pairs`.

    The link is the geometric mean of the price ratios. An interval that excludes 1 indicates a market-wide change;
    otherwise a few sellers could account for it. Blank seller IDs are treated as a single seller. The result is
    deterministic regardless of row order or partitioning.
    """
    if not 0 < level < 1:
        raise ValueError("level must lie between 0 and 1")
    seller_id = (
        when(has_text("seller_id"), col("seller_id")).otherwise("").alias("seller_id")
    )
    log_ratio = (
        rint((log("promo_price") - log("prev_promo")) * _FIXED_POINT_SCALE)
        .cast("bigint")
        .cast(_FIXED_POINT_TYPE)
    )
    seller_totals = pairs.groupBy(*SNAPSHOT_KEY, seller_id).agg(
        F.sum(log_ratio).alias("move"), count("*").alias("pairs")
    )
    numbered = add_row_numbers(
        seller_totals,
        [*SNAPSHOT_KEY, "move", "pairs", "seller_id"],
        {"place": SNAPSHOT_KEY},
    )
    link = exp(F.sum("move").cast("double") / F.sum("pairs") / _FIXED_POINT_SCALE)
    count_exprs = F.sum("pairs").alias("pairs"), count("*").alias("sellers")
    daily_stats = materialize_small_table(
        numbered.groupBy(*SNAPSHOT_KEY).agg(*count_exprs, link.alias("link"))
    )

    # Most sellers have one or two listings and no price change, so sample identical totals as one weighted category.
    categories = numbered.groupBy(
        *SNAPSHOT_KEY,
        expr(f"(place - 1) div {block_sellers} AS block"),
        "move",
        "pairs",
    ).count()
    category = array("move", "pairs", "count").cast("array<double>")
    blocks = categories.groupBy(*SNAPSHOT_KEY, "block").agg(
        sort_array(collect_list(category)).alias("kinds")
    )
    seeded_blocks = blocks.join(
        daily_stats.select(
            *SNAPSHOT_KEY, "sellers", xxhash64(*SNAPSHOT_KEY, lit(seed)).alias("seed")
        ),
        SNAPSHOT_KEY,
    )

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            log_ratio_sums, pair_counts = _resample_block(
                replicates,
                block_sellers,
                **block.drop_columns(SNAPSHOT_KEY).to_pylist()[0],
            )
            key_arrays = {
                name: pa.repeat(block[name][0], replicates) for name in SNAPSHOT_KEY
            }
            yield pa.record_batch(
                {
                    **key_arrays,
                    "replicate": np.arange(replicates),
                    "move": log_ratio_sums,
                    "pairs": pair_counts,
                }
            )

    partial_sums = seeded_blocks.mapInArrow(
        resample_batches,
        "date date, platform string, replicate bigint, move double, pairs double",
    )
    replicate_links = (
        partial_sums.withColumn("move", col("move").cast(_FIXED_POINT_TYPE))
        .groupBy(*SNAPSHOT_KEY, "replicate")
        .agg(link.alias("link"))
    )
    bounds = replicate_links.groupBy(*SNAPSHOT_KEY).agg(
        percentile("link", [(1 - level) / 2, (1 + level) / 2]).alias("bounds")
    )
    return daily_stats.join(bounds, SNAPSHOT_KEY).selectExpr(
        *daily_stats.columns, "bounds[0] AS link_low", "bounds[1] AS link_high"
    )


def sample_block_counts(
    replicates: int, block_sellers: int, block: int, sellers: int, seed: int
) -> np.ndarray:
    """Sample the number of draws allocated to `block` in each replicate. Counts across all blocks sum to `sellers`.

    The block range is repeatedly bisected, and the draws are split between the halves by a binomial sample that
    depends only on the seed and the range being split.
    """
    draws = np.full(replicates, sellers)
    low = 0
    high = -(-sellers // block_sellers)
    while high - low > 1:
        middle = (low + high) // 2
        left_probability = (
            (middle - low)
            * block_sellers
            / (min(high * block_sellers, sellers) - low * block_sellers)
        )
        left_draws = _make_rng(seed, low, high).binomial(draws, left_probability)
        draws, low, high = (
            (left_draws, low, middle)
            if block < middle
            else (draws - left_draws, middle, high)
        )
    return draws


def _resample_block(
    replicates: int,
    block_sellers: int,
    block: int,
    kinds: list,
    sellers: int,
    seed: int,
) -> tuple:
    """Return the block's contribution to each replicate's log price ratio sum and pair count."""
    log_ratio_sums, pair_counts, seller_counts = np.array(kinds).T
    draws = sample_block_counts(replicates, block_sellers, block, sellers, seed)
    category_draws = _make_rng(seed, block, block + 1).multinomial(
        draws, seller_counts / seller_counts.sum()
    )
    return (category_draws * log_ratio_sums).sum(axis=1), (
        category_draws * pair_counts
    ).sum(axis=1)


def _make_rng(seed: int, low: int, high: int) -> np.random.Generator:
    return np.random.default_rng([low, high, seed % (1 << 64)])
