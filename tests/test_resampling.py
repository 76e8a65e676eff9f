import math
from collections import defaultdict

import numpy as np
import pytest

from shelftide.operators import resampling
from shelftide.plans import sql
from tests.builders import day, make_df

PAIR_SCHEMA = "date date, platform string, seller_id string, prev_promo double, promo_price double"


def pair(day_num, seller, log_change):
    prices = {"prev_promo": 100.0, "promo_price": 100 * math.exp(log_change)}
    return {
        "date": day(day_num),
        "platform": "shop",
        "seller_id": str(seller),
        **prices,
    }


def assert_matches_reference_bootstrap(intervals, pairs):
    grouped_ratios = defaultdict(lambda: defaultdict(list))
    for row in pairs:
        grouped_ratios[row["date"], row["platform"]][row["seller_id"].strip()].append(
            row["promo_price"] / row["prev_promo"]
        )
    assert len(intervals) == len(grouped_ratios)
    for row in intervals:
        sums, counts = np.array(
            [
                (np.log(ratios).sum(), len(ratios))
                for ratios in grouped_ratios[row.date, row.platform].values()
            ]
        ).T
        low = math.log(row.link_low)
        high = math.log(row.link_high)
        tol = 1e-9
        assert (sums / counts).min() - tol <= low <= high <= (sums / counts).max() + tol
        if row.sellers >= 30:
            sample_idx = np.random.default_rng(0).integers(
                0, row.sellers, (20_000, row.sellers)
            )
            percentiles = np.percentile(
                sums[sample_idx].sum(axis=1) / counts[sample_idx].sum(axis=1),
                [1, 5, 95, 99],
            )
            assert (
                percentiles[0] - tol <= low <= percentiles[1] + tol
                and percentiles[2] - tol <= high <= percentiles[3] + tol
            )


def test_block_counts_sum_to_replicate_sample_size():
    block_counts = np.array(
        [
            resampling.sample_block_counts(20_000, 10, block, sellers=53, seed=-7)
            for block in range(6)
        ]
    )
    assert (block_counts.sum(axis=0) == 53).all()
    assert block_counts.mean(axis=1) == pytest.approx([10] * 5 + [3], rel=0.02)
    assert block_counts[2].var() == pytest.approx(10 * (1 - 10 / 53), rel=0.05)


def test_intervals_distinguish_single_seller_from_market_change_in_any_row_order(spark):
    pairs = [
        *(pair(1, seller, -0.1 * (seller % 2)) for seller in range(60)),
        *(pair(2, seller, 0) for seller in range(60)),
        *(pair(2, " " * (i % 2), -0.1) for i in range(60)),
        *(pair(3, seller, 0) for seller in range(40)),
    ]
    intervals, reordered_intervals = (
        sorted(resampling.price_move_intervals(df, block_sellers=7).collect())
        for df in (
            make_df(spark, PAIR_SCHEMA, pairs),
            make_df(spark, PAIR_SCHEMA, pairs[::-1]).repartition(5),
        )
    )
    assert intervals == reordered_intervals
    assert_matches_reference_bootstrap(intervals, pairs)
    market_wide, single_seller, unchanged = intervals
    assert (
        market_wide.link == pytest.approx(single_seller.link)
        and single_seller.sellers == 61
    )
    assert (
        market_wide.link_high < 0.97
        and single_seller.link_high == unchanged.link_low == unchanged.link_high == 1
    )


def test_interval_coverage_matches_confidence_level(spark):
    rng, pairs = np.random.default_rng(1), []
    for day_num, seller in np.ndindex(300, 60):
        pairs += [pair(day_num, seller, rng.normal(-0.02, 0.05))] * rng.integers(1, 4)
    intervals = resampling.price_move_intervals(
        make_df(spark, PAIR_SCHEMA, pairs), 0.9, 500, block_sellers=32
    ).collect()
    covered = [row.link_low <= math.exp(-0.02) <= row.link_high for row in intervals]
    assert np.mean(covered) == pytest.approx(0.9, abs=0.05)
