"""Test that jobs writing full rows minimise shuffles of their text columns."""

import random
from pathlib import Path

import pytest
from shelftide.operators import rollups
from shelftide.sources.folders import build_platform_allowlist
from tests.builders import at, make_df, make_listing
from tests.work import measured

DAYS, LISTINGS, URL_BYTES = 12, 40, 6_000
TEXT_BYTES = DAYS * LISTINGS * URL_BYTES

# Maximum number of times each query may shuffle the raw text columns.
SHUFFLES = {
    "history_backfill": 2,
    "recover_and_publish": 1,
    "collect_and_publish": 1,
    "publish_csv": 2,
    "report_export": 1,
    "report_meta": 1,
    "publish_tables": 1,
    "rebuild_and_refresh": 1,
    "history_build": 1,
    "snapshot_gate": 1,
    "snapshot_write": 1,
}


def generate_incompressible_text(seed, size):
    """Return random hex text that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(size // 2).hex()


def test_small_seller_rollup_does_not_shuffle_one_row_per_price(spark):
    rows = [make_listing(1, i, i, seller_name=f"Shop {i // 10}") for i in range(1_000)]
    observations_df = make_df(spark, "snapshot_rows", rows).selectExpr(
        "*", "1L AS units_sold_delta"
    )
    with measured(spark) as metrics:
        sellers = rollups.build_rollup(observations_df, "seller_name").collect()
    assert sorted(seller.median_promo_price for seller in sellers) == [
        min_price + 4.5 for min_price in range(0, 1_000, 10)
    ]
    assert metrics.shuffled < 3 * len(sellers)
