"""Test that full rows are shuffled compactly and losslessly, even when no listing repeats within a task."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from shelftide.operators import layout
from shelftide.sources.folders import build_platform_allowlist
from tests.builders import make_df, make_listing
from tests.compare import assert_same_frames

ROW_COUNT = 3_000
TEXT_COLUMNS = "sku_id product_name brand_raw seller_id category currency units_sold_raw location url".split()

# Shuffle budget for each query, in bytes per `short_texts` row. Each row has about 45 incompressible bytes.
ROW_BYTES = {
    "publish_csv": 220,
    "report_export": 105,
    "report_meta": 105,
    "publish_tables": 95,
    "rebuild_and_refresh": 95,
    "history_build": 95,
}

# Per-row shuffle budget for a table large enough to be shuffled in columnar blocks.
BLOCKED_ROW_BYTES = {
    "publish_csv": 175,
    "report_export": 60,
    "report_meta": 60,
    "publish_tables": 55,
    "rebuild_and_refresh": 55,
    "history_build": 55,
}


def test_repartition_preserves_arbitrary_text(spark):
    # Synthetic edge cases for concatenating and splitting strings. The unioned rows deliberately contain invalid UTF-8.
    edge_cases = [None, "", " ", "\x1f", "a\x1fb", "\x00", "ชา 🍵", "\n"]
    pairs = [(title, url) for title in edge_cases for url in edge_cases]
    defaults = dict.fromkeys(TEXT_COLUMNS, "x")
    listings = [
        make_listing(1, i, **defaults | {"product_name": title, "url": url})
        for i, (title, url) in enumerate(pairs)
    ]
    listings = make_df(spark, "snapshot_rows", listings)
    listings = listings.union(
        listings.withColumn("location", expr("string(X'61E0B8')"))
    )
    repartitioned_df = layout.repartition_balanced(
        listings, layout.snapshot_sizes(listings).collect(), ["platform"]
    ).drop(layout.PARTITION_ID_COLUMN)
    hex_columns = {name: F.hex(name) for name in TEXT_COLUMNS}
    assert repartitioned_df.dtypes == listings.dtypes
    assert_same_frames(
        repartitioned_df.withColumns(hex_columns), listings.withColumns(hex_columns)
    )
