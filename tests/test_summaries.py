import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from shelftide.operators import quality, rollups, serving
from shelftide.operators.history import build_history
from shelftide.operators.ranking import add_running_total, add_row_numbers
from shelftide.operators.summaries import Quantile, summarise
from shelftide.session import materialize_small_table
from tests.builders import day, make_df, make_listing
from tests.compare import assert_same_frames


def make_history_df(spark, rows):
    return build_history(make_df(spark, "snapshot_rows", rows))


def exact_quantile(values, fraction):
    sorted_values = sorted(
        Fraction(str(value)) for value in values if value is not None
    )
    if not sorted_values:
        return None
    position = Fraction(str(fraction)) * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return float(round(lower + (upper - lower) * (position % 1), 2))


def test_quantiles_sums_and_distinct_counts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        {
            "key": rng.choice([0, rng.randrange(400)]),
            "price": rng.choice(
                [None, rng.randrange(-50, 300) / 100, rng.randrange(10**7) / 1000]
            ),
            "name": rng.choice(["", "a", "A", None, str(rng.randrange(50))]),
        }
        for _ in range(3000)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)

    fractions = [0, 0.02, 0.25, 0.5, 0.98, 1]
    quantiles = {
        f"q{i}": Quantile("price", fraction) for i, fraction in enumerate(fractions)
    }
    df = make_df(spark, "key int, price double, name string", rows).repartition(5)
    summary_df = summarise(
        df, ["key"], quantiles, {"keys": col("key")}, {"names": "name"}
    )
    assert {row.key: tuple(row[1:]) for row in summary_df.collect()} == {
        key: (
            len(group),
            key * len(group),
            *[
                exact_quantile([row["price"] for row in group], fraction)
                for fraction in fractions
            ],
            len({row["name"] for row in group} - {None}),
        )
        for key, group in groups.items()
    }


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 3 > 0, 7, id % 20) AS shelf", "hash(id) % 9 AS score"
    )
    order_by = ["shelf", desc("score"), "id"]
    groups = {"overall": [], "on_shelf": ["shelf"]}
    expected_df = df.withColumns(
        {
            name: row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("long")
            for name, keys in groups.items()
        }
    )
    assert_same_frames(add_row_numbers(df, order_by, groups), expected_df)


@pytest.mark.parametrize("group", [[], ["shelf"]])
def test_running_total_range_partitions_large_groups(spark, many_partitions, group):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 > 0, 7, id % 20) AS shelf", "nullif(id, 4) AS price", "id % 5 AS n"
    )
    range_partitioned_df = add_running_total(df, group, "price", "n", max_rows=100)
    assert_same_frames(range_partitioned_df, add_running_total(df, group, "price", "n"))
    partition_counts = (
        range_partitioned_df.groupBy(spark_partition_id())
        .agg(F.count("up_to"))
        .collect()
    )
    assert max(count for _, count in partition_counts) < df.filter("shelf = 7").count()


def test_materializes_table_only_within_row_limit(spark):
    df = spark.range(10)
    for max_rows in (9, 10):
        assert materialize_small_table(df, max_rows).isLocal() == (max_rows == 10)
        assert_same_frames(materialize_small_table(df, max_rows), df)


def test_totals_include_blank_brands_and_exclude_sponsored_listings(spark):
    rows = [make_listing(1, item) for item in range(3)] + [
        make_listing(1, 3, brand_name=""),
        make_listing(1, 4, is_sponsored=True),
    ]
    history_df = make_history_df(spark, rows)
    (brand,) = rollups.build_rollup(history_df, "brand_name").collect()
    assert (brand.sku_count, brand.share_of_shelf_pct, brand.avg_rating) == (
        3,
        75.0,
        None,
    )
    assert rollups.market_daily(history_df).first().brands == 2


def test_counter_reset_yields_negative_delta_and_zero_revenue(spark):
    rows = [
        make_listing(day_num, "a", units_sold=sold, is_sponsored=day_num == 1)
        for day_num, sold in enumerate([100, 40, 43], start=1)
    ]
    daily_rows = rollups.build_rollup(
        make_history_df(spark, rows), "seller_name"
    ).collect()
    metrics_by_date = {
        row.date: (row.units_sold_delta, row.revenue_proxy) for row in daily_rows
    }
    assert metrics_by_date == {day(2): (-60, 0), day(3): (3, 300)}


def test_aggregates_round_once_and_preserve_large_prices(spark):
    prices = {
        "fine": [1.0050004],
        "tie": [1.0050004, 1.0049996],
        "large": [1e13 + 0.25],
        "huge": [1e30, 2.0],
    }
    rows = [
        make_listing(
            day_num,
            f"{brand}{n}",
            price,
            brand_name=brand,
            rating=price,
            units_sold=day_num,
        )
        for brand, brand_prices in prices.items()
        for n, price in enumerate(brand_prices)
        for day_num in (1, 2)
    ]
    daily_df = rollups.build_rollup(make_history_df(spark, rows), "brand_name").filter(
        col("date") == day(2)
    )
    metrics_df = daily_df.select(
        "brand_name",
        "median_promo_price",
        "min_promo_price",
        "avg_rating",
        "revenue_proxy",
    )
    assert {row.brand_name: row[1:] for row in metrics_df.collect()} == {
        "fine": (1.01, 1.01, 1.01, 1.01),
        "tie": (1.0, 1.0, 1.0, 2.01),
        "large": (1e13 + 0.25,) * 4,
        "huge": (5e29, 2.0, 5e29, 1e30),
    }


def test_histogram_of_equal_prices_is_one_unit_wide(spark):
    bins = (
        serving.price_histogram(
            make_history_df(spark, [make_listing(1, item) for item in range(5)])
        )
        .orderBy("bin")
        .collect()
    )
    assert [row.listings for row in bins] == [0] * 6 + [5] + [0] * 5


def test_histogram_bins_include_their_lower_edge(spark):
    history_df = make_history_df(
        spark, [make_listing(1, step, round(0.1 + step / 10, 1)) for step in range(13)]
    )
    bins = serving.price_histogram(history_df, span=(0, 1)).orderBy("bin").collect()
    assert [row.listings for row in bins] == [1] * 11 + [2]


@pytest.mark.parametrize(("priced", "failed_field"), [(5, None), (4, "promo_price")])
def test_quality_gate_requires_at_least_50_pct_completeness(
    spark, priced, failed_field
):
    df = make_df(
        spark,
        "snapshot_rows",
        [make_listing(1, item, 10 if item < priced else None) for item in range(10)],
    )
    assert (
        quality.apply_quality_gate(quality.profile_snapshots(df)).first().failed_field
        == failed_field
    )


def test_search_matches_literal_text_and_applies_sort_order(spark):
    titles = ["100% Tea", "100 g tea", "Also 100% TEA", "100% tea, other brand"]
    brands = ["Leafy", "Leafy", "Leafy", "Other"]
    rows = [
        make_listing(1, n, product_name=titles[n], brand_name=brands[n], review_count=n)
        for n in range(4)
    ]
    latest_df = make_history_df(spark, rows)
    result_df = serving.search_listings(
        latest_df, "\t0% t ", "Leafy", sort_by="review_count", descending=True
    )
    assert {row.rank: row.item_id for row in result_df.collect()} == {1: "2", 2: "0"}
