import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise, product

import pytest

from shelftide.operators import timelines
from tests.builders import day, make_df, make_listing


def series(df, *columns):
    series_by_item = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.date):
        series_by_item[row.item_id].append(
            tuple(row[name] for name in columns) if columns[1:] else row[columns[0]]
        )
    return series_by_item


def make_observations_df(spark, column, series_by_item):
    rows = [
        make_listing(day_num, item, **{column: value})
        for item, values in series_by_item.items()
        for day_num, value in enumerate(values, 1)
    ]
    return make_df(spark, "snapshot_rows", rows)


def brute_force_regular_prices(prices, change_cost):
    def score_levels(levels):
        mismatches = sum(
            abs(price - level) >= 0.5 for price, level in zip(prices, levels)
        )
        return (
            -mismatches
            - Fraction(str(change_cost)) * sum(a != b for a, b in pairwise(levels)),
            levels,
        )

    return list(max(product(set(prices), repeat=len(prices)), key=score_levels))


@pytest.mark.parametrize("change_cost", [2, 1, 0.4, 0])
def test_regular_prices_match_brute_force(spark, change_cost):
    rng, prices = random.Random(3), {}
    for item in map(str, range(60)):
        levels = rng.sample([80.0, 99.6, 100.0, 100.4, 100.5], rng.choice([2, 3]))
        runs = [
            level
            for level in rng.choices(levels, k=rng.randint(1, 6))
            for _ in range(rng.randint(1, 4))
        ]
        prices[item] = runs[: 10 if len(levels) == 2 else 7]
    actual = series(
        timelines.estimate_regular_prices(
            make_observations_df(spark, "price", prices), change_cost
        ),
        "regular_price",
    )
    assert actual == {
        item: brute_force_regular_prices(item_prices, change_cost)
        for item, item_prices in prices.items()
    }


def test_temporary_price_drop_is_discount_and_sustained_drop_is_regular_price(spark):
    prices = [100] * 5 + [80] * 3 + [100] * 5 + [50] * 5
    edge_case_rows = [make_listing(30, "a", 70, sku_id="large", retail_price=None)]
    edge_case_rows += [make_listing(31, "a", 0), make_listing(32, "a", sku_id=" ")]
    df = make_observations_df(spark, "price", {"a": prices}).union(
        make_df(spark, "snapshot_rows", edge_case_rows)
    )
    actual = series(
        timelines.estimate_regular_prices(df),
        "regular_price",
        "real_discount_pct",
        "list_markup_pct",
    )
    baseline = [(100, 0, 100)] * 5
    assert actual["a"] == baseline + [(100, 20, 100)] * 3 + baseline + [
        (50, 0, 300)
    ] * 5 + [(70, 0, None)]


def brute_force_isotonic_fit(readings):
    """Return the least-squares isotonic fit by trying every segmentation, with each segment set to its mean."""
    fits = []
    for splits in product([False, True], repeat=len(readings) - 1):
        bounds = [
            0,
            *(i for i, is_split in enumerate(splits, 1) if is_split),
            len(readings),
        ]
        fits.append(
            [
                sum(readings[a:b]) / (b - a)
                for a, b in pairwise(bounds)
                for _ in range(a, b)
            ]
        )
    monotonic_fits = [fit for fit in fits if fit == sorted(fit)]
    return min(
        monotonic_fits, key=lambda fit: sum((a - b) ** 2 for a, b in zip(fit, readings))
    )


def test_daily_sales_match_brute_force_isotonic_fit(spark):
    rng = random.Random(4)
    counters = {
        str(item): [rng.randint(20, 39) for _ in range(rng.randint(2, 9))]
        for item in range(80)
    }
    actual = series(
        timelines.estimate_daily_sales(
            make_observations_df(spark, "units_sold", counters)
        ),
        "units",
    )
    assert actual == {
        item: pytest.approx(
            [b - a for a, b in pairwise(brute_force_isotonic_fit(readings))]
        )
        for item, readings in counters.items()
    }


def test_daily_sales_handle_gaps_resets_and_single_readings(spark):
    counters = {
        "gap": [10, None, -1, 16],
        "reset": [100, 104, None, 3, 5],
        "just half": [10, 5],
        "only resets": [100, 10, 0],
        "large": [2**62, 2**62 + 3],
        "lone": [None, 7],
    }
    assert series(
        timelines.estimate_daily_sales(
            make_observations_df(spark, "units_sold", counters)
        ),
        "date",
        "basis",
        "units",
    ) == {
        "gap": [(day(day_num), "counter", 2) for day_num in (2, 3, 4)],
        "reset": [
            (day(2), "counter", 4),
            (day(3), "reset", 3),
            (day(4), "reset", 3),
            (day(5), "counter", 2),
        ],
        "just half": [(day(2), "counter", 0)],
        "only resets": [(day(2), "reset", None), (day(3), "reset", None)],
        "large": [(day(2), "counter", 3)],
    }


def test_recovers_true_sales_where_clipped_deltas_overcount(spark):
    rng = random.Random(5)
    counters = {}
    true_total = 0
    for item in map(str, range(100)):
        true_counts = list(
            accumulate([rng.randint(0, 10) for _ in range(59)], initial=5_000)
        )
        true_total, reset_index = true_total + true_counts[-1] - true_counts[
            0
        ], rng.randrange(20, 40)
        counts_with_reset = [
            count - 4_500 * (i >= reset_index) for i, count in enumerate(true_counts)
        ]
        noisy_counts = [
            rng.choices([count, count - 40, None], [7, 1, 2])[0]
            for count in counts_with_reset[1:-1]
        ]
        counters[item] = [counts_with_reset[0], *noisy_counts, counts_with_reset[-1]]
    estimated_total = sum(
        map(
            sum,
            series(
                timelines.estimate_daily_sales(
                    make_observations_df(spark, "units_sold", counters)
                ),
                "units",
            ).values(),
        )
    )
    clipped_total = sum(
        max(b - a, 0)
        for readings in counters.values()
        for a, b in pairwise(filter(None, readings))
    )
    # A dip right after a counter reset looks like a lower baseline, so the estimate is still a few percent too high.
    assert (
        estimated_total == pytest.approx(true_total, rel=0.05)
        and clipped_total > 1.3 * true_total
    )
