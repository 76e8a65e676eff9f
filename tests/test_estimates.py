"""Validate results that have no SQL equivalent against brute force, error bounds or held-out listings."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from shelftide.operators import competition, indexes, models
from shelftide.operators.brands import build_alias_table
from shelftide.operators.sellers import connected_components
from shelftide.operators.snapshots import (
    normalise_missing_values,
    listing_states,
    observations,
)
from shelftide.plans import market, sql, trends
from shelftide.plans.inputs import TRAINING_CUTOFF
from tests.builders import make_alias_rows, day, make_df, make_listing
from tests.compare import run_sql


def run_reference_sql(name, data_dir):
    return run_sql(sql.render_statement(name), data_dir).to_pylist()


def group_organic_rows(data_dir, *key):
    groups = defaultdict(list)
    for row in run_reference_sql("observed_rows", data_dir):
        if not row["is_sponsored"]:
            groups[tuple(row[column] for column in key)].append(row)
    return groups


def is_close_count(estimate, values):
    return abs(estimate - len(values)) <= max(2, 0.05 * len(values))


def test_market_daily_approx_is_within_error_bounds(spark, data_dir):
    groups = group_organic_rows(data_dir, "date", "platform")
    estimates = market.market_daily_approx(spark, data_dir).collect()
    assert {(row.date, row.platform): row.skus for row in estimates} == {
        key: len(rows) for key, rows in groups.items()
    }
    for estimate in estimates:
        rows = groups[estimate.date, estimate.platform]
        prices = [row["promo_price"] for row in rows if row["promo_price"] is not None]
        quartiles = [
            estimate.p25_promo_price,
            estimate.median_promo_price,
            estimate.p75_promo_price,
        ]
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                sum(price < value for price in prices)
                <= (quantile + 0.01) * len(prices) + 1
            )
            assert (
                sum(price <= value for price in prices)
                >= (quantile - 0.01) * len(prices) - 1
            )
        assert is_close_count(estimate.brands, {row["brand_name"] for row in rows})
        assert is_close_count(estimate.sellers, {row["seller_name"] for row in rows})


def test_listing_reach_approx_is_within_error_bounds(spark, data_dir):
    groups = {
        key: rows
        for key, rows in group_organic_rows(data_dir, "date", "subcategory").items()
        if key[1].strip()
    }
    estimates = market.listing_reach_approx(spark, data_dir).collect()
    assert {row[:2]: row.listings_today for row in estimates} == {
        key: len(rows) for key, rows in groups.items()
    }
    for estimate in estimates:
        window_dates = [estimate.date - timedelta(days=offset) for offset in range(30)]
        rows = [
            row
            for date in window_dates
            for row in groups.get((date, estimate.subcategory), [])
        ]
        assert is_close_count(
            estimate.listings_30d, {(row["platform"], row["item_id"]) for row in rows}
        )
        assert is_close_count(
            estimate.sellers_30d,
            {row["seller_name"] for row in rows if row["seller_name"].strip()},
        )


def test_price_index_matches_dense_least_squares(spark, data_dir):
    expected = {}
    for (platform,), rows in group_organic_rows(data_dir, "platform").items():
        rows = [
            row
            for row in rows
            if (row["promo_price"] or 0) > 0 and row["sku_id"].strip()
        ]
        dates, date_idx = np.unique([row["date"] for row in rows], return_inverse=True)
        products, product_idx = np.unique(
            [f"{row['item_id']}/{row['sku_id']}" for row in rows], return_inverse=True
        )
        design_matrix = np.hstack(
            [np.eye(len(dates))[date_idx, :-1], np.eye(len(products))[product_idx]]
        )
        effects = np.linalg.lstsq(
            design_matrix, np.log([row["promo_price"] for row in rows])
        )[0][: len(dates) - 1]
        for date, count, effect in zip(dates, np.bincount(date_idx), [*effects, 0]):
            expected[date, platform] = (
                count,
                pytest.approx(100 * math.exp(effect), rel=1e-9),
            )
    assert {
        row[:2]: row[2:]
        for row in trends.mix_adjusted_price_index(spark, data_dir).collect()
    } == expected


def test_price_index_is_null_for_dates_disconnected_from_base_date(spark):
    disconnected_rows = [make_listing(1, "a", 5), make_listing(2, "a", 9)]
    chained_rows = [
        make_listing(3, "b", 50),
        make_listing(4, "b", 100),
        make_listing(4, "c", 8),
        make_listing(6, "c", 10),
        make_listing(5, "d", 1),
    ]
    index_df = indexes.time_product_index(
        observations(make_df(spark, "snapshot_rows", disconnected_rows + chained_rows))
    )
    levels = [row.price_index for row in index_df.orderBy("date").collect()]
    assert levels == [None, None, pytest.approx(40), pytest.approx(80), None, 100]


def build_listing_states(spark, rows):
    return normalise_missing_values(
        listing_states(
            make_df(spark, "snapshot_rows", rows),
            ["promo_price", *models.PRICE_FEATURE_COLUMNS],
        )
    )


@pytest.mark.parametrize("established", [0, 1, 3])
def test_new_listing_subcategory_and_price_do_not_leak_into_training(
    spark, established
):
    training_rows = [
        make_listing(
            1, n, 10 + n, product_name=f"kind{n}" * n, subcategory=f"Shelf {n}"
        )
        for n in range(established)
    ]
    new_rows = [
        make_listing(5, f"new{n}", 10**n, product_name=None, subcategory="New")
        for n in range(2)
    ]
    other_rows = [
        make_listing(5, "moved", 7, product_name=None, subcategory="Elsewhere")
    ]

    (prediction,) = {
        row[-2:]
        for row in models.suggest_shelves(
            build_listing_states(spark, training_rows + new_rows + other_rows), day(5)
        ).collect()
    }
    (price,) = {
        row.expected_price
        for row in models.predict_prices(
            build_listing_states(spark, training_rows + new_rows), day(5)
        ).collect()
    }
    if established:
        assert (
            prediction[0].startswith("Shelf")
            and 0 < prediction[1] <= 1
            and 10 <= price <= 12
        )
    else:
        assert prediction == (None, None) and price is None


@pytest.mark.parametrize("shelves", [10, 1_000])
def test_classifier_is_accurate_with_few_and_many_classes(spark, shelves):
    rng = random.Random(shelves)

    def make_labelled_listing(day_num, i):
        label = i % shelves
        words = [f"kind{label}of{word}" for word in rng.sample(range(5), 3)] + [
            f"common{rng.randrange(30)}"
        ]
        return make_listing(
            day_num,
            f"{day_num}-{i}",
            product_name=" ".join(words),
            subcategory=f"Shelf {label}",
        )

    rows = [make_labelled_listing(1, i) for i in range(4 * shelves)] + [
        make_labelled_listing(5, i) for i in range(1_000)
    ]
    predictions = models.suggest_shelves(
        build_listing_states(spark, rows), day(5)
    ).collect()
    assert (
        statistics.mean(
            row.predicted_subcategory == row.subcategory for row in predictions
        )
        > 0.99
    )


def test_classifier_matches_hand_computed_naive_bayes(spark):
    training_examples = [("leaf cup", "Tea"), ("leaf", "Tea"), ("cup", "Ware")]
    rows = [
        make_listing(1, n, product_name=title, subcategory=label)
        for n, (title, label) in enumerate(training_examples)
    ]
    rows.append(make_listing(5, "new", product_name="cup"))
    (row,) = models.suggest_shelves(
        build_listing_states(spark, rows), day(5), smoothing=1
    ).collect()
    tea_score = 2 * (0.5**0.5 + 1) / (2**0.5 + 1 + 2)
    ware_score = (1 + 1) / (1 + 2)
    assert (row.predicted_subcategory, row.confidence) == (
        "Tea",
        pytest.approx(tea_score / (tea_score + ware_score)),
    )


def test_price_model_logs_non_convergence(spark, caplog):
    rows = [
        make_listing(1, n, 10 + n**2, product_name=f"kind{n % 7} size{n % 3}")
        for n in range(30)
    ]
    models.predict_prices(build_listing_states(spark, rows), day(5), max_steps=2)
    assert "did not converge in 2 steps" in caplog.text


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    groups = [range(0, 400), range(1000, 1500), range(2000, 2030), range(3000, 3002)]
    chain, star, ring, pair = groups
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], leaf) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
        tuple(pair),
    ]
    nodes_by_component = defaultdict(list)
    edges_df = make_df(spark, "a int, b int", [{"a": a, "b": b} for a, b in edges])
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == list(map(list, groups))


def run_product_matching(spark, rows):
    aliases = build_alias_table(
        make_df(
            spark,
            "brand_aliases",
            make_alias_rows(("leafy", "Leafy"), ("ลีฟฟี่", "Leafy")),
        )
    )
    return competition.match_products(
        normalise_missing_values(make_df(spark, "snapshot_rows", rows)), aliases
    ).collect()


def get_match_groups(matches):
    groups = defaultdict(set)
    for row in matches:
        groups[row.product_key].add(row.item_id)
    return {frozenset(group) for group in groups.values()}


def test_matches_title_variants_but_not_different_pack_sizes(spark):
    rng = random.Random(9)
    rows = []
    expected_groups = set()
    sizes = [
        ["500g", "500 G", "0.5 kg"],
        ["500ml", "0.5 l", "５００ｍｌ"],
        ["50g", "50 g", "50กรัม"],
    ]
    packs = [["", "", ""], ["x3", "pack of 3", "(3 pcs)"]]
    sellers = [("LEAFY", "Leafy"), ("", "[Sale] ลีฟฟี่ของแท้"), ("Leafy", "fragrant")]
    for words in (
        ["jasmine", "tea", "ชามะลิ"],
        ["smoked", "tea", "ชาดำ"],
        ["jasmine", "soap", "สบู่"],
    ):
        for size in sizes:
            for pack in packs:
                offers = []
                for n, (brand, prefix) in enumerate(sellers):
                    title = " ".join(
                        [prefix, *rng.sample(words, k=3), size[n], pack[n]]
                    )
                    fields = {
                        "product_name": title,
                        "brand_raw": brand,
                        "platform": f"p{n}",
                        "subcategory": words[2],
                    }
                    offers.append(make_listing(1, len(rows) + n, 10 + n, **fields))
                other_brand_offer = {
                    **offers[2],
                    "item_id": f"rival{len(rows)}",
                    "brand_raw": "Other",
                }
                rows += [*offers, other_brand_offer]
                expected_groups |= {
                    frozenset(offer["item_id"] for offer in offers),
                    frozenset([other_brand_offer["item_id"]]),
                }

    matches = run_product_matching(spark, rows)
    assert get_match_groups(matches) == expected_groups
    assert {
        (row.platforms, row.lowest_price, row.price_ratio)
        for row in matches
        if row.listings == 3
    } == {(3, 10, ratio) for ratio in (1, 1.1, 1.2)}


# Synthetic titles. Each inner list is one product and pack size; most have hard negatives in adjacent lists.
PRODUCTS = {
    "Supplements": [
        [
            "Fish Oil 1000mg 30 capsules",
            "fish oil 1 g (30 Caps) premium",
            "Fish Oil 30 เม็ด 1,000 mg",
        ],
        ["Fish Oil 1000mg 300 capsules", "Oil, Fish: 300 softgels 1000mg"],
        ["Fish Oil 1000mg capsules"],
        ["Fish Oil 1000mg 30 capsules x2", "Fish Oil 1000mg 30capsx2"],
        ["Omega 3 500mg", "Omega-3 500 mg SALE"],
        ["Omega 3 6 500mg"],
        ["Collagen 5000mg 100g"],
        ["Collagen 5000mg 200g", "Collagen 200g 5000mg"],
    ],
    "Tea": [
        [
            "Green Tea Powder 100g",
            "Premium Green Tea Powder 0.1kg",
            "Green Tea Powdr 100g",
        ],
        ["Green Tea Powder Decaf 100g", "Leafy decaf green tea powder 100 g"],
        ["ชาเขียว มัทฉะ 50g", "ชาเขียวมัทฉะ 50g", "มัทฉะ ชาเขียวพร้อมส่ง 50 กรัม"],
        ["ชาเขียว 50g"],
        ["Black Tea 20 sachets"],
        ["Black Tea 25 sachets"],
    ],
    "Bath": [
        ["Green Tea Powder Soap 100g", "Green Tea Powder Soap premium 100g"],
        ["Soap 2.5 in 1"],
        ["Soap 5.2 in 1"],
    ],
}


def test_matching_precision_and_recall_with_hard_negatives(spark):
    expected_groups = [
        set(titles) for products in PRODUCTS.values() for titles in products
    ]
    rows = [
        make_listing(1, title, product_name=title, subcategory=subcategory)
        for subcategory, products in PRODUCTS.items()
        for titles in products
        for title in titles
    ]

    def to_pairs(groups):
        return {pair for group in groups for pair in combinations(sorted(group), 2)}

    matched_pairs = to_pairs(
        get_match_groups(
            competition.match_products(
                normalise_missing_values(make_df(spark, "snapshot_rows", rows))
            ).collect()
        )
    )
    assert matched_pairs <= to_pairs(expected_groups)
    assert all(
        "Powdr" in " ".join(pair) for pair in to_pairs(expected_groups) - matched_pairs
    ) and len(matched_pairs) >= 0.85 * len(to_pairs(expected_groups))


def test_similar_products_stay_unmatched_regardless_of_other_subcategories(spark):
    titles = [
        "Matcha Powder 100g",
        "Matcha Powder Decaf 100g",
        "ยาดม 5g",
        "ยามด 5g",
        "Hot Chocolate 100g",
    ]
    titles += [
        "Chocolate 100g",
        "Zinc 30 capsules",
        "Zinc 30 sachets",
        "Zinc 30 tablets",
        "Top Coat",
        "Coat",
    ]
    rows = [make_listing(1, title, product_name=title) for title in titles]
    rows += [
        make_listing(
            1, subcategory, product_name=f"Decaf {subcategory}", subcategory=subcategory
        )
        for subcategory in ("Coffee", "Cola")
    ]
    rows.append(
        make_listing(
            1, "advertised", product_name='[HOT] Chocolate 100g hot sale "top pick"'
        )
    )
    assert [
        group
        for group in get_match_groups(run_product_matching(spark, rows))
        if len(group) > 1
    ] == [{"Chocolate 100g", "advertised"}]


def test_matching_is_not_transitive_and_blank_titles_stay_unmatched(spark):
    titles = {
        "a": "green tea",
        "b": "green tea cup",
        "c": "green tea cup holder",
        "d": None,
        "e": "500g",
        "f": "500g",
    }
    groups = get_match_groups(
        run_product_matching(
            spark,
            [
                make_listing(1, item_id, product_name=title)
                for item_id, title in titles.items()
            ],
        )
    )
    assert not any({"a", "c"} <= group for group in groups)
    assert {frozenset(item_id) for item_id in "def"} <= groups
