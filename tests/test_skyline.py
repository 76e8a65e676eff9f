import random
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftide.operators import skyline
from tests.builders import make_df, make_listing


def get_skyline_criteria(row):
    return -row["promo_price"], row["rating"] or 0, row["units_sold"] or 0


def dominates(point, other):
    return point != other and all(a >= b for a, b in zip(point, other))


def generate_offers():
    rng, rows = random.Random(6), []
    for item in range(900):
        subcategory = rng.choice(
            ["tied", "mixed", "trade-offs", "trade-offs", f"small {item % 40}"]
        )
        stars = rng.randint(0, 50)
        sales = rng.randint(0, 50)
        price = {"tied": 5, "trade-offs": 1 + stars + sales + rng.randint(0, 3)}.get(
            subcategory, rng.randint(1, 30)
        )
        if subcategory == "tied":
            stars, sales = rng.choice([(0, 1), (1, 0), (0, 0)])
        fields = {
            "rating": stars / 10 or rng.choice([None, 0.0, -0.0]),
            "units_sold": sales or None,
        }
        rows.append(
            make_listing(
                1 + item % 7 // 6,
                item,
                price,
                subcategory=subcategory,
                platform=rng.choice("pq"),
                **fields,
            )
        )
    return rows


def check_offers(spark, ranges):
    rows, expected = generate_offers(), []
    for row in rows:
        group_points = [
            get_skyline_criteria(other)
            for other in rows
            if all(other[column] == row[column] for column in skyline.SHELF_KEY)
        ]
        if not any(
            dominates(other, get_skyline_criteria(row)) for other in group_points
        ):
            expected.append(
                (row["item_id"], row["rating"], row["units_sold"], len(group_points))
            )
    dominant_fields = {"subcategory": "mixed", "rating": 5.0, "units_sold": 99}
    excluded_rows = [
        make_listing(1, "advert", 1, is_sponsored=True, **dominant_fields),
        make_listing(1, "free", 0, **dominant_fields),
    ]
    offers_df = make_df(
        spark,
        "snapshot_rows",
        [*rows, *excluded_rows, make_listing(1, "unshelved", subcategory=" ")],
    )
    actual_df = skyline.best_offers(offers_df.repartition(5), ranges).select(
        "item_id", "rating", "units_sold", "shelf_offers"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


@pytest.mark.parametrize("ranges", [None, 13])
def test_best_offers_match_brute_force(spark, side_by_side, request, ranges):
    side_by_side(request.node, partial(check_offers, spark))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*(st.integers(0, max_value) for max_value in (1, 4, 9, 9))),
        min_size=1,
    ),
    st.integers(1, 12),
)
def test_dominance_filter_preserves_pareto_frontier_across_batches(points, batch_size):
    points.sort(reverse=True)
    table = pa.table(
        list(zip(*points)), names=["shelf", "promo_price", "stars", "sales"]
    )
    actual = [
        tuple(row.values())
        for batch in skyline._filter_dominated_points(table.to_batches(batch_size))
        for row in batch.to_pylist()
    ]
    assert actual == [
        point
        for point in dict.fromkeys(points)
        if not any(other[0] == point[0] and dominates(other, point) for other in points)
    ]
