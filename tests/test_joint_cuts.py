import random
from functools import partial
from itertools import combinations

import pytest

from shelftide.operators.joint_cuts import find_joint_cut_groups
from shelftide.plans import trends
from tests.builders import day, make_df, make_listing, write_tables


def find_seller_groups(spark, cuts_by_seller, *limits):
    rows = [
        {"date": day(day_num), "platform": "shop", "seller_id": seller}
        for seller, cut_days in cuts_by_seller.items()
        for day_num in cut_days
    ]
    groups_df = find_joint_cut_groups(
        make_df(spark, "date date, platform string, seller_id string", rows), *limits
    )
    return sorted(
        map(tuple, groups_df.select("cut_dates", "sellers", "seller_id").collect())
    )


def format_dates(days):
    return ",".join(str(day(day_num)) for day_num in sorted(days))


def check_groups(spark, limits):
    rng, (min_sellers, min_days, overlap_pct), expected = random.Random(1), limits, []
    cuts_by_seller = {
        str(seller): set(rng.sample(range(1, 9), rng.randint(1, 6)))
        for seller in range(70)
    }
    for days in (
        set(days)
        for size in range(min_days, 9)
        for days in combinations(range(1, 9), size)
    ):
        members = [
            seller
            for seller, cut_days in cuts_by_seller.items()
            if days <= cut_days and 100 * len(days) >= overlap_pct * len(cut_days)
        ]
        if (
            len(members) >= min_sellers
            and set.intersection(*(cuts_by_seller[seller] for seller in members))
            == days
        ):
            expected += [
                (format_dates(days), len(members), seller) for seller in members
            ]
    assert find_seller_groups(spark, cuts_by_seller, *limits) == sorted(expected) != []


@pytest.mark.parametrize("limits", [(3, 3, 60), (4, 1, 0)], ids=str)
def test_groups_match_brute_force(spark, side_by_side, request, limits):
    side_by_side(request.node, partial(check_groups, spark))


def test_many_shared_days_yield_one_group_without_subsets(spark):
    days = range(1, 121, 2)
    assert find_seller_groups(spark, dict.fromkeys("abc", days)) == [
        (format_dates(days), 3, seller) for seller in "abc"
    ]


def test_joint_cut_group_excludes_seller_with_daily_price_cuts(spark, tmp_path):
    cuts_by_seller = {
        **dict.fromkeys(["a", "b", "c", " "], (2, 5, 7)),
        "always": range(2, 9),
        "large": (2, 5, 7),
    }
    rows = [
        make_listing(
            day_num,
            seller,
            100 - sum(cut_day <= day_num for cut_day in cut_days),
            seller_id=seller,
        )
        for seller, cut_days in cuts_by_seller.items()
        for day_num in range(1, 9)
    ]
    rows += [
        make_listing(day_num, item, seller_id="large")
        for item in range(10)
        for day_num in range(1, 9)
    ]
    groups_df = trends.joint_price_cuts(
        spark, write_tables(tmp_path, snapshot_rows=rows)
    )
    assert sorted(map(tuple, groups_df.collect())) == [
        ("shop", format_dates([2, 5, 7]), 3, 3, seller, 3) for seller in "abc"
    ]
