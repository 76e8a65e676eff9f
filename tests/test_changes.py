from collections import Counter

import pytest
from shelftide.operators import changes, history, scope
from shelftide.schema import HISTORY_COLUMNS
from shelftide.sources.folders import build_platform_allowlist
from tests import awkward
from tests.builders import day, make_df, make_listing
from tests.compare import assert_same_frames

# Each case is (previous fields, current fields, expected status, expected promo event).
CHANGE_CASES = [
    ({"price": 55}, {"price": 240, "sku_id": "large"}, "variant_switch", "none"),
    ({}, {"sku_id": "large"}, "unchanged", "none"),
    ({"sku_id": " "}, {"price": 90}, "price_drop", "none"),
    ({}, {"price": 100.5}, "price_rise", "none"),
    ({}, {"price": 100.4}, "unchanged", "none"),
    ({"price": 127.51}, {"price": 128.01}, "unchanged", "none"),
    ({"price": None}, {"price": 10}, "unchanged", "none"),
    ({"discount_pct": 0}, {"discount_pct": 10}, "promo_started", "started"),
    ({"discount_pct": 10}, {"discount_pct": 0}, "promo_ended", "ended"),
    ({"discount_pct": None}, {"discount_pct": 10}, "unchanged", "started"),
    ({"discount_pct": 10}, {"discount_pct": 10.5}, "unchanged", "none"),
    ({"discount_pct": 10}, {"discount_pct": 10.6}, "unchanged", "deepened"),
    ({"discount_pct": 10}, {"discount_pct": 9.4}, "unchanged", "shallower"),
]


def raw(spark, *rows):
    return make_df(spark, "snapshot_rows", list(rows))


def test_change_labels_at_thresholds(spark):
    rows = [
        make_listing(day_num, item, **case[day_num - 1])
        for item, case in enumerate(CHANGE_CASES)
        for day_num in (1, 2)
    ]
    labelled = changes.label(history.latest_history(raw(spark, *rows))).collect()
    labels = {int(row.item_id): (row.status, row.promo_event) for row in labelled}
    assert labels == {item: case[2:] for item, case in enumerate(CHANGE_CASES)}


def test_returning_listing_is_compared_with_its_last_observation(spark):
    df = raw(
        spark,
        make_listing(1, "a", 120),
        make_listing(2, "b"),
        make_listing(3, "b"),
        make_listing(4, "a", 90),
        make_listing(4, "b"),
    )
    (change,) = changes.latest_changes(df).collect()
    assert (change.item_id, change.status) == ("a", "price_drop")
    assert (change.prev_date, change.promo_change_pct) == (day(1), -25)


def test_failed_platform_collection_does_not_mark_listings_gone(spark):
    df = raw(
        spark,
        make_listing(1, "a"),
        make_listing(1, "b"),
        make_listing(1, "b", platform="mall"),
        make_listing(2, "a"),
    )
    (change,) = changes.latest_changes(df).collect()
    assert (change.platform, change.item_id, change.status) == ("shop", "b", "gone")
    assert [
        (r.platform, r.listings_held_out)
        for r in changes.lapsed_platforms(df).collect()
    ] == [("mall", 1)]


def test_history_keeps_latest_run_regardless_of_arrival_order(spark):
    df = raw(
        spark,
        make_listing(1, "a", 1, hour=17),
        make_listing(1, "a", 2, hour=17),
        make_listing(1, "a", 3, hour=8),
    )
    assert [row.promo_price for row in history.build_history(df).collect()] == [2]


def test_change_counts_are_computed_before_feed_limit(spark):
    rows = [make_listing(1, item) for item in range(9)] + [
        make_listing(2, item, 90 - item) for item in range(4)
    ]
    changes_df = changes.latest_changes(raw(spark, *rows))
    assert [
        row.item_id
        for row in changes.change_feed(changes_df, limit=3).orderBy("rank").collect()
    ] == ["3", "2", "1"]
    assert Counter(
        map(tuple, changes.change_counts(changes_df, limit=3).collect())
    ) == Counter([("price_drop", 4, 9, 3), ("gone", 5, 9, 3)])


@pytest.mark.parametrize("start", [1, 6, 9, 10])
def test_history_since_matches_filtered_full_history(spark, start):
    df = raw(spark, *awkward.snapshot_rows())
    full_df = history.build_history(df).select(*HISTORY_COLUMNS)
    partial_df = history.history_since(df, day(start)).select(*HISTORY_COLUMNS)
    assert_same_frames(partial_df, full_df.filter(full_df.date >= day(start)))


def test_allowlist_join_matches_literal_filter(spark):
    df = raw(spark, *awkward.snapshot_rows())
    allowlist = build_platform_allowlist(spark, [" SHOP", "ตลาด", "unseen"])
    join_filter = scope.is_allowed(allowlist, max_literals=1)
    literal_filter = scope.is_allowed(allowlist)
    assert_same_frames(df.filter(join_filter), df.filter(literal_filter))
    assert_same_frames(
        scope.delivery_counts(df, join_filter),
        scope.delivery_counts(df, literal_filter),
    )
