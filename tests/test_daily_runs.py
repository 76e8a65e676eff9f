import pytest
from shelftide.errors import NoDataError
from shelftide.plans import dashboard
from shelftide.sources.store import Store
from tests.builders import (
    make_alias_rows,
    body,
    day,
    make_listing,
    page,
    target,
    write_tables,
)

ROLLUPS = ["brand_daily", "seller_daily", "subcategory_daily"]


def collect_totals(df):
    return {(row.output, row.date): row[2:] for row in df.collect()}


def test_recovers_day_with_schema_drift_and_updates_later_days(spark, tmp_path):
    drifted_item = {"itemId": "a", "cardTitle": "Leafy tea", "priceInfo": {"now": 70}}
    tables = {
        "snapshot_rows": [make_listing(1, "a"), make_listing(3, "a")],
        "payload_files": [
            page(2, "green", 1, drifted_item),
            page(3, "green", 1, {"itemId": "nameless"}),
        ],
        "targets": [target(1, "green")],
        "brand_aliases": make_alias_rows(("leafy", "Leafy Co")),
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    root = str(tmp_path / "store")
    with pytest.raises(NoDataError):
        dashboard.recover_and_publish(spark, data_dir, root, day=day(9))
    assert list(Store(spark, root)) == []

    initial_totals = collect_totals(
        dashboard.recover_and_publish(spark, data_dir, root)
    )
    store = Store(spark, root)
    assert [
        initial_totals["products_master", day(day_num)] for day_num in (1, 2, 3)
    ] == [(1, 100, 0), (1, 70, 0), (1, 100, 0)]
    assert [
        (row.status, row.prev_promo) for row in store.read("price_changes").collect()
    ] == [("price_rise", 70)]
    assert [row.brand_name for row in store.read("snapshots").collect()] == ["Leafy Co"]
    assert [row.date for row in store.read("refused_snapshots").collect()] == [day(3)]

    tables["snapshot_rows"].append(make_listing(1, "a", hour=7))
    assert (
        collect_totals(
            dashboard.recover_and_publish(
                spark, write_tables(tmp_path / "later", **tables), root
            )
        )
        == initial_totals
    )
    location_pairs = zip(
        store.locations("imported_rows"), Store(spark, root).locations("imported_rows")
    )
    assert [before == after for before, after in location_pairs] == [False, True]
