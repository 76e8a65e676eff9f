import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelftide.operators.history import build_history
from shelftide.operators.pages import page_log
from shelftide.plans import ingestion
from shelftide.schema import SNAPSHOT_COLUMNS
from shelftide.sources.folders import build_platform_allowlist, read_page_archive
from tests.builders import at, body, make_df, item, make_response, target, write_tables

# Synthetic response body for a blocked request.
BLOCKED_RESPONSE_BODY = '{"ret": ["RGV587_ERROR"]}'


@pytest.fixture
def lists(spark):
    return make_df(spark, "targets", [target(1, "green"), target(2, "black")]), make_df(
        spark, "brand_aliases", []
    )


def held(store, *columns, table="snapshots"):
    return sorted(map(tuple, store.read(table).select(*columns).collect()))


def test_keeps_record_from_latest_run_per_listing(spark, tmp_path):
    responses = [
        make_response(
            1,
            body(
                item("a", price="1"),
                item("b", price="1"),
                item("c", itemSoldCntShow="9"),
            ),
            collector=3,
        ),
        make_response(
            1,
            body(item("a", price="2"), item("b", price="2")),
            collector=1,
            fetched_at=at(1, 9),
        ),
        make_response(1, None, collector=2, http_status=None, fetched_at=at(1, 9)),
        make_response(
            1,
            body(item("b", price=None), item("d")),
            collector=2,
            fetched_at=at(1, 11),
            slug="black",
        ),
        make_response(1, body(item("a", name=None)), collector=4, fetched_at=at(1, 12)),
    ]
    data_dir = write_tables(
        tmp_path,
        fetch_responses=responses + responses[:2],
        targets=[target(1, "green"), target(2, "black")],
    )
    columns = [
        "position",
        "item_id",
        "collector_id",
        "promo_price",
        "query_bucket",
        "collected_at",
    ]
    snapshots_df = ingestion.collected_snapshots(spark, data_dir)
    assert snapshots_df.columns == [*SNAPSHOT_COLUMNS, "collector_id", "position"]
    assert sorted(map(tuple, snapshots_df.select(*columns).collect())) == [
        (1, "b", 2, None, "black|tea", at(1, 9)),
        (2, "d", 2, 80, "black|tea", at(1, 9)),
        (3, "c", 3, 80, "green|tea", at(1)),
        (4, "a", 1, 2, "green|tea", at(1, 9)),
    ]
