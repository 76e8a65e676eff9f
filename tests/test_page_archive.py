"""Test page archive I/O and snapshot consistency when archived pages are overwritten."""

import gzip

import pytest

from shelftide.jobs import logs, pages
from shelftide.operators.sightings import LISTING_COLUMNS
from shelftide.sources.folders import read_page_archive, write_page_archive
from shelftide.sources.store import Store
from shelftide.streaming import collection
from tests.builders import at, body, day, make_df, item, page, target
from tests.work import measured


@pytest.fixture
def lists(spark):
    return make_df(spark, "targets", [target(1, "green"), target(2, "black")]), make_df(
        spark, "brand_aliases", []
    )


def collect_offers(store):
    snapshots_df = logs.live_snapshots(Store(store.spark, store.root))
    return {
        row.item_id: (row.promo_price, row.query_bucket)
        for row in snapshots_df.collect()
    }


def test_stream_ingests_each_file_once_and_reprocesses_overwrites(
    spark, store, lists, tmp_path
):
    def ingest_and_get_prices(contents):
        for name, content in contents.items():
            (tmp_path / "pages" / name).write_bytes(content)
        collection.stream_archive_snapshots(
            str(tmp_path / "pages"), *lists, store
        ).awaitTermination()
        return {item_id: price for item_id, (price, _) in collect_offers(store).items()}

    def gzip_page(*items):
        return gzip.compress(body(*items).encode())

    (tmp_path / "pages").mkdir()
    first_file, second_file = (
        page(1, "green", page_num)["file_name"] for page_num in (1, 2)
    )
    # The last two files are deliberately corrupt.
    invalid_files = {
        ".x": gzip_page(),
        "_x": gzip_page(),
        "cut": gzip_page()[:-5],
        second_file: b"",
    }
    assert ingest_and_get_prices(
        {first_file: gzip_page(item(1, price="10"), item(2)), **invalid_files}
    ) == {"1": 10, "2": 80}
    assert sorted(row.file_name for row in store.read("skipped_pages").collect()) == [
        ".x",
        "_x",
        "cut",
    ]
    updated_prices = ingest_and_get_prices(
        {
            first_file: gzip_page(item(3), item(1, price="99")),
            second_file: gzip_page(item(4)),
        }
    )
    assert updated_prices == ingest_and_get_prices({}) == {"1": 99, "3": 80, "4": 80}
    assert (store.commits, store.read("landed_pages").count()) == (2, 7)


def test_file_names_round_trip_without_path_traversal(spark, tmp_path):
    flat_file_name = page(1, "green", 1)["file_name"]
    names = [
        flat_file_name,
        "",
        ".",
        "..",
        "../up",
        "/root",
        "a%2Fb",
        "%/%",
        "_unfinished",
        str(day(1)),
    ]
    names.append(f"{day(2)}-{'ชา%' * 70}")
    (archive := tmp_path / "archive").mkdir()
    (archive / flat_file_name).write_bytes(b"an earlier copy")
    bodies = {name: f"page {name}" for name in names} | {
        "unreadable": None,
        "blank": "",
    }
    rows = [{"file_name": name, "body": text} for name, text in bodies.items()]
    write_page_archive(make_df(spark, "payload_files", rows), str(archive))
    actual = (
        read_page_archive(spark, str(archive)).select("file_name", "body").collect()
    )
    assert sorted(map(tuple, actual)) == sorted(bodies.items())
    assert [path.name for path in tmp_path.iterdir()] == ["archive"]


def test_single_day_read_prunes_other_days_before_shuffle(spark, tmp_path):
    for day_num in range(1, 11):
        (tmp_path / str(day(day_num))).mkdir()
        for page_num in range(20):
            (
                tmp_path
                / (str(day(day_num)) if page_num % 2 else "")
                / page(day_num, "green", page_num)["file_name"]
            ).touch()
    with measured(spark) as metrics:
        assert len(read_page_archive(spark, str(tmp_path), day(3)).collect()) == 20
    assert metrics.shuffled < 50
