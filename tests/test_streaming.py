"""Final streaming results must match the batch query regardless of arrival order, restarts and replays."""

import random
from contextlib import contextmanager
from datetime import date

import pytest

from shelftide.jobs import logs
from shelftide.plans import sql
from shelftide.sources.store import Store
from shelftide.sources.tables import read_table, stream_table
from shelftide.streaming import collection
from tests.builders import make_df, item, write_landing_file, page, target

ALLOW_LIST = ["dashboard_platforms"]
READERS = {"listing_states": logs.listing_states, "live_snapshots": logs.live_snapshots}


class FailAfterCommit(Store):
    """Store that fails after committing a micro-batch but before Spark checkpoints it, forcing a replay."""

    @contextmanager
    def commit(self):
        with super().commit() as txn:
            yield txn
        raise OSError("stopped")


def test_late_pages_can_retract_and_restore_valid_snapshot(spark, store, tmp_path):
    lookup_dfs = make_df(spark, "targets", [target(1, "green")]), make_df(
        spark, "brand_aliases", []
    )

    def ingest_and_count_listings(*pages):
        write_landing_file(tmp_path / "landing", "payload_files", list(pages))
        stream_df = stream_table(spark, str(tmp_path / "landing"), "payload_files")
        collection.stream_page_snapshots(
            stream_df, *lookup_dfs, store
        ).awaitTermination()
        return logs.live_snapshots(store).count()

    assert (
        ingest_and_count_listings(page(1, "green", 1, item("a")), page(1, "unknown", 1))
        == 1
    )
    assert (
        ingest_and_count_listings(
            page(1, "green", 2, item("b", name=None), item("c", name=None))
        )
        == 0
    )
    assert [row.failed_field for row in store.read("live_verdicts").collect()] == [
        "product_name"
    ]
    assert [row.status for row in store.read("skipped_pages").collect()] == [
        "no_target"
    ]
    assert ingest_and_count_listings(page(1, "green", 3, item("d"))) == 4
