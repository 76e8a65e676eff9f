import pytest
from pyspark.sql.functions import spark_partition_id
from shelftide.operators import layout
from shelftide.operators.history import build_history, build_partitioned_history
from tests import awkward
from tests.builders import make_df, make_listing
from tests.compare import assert_same_frames


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    for name, value in {
        "MAX_TASK_ROWS": 100,
        "MIN_FILE_ROWS": 1,
        "HARMLESS_COPIES": 20,
    }.items():
        monkeypatch.setattr(layout, name, value)


def test_partitioned_history_matches_unpartitioned_history(spark):
    duplicate_rows = [make_listing(3, "hot", price) for price in range(50)]
    null_key_rows = [
        make_listing(day_num, "a", day_num) | {key: None}
        for key in ("date", "platform", "item_id")
        for day_num in (1, 2, 2)
    ]
    df = make_df(
        spark,
        "snapshot_rows",
        awkward.snapshot_rows(seed=5) + duplicate_rows + null_key_rows,
    )
    assert_same_frames(
        build_partitioned_history(df, layout.snapshot_sizes(df).collect()),
        build_history(df),
    )


def test_partition_size_is_bounded_with_skewed_platform_and_hot_key(spark):
    unique_rows = [make_listing(1 + i % 2, i) for i in range(1_000)] + [
        make_listing(1, "a", platform="mall")
    ]
    df = make_df(spark, "snapshot_rows", unique_rows + [make_listing(2, "hot")] * 500)
    sizes = layout.snapshot_sizes(df).collect()
    repartitioned_df = layout.repartition_balanced(
        layout.deduplicate_if_skewed(df, sizes), sizes, ["platform"]
    )
    partition_sizes = [
        count
        for _, count in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == len(unique_rows) + 1
        and max(partition_sizes) <= layout.MAX_TASK_ROWS
    )
