"""Test that shuffling a large table in columnar blocks preserves its data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from shelftide.operators import blocks, layout
from shelftide.operators.history import build_history, build_partitioned_history
from tests import awkward
from tests.builders import make_df, make_listing
from tests.compare import assert_same_frames


@pytest.fixture(autouse=True)
def large_market(monkeypatch):
    monkeypatch.setattr(layout, "MIN_BLOCKED_ROWS", 0)


@pytest.mark.parametrize("gathered_bytes", [1, blocks.GATHERED_BYTES])
def test_repartition_by_id_preserves_rows_and_assigns_target_partition(
    spark, monkeypatch, gathered_bytes
):
    monkeypatch.setattr(blocks, "GATHERED_BYTES", gathered_bytes)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 7)
    # Synthetic values; the first text is deliberately invalid UTF-8. The duplicate rows produce identical blocks.
    ids_df = spark.range(200, numPartitions=3).selectExpr("IF(id < 100, id, 0) AS id")
    input_df = ids_df.selectExpr(
        "array(string(X'61E0B8'), NULL, '', 'ชา 🍵', char(0))[id % 5] AS text",
        "array(double('nan'), NULL, double('-inf'), 0.1D)[id % 4] AS number",
        "array(array('a', NULL), array(), NULL)[id % 3] AS list",
        "named_struct('file', string(id), 'line', id) AS place",
        "date_add(date'0001-01-01', int(id * 30000)) AS day",
        "timestamp_ntz'2025-03-30 02:30:00.000001' AS moment",
        "int(id % 3) AS part",
    )
    repartitioned_df = blocks.repartition_by_id(input_df, 4, "part")
    assert repartitioned_df.dtypes == input_df.dtypes
    assert repartitioned_df.filter(spark_partition_id() != col("part")).isEmpty()
    row_hex = F.hex(struct("*").cast("string")).alias("row")
    assert sorted(repartitioned_df.select(row_hex).collect()) == sorted(
        input_df.select(row_hex).collect()
    )
    assert blocks.repartition_by_id(
        input_df.filter("place.line < 0"), 4, "part"
    ).isEmpty()


def test_block_shuffled_history_matches_unpartitioned_history(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_TASK_ROWS", 100)
    null_key_rows = [
        make_listing(day, "a", day) | {key: None}
        for key in ("date", "platform", "item_id")
        for day in (1, 2, 2)
    ]
    snapshots_df = make_df(
        spark, "snapshot_rows", awkward.snapshot_rows(seed=5) + null_key_rows
    )
    assert_same_frames(
        build_partitioned_history(
            snapshots_df, layout.snapshot_sizes(snapshots_df).collect()
        ),
        build_history(snapshots_df),
    )
