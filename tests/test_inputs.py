import csv
import gzip
from types import SimpleNamespace

import pytest

from shelftide.plans import ingestion, snapshots
from shelftide.session import get_shared_dir
from tests import awkward
from tests.compare import assert_same_frames


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    """Write the edge-case pages, snapshot files and lookup tables as raw files and return their directory."""
    root = tmp_path_factory.mktemp("raw")
    tables = awkward.tables()
    contents = {
        f"snapshot_files/{file['path']}": file["content"]
        for file in tables["snapshot_files"]
    }
    for page in tables["payload_files"]:
        payload = (
            b"not gzip"
            if page["body"] is None
            else gzip.compress(page["body"].encode())
        )
        contents[f"payload_files/{page['file_name']}"] = payload
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)

    for name in ("targets", "brand_aliases"):
        with open(root / f"{name}.csv", "w", encoding="utf-8-sig", newline="") as file:
            writer = csv.DictWriter(
                file, sorted({column for row in tables[name] for column in row})
            )
            writer.writeheader()
            writer.writerows(tables[name])
    return str(root)


@pytest.mark.parametrize(
    "query",
    [ingestion.page_log, ingestion.normalize_listings],
    ids=lambda query: query.__name__,
)
def test_raw_file_and_table_inputs_give_same_results(
    spark, raw_dir, awkward_dir, query
):
    assert_same_frames(query(spark, raw_dir), query(spark, awkward_dir))


def test_snapshot_audit_matches_for_directory_and_table_inputs(
    spark, raw_dir, awkward_dir
):
    expected_df = snapshots.audit_snapshot_files(spark, awkward_dir).filter(
        "path <> folder"
    )
    assert_same_frames(snapshots.audit_snapshot_files(spark, raw_dir), expected_df)


def test_shared_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    mock_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": tmp_path.as_uri()},
        sparkContext=spark.sparkContext,
    )
    shared_dir = get_shared_dir(mock_session)
    assert str(tmp_path) in shared_dir and get_shared_dir(mock_session) == shared_dir


def test_shared_dir_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
