"""Load, process and export snapshots stored as CSV files in data folders."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, lit, md5, replace, struct

from shelftide.errors import NoDataError
from shelftide.jobs import spreadsheets
from shelftide.jobs.history import write_history_and_changes
from shelftide.operators import csv_files, layout
from shelftide.operators.snapshots import shelf_sort_order
from shelftide.schema import SNAPSHOT_COLUMNS
from shelftide.session import materialize_small_table, run_concurrently
from shelftide.sources import text_files
from shelftide.sources.store import Draft, Store

log = logging.getLogger(__name__)

MAX_LOGGED_FILES = 20


def load_snapshots(draft: Draft, files: DataFrame) -> DataFrame:
    """Load typed records from all valid snapshot files. Raises `NoDataError` if there are no valid files.

    Records without a valid date are quarantined in `undated_records`, and files with no records are
    listed in `header_only_files`.
    """
    return _quarantine_undated_records(draft, csv_files.inspect_and_parse(files)[1])


def load_validated_rows(draft: Draft, files: DataFrame) -> DataFrame:
    """Load raw snapshot rows from the data folders that contain no corrupt or forked files.

    Any other folder is rejected entirely, and its invalid files are listed in `offending_files`.
    """
    findings, records = csv_files.inspect_and_parse(files)
    offending_files = materialize_small_table(
        csv_files.select_offending_files(findings)
    )
    for file in offending_files.take(MAX_LOGGED_FILES):
        log.warning(
            "refused data folder %s: %s (%s)", file.folder, file.path, file.reason
        )
    valid_records, _ = run_concurrently(
        draft.spark,
        lambda: _quarantine_undated_records(
            draft, csv_files.exclude_offending_folders(records, offending_files)
        ),
        lambda: draft.write("offending_files", offending_files),
    )
    return csv_files.as_raw_rows(valid_records)


def _quarantine_undated_records(draft: Draft, records: DataFrame) -> DataFrame:
    if records.isEmpty():
        raise NoDataError("no data folder holds a usable raw/*.csv snapshot")
    run_concurrently(
        draft.spark,
        lambda: draft.write(
            "header_only_files", records.filter("record_no IS NULL").select("path")
        ),
        lambda: draft.write(
            "undated_records",
            records.filter("record_no IS NOT NULL AND date IS NULL").drop("date"),
        ),
    )
    return records.filter("date IS NOT NULL").drop("date_text")


def refresh_from_folders(store: Store, files: DataFrame, allowlist: DataFrame) -> None:
    """Publish the history and change log built from the output of `load_validated_rows`."""
    with store.commit() as draft:
        write_history_and_changes(draft, load_validated_rows(draft, files), allowlist)


def export_snapshots(store: Store, df: DataFrame) -> None:
    """Deduplicate `df` and publish it to the `csv_export` data folder as `raw/<date>-<platform>.csv`.

    Each snapshot is written to a single file in shelf order, regardless of its size.
    """
    sizes_df = materialize_small_table(layout.snapshot_sizes(df))
    sizes = sizes_df.collect()
    snapshots = layout.partition_observations(df, sizes).select(*SNAPSHOT_COLUMNS)
    # Serialize before sorting, since a CSV record is smaller than its individual fields.
    records = snapshots.withColumns(
        {"file": md5(_export_file_name()), "record": spreadsheets.record(snapshots)}
    )
    with layout.size_scans_for_sort(df, sizes):
        parts = text_files.write_parts(
            records.orderBy("file", *shelf_sort_order()).select("file", "record"),
            ["file"],
        )

    partition_dir = concat(lit(f"{parts}/file="), md5(_export_file_name()))
    pieces = array(
        struct(lit(spreadsheets.header(snapshots)), partition_dir, lit(0))
    ).cast(text_files.PIECES)
    files = sizes_df.select(_export_file_name().alias("name"), pieces.alias("pieces"))
    with store.commit() as draft:
        text_files.assemble(files, draft.new_folder("csv_export") + "/raw")


def _export_file_name() -> Column:
    """Build each row's file name. Percent-encodes path-unsafe characters, and % itself to avoid name collisions."""
    platform = col("platform")
    for character in "%/:\0":
        platform = replace(platform, lit(character), lit(f"%{ord(character):02X}"))
    return concat(col("date").cast("string"), lit("-"), platform, lit(".csv"))


def read_export(store: Store) -> DataFrame:
    """Read the published `csv_export` as string columns, adding each record's source `file_name`."""
    records = spreadsheets.read_csv(
        store.spark, store.locations("csv_export")[0] + "/raw", SNAPSHOT_COLUMNS
    )
    return records.withColumn(
        "file_name", expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    )
