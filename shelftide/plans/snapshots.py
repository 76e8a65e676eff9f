"""Deduplication, ordering, storage and CSV import/export of raw snapshots from all platforms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftide.jobs import csv_folders
from shelftide.jobs.snapshots import store_passing, store_runs
from shelftide.operators import csv_files, quality, snapshots, targets
from shelftide.plans import inputs
from shelftide.schema import OBSERVATION_KEY, SNAPSHOT_KEY, SNAPSHOT_COLUMNS
from shelftide.session import materialize_small_table
from shelftide.sources.store import Store


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per listing and day, with a count of the duplicates dropped."""
    output_cols = ["src_seq", "collected_at", "sku_id", "promo_price", "review_count"]
    return snapshots.deduplicate_with_counts(
        inputs.raw_rows(spark, data_dir), output_cols
    )


def shelf_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each snapshot's listings in shelf order, best sellers first."""
    return snapshots.shelf_positions(
        snapshots.deduplicate(inputs.raw_rows(spark, data_dir))
    )


def bucket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of targets with overlapping listings, where one target may be redundant."""
    return targets.bucket_overlap(
        snapshots.deduplicate(inputs.raw_rows(spark, data_dir))
    )


def snapshot_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each day's first run, apply the reruns and return the resulting snapshots."""
    raw_df = inputs.raw_rows(spark, data_dir)
    store = Store(spark, out_dir)
    first_runs_df = materialize_small_table(
        raw_df.groupBy(*SNAPSHOT_KEY).agg(F.min("collected_at").alias("collected_at"))
    )
    store_runs(store, raw_df.join(first_runs_df, first_runs_df.columns, "left_semi"))
    store_runs(store, raw_df.join(first_runs_df, first_runs_df.columns, "left_anti"))
    output_cols = [
        "sku_id",
        "product_name",
        "subcategory",
        "retail_price",
        "promo_price",
        "units_sold",
        "review_count",
    ]
    return store.read("snapshots").select(
        *OBSERVATION_KEY, *output_cols, "collected_at"
    )


def snapshot_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the snapshots that pass the completeness check and return the result for every snapshot."""
    store = Store(spark, out_dir)
    store_passing(store, inputs.raw_rows(spark, data_dir))
    return quality.select_gate_results(store.read("snapshot_verdicts"))


def snapshot_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the snapshots to CSV, read the files back and return the main fields."""
    store = Store(spark, out_dir)
    csv_folders.export_snapshots(store, inputs.raw_rows(spark, data_dir))
    return csv_folders.read_export(store).select(
        "file_name",
        "item_id",
        "product_name",
        "seller_name",
        "platform_category_ids",
        *[
            csv_files.cast_field(name).alias(name)
            for name in ("promo_price", "units_sold")
        ],
        "in_stock",
        "is_sponsored",
        "query_bucket",
        "collected_at",
    )


def audit_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the data folders for empty, truncated and sync-conflict files."""
    return csv_files.audit(inputs.data_folders(spark, data_dir))


def ingest_snapshot_csvs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load snapshot CSV files of any layout into one typed table, quarantining rejected data in the store."""
    with Store(spark, out_dir).commit() as transaction:
        return csv_folders.load_snapshots(
            transaction, inputs.data_folders(spark, data_dir)
        )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the collected rows with the CSV records. Row lineage is in `src_seq`, or in `path` and `record_no`."""
    files_df = csv_files.filter_valid_snapshots(inputs.data_folders(spark, data_dir))
    csv_df = csv_files.cast_records(csv_files.parse_text_records(files_df)).dropna(
        subset="date"
    )
    union_df = snapshots.union_snapshots(
        snapshots.normalise_missing_values(inputs.raw_rows(spark, data_dir)), csv_df
    )
    return union_df.select(*SNAPSHOT_COLUMNS, "src_seq", "path", "record_no")


def refresh_from_csv_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the valid CSV data folders and return the published change log."""
    store = Store(spark, out_dir)
    csv_folders.refresh_from_folders(
        store, inputs.data_folders(spark, data_dir), inputs.allow_list(spark, data_dir)
    )
    return store.read("price_changes")
