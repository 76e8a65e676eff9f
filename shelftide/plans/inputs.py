"""Shared input loaders and default parameters for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftide.operators import brands, pages, scope, targets
from shelftide.operators.calendar import filter_latest_date
from shelftide.operators.history import build_history
from shelftide.operators.snapshots import observations
from shelftide.sources import folders
from shelftide.sources.filesystem import FileSystem
from shelftide.sources.tables import read_documents, read_table

# Queries never read the system clock, which keeps them reproducible. The CLI passes today's date.
AS_OF = date(2025, 4, 22)

# Models are trained on listings first seen before this date.
TRAINING_CUTOFF = date(2025, 4, 12)


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw snapshot rows."""
    return read_table(spark, data_dir, "snapshot_rows")


def allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the allowlist of platforms included in the analytics."""
    return read_table(spark, data_dir, "dashboard_platforms")


def scoped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw snapshot rows for allowlisted platforms."""
    return raw_rows(spark, data_dir).filter(
        scope.is_allowed(allow_list(spark, data_dir))
    )


def observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing history without its comparison columns."""
    return observations(scoped_rows(spark, data_dir))


def observed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `observed` rows for the latest date."""
    return observations(filter_latest_date(scoped_rows(spark, data_dir)))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full listing history."""
    return build_history(scoped_rows(spark, data_dir))


def _has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return FileSystem(spark, data_dir).exists(f"{data_dir}/{name}.parquet")


def target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained targets table, falling back to `targets.csv`."""
    if _has_table(spark, data_dir, "targets"):
        return read_table(spark, data_dir, "targets")
    return folders.read_targets_csv(spark, f"{data_dir}/targets.csv")


def alias_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained brand aliases table, falling back to `brand_aliases.csv`."""
    if _has_table(spark, data_dir, "brand_aliases"):
        return read_table(spark, data_dir, "brand_aliases")
    return folders.read_aliases_csv(spark, f"{data_dir}/brand_aliases.csv")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived result pages, from their table or else from the gzip files in `payload_files/`."""
    if _has_table(spark, data_dir, "payload_files"):
        return read_documents(spark, data_dir, "payload_files")
    return folders.read_page_archive(spark, f"{data_dir}/payload_files")


def data_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files of the CSV data folders, from their table or else from the folders in `snapshot_files/`."""
    if _has_table(spark, data_dir, "snapshot_files"):
        return read_documents(spark, data_dir, "snapshot_files")
    return folders.read_data_folders_under(spark, f"{data_dir}/snapshot_files")


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned brand alias table."""
    return brands.build_alias_table(alias_list(spark, data_dir))


def matched_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archived result pages to their active targets."""
    return targets.match_pages(
        archive(spark, data_dir), targets.active_targets(target_list(spark, data_dir))
    )


def raw_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw items from every archived page."""
    return pages.extract_raw_sightings(archive(spark, data_dir))


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses logged during collection runs."""
    return read_documents(spark, data_dir, "fetch_responses")
