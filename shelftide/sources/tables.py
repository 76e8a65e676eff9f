"""Read the Parquet input tables of a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelftide.schema import SNAPSHOT_TYPES
from shelftide.sources.filesystem import FileSystem

_SNAPSHOT_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in SNAPSHOT_TYPES.items()
)

SCHEMAS = {
    "snapshot_rows": f"src_seq bigint, {_SNAPSHOT_FIELDS}, loaded_at timestamp_ntz",
    "snapshot_files": "path string, content binary, modified_at timestamp_ntz",
    "payload_files": "file_name string, body string, landed_at timestamp_ntz",
    "fetch_responses": (
        "response_id bigint, collector_id bigint, run_date date, platform string, slug string, query string, "
        "page int, attempt int, transport string, http_status int, body string, fetched_at timestamp_ntz"
    ),
    "targets": (
        "priority bigint, platform string, category string, subcategory string, slug string, query string, "
        "pages string, enabled string, notes string"
    ),
    "brand_aliases": "alias_order bigint, alias string, canonical string, is_mine string, notes string",
    "dashboard_platforms": "platform string",
}

# Parquet writers default to row groups of about this size, and a row group is read by one task.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a (partitioned) folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with one raw document per row, partitioned for parallel parsing.

    Parsing costs far more than reading, so a table with fewer row groups than the cluster has cores is
    repartitioned first. Larger tables keep their input partitioning to avoid a shuffle.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= cores:
        return df
    total_bytes = sum(map(FileSystem(spark, data_dir).size, files))
    return df.repartition(cores) if total_bytes < cores * _ROW_GROUP_BYTES else df


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table `name` as they arrive in `landing_dir`."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
