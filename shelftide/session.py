"""Spark session setup and helpers for materializing intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull

MATERIALIZE_MAX_ROWS = 50_000
BROADCAST_MAX_BYTES = 32 << 20

# For each session inside `split_scans`: its original setting, followed by each active block's requested task count.
_scan_tasks: dict[SparkSession, list] = {}
_scan_tasks_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session for batch jobs. Sizing and `spark.checkpoint.dir` are left to the cluster."""
    builder = SparkSession.builder.appName("shelftide").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # The JVM won't JIT-compile larger methods; interpreting them is slower than skipping whole-stage codegen.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            # A daily run or streaming micro-batch generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # With isolation, each stream's cloned session gets its own class loader and recompiles generated classes.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if conf_dir:
        if not current_dir.rpartition("/")[0].endswith(
            urlsplit(conf_dir).path.rstrip("/") or conf_dir.rstrip("/")
        ):
            sc.setCheckpointDir(conf_dir)
    elif not current_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelftide-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it is computed once and survives executor loss.

    This also prepares an aggregate to be joined back on a potentially skewed key: adaptive query
    execution splits a skewed join only if both sides come directly from a shuffle.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_small_table(
    df: DataFrame, max_rows: int = MATERIALIZE_MAX_ROWS
) -> DataFrame:
    """Materialize `df` as a local relation if it is small enough.

    Spark can't infer that a result such as a large table's distinct collection dates is small, and would shuffle
    the large table to join it. A local relation has a known size, so the planner can broadcast it. A result
    that exceeds `max_rows` or the broadcast size limit is checkpointed instead and uses a shuffle join.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > BROADCAST_MAX_BYTES:
        return checkpoint(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's size in bytes, assuming a flat schema."""
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    return sum(string_sizes, lit(16 * len(df.columns)))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a flat DataFrame is small enough to broadcast, by summing its estimated row sizes."""
    return (
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= BROADCAST_MAX_BYTES


def build_key_filter(
    batch_df: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a semi-join filter for the keys in `batch_df`. Small key sets are broadcast to avoid a shuffle."""
    keys_df = checkpoint(batch_df.select(*key).distinct())
    keys_df = broadcast(keys_df) if can_broadcast(keys_df) else keys_df
    return lambda df: df.join(keys_df, list(key), "left_semi")


@contextmanager
def split_scans(spark: SparkSession, min_tasks: int) -> Iterator[None]:
    """Set an approximate minimum number of file scan tasks for actions run inside the block.

    Spark sizes scan partitions by compressed bytes, so a task can get far more rows than it can sort in memory.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    min_tasks = max(min_tasks, spark.sparkContext.defaultParallelism)
    with _scan_tasks_lock:
        task_counts = _scan_tasks.setdefault(spark, [spark.conf.get(conf_key, None)])
        task_counts.append(min_tasks)
        spark.conf.set(conf_key, max(int(count or 1) for count in task_counts))
    try:
        yield
    finally:
        with _scan_tasks_lock:
            task_counts.remove(min_tasks)
            if task_counts == [None]:
                spark.conf.unset(conf_key)
            else:
                spark.conf.set(conf_key, max(int(count or 1) for count in task_counts))
            if len(task_counts) == 1:
                del _scan_tasks[spark]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
