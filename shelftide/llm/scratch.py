"""Materialize intermediate tables in storage shared by all executors.

Materializing truncates the lineage, so losing an executor only recomputes the current step. It also gives the
table a known size, so Spark broadcasts it only if it is small and can otherwise apply skew join optimization.
"""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from shelftide.session import new_temp_path

Stage = Callable[..., DataFrame]

BROADCAST_BYTES = 32 << 20

# Write options for tables whose rows can reach several megabytes: Parquet must check the size after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_WRITE_SETTINGS = {
    # Shuffle files are no longer needed once the table is written, so free their disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time. Larger batches would only add buffering into and out of Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
_lock = threading.Lock()
_writers: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply any `_WRITE_SETTINGS` not already set on the session until its last concurrent write finishes."""
    with _lock:
        managed_keys = [
            key
            for key in _WRITE_SETTINGS
            if (spark, key) in _writers or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _writers[spark, key] += 1
            spark.conf.set(key, _WRITE_SETTINGS[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _writers[spark, key] -= 1
                if not _writers[spark, key]:
                    del _writers[spark, key]
                    spark.conf.unset(key)


def materialize(df: DataFrame, path: str | None = None, **options: object) -> DataFrame:
    """Write `df` to Parquet and read it back. `path` must not exist and defaults to a shared temporary directory."""
    spark = df.sparkSession
    path = path or new_temp_path(spark, "result")
    with _write_settings(spark):
        df.write.save(path, "parquet", **options)
    return spark.read.schema(df.schema).parquet(path)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a table and choose a strategy for joining it to full document text.

    If its estimated row sizes sum to at most `BROADCAST_BYTES`, it is broadcast to avoid shuffling the
    text. Larger tables use a sort-merge join.
    """
    table = materialize(df)
    estimated_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))) + 24)).first()[
        0
    ]
    return (
        broadcast(table)
        if (estimated_bytes or 0) <= BROADCAST_BYTES
        else table.hint("merge")
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function like `materialize` whose tables are deleted when the context exits.

    The tables are written to a new, randomly named directory, and only that directory is deleted.
    """
    scratch_dir = new_temp_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda df, **options: materialize(
            df, f"{scratch_dir}/{next(table_ids)}", **options
        )
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
