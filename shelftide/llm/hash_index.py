"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash key select a *directory* slot, which points to a *bucket*. An overfull
bucket splits on its next bit, and the directory doubles when the local depth would exceed the global depth.
Each bucket therefore covers a key range. A single task processes it, compares its texts byte by byte and
writes them to one file, resolving hash collisions by chaining.

This module uses only DataFrame operations; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from shelftide.llm.corpus import documents, collapse_whitespace
from shelftide.llm.scratch import Stage, materialize, scratch
from shelftide.session import new_temp_path

BUCKET_BYTES = 32 << 20
KEY_BITS = 62

# Per-entry overhead excluding the text, and the minimum data size that justifies a separate bucket.
_ENTRY_BYTES = 100
_MIN_BUCKET_BYTES = 128 << 10
# A bucket id is a 1 bit followed by its keys' common prefix, so bucket b splits into 2b and 2b + 1.
_DIRECTORY_SCHEMA = "slot long, bucket long, local_depth int"
_ENTRY_SCHEMA = "key long, chain int, text string, text_sha256 string, keep_id long, group_size long, bucket long"


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored at `path`: one entry per distinct text, with its minimum document id and document count."""

    path: str
    key_bits: int
    depth: int
    directory: DataFrame
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "HashIndex":
        """Load an index. The header is written last, so a partially written index fails to open."""
        key_bits, depth = (
            spark.read.schema("key_bits int, depth int")
            .parquet(f"{path}/header")
            .first()
        )
        directory = spark.read.schema(_DIRECTORY_SCHEMA).parquet(f"{path}/directory")
        return cls(
            path,
            key_bits,
            depth,
            directory,
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{path}/buckets"),
        )

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Return each document's `text_sha256`, plus its `keep_id` and `group_size` (null if not indexed)."""
        return _look_up(self, _compute_digests(_with_hash_key(docs, self.key_bits)))


def find_exact_duplicates(
    docs: DataFrame,
    path: str | None = None,
    base_index: HashIndex | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> tuple[DataFrame, HashIndex]:
    """Group documents whose texts are identical after collapsing consecutive whitespace to a single space.

    Returns a DataFrame with each document's `keep_id` (the minimum id in its group), `group_size`, `kept` and
    `text_sha256`, and the index, written to the new directory `path`. If `base_index` is given, its documents
    are merged into the new index and count toward the groups. Their ids should not overlap with those in `docs`.

    Null text is treated as empty, and texts are compared in full regardless of length. Other columns are ignored.
    Null and duplicate ids are handled by `corpus.documents`. Empty input produces an empty result and index.
    `bucket_bytes` and `key_bits` don't affect the groups.
    """
    spark = docs.sparkSession
    path = path or new_temp_path(spark, "hash-index")
    key_bits = base_index.key_bits if base_index else key_bits
    texts = _with_hash_key(docs, key_bits)
    digests = materialize(_compute_digests(texts))
    rows = texts.selectExpr("key", "text", "doc_id AS keep_id", "1L AS group_size")
    sizes = digests.select("key", "n_bytes")
    if base_index:
        rows = rows.unionByName(base_index.entries.select(rows.columns))
        sizes = sizes.union(base_index.entries.select("key", octet_length("text")))

    with scratch(spark) as stage:
        entry_size = col("n_bytes") + _ENTRY_BYTES
        key_sizes = stage(
            sizes.groupBy("key").agg(
                F.max(entry_size).alias("stored"), F.sum(entry_size).alias("arriving")
            )
        )
        directory, depth = (
            (base_index.directory, base_index.depth)
            if base_index
            else _create_directory(key_sizes, key_bits, bucket_bytes)
        )
        directory, depth = _split_overfull_buckets(
            directory, depth, key_sizes, key_bits, bucket_bytes, stage
        )
        materialize(
            _fill_buckets(rows, directory, depth, key_bits),
            f"{path}/buckets",
            partitionBy="bucket",
        )
        materialize(
            directory.select("slot", "bucket", "local_depth"), f"{path}/directory"
        )
    materialize(
        spark.range(0, 1, 1, 1).selectExpr(
            f"{key_bits} AS key_bits", f"{depth} AS depth"
        ),
        f"{path}/header",
    )

    index = HashIndex.open(spark, path)
    matches = _look_up(index, digests)
    groups = matches.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )
    return groups, index


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    texts = documents(docs.select("doc_id", "text"))
    texts = texts.select(
        col("doc_id").cast("long"), collapse_whitespace(col("text")).alias("text")
    )
    return texts.withColumn("key", shiftrightunsigned(xxhash64("text"), 64 - key_bits))


def _compute_digests(texts: DataFrame) -> DataFrame:
    return texts.selectExpr(
        "doc_id",
        "key",
        "sha2(text, 256) AS text_sha256",
        "octet_length(text) AS n_bytes",
    )


def _slot(key_bits: int, depth: int) -> Column:
    return shiftright("key", key_bits - depth).alias("slot")


def _look_up(index: HashIndex, digests: DataFrame) -> DataFrame:
    """Resolve each document's slot, bucket and chain entry. Joining on the digest avoids reshuffling the texts."""
    bucketed = digests.select("*", _slot(index.key_bits, index.depth)).join(
        index.directory, "slot"
    )
    matches = bucketed.join(index.entries, ["bucket", "key", "text_sha256"], "left")
    return matches.select("doc_id", "keep_id", "group_size", "text_sha256")


def _create_directory(
    key_sizes: DataFrame, key_bits: int, bucket_bytes: int
) -> tuple[DataFrame, int]:
    """Create a directory presized to skip predictable doublings and give the cluster enough parallelism."""
    spark = key_sizes.sparkSession
    total_bytes = key_sizes.agg(F.sum("stored")).first()[0] or 0
    num_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // _MIN_BUCKET_BYTES,
    )
    depth = min(
        max(total_bytes // bucket_bytes, num_tasks, 1).bit_length() - 1, key_bits
    )
    slots = spark.range(1 << depth)
    return (
        slots.selectExpr(
            "id AS slot", f"id + {1 << depth} AS bucket", f"{depth} AS local_depth"
        ),
        depth,
    )


def _split_overfull_buckets(
    directory: DataFrame,
    depth: int,
    key_sizes: DataFrame,
    key_bits: int,
    bucket_bytes: int,
    stage: Stage,
) -> tuple[DataFrame, int]:
    """Split overfull buckets until none remain, and flag buckets skewed by duplicates as `crowded`.

    Splitting can't shrink a single text, so its counted size is capped at a fraction of the bucket capacity.
    """
    capped_bytes = F.sum(least("stored", lit(bucket_bytes / 8))).alias("stored")
    while True:
        slot_sizes = key_sizes.groupBy(_slot(key_bits, depth)).agg(
            capped_bytes, expr("sum(arriving - stored) AS copied")
        )
        bucket_window = Window.partitionBy("bucket")
        stored_bytes, duplicate_bytes = (
            coalesce(F.sum(name).over(bucket_window), lit(0))
            for name in ("stored", "copied")
        )
        directory = stage(
            directory.join(slot_sizes, "slot", "left").select(
                "slot",
                "bucket",
                "local_depth",
                ((stored_bytes > bucket_bytes) & (col("local_depth") < key_bits)).alias(
                    "overfull"
                ),
                (duplicate_bytes > stored_bytes).alias("crowded"),
            )
        )
        max_overfull_depth = (
            directory.filter("overfull").agg(F.max("local_depth")).first()[0]
        )
        if max_overfull_depth is None:
            return directory, depth
        if max_overfull_depth == depth:
            directory = directory.withColumn(
                "slot", expr("explode(array(2 * slot, 2 * slot + 1))")
            )
            depth = depth + 1
        directory = directory.selectExpr(
            "slot",
            f"if(overfull, 2 * bucket + getbit(slot, {depth} - local_depth - 1), bucket) AS bucket",
            "local_depth + int(overfull) AS local_depth",
        )


def _fill_buckets(
    rows: DataFrame, directory: DataFrame, depth: int, key_bits: int
) -> DataFrame:
    """Repartition texts by bucket, deduplicate them and chain hash collisions.

    Rows in skewed (`crowded`) buckets are pre-aggregated map-side, so the bucket's task receives each text once.
    """
    aggregations = [
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    ]
    first_slot = expr(
        f"int(shiftleft(bucket, {depth} - local_depth) - {1 << depth})"
    ).alias("owner")
    bucketed = rows.select("*", _slot(key_bits, depth)).join(
        directory.select("*", first_slot), "slot"
    )
    group_cols = ["owner", "bucket", "key", "text"]
    shuffle_input = bucketed.filter("NOT crowded").select(
        *group_cols, "keep_id", "group_size"
    )
    if not directory.filter("crowded").isEmpty():
        shuffle_input = shuffle_input.unionByName(
            bucketed.filter("crowded").groupBy(*group_cols).agg(*aggregations)
        )

    entries = (
        shuffle_input.repartitionById(1 << depth, "owner")
        .groupBy(*group_cols)
        .agg(*aggregations)
    )
    chain_position = row_number().over(
        Window.partitionBy("bucket", "key", "owner").orderBy("keep_id")
    )
    digest = sha2("text", 256).alias("text_sha256")
    return entries.select(
        "key",
        chain_position.alias("chain"),
        "text",
        digest,
        "keep_id",
        "group_size",
        "bucket",
    )
