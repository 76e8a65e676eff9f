"""Corpus table schemas, shared helpers and deduplication by document id."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
)

from shelftide.llm.scratch import materialize

log = logging.getLogger(__name__)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`. It may have more columns than `SCHEMAS` lists."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(df: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, preserving all columns.

    Rows with a null id can't be referenced and are dropped. Rows that share an id are treated as one document,
    not as duplicate documents; if they differ, the row whose text sorts last is kept. A warning reports the number
    of rows dropped for each reason. Clean input costs one scan of the id column and is returned unchanged.
    """
    invalid_ids = df.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    drop_counts = invalid_ids.selectExpr(
        "sum(if(doc_id IS NULL, count, 0))", "sum(if(doc_id IS NULL, 0, count - 1))"
    )
    ((null_count, duplicate_count),) = drop_counts.collect()
    if null_count or duplicate_count:
        log.warning(
            "left out %d rows without a doc_id and %d that repeat another row's",
            null_count,
            duplicate_count,
        )
    df = df.filter(col("doc_id").isNotNull())
    if not duplicate_count:
        return df
    duplicate_ids = materialize(invalid_ids.select("doc_id").dropna())
    deduped = (
        pack_rows(df.join(duplicate_ids, "doc_id", "left_semi"))
        .groupBy("doc_id")
        .agg(max_by("row", struct("row.text", to_json("row"))).alias("row"))
    )
    return df.join(
        duplicate_ids, df["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).unionByName(deduped.select("row.*"))


def select_text_bytes(df: DataFrame) -> DataFrame:
    """Select each document's `doc_id` and its `text` as UTF-8 bytes. Null text becomes empty bytes."""
    return documents(df.select("doc_id", "text")).select(
        col("doc_id").cast("long"), as_bytes("text").alias("text")
    )


def as_bytes(column_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column_name).cast("string"), lit("")).cast("binary")


def pack_rows(df: DataFrame) -> DataFrame:
    """Select `doc_id` and pack all columns into a `row` struct, so they can't collide with intermediate columns."""
    return df.select("doc_id", struct("*").alias("row"))


def unpack_rows(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct and add `result_columns`, replacing any columns of the same name."""
    row = col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space, treating null as empty. The regex skips single spaces."""
    return regexp_replace(
        coalesce(text, lit("")), rf"{WHITESPACE}{{2,}}|[\x09-\x0D]", " "
    )
