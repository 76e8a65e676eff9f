"""Validate and parse snapshot CSV files, given as `path` and `content` rows. Each path starts with its data folder."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    ltrim,
    nullifzero,
    reverse,
    rlike,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from shelftide.functions import csv_text, parsing
from shelftide.schema import SNAPSHOT_COLUMNS, SNAPSHOT_TYPES
from shelftide.session import checkpoint, materialize_small_table

# File name markers that sync tools add to conflict copies. Loading one would double-count that day.
CONFLICT_MARKERS = ["conflict copy", "conflicted copy", "-desktop-", "_conflict"]

AUDIT_COLUMNS = [
    "path",
    "folder",
    "size_bytes",
    "is_snapshot",
    "is_conflict",
    "is_blank",
    "is_truncated",
]

IS_VALID_SNAPSHOT = "is_snapshot AND NOT (is_conflict OR is_blank OR is_truncated)"

# Files above this size are too large to parse in a single task.
LARGE_FILE_BYTES = 4 << 20

_SNAPSHOT_PATH_PATTERN = r"\A[^/]*/raw/[^/_.][^/]*\.csv\z"


def _folder() -> Column:
    return substring_index("path", "/", 1)


def inspect_files(files: DataFrame) -> DataFrame:
    """Add the `AUDIT_COLUMNS` for each file. A missing trailing line feed indicates truncation by a partial sync."""
    is_blank = ltrim(col("content").cast("string"), lit(string.whitespace)) == ""
    return files.withColumns(
        {
            "folder": _folder(),
            "size_bytes": expr("bigint(length(content))"),
            "is_snapshot": rlike("path", lit(_SNAPSHOT_PATH_PATTERN)),
            "is_conflict": lower(substring_index("path", "/", -1)).rlike(
                "|".join(CONFLICT_MARKERS)
            ),
            "is_blank": is_blank,
            "is_truncated": ~is_blank & expr("substr(content, -1) <> X'0A'"),
        }
    )


def offending_files(files: DataFrame) -> DataFrame:
    """Return the files that cause their entire data folder to be rejected, with the `reason`."""
    return select_offending_files(inspect_files(files))


def select_offending_files(audit_results: DataFrame) -> DataFrame:
    """Select the `offending_files` from the output of `inspect_files`."""
    reason = expr("""
        CASE WHEN is_conflict THEN 'conflict'
             WHEN is_snapshot AND is_blank THEN 'blank'
             WHEN is_snapshot AND is_truncated THEN 'truncated' END
    """)
    return audit_results.select("folder", "path", reason.alias("reason")).dropna()


def audit(files: DataFrame) -> DataFrame:
    """Return one row per file with its audit results and whether its folder is rejected."""
    audit_results = checkpoint(inspect_files(files).select(*AUDIT_COLUMNS))
    rejected_folders = materialize_small_table(
        select_offending_files(audit_results)
        .selectExpr("folder", "true AS folder_refused")
        .distinct()
    )
    return (
        audit_results.join(rejected_folders, "folder", "left")
        .select(*AUDIT_COLUMNS, "folder_refused")
        .fillna(False)
    )


def exclude_offending_folders(files: DataFrame, invalid_files: DataFrame) -> DataFrame:
    """Drop rows whose `path` is in a data folder containing any of `invalid_files` (see `offending_files`)."""
    rejected_folders = materialize_small_table(
        invalid_files.selectExpr("folder AS _refused").distinct()
    )
    return files.join(rejected_folders, _folder() == col("_refused"), "left_anti")


def filter_valid_snapshots(files: DataFrame) -> DataFrame:
    """Return the snapshot files that are safe to load."""
    return inspect_files(files).filter(IS_VALID_SNAPSHOT).select(*files.columns)


def inspect_and_parse(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return audit results for all files and typed records for valid snapshots, reading each file once.

    Small files are parsed by the task that reads them. Records from large files are checkpointed unparsed,
    then rebalanced across tasks for parsing.
    """
    audit_results = struct(*AUDIT_COLUMNS, expr(f"{IS_VALID_SNAPSHOT} AS is_sound"))
    inspected = inspect_files(files).select(
        "path", "content", explode(array(audit_results)).alias("findings")
    )
    loadable = inspected.withColumn(
        "content", expr("IF(findings.is_sound, content, NULL)")
    )
    records = _explode_records(loadable, SNAPSHOT_COLUMNS)
    is_deferred = (col("findings.size_bytes") > large_file_bytes) & isnotnull("record")
    marked = records.withColumns(
        {
            "findings": expr("IF(record_no > 1, NULL, findings)"),
            "unsplit": when(is_deferred, struct("places", "record")),
            "record": when(~is_deferred, col("record")),
        }
    )
    staged = checkpoint(cast_records(_split_fields(marked, SNAPSHOT_COLUMNS)))
    audit_results = checkpoint(
        staged.filter("findings IS NOT NULL").select("findings.*")
    )
    parsed = staged.filter("unsplit IS NULL AND findings.is_sound IS NOT FALSE").drop(
        "findings", "unsplit"
    )
    if not audit_results.filter(
        col("is_sound") & (col("size_bytes") > large_file_bytes)
    ).isEmpty():
        deferred = staged.filter("unsplit IS NOT NULL").select(
            "path", "record_no", "unsplit.*"
        )
        parsed = parsed.unionByName(
            checkpoint(
                cast_records(
                    _split_fields(_rebalance_records(deferred), SNAPSHOT_COLUMNS)
                )
            )
        )
    return audit_results, parsed


def parse_text_records(
    files: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS, rebalance: bool = False
) -> DataFrame:
    """Parse files into one row per record, with `record_no` and `columns` as strings, matched by header name.

    Unknown columns are ignored and missing ones are ''. For duplicate header names, the last column is used.
    A file without records yields one row with a null `record_no`. With `rebalance`, records are redistributed
    across tasks before their fields are split, which helps when individual files are large.
    """
    records = _explode_records(files.select("path", "content"), columns)
    return _split_fields(_rebalance_records(records) if rebalance else records, columns)


def _explode_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode `content` into one row per `record`, with `record_no` and the field index of each column (`places`)."""
    passthrough_columns = [name for name in files.columns if name != "content"]
    names = split(lit(",".join(columns)), ",")
    offsets_from_end = transform(
        names, lambda name: nullifzero(array_position("header", name))
    )
    field_indices = transform(
        offsets_from_end, lambda offset: (size("header") - offset).cast("int")
    )
    return (
        files.select(
            *passthrough_columns, csv_text.records(col("content")).alias("records")
        )
        .withColumn(
            "header",
            reverse(transform(csv_text.fields(get("records", 0)), csv_text.unquote)),
        )
        .withColumn("places", field_indices)
        .selectExpr(
            *passthrough_columns,
            "places",
            "posexplode_outer(slice(records, 2, array_size(records))) AS (place, record)",
        )
        .selectExpr(*passthrough_columns, "place + 1L AS record_no", "places", "record")
    )


def _rebalance_records(records: DataFrame) -> DataFrame:
    return records.hint("rebalance", "path", "record_no")


def _split_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    passthrough_columns = [
        name for name in records.columns if name not in ("places", "record")
    ]
    with_fields = records.withColumn("fields", csv_text.fields(col("record")))
    field_values = transform(
        transform("places", lambda index: get("fields", index)), csv_text.unquote
    )
    return with_fields.withColumn("texts", field_values).selectExpr(
        *passthrough_columns,
        *[f"get(texts, {index}) AS {name}" for index, name in enumerate(columns)],
    )


def cast_field(name: str) -> Column:
    """Cast a `parse_text_records` column to its snapshot type, or null if unparseable. Lists remain strings."""
    text = col(name)
    match SNAPSHOT_TYPES[name]:
        case "date":
            return parsing.iso_date(text)
        case "timestamp_ntz":
            return parsing.iso_timestamp(text)
        case "double":
            return parsing.number(text)
        case "bigint":
            return parsing.whole_number(text)
        case "boolean":
            return text == "yes"
    return text


def cast_records(records: DataFrame) -> DataFrame:
    """Cast `parse_text_records` columns to their snapshot types. `date` is null if `date_text` isn't a valid date."""
    cast_columns = {
        name: cast_field(name)
        for name, dtype in SNAPSHOT_TYPES.items()
        if "string" not in dtype
    }
    derived_columns = {
        "item_key": concat_ws(":", "platform", "item_id"),
        "date_text": col("date"),
    }
    return records.withColumns(cast_columns | derived_columns)


def as_raw_rows(records: DataFrame) -> DataFrame:
    """Convert dated `cast_records` output to raw snapshot rows. Delivery order is file path, then record number."""
    return records.select(
        *SNAPSHOT_COLUMNS, struct("path", "record_no").alias("src_seq")
    )
