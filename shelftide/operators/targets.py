"""Targets are the category pages and search keywords to scrape, listed in priority order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    substring,
    when,
)

from shelftide.functions import parsing
from shelftide.functions.text import THAI_CLASS, clean, normalize_text, has_text, strip
from shelftide.operators.ranking import first_row_per_key
from shelftide.session import checkpoint, materialize_small_table

TOKEN_LENGTH = 40

# An archived page is named <date>-<platform>-<slug token>-<query token>-p<page>.json.gz.
_PAGE_NAME_PATTERN = r"(?s)\A(\d{4}-\d{2}-\d{2})-([^-]+)-(.+)-p(\d{1,9})\.json\.gz\z"


def bucket() -> Column:
    """Build the `slug|query` label that identifies which target returned a listing."""
    return concat_ws("|", "slug", "query")


def _file_token() -> Column:
    def sanitize(column: str) -> Column:
        sanitized = substring(
            regexp_replace(clean(column), f"[^A-Za-z0-9{THAI_CLASS}_-]+", "_"),
            1,
            TOKEN_LENGTH,
        )
        return regexp_replace(sanitized, r"\A\z", "x")

    return concat_ws("-", sanitize("slug"), sanitize("query"))


def page_name() -> Column:
    """Build the archive file name for a logged response. Reruns on the same day produce the same name."""
    return format_string(
        "%s-%s-%s-p%s.json.gz",
        col("run_date").cast("string"),
        "platform",
        _file_token(),
        "page",
    )


def active_targets(
    targets: DataFrame, platform: str | None = None, contains: str | None = None
) -> DataFrame:
    """Return the enabled rows of the manually maintained target list, with normalized values.

    `platform` filters to one platform, and `contains` filters on a substring of the slug or
    query. Both filters are case-insensitive.
    """
    enabled = targets.filter(parsing.flag("enabled")).fillna("")
    if platform is not None:
        enabled = enabled.filter(
            normalize_text("platform") == normalize_text(lit(platform))
        )
    if contains is not None:
        search_term = lower(lit(contains))
        enabled = enabled.filter(
            lower("slug").contains(search_term) | lower("query").contains(search_term)
        )
    return enabled.select(
        "priority",
        normalize_text("platform").alias("platform"),
        clean("category").alias("category"),
        clean("subcategory").alias("subcategory"),
        "slug",
        "query",
        bucket().alias("bucket"),
        when(has_text("pages"), strip("pages").try_cast("int"))
        .otherwise(1)
        .alias("pages"),
        _file_token().alias("file_token"),
    )


def parse_page_names(files: DataFrame) -> DataFrame:
    """Parse `file_name` into `date`, `platform`, `file_token` and `page`. All are null if the name is invalid."""
    date_str, platform, token, page = (
        regexp_extract("file_name", _PAGE_NAME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    fields = {"platform": platform, "file_token": token, "page": page.try_cast("int")}
    with_date = files.withColumn("date", parsing.iso_date(date_str))
    return with_date.withColumns(
        {name: when(isnotnull("date"), value) for name, value in fields.items()}
    )


def _join_top_priority_target(
    df: DataFrame, targets: DataFrame, join_keys: list[str], columns: list[str]
) -> DataFrame:
    """Left join `columns` from the highest-priority target that matches on platform and `join_keys`."""
    top_targets = first_row_per_key(
        targets, ["platform", *join_keys], ["priority"]
    ).selectExpr("platform AS _platform", *join_keys, *columns)
    # Files with invalid names have a null platform and never match. Fall back to the file name to avoid null-key skew.
    fallback_keys = [col("file_name")] if "file_name" in df.columns else []
    with_join_key = df.withColumn(
        "_platform", coalesce(lower("platform"), *fallback_keys)
    )
    return with_join_key.join(
        materialize_small_table(top_targets), ["_platform", *join_keys], "left"
    ).drop("_platform")


def match_pages(files: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each archived page to its active target and add a `status`: 'matched', 'no_target' or 'bad_name'."""
    target_columns = ["priority", "category", "subcategory", "bucket"]
    status = "CASE WHEN date IS NULL THEN 'bad_name' WHEN priority IS NULL THEN 'no_target' ELSE 'matched' END"
    return _join_top_priority_target(
        parse_page_names(files), targets, ["file_token"], target_columns
    ).withColumn("status", expr(status))


def skipped_pages(pages: DataFrame) -> DataFrame:
    """Return the `match_pages` rows that are excluded from snapshots, with the reason."""
    return pages.filter("status <> 'matched'").select("file_name", "status")


def match_responses(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each logged response's bucket and category columns. Categories are empty if its target is no longer active."""
    category_columns = ["category", "subcategory"]
    return (
        _join_top_priority_target(
            responses, targets, ["slug", "query"], category_columns
        )
        .fillna("", category_columns)
        .withColumn("bucket", bucket())
    )


def bucket_overlap(snapshots: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of buckets that share listings on a platform.

    Observations are pre-aggregated by distinct bucket set. Only those sets are exploded, so row
    counts do not grow with bucket size, and every generated pair appears in the result.
    """
    buckets = sort_array(array_distinct(array_compact("query_bucket"))).alias("buckets")
    bucket_sets = checkpoint(
        snapshots.groupBy("platform", buckets).agg(count("*").alias("observations"))
    )
    exploded = bucket_sets.selectExpr("*", "posexplode(buckets) AS (place, bucket_a)")
    bucket_counts = materialize_small_table(
        exploded.groupBy("platform", "bucket_a").agg(
            F.sum("observations").alias("found_a")
        )
    )
    pairs = (
        exploded.selectExpr(
            "*", "explode(slice(buckets, place + 2, size(buckets))) AS bucket_b"
        )
        .groupBy("platform", "bucket_a", "bucket_b")
        .agg(F.sum("observations").alias("shared"))
    )
    return (
        pairs.join(bucket_counts, ["platform", "bucket_a"])
        .join(
            bucket_counts.toDF("platform", "bucket_b", "found_b"),
            ["platform", "bucket_b"],
        )
        .selectExpr(
            *pairs.columns,
            "found_a",
            "found_b",
            "shared / (found_a + found_b - shared) AS overlap",
        )
    )
