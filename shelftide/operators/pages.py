"""Parse search result pages: JSON documents in a `body` column, with their items in `mods.listItems`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    from_json,
    isnotnull,
    json_object_keys,
    lag,
    least,
    lit,
    lower,
    map_from_entries,
    nullifzero,
    posexplode,
    struct,
    substring,
    when,
    zeroifnull,
)

from shelftide.functions import json_text, parsing
from shelftide.operators.calendar import platform_days
from shelftide.operators.ranking import first_row_per_key
from shelftide.operators.targets import parse_page_names
from shelftide.schema import SNAPSHOT_KEY
from shelftide.session import checkpoint, materialize_small_table

# Maps each raw sighting column to its source field in the item JSON.
ITEM_FIELDS = {
    "item_id": "itemId",
    "sku_id": "skuId",
    "name": "name",
    "brand_name": "brandName",
    "seller_name": "sellerName",
    "seller_id": "sellerId",
    "price": "price",
    "original_price": "originalPrice",
    "item_sold_cnt_show": "itemSoldCntShow",
    "rating_score": "ratingScore",
    "review": "review",
    "in_stock": "inStock",
    "is_sponsored": "isSponsored",
    "ad_flag": "adFlag",
    "location": "location",
    "item_url": "itemUrl",
}

# Fallback source fields for pages that use the alternate schema.
RESHAPED_FIELDS = {
    "name": "cardTitle",
    "price": "priceInfo.now",
    "original_price": "priceInfo.was",
}

DEFAULT_PAGE_SIZE = 40

# Text that identifies an anti-bot page, in HTML or in a valid JSON envelope.
BLOCK_MARKERS = [
    "_____tmd_____/punish",
    "x5secdata",
    "captcha-verify",
    "FAIL_SYS_USER_VALIDATE",
    "RGV587_ERROR",
    "FAIL_SYS_ILLEGAL_ACCESS",
]

# A block page has its marker within this many leading characters. Later matches come from listing text.
BLOCK_MARKER_SCAN_LENGTH = 4_000

# Every leaf is read as a string, since platforms mix quoted and unquoted values. Items are parsed individually,
# so that one malformed item doesn't invalidate the whole page.
_PAGE_SCHEMA = """
    mods struct<listItems: array<string>>,
    mainInfo struct<totalResults: string, pageSize: string, page: string, errorMsg: string>"""
_ITEM_SCHEMA = ", ".join(f"{field} string" for field in ITEM_FIELDS.values()) + (
    ", categories array<string>, cardTitle string, priceInfo struct<now: string, was: string>"
)


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is computed once, rather than re-evaluated in every filter that uses it."""
    return df.withColumn(name, explode(array(value)))


def is_block_page() -> Column:
    """Check whether a row's `body` is an anti-bot page."""
    body_prefix = lower(substring("body", 1, BLOCK_MARKER_SCAN_LENGTH))
    return exists(
        lit([marker.lower() for marker in BLOCK_MARKERS]),
        lambda marker: body_prefix.contains(marker),
    )


def parse_pages(pages: DataFrame, body: Column | str = "body") -> DataFrame:
    """Add `is_json`, `is_object`, the page's `items` as JSON strings (null if the list is missing) and its `info`."""
    documents = _with_column_evaluated_once(
        pages, "_document", json_text.normalize_document(body)
    )
    return documents.withColumn("_page", from_json("_document", _PAGE_SCHEMA)).select(
        *pages.columns,
        isnotnull("_document").alias("is_json"),
        json_text.is_object(col("_document")).alias("is_object"),
        col("_page.mods.listItems").alias("items"),
        col("_page.mainInfo").alias("info"),
    )


def _explode_items(pages: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    items = from_json(json_text.normalize_document("body"), _PAGE_SCHEMA)["mods"][
        "listItems"
    ]
    return pages.select(*keep_columns, posexplode(items).alias("pos", "item"))


def extract_raw_sightings(
    pages: DataFrame,
    keep_columns: Sequence[str] = ("file_name",),
    use_fallback: bool = False,
) -> DataFrame:
    """Return one row per item of each page: the page's `keep_columns`, `pos` and the item's fields as raw strings.

    With `use_fallback`, missing values are read from `RESHAPED_FIELDS`, and `used_fallback` flags the
    rows where one was found there.
    """
    return extract_item_fields(
        _explode_items(pages, keep_columns), keep_columns, use_fallback
    )


def extract_item_fields(
    items: DataFrame, keep_columns: Sequence[str], use_fallback: bool = False
) -> DataFrame:
    """Extract the same fields as `extract_raw_sightings` from rows that each hold one JSON `item` and its `pos`."""
    items = items.withColumn("item", from_json("item", _ITEM_SCHEMA))
    column_exprs = {column: f"item.{field}" for column, field in ITEM_FIELDS.items()}
    column_exprs["categories"] = "concat_ws('|', item.categories)"
    extra_columns = []
    if use_fallback:
        fallback_conditions = [
            f"{column_exprs[column]} IS NULL AND item.{field} IS NOT NULL"
            for column, field in RESHAPED_FIELDS.items()
        ]
        extra_columns.append(
            F.expr(f"{' OR '.join(fallback_conditions)} AS used_fallback")
        )
        column_exprs |= {
            column: f"coalesce({column_exprs[column]}, item.{field})"
            for column, field in RESHAPED_FIELDS.items()
        }
    fields = [
        json_text.leaf(expr).alias(column) for column, expr in column_exprs.items()
    ]
    return items.select(*keep_columns, "pos", *fields, *extra_columns)


def page_log(
    files: DataFrame, keep_columns: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return each archived page's item count, platform-reported metadata and last-page flag."""
    return _extract_page_metadata(files, keep_columns).drop("is_result")


def _extract_page_metadata(files: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return the `page_log` columns plus `is_result`: the page has items, or an empty item list and no error."""

    def parse_info_count(field: str) -> Column:
        return parsing.count(json_text.leaf(f"info.{field}"))

    def with_default_if_object(value: Column, default: int) -> Column:
        return when(col("is_object"), coalesce(nullifzero(value), lit(default)))

    pages = parse_pages(files.select(*keep_columns, "body")).select(
        *keep_columns,
        zeroifnull(array_size("items")).alias("items"),
        parse_info_count("totalResults").alias("total_results"),
        with_default_if_object(parse_info_count("pageSize"), DEFAULT_PAGE_SIZE).alias(
            "page_size"
        ),
        with_default_if_object(parse_info_count("page"), 1).alias("page"),
        "is_object",
        isnotnull("items").alias("has_list"),
        json_text.leaf("info.errorMsg").alias("error"),
    )
    note = F.expr("""
        CASE WHEN NOT is_object THEN 'payload was not a JSON object'
             WHEN items > 0 THEN 'ok'
             WHEN error <> '' THEN error
             ELSE 'no listItems in payload' END
    """)
    is_result = F.expr("items > 0 OR (has_list AND nvl(error, '') = '')")
    flags = {"is_last_page": F.expr("items < page_size"), "is_result": is_result}
    return pages.withColumns({"note": note, **flags}).drop(
        "is_object", "has_list", "error"
    )


def sweep_coverage(files: DataFrame, active_targets: DataFrame) -> DataFrame:
    """Report whether each target's sweep completed, for every day on which its platform archived any page.

    Listings on a missing page would appear delisted. A sweep is expected to cover its planned pages, or those
    up to the first partial page. A block page or an error envelope counts as neither readable nor partial.

    `status` is 'complete', 'cut_short', or 'not_swept' if there are no pages. `outcome` is the same, but splits
    complete sweeps into 'exhausted' (reached the end of the results) and 'page_limit' (stopped at the limit).
    """
    dated_pages = (
        parse_page_names(files)
        .dropna(subset="date")
        .withColumnRenamed("page", "number")
    )
    sweep_key = [*SNAPSHOT_KEY, "file_token"]
    unique_targets = first_row_per_key(
        active_targets, ["platform", "file_token"], ["priority"]
    ).withColumnRenamed("platform", "_platform")
    days = materialize_small_table(platform_days(dated_pages)).withColumn(
        "_platform", lower("platform")
    )
    planned_sweeps = unique_targets.join(days, "_platform").selectExpr(
        *sweep_key, "priority", "bucket", "pages AS planned_pages"
    )

    page_metadata = _extract_page_metadata(
        dated_pages.withColumn("blocked", is_block_page()),
        [*sweep_key, "number", "blocked"],
    )
    is_short = F.expr(
        "bool_or(IF(is_result AND NOT blocked AND number > 0, is_last_page, NULL)) AS is_short"
    )
    archived_pages = checkpoint(
        page_metadata.groupBy(*sweep_key, "number").agg(is_short)
    )
    last_pages = archived_pages.groupBy(*sweep_key).agg(
        F.expr("min(IF(is_short, number, NULL)) AS first_short")
    )
    expected_pages = least("planned_pages", "first_short")
    sweeps = checkpoint(
        planned_sweeps.join(last_pages, sweep_key, "left").withColumn(
            "owed_pages", expected_pages
        )
    )

    # Exclude unreadable pages and pages beyond the expected range, so that they can't mask a missing page.
    readable_count = F.expr(
        "count_if(is_short IS NOT NULL AND (number > owed_pages) IS NOT TRUE) AS readable"
    )
    is_exhausted = F.expr(
        "count_if(is_short IS NOT NULL AND number <= first_short) = min(first_short) AS exhausted"
    )
    coverage = (
        archived_pages.join(sweeps, sweep_key)
        .groupBy(*SNAPSHOT_KEY, "priority")
        .agg(readable_count, is_exhausted)
    )
    return sweeps.join(coverage, [*SNAPSHOT_KEY, "priority"], "left").selectExpr(
        *SNAPSHOT_KEY,
        "priority",
        "bucket",
        "planned_pages",
        "owed_pages",
        "zeroifnull(readable) AS readable_pages",
        "IF(readable IS NULL, 'not_swept', IF(readable >= owed_pages, 'complete', 'cut_short')) AS status",
        "IF(status = 'complete', IF(exhausted, 'exhausted', 'page_limit'), status) AS outcome",
    )


def field_drift(files: DataFrame) -> DataFrame:
    """Count the items containing each field, per date and platform, to detect schema drift.

    A field has `drifted` when its share of the items changed by at least 50 percentage points since the previous date.
    """
    items = _explode_items(parse_page_names(files).dropna(subset="date"), SNAPSHOT_KEY)
    # Each item also counts once under a null field name, which gives the totals in the same pass.
    fields = array_append(
        array_distinct(json_object_keys("item")), lit(None).cast("string")
    )
    counts = checkpoint(
        items.filter(json_text.is_object(col("item")))
        .select(*SNAPSHOT_KEY, explode(fields).alias("field"))
        .groupBy(*SNAPSHOT_KEY, "field")
        .agg(count("*").alias("present"))
        .withColumn("field", json_text.leaf("field"))
    )
    totals = counts.filter("field IS NULL").selectExpr(
        *SNAPSHOT_KEY, "present AS items"
    )
    # Each map's size is bounded by the number of dates.
    counts_by_date = map_from_entries(collect_list(struct("date", "present"))).alias(
        "by_date"
    )
    known_fields = (
        counts.dropna(subset="field").groupBy("platform", "field").agg(counts_by_date)
    )
    daily_counts = known_fields.join(totals, "platform").selectExpr(
        *SNAPSHOT_KEY,
        "field",
        "items",
        "zeroifnull(try_element_at(by_date, date)) AS present",
    )

    date_window = Window.partitionBy("platform", "field").orderBy("date")
    total, present = (col(name).cast("decimal(18,0)") for name in ("items", "present"))
    prev_total, prev_present = (
        lag(value).over(date_window) for value in (total, present)
    )
    has_drifted = (
        2 * F.abs(present * prev_total - prev_present * total) >= total * prev_total
    )
    return daily_counts.withColumn("drifted", has_drifted.eqNullSafe(True))
