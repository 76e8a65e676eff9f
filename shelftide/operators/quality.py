"""Data quality checks to review before reporting: completeness, freshness and failed-run detection."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    zeroifnull,
)

from shelftide.functions.numbers import difference, percent
from shelftide.functions.text import has_text, has_thai
from shelftide.operators.calendar import latest_date
from shelftide.operators.scope import absent_platforms
from shelftide.operators.snapshots import (
    VERSION_COLUMNS,
    deduplicate,
    observations,
    union_snapshots,
)
from shelftide.schema import LISTING_KEY, OBSERVATION_KEY, SNAPSHOT_KEY, SNAPSHOT_TYPES

# The fields that every listing should have.
REQUIRED_FIELDS = [
    "product_name",
    "retail_price",
    "promo_price",
    "date",
    "seller_name",
    "brand_name",
    "category",
    "subcategory",
    "review_count",
]
REQUIRED_FILL_PCT = 90

# Platforms show these only once a listing has enough activity, so missing values are expected.
OPTIONAL_FIELDS = ["units_sold", "rating"]

# Quality report metrics, in display order.
METRICS = [
    "raw_rows_read",
    "duplicate_rows_dropped",
    "rows_in_master",
    "unique_skus",
    "collection_dates",
    "latest_date",
    "days_since_collection",
    "skus_in_latest",
    "sponsored_in_latest",
    "platforms_in_latest",
    "platforms_excluded_by_config",
    "platforms_missing_today",
    *[f"missing_{field}" for field in REQUIRED_FIELDS],
    *[f"no_{field}_shown" for field in OPTIONAL_FIELDS],
    "unparsed_sold_strings",
    "comparison_available",
]

_PLATFORM_LIST_SQL = "array_join(sort_array(collect_set(platform)), ', ')"


def is_filled(field: str) -> Column:
    """Return whether a snapshot field is populated. Zero counts as a value; NaN and whitespace do not."""
    if SNAPSHOT_TYPES[field] == "string":
        return has_text(field)
    return (
        expr(f"nanvl({field}, NULL) IS NOT NULL")
        if SNAPSHOT_TYPES[field] == "double"
        else isnotnull(field)
    )


def _has_unparsed_badge() -> Column:
    return isnull("units_sold") & has_text("units_sold_raw")


def profile_snapshots(
    snapshots: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Count total, sponsored and promoted listings, plus `filled_<field>` values, per deduplicated snapshot.

    The quality gate and the completeness report both use this profile, so one scan serves both.
    """
    return _count_flags(snapshots.select(*keys, *_profile_flags()), keys)


def profile_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Compute `profile_snapshots` for raw rows, projecting to flags first to keep the deduplication shuffle small."""
    flags_df = deduplicate(
        raw_df.select(*OBSERVATION_KEY, *VERSION_COLUMNS, *_profile_flags())
    )
    return _count_flags(flags_df.drop("item_id", *VERSION_COLUMNS), SNAPSHOT_KEY)


def _profile_flags() -> list[Column]:
    return [
        col("is_sponsored").alias("sponsored"),
        expr("nanvl(discount_pct, 0) > 0 AS promoted"),
        *[
            is_filled(field).alias(f"filled_{field}")
            for field in REQUIRED_FIELDS + OPTIONAL_FIELDS
        ],
    ]


def _count_flags(flags_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = [
        count_if(flag).alias(flag) for flag in flags_df.columns if flag not in keys
    ]
    return flags_df.groupBy(*keys).agg(count("*").alias("listings"), *counts)


def apply_quality_gate(profiles: DataFrame) -> DataFrame:
    """Add `failed_field` and `passed` to the output of `profile_snapshots`.

    A change to a platform's page layout yields rows that are well-formed but empty. A snapshot passes
    if at least half of its rows have a title and at least half have a price.
    """
    failed_field = expr("""
        CASE WHEN 2 * filled_product_name < listings THEN 'product_name'
             WHEN 2 * filled_promo_price < listings THEN 'promo_price' END
    """)
    return profiles.withColumns(
        {"failed_field": failed_field, "passed": failed_field.isNull()}
    )


def select_gate_results(gate_results: DataFrame) -> DataFrame:
    """Select the pass/fail results and supporting counts from the output of `apply_quality_gate`."""
    return gate_results.selectExpr(
        *SNAPSHOT_KEY,
        "listings",
        "filled_product_name AS named",
        "filled_promo_price AS priced",
        "failed_field",
        "passed",
    )


def find_rejected_snapshots(gate_results: DataFrame, attempted: DataFrame) -> DataFrame:
    """Return the `attempted` dates and platforms with no snapshot that passed the quality gate, with a `reason`."""
    rejected = attempted.join(gate_results, SNAPSHOT_KEY, "left").filter(
        "passed IS NOT TRUE"
    )
    return rejected.selectExpr(
        *SNAPSHOT_KEY,
        "coalesce('mostly without ' || failed_field, 'no listings') AS reason",
    )


def filter_passing_snapshots(
    snapshots: DataFrame, gate_results: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Keep only rows from snapshots that passed the quality gate."""
    return snapshots.join(
        gate_results.filter("passed").select(*keys), list(keys), "left_semi"
    ).select(*snapshots.columns)


def field_completeness(
    profiles: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Return the fill rate per snapshot and field, flagging required fields below `REQUIRED_FILL_PCT`."""
    fields = REQUIRED_FIELDS + OPTIONAL_FIELDS
    stack_args = ", ".join(
        f"'{field}', {field in REQUIRED_FIELDS}, filled_{field}" for field in fields
    )
    counts = profiles.selectExpr(
        *keys,
        f"stack({len(fields)}, {stack_args}) AS (field, required, filled)",
        "listings AS total",
    )
    flagged = expr(f"required AND 100 * filled < {REQUIRED_FILL_PCT} * total")
    return counts.withColumns(
        {"filled_pct": percent("filled", "total"), "flagged": flagged}
    )


def snapshot_summary(raw_df: DataFrame) -> DataFrame:
    """Count raw rows, collection runs, and unique, sponsored and promoted listings per date and platform."""
    raw_counts = raw_df.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("raw_rows"), count_distinct("collected_at").alias("runs")
    )
    return raw_counts.join(
        profile_snapshots(deduplicate(raw_df)).select(
            *SNAPSHOT_KEY, "listings", "sponsored", "promoted"
        ),
        SNAPSHOT_KEY,
    )


def title_script_share(snapshots: DataFrame) -> DataFrame:
    """Return the share of Thai titles per snapshot, which drops sharply when a platform serves translations."""
    counts = snapshots.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("listings"),
        count_if(has_thai("product_name")).alias("thai_titles"),
    )
    return counts.withColumn("thai_pct", percent("thai_titles", "listings"))


def find_unparsed_badges(observations_df: DataFrame, latest: date) -> DataFrame:
    """Summarise the sold-badge strings that could not be parsed into a count, to expose unsupported formats."""
    return (
        observations_df.filter(_has_unparsed_badge())
        .groupBy("platform", "units_sold_raw")
        .agg(
            count("*").alias("history_rows"),
            count_if(col("date") == latest).alias("latest_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _coverage(df: DataFrame, as_of: date) -> DataFrame:
    """Return one row with comma-separated `platforms`, sorted `dates` and the latest date's age, `days_old`."""
    return (
        df.select(*SNAPSHOT_KEY)
        .distinct()
        .agg(
            expr(f"{_PLATFORM_LIST_SQL} AS platforms"),
            sort_array(collect_set("date")).alias("dates"),
            datediff(lit(as_of), F.max("date")).alias("days_old"),
        )
    )


def freshness(df: DataFrame, as_of: date) -> DataFrame:
    """Report data freshness. Processing still runs after a failed collection, so stale data must be flagged."""
    return _coverage(df, as_of).selectExpr(
        "platforms",
        "bigint(size(dates)) AS date_count",
        "array_min(dates) AS first_date",
        "array_max(dates) AS latest_date",
        "try_element_at(dates, -2) AS prev_date",
        "size(dates) > 1 AS has_comparison",
        "days_old",
        "days_old > 0 AS is_stale",
    )


def run_summary(market: DataFrame, max_drop_pct: float = 25) -> DataFrame:
    """Compare each `market_daily` row with the platform's previous one. A large SKU drop suggests a partial crawl."""
    platform_window = Window.partitionBy("platform").orderBy("date")

    def diff_from_previous(column: str, digits: int) -> Column:
        return difference(column, lag(column).over(platform_window), digits)

    skus = col("skus")
    prev_skus = lag("skus").over(platform_window)
    return market.select(
        *SNAPSHOT_KEY,
        lag("date").over(platform_window).alias("prev_date"),
        "skus",
        (skus - prev_skus).alias("skus_change"),
        "median_promo_price",
        diff_from_previous("median_promo_price", 2).alias("median_change"),
        "promo_penetration_pct",
        diff_from_previous("promo_penetration_pct", 1).alias(
            "promo_penetration_change"
        ),
        (skus * 100 < prev_skus * (100 - max_drop_pct))
        .eqNullSafe(True)
        .alias("shelf_shrank"),
    )


def _metric_sql(
    name: str, value: str, note: str, flagged: str = "false", shown: str = "true"
) -> str:
    """Build the SQL struct for one quality report row. All arguments except `name` are SQL expressions."""
    return (
        f"named_struct('metric', '{name}', 'value', string({value}), 'flagged', ({flagged}) IS TRUE, "
        f"'note', {note}, 'shown', {shown})"
    )


def _build_report_section(aggregates: DataFrame, *metrics: str) -> DataFrame:
    return (
        aggregates.selectExpr(f"inline(array({', '.join(metrics)}))")
        .filter("shown")
        .drop("shown")
    )


def _volume_metrics(df: DataFrame, counts: DataFrame) -> DataFrame:
    if "prev_date" in df.columns:
        deduped_counts = df.selectExpr("1L AS kept", "bigint(prev_date IS NULL) AS n")
    else:
        deduped_counts = (
            df.groupBy(*LISTING_KEY)
            .agg(count_distinct("date").alias("kept"))
            .selectExpr("kept", "1L AS n")
        )
    partial_counts = union_snapshots(
        deduped_counts,
        counts.selectExpr("raw_rows", "IF(kept, raw_rows, 0) AS delivered"),
    )
    return _build_report_section(
        partial_counts.agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in partial_counts.columns]
        ),
        _metric_sql("raw_rows_read", "raw_rows", "'all platforms, repeats included'"),
        _metric_sql(
            "duplicate_rows_dropped",
            "delivered - kept",
            "'reruns and repeated deliveries, in scope'",
        ),
        _metric_sql(
            "rows_in_master", "kept", "'one row per listing and collection date'"
        ),
        _metric_sql("unique_skus", "n", "'listings seen on any date'"),
    )


def _calendar_metrics(df: DataFrame, as_of: date) -> DataFrame:
    recent_dates_sql = "array_join(CAST(slice(dates, greatest(size(dates) - 4, 1), 5) AS array<string>), ', ')"
    return _build_report_section(
        _coverage(df, as_of),
        _metric_sql(
            "collection_dates", "size(dates)", f"'most recent: ' || {recent_dates_sql}"
        ),
        _metric_sql(
            "latest_date", "array_max(dates)", "'the greatest date over all platforms'"
        ),
        _metric_sql(
            "days_since_collection",
            "days_old",
            "'above 0, the last run failed or never ran'",
            "days_old > 0",
        ),
        _metric_sql(
            "comparison_available",
            "'no'",
            "'changes need a second collection date'",
            shown="size(dates) = 1",
        ),
    )


def _absent_platform_metrics(counts: DataFrame) -> DataFrame:
    note = "'absent on the latest date only; their listings do not count as gone'"
    list_exprs = [
        f"array_join({status}_platforms, ', ') AS {status}"
        for status in ("excluded", "lapsed")
    ]
    return _build_report_section(
        absent_platforms(counts).selectExpr("*", *list_exprs),
        _metric_sql(
            "platforms_excluded_by_config",
            "excluded",
            "'not on the allow-list'",
            shown="excluded <> ''",
        ),
        _metric_sql(
            "platforms_missing_today",
            "lapsed",
            note,
            flagged="true",
            shown="size(lapsed_platforms) > 0",
        ),
    )


def _latest_date_metrics(latest: DataFrame) -> DataFrame:
    aggregates = (
        latest if "prev_date" in latest.columns else observations(latest)
    ).agg(
        count("*").alias("n"),
        count_if("is_sponsored").alias("sponsored"),
        expr(f"{_PLATFORM_LIST_SQL} AS names"),
        count_if(_has_unparsed_badge()).alias("unread"),
        *[
            count_if(~is_filled(field)).alias(f"no_{field}")
            for field in REQUIRED_FIELDS + OPTIONAL_FIELDS
        ],
    )

    def build_missing_note(field: str) -> str:
        return f"bround(zeroifnull(try_divide(100 * no_{field}, n)), 1) || '% of the latest listings'"

    max_missing_pct = 100 - REQUIRED_FILL_PCT
    return _build_report_section(
        aggregates,
        _metric_sql(
            "skus_in_latest", "n", "'listings on the latest date, adverts included'"
        ),
        _metric_sql(
            "sponsored_in_latest", "sponsored", "'adverts, which the rollups leave out'"
        ),
        _metric_sql(
            "platforms_in_latest",
            "names",
            "'platforms that collected on the latest date'",
        ),
        *[
            _metric_sql(
                f"missing_{field}",
                f"no_{field}",
                build_missing_note(field),
                f"100 * no_{field} > {max_missing_pct} * n",
            )
            for field in REQUIRED_FIELDS
        ],
        *[
            _metric_sql(f"no_{field}_shown", f"no_{field}", build_missing_note(field))
            for field in OPTIONAL_FIELDS
        ],
        _metric_sql(
            "unparsed_sold_strings", "unread", "'sold badges that gave no count'"
        ),
    )


def quality_report(df: DataFrame, counts: DataFrame, as_of: date) -> DataFrame:
    """Build the data quality report, with columns `metric`, `value`, `flagged` and `note`.

    `counts` is the `delivery_counts` output for all raw rows. `df` holds either the in-scope raw rows or
    the history built from them; passing the history avoids the deduplication shuffles.
    """
    in_scope_counts = counts.filter("kept")
    sections = [
        _volume_metrics(df, counts),
        _calendar_metrics(in_scope_counts, as_of),
        _absent_platform_metrics(counts),
        _latest_date_metrics(df.filter(col("date") == latest_date(in_scope_counts))),
    ]
    return reduce(DataFrame.union, sections)
