"""Dashboard queries and the daily pipeline that publishes the dashboard data."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count

from shelftide.jobs import daily, publish, report, spreadsheets
from shelftide.operators import changes, rollups, serving
from shelftide.operators.calendar import (
    CHART_WINDOW_DATES,
    latest_date,
    get_recent_dates,
)
from shelftide.operators.history import build_history, history_since, latest_history
from shelftide.operators.snapshots import observations
from shelftide.plans import inputs
from shelftide.sources.store import Store


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listings as compact dashboard cards."""
    return serving.listing_cards(latest_history(inputs.scoped_rows(spark, data_dir)))


def listing_search(
    spark: SparkSession,
    data_dir: str,
    text: str = " MatCHA ",
    brand: str | None = None,
    subcategory: str | None = "Green Tea",
    sort_by: str = "promo_price",
    descending: bool = False,
) -> DataFrame:
    """Search the latest listings. Defaults to matcha in the Green Tea subcategory, cheapest first."""
    return serving.search_listings(
        inputs.observed_latest(spark, data_dir),
        text,
        brand,
        subcategory,
        sort_by,
        descending,
    )


def price_series(
    spark: SparkSession, data_dir: str, num_dates: int = CHART_WINDOW_DATES
) -> DataFrame:
    """Return each listing's price series over the last `num_dates` collection dates."""
    scoped_df = inputs.scoped_rows(spark, data_dir)
    return serving.price_series(
        observations(scoped_df), get_recent_dates(scoped_df, num_dates)[0]
    )


def variant_switched_items(
    spark: SparkSession, data_dir: str, num_dates: int = CHART_WINDOW_DATES
) -> DataFrame:
    """Return the listings whose variant changed within the last `num_dates` collection dates."""
    scoped_df = inputs.scoped_rows(spark, data_dir)
    start_date = get_recent_dates(scoped_df, num_dates)[0]
    return serving.variant_switches(history_since(scoped_df, start_date), start_date)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the latest selling prices."""
    return serving.price_histogram(inputs.observed_latest(spark, data_dir))


def leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands, sellers and subcategories by listing count on the latest date."""
    return serving.leaderboards(latest_history(inputs.scoped_rows(spark, data_dir)))


def top_brand_trend(
    spark: SparkSession, data_dir: str, num_brands: int = 8
) -> DataFrame:
    """Return daily metrics for the largest brands as of the latest date."""
    scoped_df = inputs.scoped_rows(spark, data_dir)
    max_date = latest_date(scoped_df)
    top_brands = serving.largest_brands(
        observations(scoped_df.filter(col("date") == max_date)), num_brands
    )
    return serving.top_brand_trend(
        rollups.build_rollup_for_names(
            build_history(scoped_df), "brand_name", top_brands
        ),
        max_date,
        num_brands,
    )


def change_feed(
    spark: SparkSession, data_dir: str, limit: int = changes.FEED_LENGTH
) -> DataFrame:
    """Return the most significant changes on the latest date."""
    return changes.change_feed(
        changes.latest_changes(inputs.scoped_rows(spark, data_dir)), limit
    )


def change_counts(
    spark: SparkSession, data_dir: str, limit: int = changes.FEED_LENGTH
) -> DataFrame:
    """Count the latest changes by type, including those omitted from the feed."""
    return changes.change_counts(
        changes.latest_changes(inputs.scoped_rows(spark, data_dir)), limit
    )


def top_movers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the largest price drops and increases on the latest date, excluding variant switches."""
    return changes.top_movers(latest_history(inputs.scoped_rows(spark, data_dir)), k)


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = inputs.AS_OF,
) -> DataFrame:
    """Publish the eight daily tables and return each table's row count and date range."""
    store = Store(spark, out_dir)
    raw_df = inputs.raw_rows(spark, data_dir)
    allowlist = inputs.allow_list(spark, data_dir)
    publish.publish(store, raw_df, allowlist, as_of, with_report=False)

    def compute_table_stats(name: str) -> DataFrame:
        table = store.read(name)
        return table.selectExpr(
            "date" if "date" in table.columns else "date(NULL) AS date"
        ).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "bigint(size(collect_set(date))) AS date_count",
            "min(date) AS first_date",
            "max(date) AS last_date",
        )

    return reduce(DataFrame.union, map(compute_table_stats, publish.TABLES))


def report_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = inputs.AS_OF,
) -> DataFrame:
    """Publish the dashboard's JSON report and its source tables, and return each section's size."""
    store = Store(spark, out_dir)
    publish.publish(
        store,
        inputs.raw_rows(spark, data_dir),
        inputs.allow_list(spark, data_dir),
        as_of,
    )
    return report.section_sizes(store)


def report_meta(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = inputs.AS_OF,
) -> DataFrame:
    """Publish the report and return its metadata: generation time, dates covered, and lapsed or excluded platforms."""
    store = Store(spark, out_dir)
    publish.publish(
        store,
        inputs.raw_rows(spark, data_dir),
        inputs.allow_list(spark, data_dir),
        as_of,
    )
    meta_schema = """
        generated_at timestamp_ntz, today date, currency string, dates array<string>, latest_date date, days_old int,
        lapsed_platforms array<string>, excluded_platforms array<string>"""
    meta = report.read_report_fields(store, f"meta struct<{meta_schema}>").select(
        "meta.*"
    )
    return meta.withColumns(
        {
            name: array_join(name, ", ")
            for name, dtype in meta.dtypes
            if dtype == "array<string>"
        }
    )


def publish_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = inputs.AS_OF,
) -> DataFrame:
    """Publish each of the eight tables as a single sorted CSV file, and return every record's date, label and price."""
    store = Store(spark, out_dir)
    raw_df = inputs.raw_rows(spark, data_dir)
    allowlist = inputs.allow_list(spark, data_dir)
    publish.publish(store, raw_df, allowlist, as_of, with_report=False, with_csv=True)
    label_columns = {
        **publish.ROLLUPS,
        "market_daily": "platform",
        "data_quality": "metric",
    }

    def read_published_csv(name: str) -> DataFrame:
        records = spreadsheets.read_sheet(store, name)
        return records.selectExpr(
            f"'{name}.csv' AS file_name",
            "record_no",
            f"date({_first_existing_column(records, 'date')}) AS date",
            label_columns.get(name, "platform || ':' || item_id") + " AS label",
            f"try_cast({_first_existing_column(records, 'promo_price', 'median_promo_price')} AS double) AS price",
        )

    return reduce(DataFrame.union, map(read_published_csv, publish.TABLES))


def collect_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = date(2025, 5, 1),
) -> DataFrame:
    """Run the full daily pipeline, from the request log to the tables and report, and return their totals per date."""
    store = Store(spark, out_dir)
    daily.collect_and_publish(
        store,
        inputs.request_log(spark, data_dir),
        *_read_input_tables(spark, data_dir),
        as_of,
    )
    return _published_totals(store)


def recover_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = date(2025, 4, 26),
    day: date | None = None,
) -> DataFrame:
    """Recover archived days, including those with schema drift, republish all outputs and return the totals per date."""
    store = Store(spark, out_dir)
    daily.recover_and_publish(
        store,
        inputs.archive(spark, data_dir),
        *_read_input_tables(spark, data_dir),
        as_of,
        day,
    )
    return _published_totals(store)


def _read_input_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    readers = inputs.target_list, inputs.alias_list, inputs.raw_rows, inputs.allow_list
    return [read(spark, data_dir) for read in readers]


def _first_existing_column(df: DataFrame, *columns: str) -> str:
    return next((name for name in columns if name in df.columns), "NULL")


def _published_totals(store: Store) -> DataFrame:
    """Compute the row count and the sums of selling prices and units sold per published output and date."""
    outputs = {name: store.read(name) for name in publish.TABLES}
    data_quality_date = outputs["data_quality"].selectExpr(
        "date(max(IF(metric = 'latest_date', value, NULL)))"
    )
    outputs["data_quality"] = outputs["data_quality"].withColumn(
        "date", data_quality_date.scalar()
    )
    report_date = report.read_report_fields(
        store, "meta struct<latest_date: date>"
    ).select("meta.latest_date")
    cards = store.spark.read.json(
        f"{store.locations('report')[0]}/skus", "promo double, sold_d bigint"
    )
    outputs["report"] = cards.withColumn("date", report_date.scalar())

    def select_measures(name: str, df: DataFrame) -> DataFrame:
        price_column = _first_existing_column(
            df, "promo_price", "median_promo_price", "promo"
        )
        sold_column = _first_existing_column(df, "units_sold_delta", "sold_d")
        return df.selectExpr(
            f"'{name}' AS output",
            "date",
            f"double({price_column}) AS price",
            f"bigint({sold_column}) AS sold",
        )

    return (
        reduce(DataFrame.union, map(select_measures, outputs, outputs.values()))
        .groupBy("output", "date")
        .agg(
            count("*").alias("row_count"),
            F.sum("price").alias("price_sum"),
            F.sum("sold").alias("sold_delta"),
        )
        .fillna(0)
    )
