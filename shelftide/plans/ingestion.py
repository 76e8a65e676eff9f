"""Ingestion queries that build snapshots from archived result pages and request logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftide.jobs import collect, rebuild, sweeps
from shelftide.operators import changes, pages, responses, sightings, targets
from shelftide.operators.calendar import platform_days
from shelftide.operators.ranking import add_row_numbers
from shelftide.operators.snapshots import join_lists, shelf_sort_order
from shelftide.plans import inputs
from shelftide.schema import OBSERVATION_KEY, RUN_KEY, SNAPSHOT_KEY, SNAPSHOT_COLUMNS
from shelftide.sources.store import Store, collect_partitions


def _lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return inputs.target_list(spark, data_dir), inputs.alias_list(spark, data_dir)


def active_targets(
    spark: SparkSession,
    data_dir: str,
    platform: str | None = None,
    contains: str | None = None,
) -> DataFrame:
    """Return the active shelf and keyword targets, optionally filtered by platform or substring."""
    return targets.active_targets(
        inputs.target_list(spark, data_dir), platform, contains
    )


def payload_target_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata parsed from each archived page's file name, joined to its target."""
    matched_df = inputs.matched_archive(spark, data_dir)
    return matched_df.select(
        "file_name",
        "status",
        *SNAPSHOT_KEY,
        "page",
        "priority",
        "category",
        "subcategory",
        "bucket"
    )


def payload_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of raw text fields per item on each archived page."""
    return inputs.raw_sightings(spark, data_dir)


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count and pagination metadata of each archived page."""
    return pages.page_log(inputs.archive(spark, data_dir))


def sweep_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which targets were fully swept each day. A missing page makes its listings appear delisted."""
    return pages.sweep_coverage(
        inputs.archive(spark, data_dir), active_targets(spark, data_dir)
    )


def departure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing that disappeared between two sweeps as dropped from the results or possibly missed."""
    sightings_df = sightings.archive_sightings(inputs.matched_archive(spark, data_dir))
    return sightings.departure_causes(sightings_df, sweep_coverage(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the item fields present in each day's pages and flag the days with schema drift."""
    return pages.field_drift(inputs.archive(spark, data_dir))


def normalize_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every sighting to the snapshot schema, without merging duplicate sightings of a listing."""
    sightings_df = sightings.archive_sightings(inputs.matched_archive(spark, data_dir))
    listings_df = sightings.normalise(
        sightings_df, inputs.aliases(spark, data_dir)
    ).withColumnRenamed("bucket", "query_bucket")
    return join_lists(
        listings_df.select("file_name", "pos", *sightings.LISTING_COLUMNS)
    )


def _load_merged_offers(
    spark: SparkSession, data_dir: str, reshaped: bool
) -> DataFrame:
    raw_df = sightings.archive_sightings(
        inputs.matched_archive(spark, data_dir), reshaped
    )
    return sightings.reconcile_prices(
        sightings.clean_prices(sightings.clean_texts(sightings.merge_sightings(raw_df)))
    )


def merge_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's first sighting per day, with all the query buckets it appeared in."""
    merged_df = join_lists(
        sightings.clean_flags(_load_merged_offers(spark, data_dir, reshaped=False))
    )
    sighting_cols = [
        "file_name",
        "pos",
        "subcategory",
        "sku_id",
        "product_name",
        "promo_price",
        "is_sponsored",
    ]
    return merged_df.select(
        *OBSERVATION_KEY, *sighting_cols, "sightings", "query_bucket"
    )


def payload_shape_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse titles and prices, falling back to the alternate item schema to recover a rejected day."""
    offer_cols = ["product_name", "promo_price", "retail_price", "discount_pct"]
    return _load_merged_offers(spark, data_dir, reshaped=True).select(
        *OBSERVATION_KEY, *offer_cols, "used_fallback"
    )


def bucket_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new listings each page contributed, to show which requests are worth making."""
    return sightings.bucket_yield(inputs.matched_archive(spark, data_dir))


def sweep_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, keep_pct: float = 95
) -> DataFrame:
    """Write a pruned target list that still covers `keep_pct` of listings and return the pages per target."""
    store = Store(spark, out_dir)
    sweeps.revise_targets(
        store,
        inputs.archive(spark, data_dir),
        inputs.target_list(spark, data_dir),
        keep_pct,
    )
    return store.read("sweep_plan").select(
        "priority", "platform", "bucket", "pages_seen", "pages", "kept"
    )


def payload_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Re-parse the archive, optionally for a single day, and return the stored snapshots."""
    store = Store(spark, out_dir)
    rebuild.rebuild_snapshots(
        store, inputs.archive(spark, data_dir), *_lists(spark, data_dir), day
    )
    return join_lists(store.read("snapshots").select(*SNAPSHOT_COLUMNS))


def rebuild_and_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-parse the archive, run a full refresh and return each snapshot's origin and totals."""
    store = Store(spark, out_dir)
    refresh_inputs = inputs.raw_rows(spark, data_dir), inputs.allow_list(
        spark, data_dir
    )
    archive_df = inputs.archive(spark, data_dir)
    rebuild.rebuild_and_refresh(
        store, archive_df, *_lists(spark, data_dir), *refresh_inputs, as_of=inputs.AS_OF
    )
    totals_df = changes.status_totals(store.read("history"))
    origins_df = platform_days(store.read("snapshots")).selectExpr(
        "*", "'rebuilt' AS origin"
    )
    return origins_df.join(totals_df, SNAPSHOT_KEY, "right").fillna("stored", "origin")


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response so that a blocked request is not mistaken for an empty shelf."""
    triaged_df = responses.triage(inputs.request_log(spark, data_dir))
    return triaged_df.select("response_id", *RUN_KEY, "verdict", "items")


def collect_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the snapshot of every successful run in the request log and return each run's outcome."""
    store = Store(spark, out_dir)
    collect.process_runs(
        store, inputs.request_log(spark, data_dir), *_lists(spark, data_dir)
    )
    return store.read("run_outcomes").drop("started_at")


def collected_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all successful collector runs into one stored snapshot per day and platform, returned in shelf order."""
    store = Store(spark, out_dir)
    outcomes_df = collect.process_runs(
        store, inputs.request_log(spark, data_dir), *_lists(spark, data_dir)
    )
    merged_df = store.read(
        "snapshots",
        collect_partitions(
            outcomes_df.filter("outcome = 'written'"), ["run_date", "platform"]
        ),
    )
    snapshots_df = join_lists(merged_df).withColumnRenamed("src_seq", "collector_id")
    return add_row_numbers(
        snapshots_df, [*SNAPSHOT_KEY, *shelf_sort_order()], {"position": SNAPSHOT_KEY}
    )


def wall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each collector's streaks of consecutive blocked runs."""
    return responses.wall_streaks(
        responses.runs(responses.screen(inputs.request_log(spark, data_dir)))
    )
