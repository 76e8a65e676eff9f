"""Streaming queries over collector output: result pages and the request log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelftide.jobs import pages
from shelftide.operators import responses
from shelftide.operators.sightings import SITE_TEMPLATE
from shelftide.operators.targets import page_name
from shelftide.session import checkpoint
from shelftide.sources.store import Draft, Store
from shelftide.streaming.sink import commit_each_batch


def stream_page_snapshots(
    files: DataFrame,
    target_list: DataFrame,
    brand_aliases: DataFrame,
    store: Store,
    site_template: str = SITE_TEMPLATE,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `jobs.logs.live_snapshots` to match a rebuild from the latest copy of each result page."""
    merger = pages.PageMerger(target_list, brand_aliases, site_template)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        merger.merge(draft, pages.get_latest_pages(draft, batch))

    return commit_each_batch(files, store, "live_snapshots", process_batch, interval)


def stream_archive_snapshots(
    archive_dir: str,
    target_list: DataFrame,
    brand_aliases: DataFrame,
    store: Store,
    site_template: str = SITE_TEMPLATE,
    interval: str | None = None,
) -> StreamingQuery:
    """Update snapshots like `stream_page_snapshots`, from a folder of gzipped pages written by another process.

    Spark's file stream source doesn't detect overwritten files. A rate source therefore triggers the micro-batches,
    and each one compares the folder listing with the pages already recorded in the store.
    """
    merger = pages.PageMerger(target_list, brand_aliases, site_template)
    trigger_stream = store.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return commit_each_batch(
        trigger_stream,
        store,
        None,
        lambda draft, _: pages.merge_archive(draft, archive_dir, merger),
        interval,
    )


def stream_responses_to_archive(
    request_log: DataFrame,
    archive_dir: str,
    target_list: DataFrame,
    brand_aliases: DataFrame,
    store: Store,
    site_template: str = SITE_TEMPLATE,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each valid result page in a request log to `archive_dir` and update its snapshots.

    A page fetched later on the same day overwrites the earlier copy, both in the archive and in
    `jobs.logs.live_snapshots`. All other responses go to `unarchived_responses` with a `reason`: the verdict of a
    blocked or failed response, or 'superseded' if a newer copy of the page has already arrived.
    """
    merger = pages.PageMerger(target_list, brand_aliases, site_template)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        classified = responses.classify(
            batch.withColumn("content", col("body"))
        ).withColumn("file_name", page_name())
        log_columns = ["response_id", "run_date", "file_name"]
        candidates = checkpoint(
            classified.selectExpr(
                *log_columns, "verdict", "content AS body", "fetched_at AS landed_at"
            )
        )
        archived = pages.write_pages(
            draft, candidates.filter("verdict = 'ok'"), archive_dir, merger
        )
        reasons = candidates.selectExpr(
            *log_columns, "IF(verdict = 'ok', 'superseded', verdict) AS reason"
        ).distinct()
        unarchived = checkpoint(
            reasons.join(archived.select("response_id"), "response_id", "left_anti")
        )
        draft.upsert("unarchived_responses", unarchived, ["response_id"], ["run_date"])

    return commit_each_batch(
        request_log, store, "page_archive", process_batch, interval
    )


def monitor_blocked_responses(
    request_log: DataFrame,
    store: Store,
    window: str = "10 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `wall_monitor`: successful, blocked and failed response counts per window, platform and transport.

    Spark's state store tracks the responses and counts. Each micro-batch rewrites only the affected day partitions.
    """

    def process_batch(draft: Draft, updated_counts: DataFrame) -> None:
        counts_with_day = checkpoint(
            updated_counts.withColumn("day", col("window_start").cast("date"))
        )
        draft.upsert("wall_monitor", counts_with_day, responses.MONITORED, ["day"])

    counts = responses.verdict_counts(responses.timed_verdicts(request_log, window))
    return commit_each_batch(counts, store, "wall_monitor", process_batch, interval)
