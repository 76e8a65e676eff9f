"""Incrementally sync snapshots with an archive in which individual pages are added and overwritten.

Three append-only tables (see `jobs.logs`) store the stages: `landed_pages` has the current version of each page,
`page_sightings` the listings on that version, and `listing_changes` the cleaned rows. Listings that disappear when a
page is overwritten are marked `withdrawn`. `live_verdicts`, `refused_snapshots` and `skipped_pages` report the outcome.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from shelftide.jobs.logs import KEYS, newest, with_commit_number
from shelftide.operators import quality, sightings, targets
from shelftide.operators.brands import build_alias_table
from shelftide.operators.calendar import platform_days
from shelftide.operators.ranking import first_row_per_key
from shelftide.operators.snapshots import newest_first, union_snapshots
from shelftide.schema import OBSERVATION_KEY, SNAPSHOT_KEY
from shelftide.session import (
    checkpoint,
    build_key_filter,
    materialize_small_table,
    run_concurrently,
)
from shelftide.sources import folders
from shelftide.sources.store import Draft, Store, collect_partitions

# The highest version of a page wins. Pages that didn't come from a logged response have a null id, which sorts lowest.
PAGE_VERSION = ["landed_at", "response_id"]


class PageMerger:
    """Merges pages into a store's live snapshots, with fixed targets and aliases."""

    def __init__(
        self,
        target_list: DataFrame,
        brand_aliases: DataFrame,
        site_template: str = sightings.SITE_TEMPLATE,
    ):
        self.active = materialize_small_table(targets.active_targets(target_list))
        self.aliases = build_alias_table(brand_aliases)
        self.site_template = site_template

    def merge(self, draft: Draft, files: DataFrame) -> None:
        """Upsert pages by file name. `files` must be checkpointed and have unique file names.

        Each page is parsed once. Only listings on the new and replaced pages are shuffled, cleaned and written.
        The delta is applied to the quality gate's counts, so it can still accept or reject a whole snapshot.
        """
        pages = targets.match_pages(_with_page_version(files), self.active)
        metadata = checkpoint(
            pages.select("file_name", *PAGE_VERSION, "status", *SNAPSHOT_KEY)
        )
        run_concurrently(
            draft.spark,
            lambda: self._merge_listings(
                draft, sightings.archive_sightings(pages), metadata
            ),
            lambda: draft.append(
                "landed_pages",
                with_commit_number(draft, metadata.select("file_name", *PAGE_VERSION)),
            ),
            lambda: draft.upsert(
                "skipped_pages",
                targets.skipped_pages(metadata),
                ["file_name"],
                replaced=metadata,
            ),
        )

    def _merge_listings(
        self, draft: Draft, incoming: DataFrame, metadata: DataFrame
    ) -> None:
        snapshot_keys = materialize_small_table(
            platform_days(metadata.filter("status = 'matched'"))
        )
        partitions = collect_partitions(snapshot_keys, SNAPSHOT_KEY)

        def read_or_empty(name: str, template: DataFrame) -> DataFrame:
            return (
                draft.read(name, partitions)
                if name in draft
                else draft.spark.createDataFrame([], template.schema).limit(0)
            )

        incoming = with_commit_number(
            draft, incoming.withColumn("withdrawn", lit(False))
        )
        existing = read_or_empty("page_sightings", incoming)
        sighting_key = KEYS["page_sightings"]
        replaced = build_key_filter(metadata, ["file_name"])(existing).select(
            *sighting_key, lit(True).alias("withdrawn")
        )
        changes = checkpoint(
            first_row_per_key(
                union_snapshots(incoming, with_commit_number(draft, replaced)),
                sighting_key,
                ["withdrawn", "pos"],
            )
        )

        filter_affected = build_key_filter(changes, OBSERVATION_KEY)
        current = newest(
            "page_sightings", filter_affected(existing).unionByName(changes)
        ).filter("NOT withdrawn")
        merged = sightings.merge_sightings(current)
        cleaned = sightings.normalise(
            merged, self.aliases, site_template=self.site_template
        )
        upserts = checkpoint(
            with_commit_number(
                draft, cleaned.select(*sightings.LISTING_COLUMNS, "withdrawn")
            )
        )
        tombstones = (
            changes.filter("withdrawn")
            .select(*OBSERVATION_KEY, "withdrawn", "commit")
            .distinct()
        )
        listings = union_snapshots(
            upserts, tombstones.join(upserts, OBSERVATION_KEY, "left_anti")
        )
        before = newest(
            "listing_changes",
            filter_affected(read_or_empty("listing_changes", upserts)),
        ).filter("NOT withdrawn")
        run_concurrently(
            draft.spark,
            lambda: draft.append("page_sightings", changes, SNAPSHOT_KEY),
            lambda: draft.append("listing_changes", listings, SNAPSHOT_KEY),
            lambda: _revalidate_snapshots(draft, before, upserts, snapshot_keys),
        )


def get_latest_pages(store: Store, files: DataFrame) -> DataFrame:
    """Checkpoint and return the latest version of each page in `files`, skipping pages the store has a newer version of."""
    latest = first_row_per_key(
        _with_page_version(files), ["file_name"], newest_first(*PAGE_VERSION, "body")
    )
    if "landed_pages" not in store:
        return checkpoint(latest)
    version = struct(*PAGE_VERSION)
    landed = build_key_filter(files, ["file_name"])(store.read("landed_pages"))
    stored = materialize_small_table(
        landed.groupBy("file_name").agg(F.max(version).alias("known"))
    )
    return checkpoint(
        latest.join(stored, "file_name", "left").filter(
            isnull("known") | (version >= col("known"))
        )
    )


def archive_pages(
    store: Store, files: DataFrame, archive_dir: str, merger: PageMerger
) -> None:
    """Write pages to `archive_dir` and publish their snapshots. `files` uses the `payload_files` schema."""
    with store.commit() as draft:
        write_pages(draft, files, archive_dir, merger)


def write_pages(
    draft: Draft, files: DataFrame, archive_dir: str, merger: PageMerger
) -> DataFrame:
    """Like `archive_pages`, but as part of a larger commit. Returns the pages selected by `get_latest_pages`.

    The archive is written before the commit, so retrying a failed run brings the archive and tables back in sync.
    """
    pages = get_latest_pages(draft, files)
    run_concurrently(
        draft.spark,
        lambda: folders.write_page_archive(pages, archive_dir),
        lambda: merger.merge(draft, pages),
    )
    return pages


def merge_archive(draft: Draft, archive_dir: str, merger: PageMerger) -> None:
    """Merge the files in `archive_dir` that were added or overwritten since the last merge."""
    ingested = (
        newest("landed_pages", draft.read("landed_pages"))
        if "landed_pages" in draft
        else None
    )
    files = checkpoint(
        folders.read_page_archive(draft.spark, archive_dir, known=ingested)
    )
    if ingested is None or not files.isEmpty():
        merger.merge(draft, files)


def _with_page_version(files: DataFrame) -> DataFrame:
    response_id = (
        col("response_id")
        if "response_id" in files.columns
        else lit(None).cast("bigint")
    )
    return files.select(
        "file_name", "body", "landed_at", response_id.alias("response_id")
    )


def _revalidate_snapshots(
    draft: Draft, before: DataFrame, after: DataFrame, snapshot_keys: DataFrame
) -> None:
    """Rerun the quality gate for `snapshot_keys`, given their changed listings `before` and `after` the merge."""
    added = quality.profile_snapshots(after)
    count_columns = [name for name in added.columns if name not in SNAPSHOT_KEY]
    profiles = [
        added,
        quality.profile_snapshots(before).withColumns(
            {name: -col(name) for name in count_columns}
        ),
    ]
    profiles += [draft.read("live_verdicts")] if "live_verdicts" in draft else []
    totals = (
        union_snapshots(*profiles)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    draft.write(
        "live_verdicts", quality.apply_quality_gate(totals.filter("listings > 0"))
    )
    draft.upsert(
        "refused_snapshots",
        quality.find_rejected_snapshots(draft.read("live_verdicts"), snapshot_keys),
        SNAPSHOT_KEY,
        replaced=snapshot_keys,
    )
