"""Append-only change log tables written by the streaming jobs, and their compaction job.

Appending keeps small batches cheap regardless of table size. For each key, the row with the highest `commit` wins.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from shelftide.operators import history, quality
from shelftide.operators.ranking import first_row_per_key
from shelftide.operators.sightings import LISTING_COLUMNS
from shelftide.schema import LISTING_KEY, OBSERVATION_KEY
from shelftide.sources.store import Draft, Store

KEYS = {
    "state_changes": LISTING_KEY,
    "landed_pages": ["file_name"],
    "page_sightings": [*OBSERVATION_KEY, "file_name"],
    "listing_changes": OBSERVATION_KEY,
}


def with_commit_number(draft: Draft, df: DataFrame) -> DataFrame:
    """Add a `commit` column with the number the draft will have once committed."""
    return df.withColumn("commit", lit(draft.commits + 1).cast("bigint"))


def newest(table_name: str, df: DataFrame) -> DataFrame:
    """Deduplicate `df` on the key of `table_name`, keeping the row from the latest commit."""
    return first_row_per_key(df, KEYS[table_name], [desc("commit")])


def listing_states(store: Store) -> DataFrame:
    """Return the latest state of every listing processed by the listing state stream."""
    return newest("state_changes", store.read("state_changes")).drop("commit")


def live_snapshots(store: Store) -> DataFrame:
    """Return the snapshots built from landed pages, excluding those that fail the quality gate."""
    listings = newest("listing_changes", store.read("listing_changes")).filter(
        "NOT withdrawn"
    )
    return quality.filter_passing_snapshots(
        listings.select(*LISTING_COLUMNS), store.read("live_verdicts")
    )


def compact(store: Store) -> None:
    """Rewrite the append-only tables without superseded rows. Partitions stored in a single folder are skipped."""
    with store.commit() as draft:
        if "baselines" in draft:
            draft.write("baselines", history.baselines(draft.read("baselines")))
        for name in KEYS:
            if fragmented := [
                partition
                for partition, count in draft.folder_counts(name).items()
                if count > 1
            ]:
                draft.replace_partitions(
                    name,
                    newest(name, draft.read(name, fragmented)),
                    draft.partition_columns(name),
                )
