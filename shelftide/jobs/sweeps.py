"""Revise the target list to reduce the number of requests per sweep, since large sweeps get blocked."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from shelftide.functions.numbers import percent
from shelftide.jobs.spreadsheets import write_csv
from shelftide.operators import sightings, sweeps, targets
from shelftide.session import run_concurrently
from shelftide.sources.store import Store

log = logging.getLogger(__name__)

MAX_LOGGED_PLATFORMS = 20


def revise_targets(
    store: Store, files: DataFrame, target_list: DataFrame, coverage_pct: float = 95
) -> None:
    """Plan sweeps from the archived pages, and publish the plan and its derived outputs.

    `sweep_plan` has the page count per observed target, and `sweep_savings` the requests per platform before and after.
    `revised_targets` is the full list in priority order, and `target_list` exports it as `targets.csv` for collectors.
    """
    active = targets.active_targets(target_list)
    plan = sweeps.plan_sweeps(
        sightings.archive_sightings(targets.match_pages(files, active)), coverage_pct
    )
    with store.commit() as draft:
        draft.write(
            "sweep_plan", active.select("priority", "bucket").join(plan, "priority")
        )
        plan = draft.read("sweep_plan")
        revised = sweeps.revised_targets(target_list, plan).orderBy("priority")
        run_concurrently(
            store.spark,
            lambda: draft.write("revised_targets", revised),
            lambda: write_csv(
                store.spark,
                {"targets.csv": revised.drop("priority")},
                draft.new_folder("target_list"),
            ),
            lambda: draft.write("sweep_savings", _compute_savings(active, plan)),
        )
    for row in (
        store.read("sweep_savings")
        .filter("observations > 0")
        .take(MAX_LOGGED_PLATFORMS)
    ):
        metrics = row.requests_after, row.requests_before, row.kept_pct
        log.info(
            "%s: %d requests instead of %d keep %.1f%% of the observations",
            row.platform,
            *metrics
        )


def _compute_savings(active: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute request savings per platform. An unparseable page count falls back to the number of pages observed."""
    joined = active.selectExpr("priority", "platform", "pages AS listed").join(
        plan.drop("platform"), "priority", "left"
    )
    platform_totals = joined.groupBy("platform").agg(
        expr("sum(coalesce(listed, pages_seen, 0)) AS requests_before"),
        expr("sum(coalesce(pages, listed, 0)) AS requests_after"),
        zeroifnull(F.max("observations")).alias("observations"),
        zeroifnull(F.sum("kept")).alias("kept"),
    )
    return platform_totals.withColumn("kept_pct", percent("kept", "observations"))
