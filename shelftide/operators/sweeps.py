"""Plan how many leading pages to request per target while still covering nearly all listings.

This is a partial set cover problem, solved greedily: each *step* extends one target by the pages with the highest
score (`worth`), the number of newly covered observations per page. Scores only decrease as other steps are selected,
so a step that outscores those of all targets sharing its observations is one the sequential algorithm also selects.
All such steps can be selected in parallel, and sorting by score then restores the sequential order.
"""

import heapq
import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from shelftide.operators.ranking import add_running_total, first_row_per_key
from shelftide.operators.sightings import ARCHIVE_KEY
from shelftide.session import checkpoint, materialize_small_table

# Pickle by value because the final steps run on executors that may not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Once a platform has at most this many uncovered placements, a single task plans its remaining steps.
MAX_TASK_PLACEMENTS = 1_000_000

_STEP_SCHEMA = "platform string, priority bigint, page int, gain bigint, worth double"


def plan_sweeps(
    sightings: DataFrame,
    coverage_pct: float = 95,
    max_task_placements: int = MAX_TASK_PLACEMENTS,
) -> DataFrame:
    """Return `pages_seen`, the `pages` to request and the observations covered (`kept`) per `archive_sightings` target.

    The plan covers at least `coverage_pct` percent of each platform's `observations` (distinct date and listing pairs
    on pages >= 1). Shared observations count toward the first target. `max_task_placements` doesn't affect the result.
    """
    page_bounds = F.min("page").alias("page"), F.max("page").alias("last_page")
    target_pages = (
        sightings.filter("page >= 1")
        .groupBy(*ARCHIVE_KEY, "priority")
        .agg(*page_bounds)
    )
    placement_list = sort_array(
        collect_list(struct("priority", "page", "last_page"))
    ).alias("places")
    # Collapse observations with identical placements (targets and pages) into one weighted group, identified by `kind`.
    groups = (
        target_pages.groupBy(*ARCHIVE_KEY)
        .agg(placement_list)
        .groupBy(lower("platform").alias("platform"), "places")
        .count()
    )
    groups = checkpoint(groups.withColumn("kind", monotonically_increasing_id()))
    places = groups.selectExpr("platform", "kind", "count", "inline(places)")

    sort_key = struct(-col("worth"), "priority", "page")
    steps = _plan_greedy_steps(
        places.drop("last_page"), max_task_placements
    ).withColumn("turn", sort_key)
    selected_steps = add_running_total(steps, ["platform"], "turn", "gain").filter(
        f"100 * (up_to - gain) < {coverage_pct} * group_total"
    )
    plan = materialize_small_table(
        selected_steps.groupBy("priority").agg(F.max("page").alias("pages"))
    )

    covered = first_row_per_key(
        places.join(plan, "priority").filter("page <= pages"), ["kind"], ["priority"]
    )
    return (
        places.groupBy("priority", "platform")
        .agg(F.max("last_page").alias("pages_seen"))
        .join(plan, "priority", "left")
        .join(
            covered.groupBy("priority").agg(F.sum("count").alias("kept")),
            "priority",
            "left",
        )
        .join(
            materialize_small_table(
                groups.groupBy("platform").agg(F.sum("count").alias("observations"))
            ),
            "platform",
        )
        .fillna(0)
    )


def revised_targets(target_list: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply planned page counts to the full, manually maintained target list, disabling targets that need no pages."""
    planned = target_list.join(
        plan.selectExpr("priority", "pages AS planned"), "priority", "left"
    )
    updates = {
        "pages": expr("coalesce(string(planned), pages)"),
        "enabled": expr("IF(planned = 0, 'no', enabled)"),
    }
    return planned.withColumns(updates).select(*target_list.columns)


def _plan_greedy_steps(places: DataFrame, max_task_placements: int) -> DataFrame:
    """Plan steps to full coverage, dropping covered groups each round. `requested` is a target's last selected page."""
    places = places.withColumn("requested", lit(0))
    steps = []
    while (
        not places.groupBy("platform")
        .agg(count("*").alias("open"))
        .filter(col("open") > max_task_placements)
        .isEmpty()
    ):
        selected_steps = checkpoint(_select_non_conflicting_steps(places))
        joined = places.join(
            selected_steps.selectExpr("priority", "page AS reached"), "priority", "left"
        )
        uncovered = joined.join(
            joined.filter("page <= reached").select("kind"), "kind", "left_anti"
        )
        places = checkpoint(
            uncovered.withColumn("requested", coalesce("reached", "requested")).drop(
                "reached"
            )
        )
        steps.append(selected_steps)
    return reduce(
        DataFrame.unionByName,
        steps,
        places.groupBy("platform").applyInArrow(_plan_lazy_greedy_steps, _STEP_SCHEMA),
    )


def _select_non_conflicting_steps(places: DataFrame) -> DataFrame:
    """Select each target's best step, unless it covers an observation shared with a target that has a better step."""
    page_gains = places.groupBy("platform", "priority", "requested", "page").agg(
        F.sum("count").alias("gain")
    )
    candidates = page_gains.withColumn(
        "gain", F.sum("gain").over(Window.partitionBy("priority").orderBy("page"))
    )
    scored = candidates.withColumn("worth", expr("gain / (page - requested)")).drop(
        "requested"
    )
    best_steps = checkpoint(
        first_row_per_key(scored, ["priority"], [desc("worth"), "page"])
    )
    scored_placements = places.join(
        best_steps.selectExpr("priority", "page AS reached", "worth"), "priority"
    )
    rank = row_number().over(
        Window.partitionBy("kind").orderBy(desc("worth"), "priority")
    )
    conflicts = scored_placements.withColumn("rank", rank).filter(
        "rank > 1 AND page <= reached"
    )
    return best_steps.join(
        conflicts.select("priority").distinct(), "priority", "left_anti"
    )


def _plan_lazy_greedy_steps(places: pa.Table) -> pa.Table:
    """Return one platform's steps in greedy order, rescoring a target only when it reaches the top of the heap."""
    places = places.sort_by([("priority", "ascending"), ("page", "ascending")])
    priority, page, requested = (
        places[name].to_numpy() for name in ("priority", "page", "requested")
    )
    _, first_idx, group_ids = np.unique(
        places["kind"].to_numpy(), return_index=True, return_inverse=True
    )
    uncovered_counts = places["count"].to_numpy()[first_idx]
    steps = []
    targets, starts, sizes = (
        column.tolist()
        for column in np.unique(priority, return_index=True, return_counts=True)
    )
    heap = [
        (-np.inf, target, requested[start], slice(start, start + size))
        for target, start, size in zip(targets, starts, sizes)
    ]
    while heap:
        neg_cached_score, target, current_page, row_slice = heapq.heappop(heap)
        gains = np.cumsum(uncovered_counts[group_ids[row_slice]])
        if not gains.any():
            continue
        scores = gains / (page[row_slice] - current_page)
        best_idx = scores.argmax()
        if scores[best_idx] == -neg_cached_score:
            current_page = page[row_slice][best_idx]
            end = row_slice.start + np.searchsorted(
                page[row_slice], current_page, "right"
            )
            uncovered_counts[group_ids[row_slice.start : end]], row_slice = 0, slice(
                end, row_slice.stop
            )
            steps.append((target, current_page, gains[best_idx], scores[best_idx]))
        heapq.heappush(heap, (-scores[best_idx], target, current_page, row_slice))
    columns = dict(
        zip(("priority", "page", "gain", "worth"), map(np.array, zip(*steps)))
    )
    return pa.table({"platform": places["platform"][: len(steps)], **columns})
