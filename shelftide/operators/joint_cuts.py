"""Find sellers who repeatedly cut prices on the same days, such as campaign participants or shops with one owner.

This is frequent itemset mining on transposed data. A campaign day's basket would hold a large share of all sellers,
so days are the items and each seller is a basket, bounded in size by the number of dates. Patterns are extended one
day at a time and then expanded to their closure, the days that all their sellers share (Uno et al., 2004). Only closed
patterns are generated, whereas FP-growth would enumerate all 2 ** 30 subsets of thirty shared days. Sellers are never
compared pairwise.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    sort_array,
    struct,
)

from shelftide.functions.labels import PRICE_STEP, price_change
from shelftide.functions.text import has_text
from shelftide.schema import SNAPSHOT_KEY
from shelftide.session import checkpoint


def find_price_cut_days(pairs: DataFrame, min_share_pct: float = 10) -> DataFrame:
    """Return the dates on which a seller cut prices on at least `min_share_pct`% of its `matched_pairs` (minimum one)."""
    counts = count_if(price_change() <= -PRICE_STEP).alias("cuts"), count("*").alias(
        "pairs"
    )
    daily_counts = (
        pairs.filter(has_text("seller_id"))
        .groupBy(*SNAPSHOT_KEY, "seller_id")
        .agg(*counts)
    )
    return daily_counts.filter(
        f"cuts > 0 AND 100 * cuts >= {min_share_pct} * pairs"
    ).drop("cuts", "pairs")


def find_joint_cut_groups(
    cuts: DataFrame, min_sellers: int = 3, min_days: int = 3, min_overlap_pct: int = 60
) -> DataFrame:
    """Return one row per group and member from the `find_price_cut_days` output. A seller may be in several groups.

    A group is identified by its `cut_dates` and needs at least `min_days` dates and `min_sellers` members. Its members
    are all the platform's sellers who cut prices on each of those dates and for whom the dates make up at least
    `min_overlap_pct` percent of their `own_days`, which excludes sellers who cut prices constantly. No other date is
    common to all members.
    """
    sellers = checkpoint(
        cuts.groupBy("platform", "seller_id").agg(
            sort_array(collect_set("date")).alias("days")
        )
    )
    required_days = expr(
        f"greatest({min_days}, int(ceil({min_overlap_pct} * size(days) / 100))) AS needed"
    )
    baskets = (
        sellers.groupBy("platform", "days")
        .agg(count("*").alias("alike"))
        .select("*", required_days)
    )

    branch_key = ["platform", "shared", "added"]
    levels = []
    frontier = baskets.selectExpr(
        "*", "CAST(array() AS array<date>) AS shared", "date(NULL) AS added"
    )
    while not levels or not frontier.isEmpty():
        # Prune extensions that can no longer reach the basket's required number of days.
        candidates = frontier.withColumn(
            "later",
            expr("filter(array_except(days, shared), day -> nvl(day > added, true))"),
        )
        max_extensions = "greatest(size(shared) + size(later) - needed + 1, 0)"
        candidates = candidates.withColumn(
            "added", expr(f"explode(slice(later, 1, {max_extensions}))")
        ).drop("later")
        # Avoid duplicate patterns: a closure that adds an earlier day is generated by that day's branch.
        closures = _compute_closures(candidates, branch_key, min_sellers).filter(
            "array_min(array_except(closure, shared)) = added"
        )
        joined = candidates.join(checkpoint(closures), branch_key)
        frontier = checkpoint(
            joined.selectExpr(*baskets.columns, "closure AS shared", "added")
        )
        levels.append(frontier)

    members = reduce(DataFrame.union, levels).filter("size(shared) >= needed")
    groups = checkpoint(
        _compute_closures(members, ["platform", "shared"], min_sellers).filter(
            "closure = shared"
        )
    )
    return (
        members.join(groups, ["platform", "shared"])
        .join(sellers, ["platform", "days"])
        .selectExpr(
            "platform",
            "array_join(CAST(shared AS array<string>), ',') AS cut_dates",
            "size(shared) AS shared_days",
            "sellers",
            "seller_id",
            "size(days) AS own_days",
        )
    )


def _compute_closures(
    baskets: DataFrame, pattern_key: list[str], min_sellers: int
) -> DataFrame:
    """Return each pattern supported by at least `min_sellers` sellers, with its `closure`: the days they all share."""
    day_support = (
        baskets.withColumn("day", explode("days"))
        .groupBy(*pattern_key, "day")
        .agg(F.sum("alike").alias("sellers"))
    )
    counts = collect_list(struct("day", "sellers")).alias("counts")
    patterns = day_support.groupBy(*pattern_key).agg(
        F.max("sellers").alias("sellers"), counts
    )
    closure_sql = (
        "sort_array(filter(counts, count -> count.sellers = sellers).day) AS closure"
    )
    return patterns.filter(col("sellers") >= min_sellers).selectExpr(
        *pattern_key, "sellers", closure_sql
    )
