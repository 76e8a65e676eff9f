"""Build a generalized suffix array and find longest previous factors from its LCP intervals.

Suffixes are stored as DataFrame rows throughout. Each prefix-doubling iteration ranks them by twice as many
symbols as the last (Manber and Myers, 1993). A rank is the start index of its tie group in the array, so unique
ranks never change, and fully ranked sequences are excluded from later iterations.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    last,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from shelftide.llm.arrays import runs
from shelftide.llm.chunks import Columns, map_groups, to_numpy_columns
from shelftide.llm.scratch import Stage

TASK_ROWS = 200_000

_SCAN_SCHEMA = "rank long, symbol long, doc_id long, position long, lcp long, length long, open boolean"


def find_longest_previous_factors(
    sequences: DataFrame, stage: Stage, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return the `length` of the longest substring at each `doc_id` and `position` that also starts earlier.

    Each row of `sequences` has a unique non-negative `sequence` id and the non-negative `symbols` found
    in `doc_id` from position `start`. Positions with no earlier match are omitted.
    """
    suffixes = with_lcp(build_suffix_array(sequences, stage, task_rows), stage)
    block_rows = _max_rows_per_task(suffixes, suffixes.count(), task_rows)
    blocks = suffixes.withColumns(
        {"length": lit(0).cast("long"), "part": expr(f"rank DIV {block_rows}")}
    )
    scanned = stage(map_groups(blocks, "part", _scan_intervals, _SCAN_SCHEMA))
    unresolved = scanned.filter("open").withColumn("part", col("symbol"))
    cross_block_results = map_groups(unresolved, "part", _scan_intervals, _SCAN_SCHEMA)
    return (
        scanned.filter("NOT open")
        .union(cross_block_results)
        .filter("length > 0")
        .select("doc_id", "position", "length")
    )


def build_suffix_array(
    sequences: DataFrame, stage: Stage, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return one row per suffix with its zero-based `rank` and `depth`, a prefix length at which it is unique.

    Each sequence ends in a unique terminator that sorts before every symbol.
    """
    suffixes = sequences.select(
        "*", posexplode("symbols").alias("offset", "symbol")
    ).selectExpr(
        "sequence",
        "doc_id",
        "bigint(start + offset) AS position",
        "size(symbols) - offset AS rest",
        "symbol",
        "get(symbols, offset - 1) AS before",
    )
    num_tied = max_group_size = sequences.agg(F.sum(size("symbols"))).first()[0] or 0
    suffixes = suffixes.selectExpr(
        "*",
        "0L AS rank",
        f"{num_tied}L AS ties",
        "1 AS depth",
        "symbol AS next",
        "false AS settled",
    )
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    full_sequence_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    finished_dfs, depth = [], 1
    while True:
        refine = (
            _refine_ranks_by_range
            if max_group_size > _max_rows_per_task(suffixes, num_tied, task_rows)
            else _refine_ranks
        )
        refined = refine(suffixes.filter("ties > 1"), stage, task_rows).withColumn(
            "depth", lit(depth)
        )
        suffixes = stage(refined.unionByName(suffixes.filter("ties <= 1")).drop("next"))
        max_group_size, num_tied = suffixes.agg(
            F.max("ties"), count_if(col("ties") > 1)
        ).first()
        if not num_tied:
            return reduce(DataFrame.unionByName, finished_dfs, suffixes).drop(
                "ties", "settled"
            )
        finished_dfs.append(suffixes.filter("settled"))
        next_rank = coalesce(
            lead("rank", depth).over(sequence_window), -1 - col("sequence")
        )
        is_fully_ranked = F.max("ties").over(full_sequence_window) == 1
        suffixes = suffixes.filter("NOT settled").withColumns(
            {"next": next_rank, "settled": is_fully_ranked}
        )
        depth *= 2


def with_lcp(suffixes: DataFrame, stage: Stage) -> DataFrame:
    """Add `lcp`, the length of the longest common prefix of each suffix and its predecessor by rank.

    If two adjacent suffixes are preceded by the same symbol, the suffixes one position earlier are also adjacent,
    with an LCP one greater. Only the remaining pairs are compared, in O(n log n) steps (Kärkkäinen et al., 2009).
    """
    suffixes = stage(suffixes)
    predecessor_expr = "struct(doc_id, position, rest, depth, before) AS other"
    predecessors = suffixes.selectExpr("rank + 1 AS rank", "symbol", predecessor_expr)
    pairs = stage(suffixes.join(predecessors, ["rank", "symbol"], "left"))

    lcp_bound = least("rest", "depth", "other.rest", "other.depth").alias("bound")
    comparisons = (
        pairs.filter("other IS NOT NULL AND (before = other.before) IS NOT TRUE")
        .select("doc_id", "position", "other", lcp_bound)
        .withColumn("step", explode(sequence(lit(0), col("bound") - 1)))
    )
    for side, column_prefix in (("ours", ""), ("theirs", "other.")):
        symbols = suffixes.selectExpr(
            "doc_id AS at_doc", "position AS at", f"symbol AS {side}"
        )
        join_condition = expr(
            f"at_doc = {column_prefix}doc_id AND at = {column_prefix}position + step"
        )
        comparisons = comparisons.join(symbols, join_condition).drop("at_doc", "at")
    match_ends = comparisons.groupBy("doc_id", "position").agg(
        expr("position + min(if(ours = theirs, bound, step)) AS stop")
    )

    running_window = (
        Window.partitionBy("doc_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    propagated_lcp = last("stop", ignorenulls=True).over(running_window) - col(
        "position"
    )
    lcp = when(col("other").isNull(), 0).otherwise(propagated_lcp)
    pairs_with_ends = pairs.join(match_ends, ["doc_id", "position"], "left")
    return stage(
        pairs_with_ends.select("rank", "symbol", "doc_id", "position", lcp.alias("lcp"))
    )


def _max_rows_per_task(df: DataFrame, num_rows: int, task_rows: int) -> int:
    """Return the per-task row limit for an input of `num_rows` rows."""
    return min(
        max(
            num_rows // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            256,
        ),
        task_rows,
    )


def _refine_ranks(tied: DataFrame, stage: Stage, task_rows: int) -> DataFrame:
    """Break ties in `rank` by `next` and count the remaining `ties`."""
    rank_window = Window.partitionBy("rank").orderBy("next")
    rank = col("rank") + F.rank().over(rank_window) - 1
    ties = count("*").over(rank_window) - F.rank().over(rank_window) + 1
    return tied.withColumns({"rank": rank, "ties": ties})


def _refine_ranks_by_range(tied: DataFrame, stage: Stage, task_rows: int) -> DataFrame:
    """Skew-tolerant `_refine_ranks`: count each (`rank`, `next`) pair, then take prefix sums by range of `next`."""
    pair_counts = tied.groupBy("rank", "next").agg(
        count("*").alias("ties"), expr(f"next DIV {task_rows} AS range")
    )
    offset_in_group = F.sum("ties").over(
        Window.partitionBy("rank").orderBy("range")
    ) - col("ties")
    offset_in_range = F.sum("ties").over(
        Window.partitionBy("rank", "range").orderBy("next")
    ) - col("ties")
    range_counts = pair_counts.groupBy("rank", "range").agg(F.sum("ties").alias("ties"))
    range_offsets = range_counts.select("rank", "range", offset_in_group.alias("skip"))
    rank_offsets = pair_counts.withColumn("move", offset_in_range).join(
        range_offsets, ["rank", "range"]
    )
    rank_offsets = stage(
        rank_offsets.selectExpr("rank", "next", "ties", "skip + move AS move")
    )
    with_offsets = tied.drop("ties").join(rank_offsets, ["rank", "next"])
    return with_offsets.withColumn("rank", col("rank") + col("move")).drop("move")


def _scan_intervals(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Within each `part`, find the deepest LCP interval that each suffix shares with one earlier in the corpus.

    An interval may span several blocks. A suffix can affect, or be affected by, other blocks only if it is the
    earliest in corpus order between itself and a block boundary. These few suffixes are marked `open`, with `lcp`
    recomputed against the previous open suffix, and are rescanned with the open suffixes of the other blocks.
    """
    chunk = chunk.sort_by([("part", "ascending"), ("rank", "ascending")])
    part, symbol, doc_id, position = to_numpy_columns(
        chunk, "part", "symbol", "doc_id", "position"
    )
    lcp, length = to_numpy_columns(chunk, "lcp", "length")
    corpus_order = np.argsort(np.lexsort((position, doc_id)))
    lcp = lcp.copy()
    length = length.copy()
    is_open = np.zeros(len(part), bool)
    for rows in runs(part):
        length[rows] = np.maximum(
            length[rows],
            _longest_previous_factor_lengths(
                corpus_order[rows].tolist(), lcp[rows].tolist()
            ),
        )
        ordinals = corpus_order[rows]
        symbols = symbol[rows]
        is_left_open = (ordinals == np.minimum.accumulate(ordinals)) & (
            symbols == symbols[0]
        )
        is_right_open = (ordinals == np.minimum.accumulate(ordinals[::-1])[::-1]) & (
            symbols == symbols[-1]
        )
        open_indices = np.flatnonzero(is_left_open | is_right_open)
        is_open[rows.start + open_indices] = True
        lcp[rows.start + open_indices] = np.minimum.reduceat(
            lcp[rows], np.append(0, open_indices[:-1] + 1)
        )
    suffixes = {name: chunk[name] for name in ("rank", "symbol", "doc_id", "position")}
    yield {**suffixes, "lcp": lcp, "length": length, "open": is_open}


def _longest_previous_factor_lengths(
    corpus_order: list[int], lcps: list[int]
) -> list[int]:
    """Return each suffix's maximum LCP with the nearest suffix on either side that occurs earlier in the corpus."""
    lengths, stack = [0] * len(corpus_order), []
    for row, (ordinal, lcp) in enumerate(zip(corpus_order, lcps)):
        while stack and corpus_order[stack[-1]] > ordinal:
            later_row = stack.pop()
            lengths[later_row], lcp = max(lengths[later_row], lcp), min(
                lengths[later_row], lcp
            )
        lengths[row] = lcp if stack else 0
        stack.append(row)
    return lengths
