"""Compute exact quantiles, distinct counts and sums per group in a single pass.

Spark's `percentile` holds a group's values in memory, and the data is skewed: one brand or platform can be a third
of the market. Instead, rows are first counted per distinct value across all tasks. Quantiles are then derived
from the running totals of that frequency table, which has one row per price point.

When prices rarely repeat within a group, the frequency table is as large as the input. `summarise_stored` makes an
extra pass to identify large groups and builds the table only for those.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    nvl2,
    size,
    sort_array,
    when,
)

from shelftide.functions.numbers import exact, round_with_fallback
from shelftide.operators.ranking import add_running_total

# Maximum number of values collected in memory per group, across all measured columns.
MAX_LISTED_VALUES = 200_000

_NUM_SLOTS = 1 << 16


@dataclass(frozen=True)
class Quantile:
    """The linearly interpolated value at position `fraction * (n - 1)` of a column's n sorted non-null values.

    `fraction` must be a multiple of 0.01, which keeps the interpolation exact.
    """

    column: str
    fraction: float
    digits: int | None = 2

    def __post_init__(self):
        if round(self.fraction, 2) != self.fraction:
            raise ValueError("a quantile's fraction must be in whole percents")


def summarise(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    sums: Mapping[str, Column] | None = None,
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group with its row count (`rows`) and one column per requested measure.

    `sums` maps output names to expressions to sum, and `distinct_counts` maps them to string columns to count.
    """
    sums, distinct_counts = {"rows": lit(1), **(sums or {})}, distinct_counts or {}
    numeric_cols = list(
        dict.fromkeys(quantile.column for quantile in quantiles.values())
    )
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in sums]

    # Unpivot to one row per measured column. Only the first contributes to the sums, to avoid double counting.
    stack_args = [
        f"'{column}', {column}, CAST(NULL AS STRING)" for column in numeric_cols
    ]
    stack_args += [f"'{column}', NULL, {column}" for column in distinct_counts.values()]
    if len(stack_args) == 1:
        stacked = rows.selectExpr(
            "*",
            f"'{numeric_cols[0]}' AS _column",
            f"{numeric_cols[0]} AS _number",
            "'' AS _text",
        )
    else:
        stacked = rows.selectExpr(
            "*",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (_column, _number, _text)",
        )
    is_first_column = col("_column") == numeric_cols[0]
    frequencies = stacked.groupBy(*keys, "_column", "_number", "_text").agg(
        count("_number").alias("_count"),
        *[
            F.sum(when(is_first_column, value)).alias(name)
            for name, value in sums.items()
        ],
    )
    if distinct_counts:
        weight = F.sum(nvl2("_text", lit(1), "_count")).alias("_count")
        frequencies = frequencies.groupBy(*keys, "_column", "_number").agg(
            weight, *sum_exprs
        )

    partition_cols = keys if len(stack_args) == 1 else [*keys, "_column"]
    cumulative = add_running_total(
        frequencies.drop("_text"), partition_cols, "_number", "_count"
    )
    return cumulative.groupBy(*keys).agg(
        *sum_exprs,
        *[_interpolate(quantile).alias(name) for name, quantile in quantiles.items()],
        *[
            expr(f"sum(_count) FILTER (WHERE _column = '{column}')").alias(name)
            for name, column in distinct_counts.items()
        ],
    )


def summarise_stored(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    sums: Mapping[str, Column] | None = None,
    distinct_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like `summarise`, for input that is cheap to rescan. Requires at least one key; small groups take one shuffle.

    Group sizes are counted per hash bucket, so a collision may classify a small group as large, but never the reverse.
    """
    sums, distinct_counts = sums or {}, distinct_counts or {}
    numeric_cols = dict.fromkeys(quantile.column for quantile in quantiles.values())
    bucket_expr = f"pmod(hash({', '.join(keys)}), {_NUM_SLOTS})"
    bucket_sizes = rows.groupBy(expr(bucket_expr)).count()
    large_buckets = bucket_sizes.filter(
        col("count") * (len(numeric_cols) + len(distinct_counts)) > MAX_LISTED_VALUES
    ).collect()
    is_large = (
        expr(
            f"{bucket_expr} IN ({', '.join(str(bucket_id) for bucket_id, _ in large_buckets)})"
        )
        if large_buckets
        else lit(False)
    )

    small_groups = rows.filter(~is_large).groupBy(*keys)
    aggregated = small_groups.agg(
        count("*").alias("rows"),
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[
            sort_array(collect_list(column)).alias(f"_sorted_{column}")
            for column in numeric_cols
        ],
        *[
            size(collect_set(column)).cast("bigint").alias(name)
            for name, column in distinct_counts.items()
        ],
    )
    quantile_exprs = [
        _quantile_from_array(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    summary = aggregated.select(*keys, "rows", *sums, *quantile_exprs, *distinct_counts)
    return (
        summary.unionByName(
            summarise(rows.filter(is_large), keys, quantiles, sums, distinct_counts)
        )
        if large_buckets
        else summary
    )


def _quantile_from_array(quantile: Quantile) -> Column:
    numerator, denominator = Fraction(str(quantile.fraction)).as_integer_ratio()
    array_col = f"_sorted_{quantile.column}"
    position = f"{numerator} * (size({array_col}) - 1)"
    lower, upper = (
        expr(f"get({array_col}, int(({position} + {offset}) DIV {denominator}))")
        for offset in (0, denominator - 1)
    )
    return _interpolate_between(
        lower, upper, expr(f"{position} % {denominator}") / denominator, quantile.digits
    )


def _interpolate(quantile: Quantile) -> Column:
    # Scale positions by `denominator` so they remain integers.
    numerator, denominator = Fraction(str(quantile.fraction)).as_integer_ratio()
    column_filter = f"_column = '{quantile.column}'"
    position = f"{numerator} * (group_total - 1)"
    lower = expr(
        f"min(IF({column_filter} AND up_to * {denominator} > {position}, _number, NULL))"
    )
    upper = expr(
        f"min(IF({column_filter} AND (up_to - 1) * {denominator} >= {position}, _number, NULL))"
    )
    remainder = expr(f"max(IF({column_filter}, {position}, NULL)) % {denominator}")
    return _interpolate_between(lower, upper, remainder / denominator, quantile.digits)


def _interpolate_between(
    lower: Column, upper: Column, part: Column, digits: int | None
) -> Column:
    interpolated = exact(lower) + (exact(upper) - exact(lower)) * part.cast(
        "decimal(3,2)"
    )
    return round_with_fallback(interpolated, lower * (1 - part) + upper * part, digits)
