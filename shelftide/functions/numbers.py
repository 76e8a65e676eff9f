"""Numeric helpers. All rounding is half-even (banker's rounding).

Per-row differences are plain doubles, rounded with `round_scaled`. Aggregates use each double's `exact`
decimal representation, so results are rounded once and don't depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    lit,
    rint,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

# Preserves every digit of a double from 0.01 up to 1e15, with headroom for sums and interpolation.
_EXACT_DECIMAL = "decimal(33,18)"

# Per-row limit that lets nine billion rows be summed without overflowing a 64-bit integer.
_MAX_CENTS = 1e9


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def round_scaled(value: Column, digits: int) -> Column:
    """Round a double to `digits` decimal places by scaling. Adding zero normalizes -0.0 to 0.0."""
    scale = 10.0**digits
    return rint(value * scale) / scale + 0.0


def exact(value: Column | str) -> Column:
    """Cast a double to its decimal representation, or null if it is too large to have cent precision."""
    return _column(value).try_cast(_EXACT_DECIMAL)


def round_with_fallback(
    decimal: Column, approximate: Column, digits: int | None
) -> Column:
    """Return `decimal` as a double, rounded to `digits` places if given. Fall back to `approximate` on overflow."""
    if digits is None:
        return coalesce(decimal.cast("double"), approximate)
    return coalesce(bround(decimal, digits).cast("double"), bround(approximate, digits))


def difference(value: Column | str, prev_value: Column | str, digits: int) -> Column:
    """Subtract two doubles using exact decimal arithmetic and round the result."""
    return round_with_fallback(
        exact(value) - exact(prev_value), _column(value) - _column(prev_value), digits
    )


def relative_change(change: Column | str, base: Column | str) -> Column:
    """Return `change` as a percentage of `base`, to one decimal. The cast removes floating-point error at ties."""
    quotient = try_divide(_column(change) * 100, base)
    return round_with_fallback(quotient.try_cast("decimal(38,11)"), quotient, 1)


def sum_components(
    name: str, value: Column, multiplier: Column | None = None
) -> dict[str, Column]:
    """Split a double, optionally multiplied by an integer, into three columns whose sums `total` combines.

    Nearly every value is an integer number of cents, which is much cheaper to sum than a decimal. The second column
    stores other values as exact decimals, and the third stores the rare values that overflow it, so none are lost.
    """
    cents = rint(value * 100)
    amount_cents = cents if multiplier is None else cents * multiplier
    fits_in_cents = (cents / 100 == value) & (F.abs(amount_cents) <= _MAX_CENTS)
    decimal = exact(value)
    if multiplier is not None:
        precise_product = value.try_cast("decimal(27,15)") * multiplier.try_cast(
            "decimal(10,0)"
        )
        wide_product = try_multiply(
            value.try_cast("decimal(38,6)"), multiplier.cast("decimal(19,0)")
        )
        decimal = coalesce(
            *(
                product.try_cast("decimal(33,15)")
                for product in (precise_product, wide_product)
            )
        )
        value = value * multiplier
    return {
        f"{name}_cents": when(fits_in_cents, amount_cents.cast("bigint")),
        f"{name}_exact": when(~fits_in_cents, decimal),
        f"{name}_huge": when(~fits_in_cents, when(decimal.isNull(), value)),
    }


def total(name: str, digits: int, divisor: Column | int = 1) -> Column:
    """Combine the aggregated `sum_components`, divide by an integer `divisor` and round. Null if there are no values."""
    cents_part = expr(f"{name}_cents * 0.01BD")
    exact_part = col(f"{name}_exact")
    decimal = coalesce(cents_part + exact_part, cents_part, exact_part)
    overflow_part = col(f"{name}_huge")
    divisor = lit(divisor)
    approximate = try_divide(overflow_part + zeroifnull(decimal), divisor)
    return round_with_fallback(
        when(overflow_part.isNull(), try_divide(decimal, divisor)), approximate, digits
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two integers as a percentage to one decimal, or null if the denominator is zero."""
    return rint(try_divide(_column(numerator) * 1000.0, denominator)) / 10.0 + 0.0
