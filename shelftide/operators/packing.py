"""Pack many short string columns into one to reduce sort and shuffle size.

Every string column adds an offset, a length and padding to a row, and these compress poorly. For raw snapshot rows
this overhead is about a third of the shuffled data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
    replace,
    split,
    struct,
    when,
)

_TERMINATOR = "\x1f"


def pack(df: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Concatenate `string_columns` into one column, which only `unpack` should read.

    A row falls back to a struct if it wouldn't round-trip: a value is null, contains the terminator or isn't UTF-8.
    """
    terminator = lit(_TERMINATOR)
    packed = col("_joined")
    terminator_count = octet_length(packed) - octet_length(replace(packed, terminator))
    return (
        df.withColumn(
            "_joined",
            concat(
                lit(""),
                *[part for name in string_columns for part in (name, terminator)]
            ),
        )
        .withColumn(
            "_splits", is_valid_utf8(packed) & (terminator_count == len(string_columns))
        )
        .withColumn(
            "_apart", when(expr("_splits IS NOT TRUE"), struct(*string_columns))
        )
        .withColumn("_joined", when(col("_splits"), packed))
        .drop("_splits", *string_columns)
    )


def unpack(df: DataFrame, string_columns: Sequence[str]) -> DataFrame:
    """Restore the `string_columns` combined by `pack`, appending them as the last columns."""
    values = {
        name: coalesce(col("_parts")[i], col("_apart")[name])
        for i, name in enumerate(string_columns)
    }
    return (
        df.withColumn("_parts", split("_joined", _TERMINATOR))
        .withColumns(values)
        .drop("_parts", "_joined", "_apart")
    )
