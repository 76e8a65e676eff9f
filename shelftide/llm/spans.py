"""Half-open ranges of bytes, words or lines within a document."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelftide.llm.chunks import release_memory

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Span = tuple[int, int]


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Per `doc_id`, the ordered list of `spans` that its ranges (`start`, `end`) cover. Touching ones merge."""
    ordered = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = when(reached.isNull() | (col("start") > reached), col("start"))
    start = F.max("opened").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    merged = (
        ranges.withColumn("opened", opened)
        .select("doc_id", start.alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )
    return collect_spans(merged)


def collect_spans(ranges: DataFrame) -> DataFrame:
    """Per `doc_id`, its ranges as an ordered list of `spans`."""
    spans = sort_array(collect_list(struct("start", "end")))
    return ranges.groupBy("doc_id").agg(spans.cast(SPANS_TYPE).alias("spans"))


def spans_or_empty(spans: Column | str) -> Column:
    """The list, or an empty one for null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    """The total length of spans that don't overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def slices_outside_spans(items: Sequence, spans: Iterable[Span]) -> Iterator[Sequence]:
    """The stretches of `items` before, between and after ordered spans."""
    position = 0
    for start, end in spans:
        yield items[position:start]
        position = end
    yield items[position:]


def rewrite_spans(
    text: Column,
    spans: Column,
    rewrite: Callable[[bytes, list[Span]], object],
    result: str,
) -> Column:
    """`rewrite(text, spans)` where there are spans, else null. Only those texts are sent to Python."""
    kind = DataType.fromDDL(result)
    layout = to_arrow_type(kind)

    def rewrite_all(texts: pa.Array, lists: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row in (
            lists.is_valid().to_numpy(zero_copy_only=False).nonzero()[0].tolist()
        ):
            starts, ends = lists[row].values.flatten()
            results[row] = rewrite(
                texts[row].as_py(), list(zip(starts.to_pylist(), ends.to_pylist()))
            )
        return pa.array(results, layout)

    def rewrite_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        yield from starmap(rewrite_all, batches)
        release_memory()

    return arrow_udf(rewrite_batches, kind)(when(spans.isNotNull(), text), spans)
