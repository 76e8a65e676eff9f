"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative word count of its queue, including the document, divided by the source's weight. Sorting by
finish time interleaves the queues so that every prefix follows the target weights. The mix is the prefix
that fits the budget. When a source is exhausted, its share is redistributed to the others by weight.

Only DataFrame operations are used, so no Python runs on the executors. No step collects a whole source,
or the list of sources, into a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shelftide.llm.corpus import documents, word_count
from shelftide.llm.scratch import Stage, materialize, scratch

_QUEUE_SORT_KEYS = ["epoch", "draw", "doc_id"]


@dataclass(frozen=True)
class Mix:
    """A training order and the statistics used to build it.

    - `order`: one row per sample of a document: 1-based `position`, `doc_id`, 1-based `epoch`, `size`, `finish`.
    - `sources`: `source`, `weight`, `source_size`, and the `target` word count.
    - `sizes`: `doc_id`, `source` and `size` in words for every document.
    """

    order: DataFrame
    sources: DataFrame
    sizes: DataFrame

    def per_document(self) -> DataFrame:
        """Return each document with its source's size and target, and the words sampled across all epochs (`taken`)."""
        sampled_words = self.order.groupBy("doc_id").agg(F.sum("size").alias("taken"))
        doc_stats = (
            _join_on_source(self.sizes, self.sources)
            .join(sampled_words, "doc_id", "left")
            .fillna(0, "taken")
        )
        return doc_stats.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Sample whole documents up to `budget` times the corpus word count, using each at most `max_epochs` times.

    `weights` is a DataFrame of `source` and `weight`, or a sequence that is cycled over the sources in code
    point order. Sources without a positive weight are not sampled; a source with several weights uses the maximum.
    Each source ends up within about one document of its target, and the order is deterministic for a given `seed`.

    Null is treated as a separate source and sorts last. Null or blank texts have size 0, and texts are never
    truncated. Ties in finish time keep their shuffled order. Other columns are ignored, null and duplicate ids
    follow `corpus.documents`, and empty input gives an empty mix.
    """
    if max_epochs < 1 or budget < 0:
        raise ValueError("max_epochs must be at least 1 and budget at least 0")
    valid_docs = documents(docs.select("doc_id", "source", "text"))
    sizes = materialize(
        valid_docs.select(
            "doc_id",
            col("source").cast("string"),
            word_count(col("text")).alias("size"),
        )
    )
    with scratch(docs.sparkSession) as stage:
        sources = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = materialize(
            _with_targets(
                _with_weights(sources, weights, stage), word_budget, max_epochs, stage
            )
        )

        samples = _join_on_source(
            sizes, sources.filter("weight > 0").select("source", "weight")
        )
        samples = samples.withColumn(
            "epoch", explode(sequence(lit(1), lit(max_epochs)))
        )
        samples = samples.withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
        queued = _with_running_totals(
            samples, _QUEUE_SORT_KEYS, {"queued": col("size")}, stage, by_source=True
        )

        finish_times = queued.selectExpr(
            *_QUEUE_SORT_KEYS, "size", "queued / weight AS finish"
        )
        increments = {"position": lit(1), "spent": col("size")}
        scheduled = _with_running_totals(
            finish_times, ["finish", *_QUEUE_SORT_KEYS], increments, stage
        )
        order = materialize(
            scheduled.filter(col("spent") <= word_budget).select(
                "position", "doc_id", "epoch", "size", "finish"
            )
        )
    return Mix(order, sources, sizes)


def _join_on_source(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
    """Inner join on `source` and `extra_keys` using null-safe equality."""
    right = right.withColumnsRenamed(
        {key: f"their_{key}" for key in ("source", *extra_keys)}
    )
    join_conditions = [
        col(key).eqNullSafe(col(f"their_{key}")) for key in ("source", *extra_keys)
    ]
    return left.join(right, join_conditions).drop(
        "their_source", *(f"their_{key}" for key in extra_keys)
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float], stage: Stage
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.selectExpr(
            "string(source) AS source", "nanvl(double(weight), 0D) AS weight"
        )
        grouped = sources.unionByName(source_weights, allowMissingColumns=True).groupBy(
            "source"
        )
        weighted = grouped.agg(
            F.max("source_size").alias("source_size"), F.max("weight").alias("weight")
        )
    else:
        weight_array = array(*(lit(float(weight)) for weight in weights))
        sources = sources.selectExpr("*", "source IS NULL AS last")
        numbered = _with_running_totals(
            sources, ["last", "source"], {"n": lit(1)}, stage
        )
        weighted = numbered.withColumn(
            "weight", weight_array[((col("n") - 1) % len(weights)).cast("int")]
        )
    return weighted.dropna(subset="source_size").selectExpr(
        "source", "greatest(weight, 0D) AS weight", "source_size"
    )


def _with_targets(
    sources: DataFrame, word_budget: float, max_epochs: int, stage: Stage
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity (water-filling).

    Assuming the first k sources to be exhausted are used in full determines the words per unit of weight for
    the rest. A k that is too small or too large underestimates that rate, so take the maximum over all k.
    """
    capacity = col("source_size") * max_epochs
    sources = stage(sources)
    active_sources = sources.filter("weight > 0").withColumn(
        "lasts", -capacity / col("weight")
    )
    remaining_totals = _with_running_totals(
        active_sources,
        ["lasts", "source"],
        {"rest_supply": capacity, "rest_weight": col("weight")},
        stage,
    )
    surplus = (active_sources.agg(F.sum(capacity)).first()[0] or 0) - word_budget
    words_per_weight = (
        remaining_totals.agg(
            F.max((col("rest_supply") - surplus) / col("rest_weight"))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(capacity.cast("double"), col("weight") * words_per_weight)
    )


def _with_running_totals(
    df: DataFrame,
    sort_keys: Sequence[str],
    increments: Mapping[str, Column],
    stage: Stage,
    by_source: bool = False,
) -> DataFrame:
    """Add a running total of each increment, globally or per source. `sort_keys` must define a total order.

    Rows are range-partitioned. Each partition computes its own running totals, offset by the preceding partitions' sums.
    """
    group_keys = ["source"] if by_source else []
    partitioned = stage(
        df.repartitionByRange(*group_keys, *sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(*group_keys, "range").agg(
        *(F.sum(increment).alias(name) for name, increment in increments.items())
    )
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_sums.withColumns(
        {
            name: coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in increments
        }
    )
    # Global totals have only one offset row per partition, which bounds the broadcast size.
    with_offsets = (
        _join_on_source(partitioned, stage(offsets), "range")
        if by_source
        else partitioned.join(broadcast(offsets), "range")
    )
    running_window = (
        Window.partitionBy(*group_keys, "range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(name) + F.sum(increment).over(running_window)
        for name, increment in increments.items()
    }
    return with_offsets.withColumns(totals).drop("range")
