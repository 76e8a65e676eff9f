"""Detect benchmark contamination in a training corpus using its positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from shelftide.llm.positional_index import PositionalIndex, extract_terms
from shelftide.llm.scratch import materialize
from shelftide.llm.spans import merge_spans, spans_or_empty

WINDOW_WORDS = 10


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Search the indexed documents for every n-gram of `ngram_size` words in the benchmark items (`item_id`, `text`).

    Matching ignores ASCII case, ASCII punctuation and whitespace differences. `slop` is the maximum number of extra
    words allowed within a match. Returns every `doc_id` with `n_words`, the matched word spans in `hit`, and
    the matched `item_ids` as sorted strings.

    An item shorter than `ngram_size` is searched as one phrase; an item with null text or no words never matches.
    Rows that share an `item_id` are treated as one item. Items with a null id contribute to `hit` but not to
    `item_ids`. Other columns are ignored, and an empty benchmark produces no matches.
    """
    items = benchmark.select(
        col("item_id").cast("string"), extract_terms(col("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    texts = transform(
        starts, lambda start: array_join(F.slice("words", start, ngram_size), " ")
    )
    ngrams = materialize(
        items.select("item_id", explode(texts).alias("text")).withColumn(
            "phrase_id", xxhash64("text")
        )
    )

    matches = materialize(index.search(ngrams, slop))
    matched_items = (
        matches.select("doc_id", "phrase_id").distinct().join(ngrams, "phrase_id")
    )
    item_ids_by_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        index.documents()
        .join(merge_spans(matches), "doc_id", "left")
        .join(item_ids_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            spans_or_empty("spans").alias("hit"),
            coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        )
    )
