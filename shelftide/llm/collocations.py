"""Mine collocations: phrases whose parts usually co-occur, such as names, terms and fixed expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    split,
    struct,
)

from shelftide.llm.phrase_counts import find_frequent_phrases
from shelftide.llm.scratch import materialize, scratch
from shelftide.operators.ranking import add_row_numbers

FULL_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, subsumption_pct: int = 50
) -> DataFrame:
    """Run `rank_collocations` on a corpus. See `find_frequent_phrases` for how input edge cases are handled."""
    return rank_collocations(
        find_frequent_phrases(docs, min_count, max_words), subsumption_pct
    )


def rank_collocations(phrases: DataFrame, subsumption_pct: int = 50) -> DataFrame:
    """Score the multiword phrases from `find_frequent_phrases` and assign a 1-based `rank` within each `lang`.

    A phrase with count `a` can be split into a prefix with count `l` and a suffix with count `r`. Each split scores
    `FULL_SCORE * a * a / (l * r)`, computed exactly and rounded down. The phrase's `score` is the minimum over its
    splits, with ties going to the first split. A phrase is dropped as subsumed if a longer phrase containing it
    has at least `subsumption_pct` percent of its count. Ranking ties are broken by `a` descending, and then
    by the phrase's UTF-8 bytes.
    """
    words = split("phrase", " ")
    decimal = "decimal(19,0)"
    candidates = phrases.filter("words > 1").withColumnRenamed("count", "a")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice(words, start, length), " ")

    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("words") - 1)))
    splits = splits.withColumns(
        {
            "l_part": slice_phrase(1, col("cut")),
            "r_part": slice_phrase(col("cut") + 1, col("words")),
        }
    )
    for side in "lr":
        counts = phrases.selectExpr(
            f"phrase AS {side}_part", "lang", f"count AS {side}"
        )
        splits = splits.join(counts, [f"{side}_part", "lang"])
    score = expr(
        f"a::{decimal} * a::{decimal} * {FULL_SCORE} div (l::{decimal} * r::{decimal})"
    ).alias("score")
    min_scores = splits.groupBy("phrase", "lang", "a", "n").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )

    # A phrase is at least as frequent as any phrase containing it, so checking those one word longer is sufficient.
    subphrase = explode(
        array(*[slice_phrase(start, col("words") - 1) for start in (1, 2)])
    ).alias("phrase")
    extensions = candidates.filter("words > 2").select(subphrase, "lang", "a")
    extension_counts = extensions.groupBy("phrase", "lang").agg(
        F.max("a").alias("longer")
    )
    unsubsumed = min_scores.join(extension_counts, ["phrase", "lang"], "left").filter(
        f"longer IS NULL OR 100 * longer < {subsumption_pct} * a"
    )
    with scratch(phrases.sparkSession) as stage:
        scored = stage(
            unsubsumed.select(
                "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
            )
        )
        ranked = add_row_numbers(
            scored, ["lang", desc("score"), desc("a"), "phrase"], {"rank": ["lang"]}
        )
        return materialize(ranked.select("lang", "rank", *scored.columns[1:]))
