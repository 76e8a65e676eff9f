"""Shelf and price models, trained on established listings and applied to the rest.

Both take `listing_states` rows. The classifier stores its weights in a table, so its feature set is independent
of the number of shelves. The price model has one weight per hashed feature, and predicts without a shuffle.
"""

import logging
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    log1p,
    log2,
    lower,
    md5,
    pmod,
    rint,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from shelftide.functions import titles
from shelftide.functions.text import clean, has_text
from shelftide.schema import LISTING_KEY
from shelftide.session import checkpoint, materialize_small_table

log = logging.getLogger(__name__)

CATCH_ALL_SHELF = "General Search"

# Maximum number of title-shelf pairs that one term should produce per salt bucket (`lane`).
PAIRS_PER_LANE = 1_000_000

PRICE_FEATURE_COLUMNS = ["product_name", "brand_name", "category", "subcategory"]


def _with_title(listings: DataFrame) -> DataFrame:
    return listings.withColumn("title", lower(clean("product_name")))


def suggest_shelves(
    listings: DataFrame,
    cutoff: date,
    catch_all: str = CATCH_ALL_SHELF,
    smoothing: float = 0.01,
) -> DataFrame:
    """Predict shelves from titles with naive Bayes, trained on labelled listings first seen before `cutoff`.

    Returns all other listings. Their `role` is 'test' if they have a real shelf to check the
    prediction against, and 'unlabelled' if only the catch-all search found them. A title's candidate shelves
    are those whose training data contains one of its terms. If there are none, the largest shelf is used.
    """
    is_labelled = has_text("subcategory") & (col("subcategory") != catch_all)
    role = (
        when(~is_labelled, "unlabelled")
        .when(col("first_date") < cutoff, "training")
        .otherwise("test")
    )
    terms = titles.terms(titles.remove_quantities("title"))
    with_titles = _with_title(listings)
    examples = checkpoint(
        with_titles.select(
            *LISTING_KEY, role.alias("role"), "subcategory", terms.alias("terms")
        )
    )
    training = examples.filter("role = 'training'").withColumnRenamed(
        "subcategory", "shelf"
    )
    to_predict = examples.filter("role <> 'training'").withColumn(
        "wording", md5(array_join("terms", " "))
    )
    output_columns = [*LISTING_KEY, "role", "subcategory"]
    if training.isEmpty():
        return to_predict.selectExpr(
            *output_columns,
            "string(NULL) AS predicted_subcategory",
            "double(NULL) AS confidence",
        )

    total_weight = F.sum(sqrt(size("terms"))).alias("mass")
    shelf_stats = materialize_small_table(
        training.groupBy("shelf").agg(count("*").alias("listings"), total_weight)
    )
    weight = log1p(F.sum("value") / smoothing).alias("weight")
    weights = checkpoint(
        _compute_term_weights(training, "shelf").groupBy("term", "shelf").agg(weight)
    )
    predictions = _predict_shelves(
        to_predict.select("wording", "terms").distinct(),
        weights,
        shelf_stats,
        smoothing,
    )

    prior = shelf_stats.selectExpr(
        "min_by(shelf, struct(-listings, shelf))", "max(listings) / sum(listings)"
    )
    fallback_shelf, fallback_confidence = prior.first()
    return to_predict.join(checkpoint(predictions), "wording", "left").select(
        *output_columns,
        coalesce("shelf", lit(fallback_shelf)).alias("predicted_subcategory"),
        coalesce("confidence", lit(fallback_confidence)).alias("confidence"),
    )


def _compute_term_weights(documents: DataFrame, key: str) -> DataFrame:
    """Return one row per term, L2-normalised per title so that keyword-stuffed titles don't dominate."""
    return documents.selectExpr(
        key, "try_divide(1, sqrt(size(terms))) AS value", "terms"
    ).selectExpr(key, "value", "explode(terms) AS term")


def _common_terms(values: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the terms with too many title-shelf pairs for one task, and the salt buckets (`lanes`) each needs."""
    term_counts = (
        values.groupBy("term").agg(count("*").alias("titles")).join(vocabulary, "term")
    )
    return materialize_small_table(
        term_counts.selectExpr(
            "term", f"ceil(titles * shelves / {PAIRS_PER_LANE}) AS lanes"
        ).filter("lanes > 1")
    )


def _predict_shelves(
    documents: DataFrame, weights: DataFrame, shelf_stats: DataFrame, smoothing: float
) -> DataFrame:
    """Return the most likely `shelf` and its probability for each `wording` with an in-vocabulary term.

    A shelf's baseline score treats every in-vocabulary term as unseen; `weight` is the gain for a term it has seen.
    """
    vocabulary = checkpoint(weights.groupBy("term").agg(count("*").alias("shelves")))
    values = _compute_term_weights(documents, "wording")
    title_window = Window.partitionBy("wording")
    salted_key = ["term", "lane"]
    skewed_terms = _common_terms(values, vocabulary)
    num_salts = coalesce("lanes", lit(1))

    def replicate_per_salt(terms: DataFrame) -> DataFrame:
        salts = explode(sequence(lit(0), num_salts - 1))
        return (
            terms.join(skewed_terms, "term", "left")
            .withColumn("lane", salts)
            .drop("lanes")
        )

    salted = values.join(skewed_terms, "term", "left").withColumn(
        "lane", pmod(xxhash64("wording"), num_salts)
    )
    known_terms = salted.join(
        replicate_per_salt(vocabulary), salted_key, "left_semi"
    ).withColumn("known", F.sum("value").over(title_window))
    candidates = known_terms.join(replicate_per_salt(weights), salted_key).groupBy(
        "wording", "shelf"
    )
    unseen_log_prob = -ln(col("mass") / smoothing + vocabulary.count())
    # Round away floating-point noise from the summation order, so that ties are broken by shelf name.
    score = F.round(ln("listings") + col("known") * unseen_log_prob + col("gain"), 9)
    return (
        candidates.agg(
            F.max("known").alias("known"), expr("sum(value * weight) AS gain")
        )
        .join(shelf_stats, "shelf")
        .withColumn("behind", F.max(score).over(title_window) - score)
        .groupBy("wording")
        .agg(
            expr("min_by(shelf, struct(behind, shelf)) AS shelf"),
            expr("1 / sum(exp(-behind)) AS confidence"),
        )
    )


def _log_scale_tokens(token: str, quantity: Column) -> Column:
    """Repeat `token` four times per doubling of `quantity`, so that its term frequency encodes the logarithm."""
    return array_repeat(lit(token), zeroifnull(rint(4 * log2(quantity))).cast("int"))


def predict_prices(
    listings: DataFrame,
    cutoff: date,
    num_features: int = 1 << 16,
    shrinkage: float = 10.0,
    tolerance: float = 1e-6,
    max_steps: int = 2_000,
) -> DataFrame:
    """Predict prices for listings first seen on or after `cutoff`, training on earlier listings.

    This is a ridge regression of the log price on brand, shelf, platform, pack size and title terms. A
    brand or term needs about `shrinkage` listings to get half of its unregularised effect. Predictions are
    clipped to the range of the training prices. Training stops when the loss improves by less than
    `tolerance`, and logs a warning if it hasn't converged after `max_steps` iterations.
    """
    categorical_tokens = [
        concat_ws("=", lit(name), name)
        for name in ("platform", "brand_name", "category", "subcategory")
    ]
    tokens = concat(
        array(*categorical_tokens),
        titles.terms(titles.remove_quantities("title")),
        _log_scale_tokens("size=", titles.unit_size("title")),
        _log_scale_tokens("pack=", titles.pack_count("title")),
    )
    priced_listings = _with_title(listings.filter("promo_price > 0"))
    examples = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    ).transform(
        checkpoint(
            priced_listings.select(
                *LISTING_KEY, "promo_price", "first_date", tokens.alias("tokens")
            )
        )
    )
    training = examples.filter(col("first_date") < cutoff).withColumn(
        "label", ln("promo_price")
    )
    new_listings = examples.filter(col("first_date") >= cutoff)
    training_count, min_price, max_price = training.selectExpr(
        "count(*)", "min(promo_price)", "max(promo_price)"
    ).first()
    if min_price == max_price:
        return new_listings.select(
            *LISTING_KEY,
            "promo_price",
            lit(min_price).cast("double").alias("expected_price"),
        )

    ridge = LinearRegression(
        solver="l-bfgs", regParam=shrinkage / training_count, standardization=False
    )
    model = ridge.setTol(tolerance).setMaxIter(max_steps).fit(training)
    if model.summary.totalIterations >= max_steps:
        log.warning("the price model did not converge in %d steps", max_steps)
    expected_price = least(
        greatest(exp("prediction"), lit(min_price)), lit(max_price)
    ).alias("expected_price")
    return model.transform(new_listings).select(
        *LISTING_KEY, "promo_price", expected_price
    )
