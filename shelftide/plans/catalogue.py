"""Catalogue queries: brands, seller accounts, subcategories, product matching and price prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftide.operators import brands, competition, models, sellers, skyline, spelling
from shelftide.operators.snapshots import normalise_missing_values, listing_states
from shelftide.plans import inputs
from shelftide.schema import LISTING_KEY


def _load_listing_states(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return normalise_missing_values(
        listing_states(inputs.scoped_rows(spark, data_dir), columns)
    )


def _load_own_brand_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return brands.flag_own_brands(
        inputs.observed_latest(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def own_brand_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest listings that belong to one of our own brands."""
    return _load_own_brand_flags(spark, data_dir).select(
        *LISTING_KEY, "brand_name", "is_mine"
    )


def own_brand_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest own-brand listings with competitor prices in the same subcategory."""
    return competition.own_price_gaps(_load_own_brand_flags(spark, data_dir))


def brand_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands in the history that the current alias list would rename."""
    return brands.restate_brands(
        inputs.observed(spark, data_dir), inputs.aliases(spark, data_dir)
    )


def alias_discovery(
    spark: SparkSession, data_dir: str, min_branded: int = 3
) -> DataFrame:
    """Find title tokens that are candidates for new brand aliases."""
    listings = _load_listing_states(spark, data_dir, "product_name", "brand_name")
    return brands.discover_aliases(
        listings, inputs.aliases(spark, data_dir), min_branded
    )


def misspelt_brands(
    spark: SparkSession, data_dir: str, min_listings: int = 3
) -> DataFrame:
    """Suggest a known brand for each listing that misspells it in its brand field or title."""
    listings = _load_listing_states(spark, data_dir, "product_name", "brand_name")
    return spelling.suggest_brands(
        listings, inputs.aliases(spark, data_dir), min_listings
    )


def best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal offers by price, rating and sales for each date and subcategory."""
    return skyline.best_offers(inputs.observed(spark, data_dir))


def seller_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seller accounts that are linked by shared or transferred shop names."""
    return sellers.identity_groups(inputs.observed(spark, data_dir))


def shelf_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.TRAINING_CUTOFF
) -> DataFrame:
    """Predict a subcategory for each listing that is new or was found only by the catch-all search."""
    return models.suggest_shelves(
        _load_listing_states(spark, data_dir, "product_name", "subcategory"), cutoff
    )


def expected_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.TRAINING_CUTOFF
) -> DataFrame:
    """Predict the price of each new listing with a model trained on existing listings."""
    return models.predict_prices(
        _load_listing_states(
            spark, data_dir, "promo_price", *models.PRICE_FEATURE_COLUMNS
        ),
        cutoff,
    )


def product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all listings in the history by matching product and pack size."""
    listings = _load_listing_states(
        spark,
        data_dir,
        "product_name",
        "brand_name",
        "subcategory",
        "seller_name",
        "promo_price",
    )
    return competition.match_products(listings)
