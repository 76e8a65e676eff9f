"""Expressions that label a history row by comparing it with the listing's previous observation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# Changes below these thresholds are rounding noise: currency units for prices, percentage points for discounts.
PRICE_STEP = 0.5
DISCOUNT_STEP = 0.5


def price_change() -> Column:
    """Return the unrounded change in selling price, or null if either price is missing."""
    return col("promo_price") - col("prev_promo")


def price_status() -> Column:
    """Classify the listing's price change since its previous observation.

    Search pages show a listing's cheapest variant, so a price change that coincides with a variant change
    indicates a different pack size, not a repricing. A null discount neither starts nor ends a promotion.
    """
    return expr(f"""
        CASE WHEN prev_date IS NULL THEN 'new'
             WHEN abs(promo_price - prev_promo) >= {PRICE_STEP} THEN
                 CASE WHEN variant_changed THEN 'variant_switch'
                      WHEN promo_price < prev_promo THEN 'price_drop'
                      ELSE 'price_rise' END
             WHEN prev_discount_pct = 0 AND discount_pct > 0 THEN 'promo_started'
             WHEN prev_discount_pct > 0 AND discount_pct = 0 THEN 'promo_ended'
             ELSE 'unchanged' END
    """)


def promo_event() -> Column:
    """Classify the change in advertised discount, regardless of price. Null discounts are treated as zero."""
    prev_discount = "zeroifnull(prev_discount_pct)"
    current_discount = "zeroifnull(discount_pct)"
    return expr(f"""
        CASE WHEN prev_date IS NULL THEN 'n/a'
             WHEN {prev_discount} = 0 AND {current_discount} > 0 THEN 'started'
             WHEN {prev_discount} > 0 AND {current_discount} = 0 THEN 'ended'
             WHEN {current_discount} > {prev_discount} + {DISCOUNT_STEP} THEN 'deepened'
             WHEN {current_discount} < {prev_discount} - {DISCOUNT_STEP} THEN 'shallower'
             ELSE 'none' END
    """)
