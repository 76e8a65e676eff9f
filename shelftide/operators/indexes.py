"""Price indexes and elasticities that control for changes in the listing mix."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    exp,
    expr,
    lag,
    ln,
    log1p,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
    zeroifnull,
)

from shelftide.functions.text import has_text
from shelftide.operators.rollups import filter_organic
from shelftide.operators.trends import aggregate_retained_listings, same_variant
from shelftide.schema import LISTING_KEY, SNAPSHOT_KEY
from shelftide.session import materialize_small_table

PRODUCT_KEY = [*LISTING_KEY, "sku_id"]


def _priced_products(history: DataFrame) -> DataFrame:
    return filter_organic(history).where((col("promo_price") > 0) & has_text("sku_id"))


def _is_comparable() -> Column:
    return (
        expr("NOT is_sponsored AND promo_price > 0 AND prev_promo > 0") & same_variant()
    )


def matched_pairs(history: DataFrame, days: DataFrame) -> DataFrame:
    """Return the history rows used for the links of `chained_price_index`, given the history's `platform_days`."""
    prev_date = lag("date").over(Window.partitionBy("platform").orderBy("date"))
    date_pairs = materialize_small_table(days.withColumn("prev_date", prev_date))
    return history.where(_is_comparable()).join(
        date_pairs, date_pairs.columns, "left_semi"
    )


def chained_price_index(history: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per platform, starting at 100.

    Each `link` is the geometric mean of the price ratios of the organic listings that show the same
    variant as on the platform's previous date.
    """
    log_ratio = when(_is_comparable(), expr("ln(promo_price / prev_promo)"))
    snapshots = aggregate_retained_listings(
        history, {"pairs": count(log_ratio), "log_link": avg(log_ratio)}
    )
    date_window = Window.partitionBy("platform").orderBy("date")
    is_consecutive = col("prev_date") == lag("date").over(date_window)
    links = snapshots.select(
        *SNAPSHOT_KEY,
        *[
            zeroifnull(when(is_consecutive, col(name))).alias(name)
            for name in ("pairs", "log_link")
        ]
    )
    index = 100 * exp(F.sum("log_link").over(date_window))
    return links.select(
        *SNAPSHOT_KEY,
        "pairs",
        exp("log_link").alias("link"),
        index.alias("price_index")
    )


def time_product_index(observations: DataFrame) -> DataFrame:
    """Compute a time-product-dummy index per platform by regressing log price on product and date fixed effects.

    Unlike a chained index, it also uses products with gaps between observations. The platform's last date
    is the base (100). Dates not connected to it through shared products have no index.

    Demeaning each product's log prices removes the product effects, leaving one equation per date. The
    equations are aggregated in parallel; only the resulting date-by-date system is solved in a single task.
    """
    products = (
        _priced_products(observations)
        .groupBy(*PRODUCT_KEY)
        .agg(
            collect_list(
                expr("struct(unix_date(date) AS day, ln(promo_price) AS level)")
            ).alias("points")
        )
        .select("platform", "points.day", "points.level")
    )
    return _solve_date_effects(_build_normal_equations(products)).select(
        date_from_unix_date("day").alias("date"),
        "platform",
        "observations",
        "price_index",
    )


def _build_normal_equations(products: DataFrame) -> DataFrame:
    """Return the non-zero entries of the normal equations. Diagonal entries hold the right-hand side and count."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for platform, group in batch.groupby("platform"):
                obs_counts = group["day"].map(len).to_numpy()
                product_idx = np.repeat(np.arange(len(group)), obs_counts)
                days, day_idx = np.unique(
                    np.concatenate(group["day"].to_numpy()), return_inverse=True
                )
                log_prices = np.concatenate(group["level"].to_numpy())
                demeaned = (
                    log_prices
                    - (np.bincount(product_idx, log_prices) / obs_counts)[product_idx]
                )

                incidence = np.zeros((len(group), len(days)))
                incidence[product_idx, day_idx] = obs_counts[product_idx] ** -0.5
                overlap = incidence.T @ incidence
                row_idx, col_idx = np.nonzero(overlap)
                yield pd.DataFrame(
                    {
                        "platform": platform,
                        "day": days[row_idx],
                        "other_day": days[col_idx],
                        "shared": overlap[row_idx, col_idx],
                        "centred": np.bincount(day_idx, demeaned)[row_idx]
                        * (row_idx == col_idx),
                        "observations": np.bincount(day_idx)[row_idx]
                        * (row_idx == col_idx),
                    }
                )

    partial_sums = products.mapInPandas(
        compute_partial_sums,
        "platform string, day int, other_day int, shared double, centred double, observations bigint",
    )
    totals = [F.sum(name).alias(name) for name in ("shared", "centred", "observations")]
    return partial_sums.groupBy("platform", "day", "other_day").agg(*totals)


def _solve_date_effects(equations: DataFrame) -> DataFrame:
    def solve_platform(entries: pd.DataFrame) -> pd.DataFrame:
        days, row_idx = np.unique(entries["day"], return_inverse=True)
        overlap = np.zeros((len(days), len(days)))
        overlap[row_idx, np.searchsorted(days, entries["other_day"])] = entries[
            "shared"
        ]
        obs_counts = np.bincount(row_idx, entries["observations"])
        rhs = np.bincount(row_idx, entries["centred"])

        is_base = days == days[-1]
        is_connected, frontier = is_base.copy(), is_base
        while frontier.any():
            frontier = overlap[frontier].any(axis=0) & ~is_connected
            is_connected |= frontier

        is_free = is_connected & ~is_base
        effects = np.where(is_connected, 0.0, np.nan)
        effects[is_free] = np.linalg.solve(
            (np.diag(obs_counts) - overlap)[np.ix_(is_free, is_free)], rhs[is_free]
        )
        return pd.DataFrame(
            {
                "platform": entries["platform"].iloc[0],
                "day": days,
                "observations": obs_counts.astype("int64"),
                "price_index": 100 * np.exp(effects),
            }
        )

    return equations.groupBy("platform").applyInPandas(
        solve_platform,
        "platform string, day int, observations bigint, price_index double",
    )


def price_elasticity(history: DataFrame) -> DataFrame:
    """Estimate elasticity per shelf as the slope of log daily sales on log price, with product fixed effects.

    Uses only one-day deltas that aren't counter resets, and only products whose price varied.
    """
    daily_sales = _priced_products(history).where(
        expr("datediff(date, prev_date) = 1 AND units_sold_delta >= 0")
        & has_text("subcategory")
    )
    log_sales = log1p("units_sold_delta")
    log_price = ln("promo_price")
    product_stats = daily_sales.groupBy(*PRODUCT_KEY, "subcategory").agg(
        count("*").alias("observations"),
        regr_sxy(log_sales, log_price).alias("sxy"),
        regr_sxx(log_sales, log_price).alias("sxx"),
        expr("min(promo_price) < max(promo_price) AS repriced"),
    )
    return (
        product_stats.where("repriced")
        .groupBy("subcategory")
        .agg(
            count("*").alias("products"),
            F.sum("observations").alias("observations"),
            try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
