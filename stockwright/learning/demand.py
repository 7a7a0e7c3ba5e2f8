"""Weekly demand forecasting and price elasticity estimation per category."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.money import coalesce_zero
from stockwright.functions.periods import DateTimeLike, as_date, truncate_to_day
from stockwright.operators.sales import filter_categorised
from stockwright.schema import QUANTITY_TOTAL_TYPE
from stockwright.staging import materialize

WEEKS_PER_YEAR = 365.2425 / 7
SHOP_HARMONICS = 6
CATEGORY_HARMONICS = 2
RIDGE_PENALTY = 10.0

# Cauchy loss scale: a week whose line count has a log residual of this size gets half weight in the shop-wide fit.
OUTLIER_SCALE = 0.5


def forecast_demand(
    order_lines: DataFrame, products: DataFrame, first_week: DateTimeLike, weeks: int
) -> DataFrame:
    """Forecast each category's quantity for ``weeks`` weeks, using the order lines before ``first_week``.

    Line counts are modelled by Poisson regression on trend and seasonality: a detailed shop-wide curve,
    adjusted by a smoother one per category. No weeks are excluded; a Cauchy loss makes the shop-wide fit
    robust to closures and mistyped dates. Counts are multiplied by the category's median quantity per line,
    so a few very large lines do not distort the forecast. Spark aggregates to one row per category and
    week, so the input to each fit is bounded by the number of weeks. ``baseline`` is the mean of the
    last ``weeks`` weeks, for comparison.
    """
    origin = F.lit(as_date(first_week))
    weekly = materialize(
        order_lines.join(filter_categorised(products), "product_id")
        .groupBy(
            "category_id",
            F.floor(F.datediff(truncate_to_day("order_date"), origin) / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    history = weekly.where("week < 0").withColumn(
        "quantity", F.col("quantity").cast("double")
    )
    shop_history = np.array(
        sorted(history.groupBy("week").agg(F.sum("lines")).collect()), dtype=int
    ).reshape(-1, 2)
    timeline = np.concatenate([shop_history[:, 0], np.arange(weeks)])
    shop_forecast = _fit_poisson_curve(
        timeline,
        shop_history[:, 1],
        np.ones(len(timeline)),
        SHOP_HARMONICS,
        OUTLIER_SCALE,
    )[-weeks:]
    shop_lines = np.concatenate([shop_history[:, 1], shop_forecast])
    forecasts = history.groupBy("category_id").applyInPandas(
        lambda pdf: _forecast_category(pdf, timeline, shop_lines, weeks),
        "category_id bigint, week int, baseline double, forecast double",
    )
    return forecasts.join(weekly, ["category_id", "week"], "left").select(
        "category_id",
        F.date_add(origin, F.col("week") * 7).alias("week_start"),
        coalesce_zero("quantity").cast(QUANTITY_TOTAL_TYPE).alias("actual_quantity"),
        "baseline",
        "forecast",
    )


def price_elasticity(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's regression slope of log quantity on log price, both centred within each product.

    The slope only needs each product's variance and covariance, so the order lines are scanned once.
    """
    log_price = F.log("unit_price")
    log_quantity = F.log("quantity")
    product_stats = (
        order_lines.where("quantity > 0 AND unit_price > 0")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            (F.min("unit_price") < F.max("unit_price")).alias("varied"),
            (F.covar_pop(log_price, log_quantity) * F.count("*")).alias("xy"),
            (F.var_pop(log_price) * F.count("*")).alias("xx"),
        )
    )
    return (
        product_stats.join(filter_categorised(products), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_if("varied").alias("varied_products"),
            F.when(
                F.count_if("varied") > 0, F.try_divide(F.sum("xy"), F.sum("xx"))
            ).alias("elasticity"),
        )
    )


def _forecast_category(
    history: pd.DataFrame, timeline: np.ndarray, shop_lines: np.ndarray, weeks: int
) -> pd.DataFrame:
    """Forecast one category by fitting its share of shop-wide order lines, which closures do not affect."""
    history = history.set_index("week").sort_index()
    category_lines = (
        history["lines"].reindex(timeline[:-weeks], fill_value=0).to_numpy()
    )
    forecast_lines = _fit_poisson_curve(
        timeline, category_lines, shop_lines, CATEGORY_HARMONICS
    )[-weeks:]
    return pd.DataFrame(
        {
            "category_id": history["category_id"].iloc[0],
            "week": timeline[-weeks:],
            "baseline": history.loc[-weeks:, "quantity"].sum() / weeks,
            "forecast": forecast_lines
            * max((history["quantity"] / history["lines"]).median(), 0.0),
        }
    )


def _fit_poisson_curve(
    timeline: np.ndarray,
    counts: np.ndarray,
    exposure: np.ndarray,
    harmonics: int,
    outlier_scale: float = np.inf,
) -> np.ndarray:
    """Fit ``counts``, observed in the first weeks of ``timeline``, and return the expected count for every week."""
    if not counts.any():
        return np.zeros(len(timeline))
    years = timeline / WEEKS_PER_YEAR
    angles = 2 * np.pi * np.outer(years, np.arange(1, harmonics + 1))
    design = np.column_stack(
        [np.ones(len(years)), years, np.sin(angles), np.cos(angles)]
    )
    x_train = design[: len(counts)]
    train_exposure = exposure[: len(counts)]
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * (design.shape[1] - 1))
    coefs = np.zeros(design.shape[1])
    coefs[0] = np.log(counts.sum() / train_exposure.sum())
    for _ in range(50):
        expected = train_exposure * np.exp(x_train @ coefs)
        robust_weights = 1 / (
            1 + (np.log((counts + 1) / (expected + 1)) / outlier_scale) ** 2
        )
        gradient = x_train.T @ (robust_weights * (counts - expected)) - penalty @ coefs
        step = np.linalg.solve(
            x_train.T @ (x_train * (robust_weights * expected)[:, None]) + penalty,
            gradient,
        )
        # Damp the Newton step so that no week's rate changes by more than a factor of e per iteration.
        coefs += step / max(1.0, np.abs(x_train @ step).max())
    return exposure * np.exp(design @ coefs)
