"""Prediction of the risk that an order ships after its required date."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.periods import (
    DateTimeLike,
    truncate_to_day,
    timestamp_ntz_literal,
)
from stockwright.operators.groups import join_group_values
from stockwright.staging import materialize

# Smoothing prior: pseudo-orders added per country, at the global late rate.
PRIOR_ORDERS = 20
RIDGE_PENALTY = 1.0

_NUM_NUMERIC_FEATURES = 5
_WEEKDAYS, _MONTHS = 7, 12
_MAX_ITERATIONS = 25


def predict_late_shipment_risk(orders: DataFrame, cutoff: DateTimeLike) -> DataFrame:
    """Train on orders placed and shipped before ``cutoff``, and score orders placed on or after it.

    The model is a logistic regression on features available at order time: three transforms of the lead time
    in days, the destination country's historical late rate, and the weekday and month.
    """
    enriched_orders = orders.dropna(subset=["order_date", "required_date"]).withColumns(
        {
            "late": truncate_to_day("shipped_date") > truncate_to_day("required_date"),
            "notice": F.datediff(
                truncate_to_day("required_date"), truncate_to_day("order_date")
            ),
            "weekday_slot": F.weekday("order_date") + _NUM_NUMERIC_FEATURES,
            "month_slot": F.month("order_date")
            + (_NUM_NUMERIC_FEATURES + _WEEKDAYS - 1),
        }
    )
    is_before_cutoff = F.col("order_date") < timestamp_ntz_literal(cutoff)
    counts = materialize(
        enriched_orders.filter(
            is_before_cutoff & (F.col("shipped_date") < timestamp_ntz_literal(cutoff))
        )
        .groupBy("notice", "ship_country", "weekday_slot", "month_slot")
        .agg(F.count("*").alias("orders"), F.count_if("late").alias("late_orders"))
    )
    total_count, late_count = counts.agg(F.sum("orders"), F.sum("late_orders")).first()
    global_rate = ((late_count or 0) + 1) / ((total_count or 0) + 2)
    country_rate = (F.sum("late_orders") + PRIOR_ORDERS * global_rate) / (
        F.sum("orders") + PRIOR_ORDERS
    )
    country_stats = counts.groupBy("ship_country").agg(
        F.log(country_rate / global_rate).alias("record")
    )

    def add_features(df: DataFrame) -> DataFrame:
        lead_days = F.col("notice")
        lead_features = (
            lead_days / (F.abs(lead_days) + 3),
            lead_days / (F.abs(lead_days) + 14),
            F.asinh(lead_days / 30),
        )
        numeric_features = F.array(
            F.lit(1.0), F.coalesce("record", F.lit(0.0)), *lead_features
        )
        return join_group_values(
            df, country_stats, ["ship_country"], "left"
        ).withColumn("numbers", numeric_features)

    weights = _fit_logistic_regression(materialize(add_features(counts)))
    return add_features(enriched_orders.filter(~is_before_cutoff)).select(
        "order_id", "late", _predict_risk(weights).alias("risk")
    )


def _predict_risk(weights: np.ndarray) -> Column:
    weights_col = F.lit(weights)
    log_odds = sum(
        F.col("numbers")[i] * weights_col[i] for i in range(_NUM_NUMERIC_FEATURES)
    )
    return 1 / (
        1
        + F.exp(
            -(
                log_odds
                + weights_col[F.col("weekday_slot")]
                + weights_col[F.col("month_slot")]
            )
        )
    )


def _fit_logistic_regression(counts: DataFrame) -> np.ndarray:
    """Fit the weights by Newton's method. Terms are summed as decimals, so summation order cannot affect the result.

    Only the sums per weekday and month are collected to the driver, which solves for the 24 weights.
    """
    num_weights = _NUM_NUMERIC_FEATURES + _WEEKDAYS + _MONTHS
    gradient_terms = [
        f"(orders * risk - late_orders) * numbers[{i}]"
        for i in range(_NUM_NUMERIC_FEATURES)
    ]
    hessian_terms = [
        f"orders * risk * (1 - risk) * numbers[{i}] * numbers[{j}]"
        for i, j in np.ndindex(_NUM_NUMERIC_FEATURES, _NUM_NUMERIC_FEATURES)
    ]
    agg_exprs = [
        F.expr(f"double(sum(CAST({term} AS decimal(26, 10))))")
        for term in gradient_terms + hessian_terms
    ]
    weights = np.zeros(num_weights)
    for _ in range(_MAX_ITERATIONS):
        gradient = RIDGE_PENALTY * weights
        hessian = RIDGE_PENALTY * np.eye(num_weights)
        group_sums = (
            counts.withColumn("risk", _predict_risk(weights))
            .groupBy("weekday_slot", "month_slot")
            .agg(*agg_exprs)
        )
        for weekday, month, *totals in sorted(group_sums.collect()):
            # Within this group, the weekday and month one-hot features both equal the intercept (feature 0).
            feature_map = np.eye(num_weights, _NUM_NUMERIC_FEATURES)
            feature_map[[weekday, month], 0] = 1
            gradient = gradient + feature_map @ totals[:_NUM_NUMERIC_FEATURES]
            hessian += (
                feature_map
                @ np.reshape(
                    totals[_NUM_NUMERIC_FEATURES:],
                    (_NUM_NUMERIC_FEATURES, _NUM_NUMERIC_FEATURES),
                )
                @ feature_map.T
            )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if step @ gradient < 1e-3 * hessian[0, 0]:
            break
    return weights
