"""Actual purchase order lead times compared with those stated in supplier agreements."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame

from shelfsync.functions.numbers import or_zero
from shelfsync.functions.sql import array, literal, when
from shelfsync.functions.times import SECONDS_PER_DAY
from shelfsync.operators.frames import with_columns, project, summarize
from shelfsync.operators.lookup import join_lookup
from shelfsync.operators.ordering import exact_median
from shelfsync.plans.mappings import AGREEMENT_LEAD_DAYS
from shelfsync.plans.purchases import COMPLETED, parse_purchase_orders
from shelfsync.settings import Settings
from shelfsync.sources import streams
from shelfsync.sources.staged import get_current_rows

AGREEMENT_KEY = "supplier_agreement_number"

# Features available at the time an order is placed.
_FEATURES = (
    "log1p(coalesce(stated_days, 0))",
    "double(stated_days IS NULL)",
    "log1p(line_count)",
)
# Shrinkage strength: at this many orders, a group's history and the global model have equal weight.
_PRIOR_ORDERS = 1


def compute_order_lead_times(
    purchase_orders: DataFrame, agreements: DataFrame, settings: Settings
) -> DataFrame:
    """Return current, dated, non-cancelled orders with their lead time and agreement terms.

    ``lead_seconds`` is the time from placement to completion, or null if unknown or negative.
    """
    current_orders = get_current_rows(streams.PURCHASE_ORDERS, purchase_orders)
    purchases = parse_purchase_orders(current_orders, settings, ["status_change_date"])
    orders = project(
        purchases.filter(
            f"{AGREEMENT_KEY} IS NOT NULL AND placed IS NOT NULL AND NOT cancelled"
        ),
        "purchase_number",
        AGREEMENT_KEY,
        "placed",
        completed=COMPLETED,
        line_count="size(items)",
    )
    terms = project(
        get_current_rows(streams.AGREEMENTS, agreements),
        AGREEMENT_KEY,
        stated_days=AGREEMENT_LEAD_DAYS,
        delivery_method="coalesce(delivery_method, '')",
    )
    lead_seconds = when(
        "completed >= placed", "unix_seconds(completed) - unix_seconds(placed)"
    )
    return project(
        join_lookup(orders, terms, [AGREEMENT_KEY]), "*", lead_seconds=lead_seconds
    )


def compute_delivery_performance(lead_times: DataFrame) -> DataFrame:
    """Compute lead time statistics and late order counts per agreement, over completed orders."""
    completed_orders = lead_times.filter("lead_seconds IS NOT NULL")
    lead_days = f"lead_seconds / {SECONDS_PER_DAY}"
    stats = summarize(
        completed_orders,
        AGREEMENT_KEY,
        order_count="count(*)",
        mean_days=f"sum(lead_seconds) / count(*) / {SECONDS_PER_DAY}",
        max_days=f"max({lead_days})",
        stated_days="max(stated_days)",
        late_orders=f"sum(int({lead_days} > stated_days))",
    )
    medians = exact_median(
        completed_orders, [AGREEMENT_KEY], "lead_seconds", bin_width=SECONDS_PER_DAY
    )
    return stats.join(medians, AGREEMENT_KEY).selectExpr(
        AGREEMENT_KEY,
        "order_count",
        "mean_days",
        f"median / {SECONDS_PER_DAY} AS median_days",
        "max_days",
        "stated_days",
        "late_orders",
    )


def _fit_linear_regression(df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a ridge regression from one aggregation of means and covariances; return it as SQL."""
    terms = [*features, label]
    means, covariances = df.selectExpr(
        array(or_zero(f"avg({term})") for term in terms),
        array(array(or_zero(f"covar_pop({x}, {y})") for y in terms) for x in features),
    ).first()
    means = np.array(means)
    covariances = np.array(covariances)
    regularized_cov = covariances[:, :-1] + 1e-3 * np.eye(len(features))
    weights = np.linalg.solve(regularized_cov, covariances[:, -1])
    intercept = means[-1] - weights @ means[:-1]
    weighted_terms = (
        f"{weight:.17e} * {feature}" for weight, feature in zip(weights, features)
    )
    return " + ".join([f"{intercept:.17e}", *weighted_terms])


def predict_lead_times(lead_times: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict lead times for orders placed at or after ``cutoff``.

    Only orders completed before the cutoff are used for training. A linear regression on stated
    lead time and line count gives the baseline. It is then adjusted by the mean residual per
    delivery method and per agreement, shrunk toward zero for small groups. Durations are
    log-transformed to limit the influence of outliers such as a mistyped lead time or date.
    """
    orders = project(
        lead_times,
        "*",
        actual_days=f"lead_seconds / {SECONDS_PER_DAY}",
        actual=f"log1p(lead_seconds / {SECONDS_PER_DAY})",
        is_past=f"lead_seconds IS NOT NULL AND completed < {literal(cutoff)}",
    )
    orders = with_columns(
        orders,
        guess=_fit_linear_regression(orders.filter("is_past"), _FEATURES, "actual"),
    )
    for group_col in ("delivery_method", AGREEMENT_KEY):
        shrunk_residual = f"sum(actual - guess) / (count(*) + {_PRIOR_ORDERS})"
        effects = summarize(orders.filter("is_past"), group_col, effect=shrunk_residual)
        corrected = with_columns(
            join_lookup(orders, effects, [group_col]),
            guess=f"guess + {or_zero('effect')}",
        )
        orders = corrected.drop("effect")
    return project(
        orders.filter(f"placed >= {literal(cutoff)}"),
        "purchase_number",
        AGREEMENT_KEY,
        "actual_days",
        predicted_days="expm1(greatest(guess, 0D))",
    )
