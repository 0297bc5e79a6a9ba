"""Huber linear regression for many groups at once.

The Huber loss is piecewise quadratic, so a trust-region Newton method converges in a few iterations. Each
iteration is one aggregation over the points of the unconverged groups; no task holds a whole group in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomtide.functions.sales import row_count
from bloomtide.operators.joins import join_lookup, checkpoint_and_measure
from bloomtide.session import materialize

_TOLERANCE = 1e-7
# Outliers contribute nothing to the Hessian. A small weight keeps the step finite when there are almost no inliers.
_OUTLIER_CURVATURE = 1e-5
_ROUNDING_TOLERANCE = 1e-11
_SMALL_INPUT_ROWS = 1_000_000
_STATE_COLUMNS = (
    "row_count",
    "low_x",
    "high_x",
    "intercept",
    "slope",
    "loss",
    "radius",
    "intercept_step",
    "slope_step",
)


def _init_from_least_squares(
    points: DataFrame, keys: Sequence[str], delta: float, min_rows: int
) -> DataFrame:
    ols_fits = points.groupBy(*keys).agg(
        row_count(),
        F.min("x").alias("low_x"),
        F.max("x").alias("high_x"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
    )
    defaults = {
        "loss": float("inf"),
        "radius": float(delta),
        "intercept_step": 0.0,
        "slope_step": 0.0,
        "moving": True,
    }
    valid_fits = ols_fits.filter(
        (F.col("low_x") < F.col("high_x")) & (F.col("row_count") >= min_rows)
    )
    return valid_fits.withColumns(
        {name: F.lit(value) for name, value in defaults.items()}
    )


def _max_prediction_change(intercept_step: str, slope_step: str) -> Column:
    """Return the largest absolute change in prediction that a step causes over the group's ``x`` range."""
    return F.greatest(
        *(
            F.abs(F.col(intercept_step) + F.col(slope_step) * F.col(x))
            for x in ("low_x", "high_x")
        )
    )


def _evaluate_steps(points: DataFrame, keys: Sequence[str], delta: float) -> DataFrame:
    """Return each group's state, the ``trial_loss`` after its proposed step, and the next Newton step."""
    x = F.col("x")
    residual = (
        F.col("y")
        - F.col("intercept")
        - F.col("intercept_step")
        - (F.col("slope") + F.col("slope_step")) * x
    )
    clipped_residual = F.greatest(F.lit(-delta), F.least(F.lit(delta), residual))
    weight = F.when(F.abs(residual) <= delta, 1.0).otherwise(
        _OUTLIER_CURVATURE * delta / F.abs(residual)
    )
    gradient = F.sum(clipped_residual), F.sum(clipped_residual * x)
    hessian = F.sum(weight), F.sum(weight * x), F.sum(weight * x * x)
    # When the minimum is not unique, the gradient is only rounding noise and following it would never converge.
    has_gradient = F.hypot(*gradient) > _ROUNDING_TOLERANCE * F.sum(
        F.abs(clipped_residual)
    )
    inv_det = F.when(
        has_gradient,
        F.try_divide(F.lit(1.0), hessian[0] * hessian[2] - hessian[1] * hessian[1]),
    )
    return points.groupBy(*keys).agg(
        *(F.first(name).alias(name) for name in _STATE_COLUMNS),
        F.sum(clipped_residual * (residual - clipped_residual / 2)).alias("trial_loss"),
        F.zeroifnull(
            (hessian[2] * gradient[0] - hessian[1] * gradient[1]) * inv_det
        ).alias("intercept_newton"),
        F.zeroifnull(
            (hessian[0] * gradient[1] - hessian[1] * gradient[0]) * inv_det
        ).alias("slope_newton"),
    )


def _plan_trust_region_steps(trials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accept a step and double the trust radius if it lowered the loss; shrink the step if it raised the loss.

    A step that leaves the loss unchanged within rounding tolerance is also accepted, but halves the radius.
    Every iteration therefore reduces either the loss or the radius, which guarantees termination.
    """
    radius = F.col("radius") * F.when(F.col("trial_loss") < F.col("loss"), 2).otherwise(
        0.5
    )
    scale = radius / F.greatest(
        radius, _max_prediction_change("intercept_newton", "slope_newton")
    )
    on_accept = {"loss": F.least("trial_loss", "loss"), "radius": radius}
    on_reject = {"radius": _max_prediction_change("intercept_step", "slope_step") / 3}
    for name in ("intercept", "slope"):
        on_accept |= {
            name: F.col(name) + F.col(f"{name}_step"),
            f"{name}_step": F.col(f"{name}_newton") * scale,
        }
        on_reject[f"{name}_step"] = F.col(f"{name}_step") / 3
    accepted = F.col("trial_loss") <= F.col("loss") * (1 + _ROUNDING_TOLERANCE)
    next_state = trials.withColumns(
        {
            name: F.when(accepted, value).otherwise(on_reject.get(name, F.col(name)))
            for name, value in on_accept.items()
        }
    )
    is_active = F.hypot("intercept_step", "slope_step") > _TOLERANCE
    return next_state.select(*keys, *_STATE_COLUMNS, is_active.alias("moving"))


def fit_huber_lines(
    points: DataFrame, keys: Sequence[str], delta: float, min_rows: int = 2
) -> DataFrame:
    """Regress ``y`` on ``x`` per key, returning the ``intercept`` and ``slope`` that minimise the Huber loss.

    The loss is quadratic for residuals up to ``delta`` and linear beyond. Keys with fewer than ``min_rows``
    points or only one distinct ``x`` are excluded.
    """
    points = materialize(points.select(*keys, "x", "y"))
    fits = _init_from_least_squares(points, keys, delta, min_rows)
    materialized_count = 0
    while True:
        state = checkpoint_and_measure(
            fits, moving_rows=F.sum(F.when(F.col("moving"), F.col("row_count")))
        )
        active_point_count = state.figures["moving_rows"]
        if not active_point_count:
            return state.rows.select(
                *keys,
                "row_count",
                (F.col("intercept") + F.col("intercept_step")).alias("intercept"),
                (F.col("slope") + F.col("slope_step")).alias("slope"),
            )
        active = replace(state, rows=state.rows.filter("moving"))
        materialized_count = materialized_count or active_point_count
        if materialized_count > max(10 * active_point_count, _SMALL_INPUT_ROWS):
            # Prune converged groups so that a few small, slowly converging groups do not rescan all the points.
            points = materialize(
                join_lookup(points, active, keys).select(points.columns)
            )
            materialized_count = active_point_count
        updated = _plan_trust_region_steps(
            _evaluate_steps(join_lookup(points, active, keys), keys, delta), keys
        )
        fits = updated.unionByName(state.rows.filter(~F.col("moving")))
