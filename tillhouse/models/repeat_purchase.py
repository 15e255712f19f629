"""Predict which customers will buy again within a year.

Each customer has a constant visit rate and a dropout rate, and dropout is unobserved (Schmittlein,
Morrison and Colombo, 1987). Both rates lie on a fixed grid, and the mixture weight of each grid
point is fitted by expectation maximisation. Fitting needs only past visits and no outcome labels,
so the same model applies to a history of any length.
"""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_date
from tillhouse.models.holdout import HOLDOUT_PERIOD, holdout_cutoff
from tillhouse.runtime import materialize

# Daily rates: visits range from once in eight years to daily, and dropout from lifelong to short-lived customers.
_RATES, _DROPOUTS = (
    np.array(list(product(2.0 ** np.arange(-3, 9), (0.02, 0.1, 0.5, 2.5)))).T / 365
)
_ITERATIONS = 1000
# Histories are grouped into log-scale bins of this width, so the date range bounds the number of bins.
_CELL_WIDTH = 0.25
_HISTORY_FEATURES = ("repeats", "active_days", "recency_days")


def repeat_purchase_model(sales: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Score each customer who had bought by ``cutoff`` with the ``probability`` of buying in the next year.

    Later sales are excluded from training; ``came_back`` is the actual outcome. The default cutoff is a
    year before the last sale, for holdout evaluation. Pass the last sale date to get a forecast.
    """
    cutoff = cutoff or holdout_cutoff(sales)
    customers = materialize(
        _build_history_features(
            sales.select("customer_id", "date_key").distinct(), cutoff
        ),
        "histories",
    )
    probability = _repeat_purchase_probability(_fit_mixture_weights(customers))
    return customers.select(
        "customer_id", "recency_days", "came_back", probability.alias("probability")
    )


def _build_history_features(visits: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each customer's visits up to ``as_of`` into three features, and flag whether they returned later."""
    days_ago = F.datediff(F.lit(as_of), date_key_to_date())
    past_visit_age = F.when(days_ago >= 0, days_ago)
    histories = visits.groupBy("customer_id").agg(
        (F.count(past_visit_age) - 1).alias("repeats"),
        (F.max(past_visit_age) - F.min(past_visit_age)).alias("active_days"),
        F.min(past_visit_age).alias("recency_days"),
        F.bool_or(days_ago < 0).alias("came_back"),
    )
    return histories.filter("repeats >= 0")


def _grid_point_terms(mixture_weights: np.ndarray) -> Column:
    """Return each grid point's unnormalised log posterior and its probability of a visit within the year."""

    def evaluate_point(point: Column) -> Column:
        visit_rate = point[0]
        dropout_rate = point[1]
        log_prior = point[2]
        total_rate = visit_rate + dropout_rate
        # A customer with no visits since the last one is either still active or dropped out in that interval.
        active_likelihood = F.exp(-total_rate * F.col("recency_days"))
        no_visit_likelihood = (
            dropout_rate + visit_rate * active_likelihood
        ) / total_rate
        log_posterior = (
            log_prior
            + F.col("repeats") * F.log(visit_rate)
            - total_rate * F.col("active_days")
            + F.log(no_visit_likelihood)
        )
        visit_probability = (
            active_likelihood
            / no_visit_likelihood
            * visit_rate
            / total_rate
            * -F.expm1(-total_rate * HOLDOUT_PERIOD.days)
        )
        return F.struct(
            log_posterior.alias("weight"), visit_probability.alias("chance")
        )

    grid = np.column_stack([_RATES, _DROPOUTS, np.log(mixture_weights.clip(1e-300))])
    return F.transform(F.lit(grid.tolist()), evaluate_point)


def _fit_mixture_weights(customers: DataFrame) -> np.ndarray:
    mixture_weights = np.full(len(_RATES), 1 / len(_RATES))
    bin_key = F.array(
        *(F.round(F.log1p(feature) / _CELL_WIDTH) for feature in _HISTORY_FEATURES)
    )
    bins = customers.groupBy(bin_key).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(name) for name in _HISTORY_FEATURES),
    )
    if bin_rows := bins.select(
        "n", _grid_point_terms(mixture_weights)["weight"]
    ).collect():
        bin_sizes, log_weights = map(np.array, zip(*bin_rows, strict=True))
        likelihoods = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
        for _ in range(_ITERATIONS):
            mixture_weights *= (
                (bin_sizes / (likelihoods @ mixture_weights))
                @ likelihoods
                / bin_sizes.sum()
            )
    return mixture_weights


def _repeat_purchase_probability(mixture_weights: np.ndarray) -> Column:
    def sum_array(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def weighted_mean(points: Column) -> Column:
        weights = F.transform(
            points, lambda point: F.exp(point["weight"] - points[0]["weight"])
        )
        return sum_array(
            F.zip_with(weights, points, lambda weight, point: weight * point["chance"])
        ) / sum_array(weights)

    # Sort the largest log weight first so it can be subtracted before exponentiating, avoiding overflow.
    return F.transform(
        F.array(F.sort_array(_grid_point_terms(mixture_weights), asc=False)),
        weighted_mean,
    )[0]
