"""Causal revenue uplift from discounts, adjusted for customer, product and timing covariates."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    is_weekend,
    date_key_to_date,
    key_year,
    key_year_month,
)
from tillhouse.functions.measures import money_sum, safe_divide
from tillhouse.models.discounts import filter_regular_sales
from tillhouse.models.scoring import one_hot_score
from tillhouse.operators.lookup import lookup_join
from tillhouse.reports.customers import age_band
from tillhouse.reports.view import with_category, with_tier
from tillhouse.runtime import run_concurrently, materialize

_GROUP_COLUMNS = ("category", "tier_level")
_COVARIATES = (
    *_GROUP_COLUMNS,
    "year",
    "month",
    "is_weekend",
    "gender",
    "age_band",
    "price_level",
)
# Just enough regularisation to keep the fits well defined when a covariate is rare or collinear.
_RIDGE_PENALTY = 1e-4


def discount_causal_uplift(
    sales: DataFrame, customers: DataFrame, products: DataFrame, programs: DataFrame
) -> DataFrame:
    """Estimate the revenue uplift on discounted lines, by category and loyalty tier at the time of sale.

    Uplift is net revenue (gross less discount) minus the counterfactual revenue at full price, which
    comes from a doubly robust estimator. An outcome model predicts the units of an undiscounted line
    from its covariates: category, tier, year, month, weekend, customer gender and age, and price
    level. A propensity model predicts the odds of a discount, which reweight the residuals of
    undiscounted lines to match the discounted ones. Only one model needs to be correctly specified.

    ``naive_uplift_per_line`` is the unadjusted difference in means, for comparison. Estimates are null
    unless a group has both discounted and undiscounted lines. They assume no unobserved confounders
    and do not capture sales that happened only because of a discount. The standard error treats
    lines as independent and both models as known.
    """
    strata_df = materialize(
        _aggregate_by_covariates(sales, customers, products, programs), "discount-cells"
    )
    group_totals_df = _sum_residuals_by_group(_with_predictions(strata_df))
    is_comparable = F.least("discounted_lines", "comparison_lines") > 0
    # Normalise the odds weights of a group's undiscounted lines to sum to its discounted line count.
    scale = safe_divide("discounted_lines", "odds")

    def estimate_effect(measure: str) -> Column:
        return safe_divide(
            F.col(f"{measure}_gain") - scale * F.col(f"{measure}_bias"),
            "discounted_lines",
        )

    def sum_squared_deviations(
        squares_col: str, sum_col: str, count_col: str
    ) -> Column:
        return F.greatest(
            F.col(squares_col) - safe_divide(F.col(sum_col) ** 2, count_col), F.lit(0)
        )

    variance = sum_squared_deviations(
        "gain_squares", "revenue_gain", "discounted_lines"
    ) + scale**2 * sum_squared_deviations(
        "bias_squares", "revenue_bias", "comparison_lines"
    )
    estimates = {
        "naive_uplift_per_line": safe_divide("discounted_net", "discounted_lines")
        - safe_divide("comparison_net", "comparison_lines"),
        "extra_units_per_line": estimate_effect("units"),
        "uplift_per_line": estimate_effect("revenue"),
        "standard_error": F.when(
            F.least("discounted_lines", "comparison_lines") > 1,
            safe_divide(F.sqrt(variance), "discounted_lines"),
        ),
        "revenue_uplift": estimate_effect("revenue") * F.col("discounted_lines"),
    }
    return group_totals_df.select(
        *_GROUP_COLUMNS,
        "discounted_lines",
        "comparison_lines",
        "discount_given",
        *(
            F.when(is_comparable, estimate).alias(name)
            for name, estimate in estimates.items()
        ),
    )


def _aggregate_by_covariates(
    sales: DataFrame, customers: DataFrame, products: DataFrame, programs: DataFrame
) -> DataFrame:
    """Aggregate lines by covariates and discount status. The models train on these strata, not the fact table."""
    lines_df = lookup_join(
        filter_regular_sales(sales),
        customers.select("customer_id", "gender", "dob"),
        "customer_id",
    )
    lines_df = with_tier(with_category(lines_df, products), programs).withColumns(
        {
            "price": safe_divide("order_amount", "quantity"),
            "net": F.expr("double(order_amount - discount)"),
        }
    )
    covariates_df = lines_df.withColumns(
        {
            "year": key_year(),
            "month": key_year_month() % 100,
            "is_weekend": is_weekend(date_key_to_date()).cast("int"),
            "age_band": age_band(),
            "price_level": F.floor(F.log10("price")),
            "discounted": F.expr("double(discount > 0)"),
        }
    )
    return covariates_df.groupBy(*_COVARIATES, "discounted").agg(
        F.count("*").alias("lines"),
        F.avg("quantity").alias("mean_units"),
        F.sum("discount").alias("discount"),
        F.sum("net").alias("net"),
        F.sum("price").alias("price"),
        F.expr("sum(net * net) AS net_net"),
        F.expr("sum(net * price) AS net_price"),
        F.expr("sum(price * price) AS price_price"),
    )


def _with_predictions(strata_df: DataFrame) -> DataFrame:
    """Add ``usual_units``, the predicted units per line at full price, and the ``odds`` of a discount."""
    if strata_df.select("discounted").distinct().count() < 2:
        return strata_df.withColumns(
            {"usual_units": F.col("mean_units"), "odds": F.lit(1.0)}
        )
    label_cols, index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in _COVARIATES]
        for suffix in ("label", "index", "vector")
    )
    # Encode as JSON so that null and the empty string become ordinary labels; MLlib would reject both.
    labelled_df = strata_df.withColumns(
        {f"{name}_label": F.to_json(F.array(name)) for name in _COVARIATES}
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=label_cols, outputCols=index_cols),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False),
            VectorAssembler(inputCols=vector_cols, outputCol="features"),
        ]
    )
    encoder = pipeline.fit(labelled_df)
    levels = dict(zip(index_cols, map(len, encoder.stages[0].labelsArray), strict=True))
    encoded_df = materialize(
        encoder.transform(labelled_df).drop(*label_cols, *vector_cols),
        "discount-features",
    )
    regressor = LinearRegression(
        labelCol="mean_units", weightCol="lines", regParam=_RIDGE_PENALTY
    )
    classifier = LogisticRegression(
        labelCol="discounted", weightCol="lines", regParam=_RIDGE_PENALTY
    )
    outcome_model, propensity_model = run_concurrently(
        strata_df.sparkSession,
        [
            lambda: regressor.fit(encoded_df.filter("discounted = 0")),
            lambda: classifier.fit(encoded_df),
        ],
    )
    return encoded_df.withColumns(
        {
            "usual_units": one_hot_score(outcome_model, levels),
            "odds": F.exp(one_hot_score(propensity_model, levels)),
        }
    )


def _sum_residuals_by_group(strata_df: DataFrame) -> DataFrame:
    """Sum outcome model residuals per group, for discounted lines (gain) and odds-weighted undiscounted ones (bias)."""
    residuals_df = strata_df.selectExpr(
        "*",
        "lines * (mean_units - usual_units) AS units",
        "net - usual_units * price AS revenue",
        "net_net - 2 * usual_units * net_price + usual_units * usual_units * price_price AS squares",
    )
    discounted_exprs = {
        "discounted_lines": "lines",
        "discounted_net": "net",
        "units_gain": "units",
        "revenue_gain": "revenue",
        "gain_squares": "squares",
    }
    undiscounted_exprs = {
        "comparison_lines": "lines",
        "comparison_net": "net",
        "odds": "odds * lines",
        "units_bias": "odds * units",
        "revenue_bias": "odds * revenue",
        "bias_squares": "odds * odds * squares",
    }
    return residuals_df.groupBy(*_GROUP_COLUMNS).agg(
        money_sum("discount").alias("discount_given"),
        *(
            F.expr(f"sum(if(discounted = 1, {expr}, 0)) AS {name}")
            for name, expr in discounted_exprs.items()
        ),
        *(
            F.expr(f"sum(if(discounted = 0, {expr}, 0)) AS {name}")
            for name, expr in undiscounted_exprs.items()
        ),
    )
