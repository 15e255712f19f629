"""Model how order line quantity varies with discount rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count, safe_divide
from tillhouse.reports.view import with_category


def filter_regular_sales(sales: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and amount, and a ``discount`` between zero and the gross amount."""
    lines = sales.withColumn("discount", F.zeroifnull("discount_amount"))
    return lines.filter(
        "quantity > 0 AND order_amount > 0 AND discount BETWEEN 0 AND order_amount"
    )


def discount_response_model(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount rate for each category.

    ``revenue_index_at_10`` is the fitted revenue at a 10% discount relative to no discount. A value
    above 1 means such discounts are associated with higher revenue, but doesn't imply causation.
    """
    # Integer cents are exactly representable as doubles, so equal rates compare equal.
    rate = safe_divide(
        *(
            (F.col(amount_col) * 100).cast("bigint")
            for amount_col in ("discount", "order_amount")
        )
    )
    rate_varies = F.min("rate") < F.max("rate")
    coefficients = (
        with_category(filter_regular_sales(sales), products)
        .withColumn("rate", rate)
        .groupBy("category")
        .agg(
            line_count(),
            F.when(rate_varies, F.regr_slope("quantity", "rate")).alias("slope"),
            F.when(rate_varies, F.regr_intercept("quantity", "rate")).alias(
                "intercept"
            ),
        )
    )
    return coefficients.withColumn(
        "revenue_index_at_10",
        F.expr(
            "CASE WHEN intercept > 0 THEN 0.9 * (intercept + 0.1 * slope) / intercept END"
        ),
    )
