"""Customer behavior and demographics reports. The walk-in account is treated like any other customer."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    date_key,
    date_key_to_date,
    date_key_to_month_start,
    month_index,
)
from tillhouse.functions.measures import (
    average_order_value,
    money_sum,
    order_count,
    safe_divide,
    revenue,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ranking import exact_quantiles
from tillhouse.reports.view import get_sales_date_range, with_tier
from tillhouse.runtime import materialize
from tillhouse.schema import MONEY_TOTAL

# Inclusive upper bound of each age band. Ages above the last bound come from placeholder birth dates.
AGE_BANDS = {
    "under_25": 24,
    "25_34": 34,
    "35_44": 44,
    "45_54": 54,
    "55_64": 64,
    "65_plus": 110,
}


def customer_summary(sales: DataFrame) -> DataFrame:
    """Compute each customer's order count, revenue, average order value, and first and last purchase dates."""
    totals = sales.groupBy("customer_id").agg(
        order_count(),
        revenue(),
        date_key_to_date(F.min("date_key")).alias("first_purchase"),
        date_key_to_date(F.max("date_key")).alias("last_purchase"),
    )
    return totals.select(
        "customer_id",
        "order_count",
        "revenue",
        average_order_value(),
        "first_purchase",
        "last_purchase",
    )


def customer_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency in days (as of the latest sale overall), order count and revenue."""
    _, last_sale_date = get_sales_date_range(sales)
    recency = F.datediff(last_sale_date, "last_purchase").alias("recency_days")
    return customer_summary(sales).select(
        "customer_id", recency, "order_count", "revenue"
    )


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of customers who rank strictly lower.

    At least k/5 of customers rank lower if and only if a value exceeds the k-th quintile. The twelve
    exact quintile cutoffs therefore determine all scores, without ranking individual customers.
    """
    rfm = materialize(customer_rfm_metrics(sales), "rfm")
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("revenue"),
    }
    histogram = (
        rfm.select(
            *(
                metric.cast(MONEY_TOTAL).alias(score)
                for score, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    probabilities = {f"fifth_{k}": Fraction(k, 5) for k in range(1, 5)}
    quintiles = {
        score: cutoffs
        for score, *cutoffs in exact_quantiles(
            histogram, "merit", probabilities, ["score"]
        ).collect()
    }
    return rfm.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in quintiles.get(score, [])),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    monthly_activity = sales.groupBy(
        "customer_id", date_key_to_month_start().alias("month")
    ).agg(revenue())
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts = (
        monthly_activity.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohorts.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "revenue",
    )


def repurchase_intervals(
    sales: DataFrame, customers: DataFrame, programs: DataFrame
) -> DataFrame:
    """Compute the mean, median and 90th percentile of days between a customer's visits, by current loyalty tier.

    Intervals are whole days, so a histogram bounded by the date range gives exact percentiles.
    """
    visits = (
        sales.filter("quantity > 0")
        .select("customer_id", date_key_to_date().alias("day"))
        .distinct()
    )
    previous_visit = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    histogram = (
        visits.withColumn("days", F.datediff("day", previous_visit))
        .filter("days IS NOT NULL")
        .join(with_tier(customers, programs), "customer_id", "left")
        .groupBy("tier_level", "days")
        .count()
    )
    tier_window = Window.partitionBy("tier_level")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(tier_window.orderBy("days")),
            "intervals": F.sum("count").over(tier_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 100 >= F.col("intervals") * percent, F.col("days")
            )
        )

    return cumulative.groupBy("tier_level").agg(
        F.sum("count").alias("interval_count"),
        safe_divide(F.sum(F.col("days") * F.col("count")), F.sum("count")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def age_band() -> Column:
    """Return the customer's age band, based on their age in whole years on the sale date."""
    # Subtracting yyyyMMdd integers gives whole years, treating a 29 February birthday as 1 March in non-leap years.
    age = F.floor((F.col("date_key") - date_key("dob")) / 10000)
    bands = (
        F.when(age.between(0, max_age), band) for band, max_age in AGE_BANDS.items()
    )
    return F.coalesce(*bands, F.lit("unknown"))


def customer_demographics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer count, order count and revenue by gender (as stored) and age band at the time of sale."""
    return (
        lookup_join(
            sales, customers.select("customer_id", "gender", "dob"), "customer_id"
        )
        .groupBy("gender", age_band().alias("age_band"))
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            order_count(),
            revenue(),
        )
    )
