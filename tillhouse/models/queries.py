"""Entry points that fit each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    discounts,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
    uplift,
)
from tillhouse.models.holdout import holdout_cutoff, filter_sales_up_to
from tillhouse.schema import CUSTOMERS, FACT, PRODUCTS, PROGRAMS, STORES
from tillhouse.sources.tables import PROMO_SALES, read_table, read_tables


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of revenue per region from trend and seasonality."""
    return forecast.monthly_revenue_forecast(
        *read_tables(spark, data_dir, FACT, STORES)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly forecast's error per region over the last twelve months."""
    return forecast.forecast_backtest(*read_tables(spark, data_dir, FACT, STORES))


def discount_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress line quantity on discount rate for each category."""
    return discounts.discount_response_model(
        *read_tables(spark, data_dir, FACT, PRODUCTS)
    )


def discount_causal_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal revenue uplift of discounts per category and loyalty tier."""
    return uplift.discount_causal_uplift(
        *read_tables(spark, data_dir, FACT, CUSTOMERS, PRODUCTS, PROGRAMS)
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue uplift of targeted discounts in promotion sales per category and loyalty tier."""
    return uplift.discount_causal_uplift(
        *read_tables(spark, data_dir, PROMO_SALES, CUSTOMERS, PRODUCTS, PROGRAMS)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(read_table(spark, data_dir, FACT))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat purchase probability and actual outcome for the last year of sales."""
    return repeat_purchase.repeat_purchase_model(read_table(spark, data_dir, FACT))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer, holding out the last year for evaluation."""
    sales = read_table(spark, data_dir, FACT)
    return recommendations.recommend_products(
        filter_sales_up_to(sales, holdout_cutoff(sales))
    )
