"""Store and regional performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_date, date_key_to_month_start
from tillhouse.functions.measures import (
    average_order_value,
    growth_rate,
    money_sum,
    order_count,
    revenue,
    revenue_if,
)
from tillhouse.reports.view import get_sales_date_range, with_category, with_region
from tillhouse.schema import MONEY_TOTAL, PROGRAM_ID


def top_stores(sales: DataFrame, stores: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` stores by revenue, breaking ties by lowest store id."""
    sort_cols = (F.desc("revenue"), "store_id")
    top_n = (
        sales.groupBy("store_id")
        .agg(revenue(), order_count())
        .orderBy(*sort_cols)
        .limit(n)
    )
    return (
        top_n.withColumn("position", F.row_number().over(Window.orderBy(*sort_cols)))
        .join(stores, "store_id", "left")
        .select(
            "position",
            "store_id",
            "store_name",
            "store_region",
            "revenue",
            "order_count",
        )
        .orderBy("position")
    )


def regional_performance(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up revenue, order count and average order value by store, region and total, ranking stores per region."""
    level = F.array(F.lit("store"), F.lit("region"), F.lit("total"))[
        F.bit_count(F.grouping_id())
    ]
    totals = (
        with_region(sales, stores)
        .rollup("store_region", "store_id")
        .agg(level.alias("level"), revenue(), order_count())
        # A rollup of empty input returns no rows, so add a zero row to guarantee a grand total.
        .unionByName(
            sales.limit(0).select(F.lit("total").alias("level"), revenue()),
            allowMissingColumns=True,
        )
        .groupBy("level", "store_region", "store_id")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.zeroifnull(F.sum("order_count")).alias("order_count"),
        )
    )
    rank = F.dense_rank().over(
        Window.partitionBy("level", "store_region").orderBy(F.desc("revenue"))
    )
    return totals.select(
        "level",
        "store_region",
        "store_id",
        "revenue",
        "order_count",
        average_order_value(),
        F.when(F.col("level") == "store", rank).alias("rank_in_region"),
    )


def store_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per store and sale date, with rolling 7- and 28-calendar-day and year-to-date totals."""
    daily = (
        sales.groupBy("store_id", "date_key")
        .agg(revenue())
        .withColumn("sale_date", date_key_to_date())
    )
    store_window = Window.partitionBy("store_id").orderBy("day_number")
    ytd_window = Window.partitionBy("store_id", F.year("sale_date")).orderBy(
        "day_number"
    )
    return daily.withColumn("day_number", F.unix_date("sale_date")).select(
        "store_id",
        "sale_date",
        "revenue",
        F.sum("revenue").over(store_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(store_window.rangeBetween(-27, 0)).alias("revenue_28d"),
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
    )


def same_store_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return year-over-year growth for store-months that are comparable with the same month of the prior year.

    The store must have sales in both months and have been open from the start of the earlier one, and
    the data must cover both months in full.
    """
    first_day, last_day = get_sales_date_range(sales)
    monthly = sales.groupBy("store_id", date_key_to_month_start().alias("month")).agg(
        revenue()
    )
    complete_months = monthly.filter(
        (F.col("month") >= first_day) & (F.last_day("month") <= last_day)
    )
    prior_year_window = (
        Window.partitionBy("store_id", F.month("month"))
        .orderBy(F.year("month"))
        .rangeBetween(-1, -1)
    )
    comparable_months = (
        complete_months.withColumn(
            "previous_revenue", F.sum("revenue").over(prior_year_window)
        )
        .join(stores, "store_id")
        .filter(
            F.isnotnull("previous_revenue")
            & (F.col("store_opening_date") <= F.add_months("month", -12))
        )
    )
    return (
        comparable_months.groupBy(F.year("month").alias("year"))
        .agg(
            F.count_distinct("store_id").alias("store_count"),
            F.count("*").alias("store_months"),
            money_sum("revenue").alias("revenue"),
            money_sum("previous_revenue").alias("previous_revenue"),
        )
        .withColumn("growth", growth_rate("revenue", "previous_revenue"))
    )


def store_scorecard(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return revenue, total and repeat customers, and top category for every known store, even those without sales."""
    per_customer = sales.groupBy("store_id", "customer_id").agg(order_count())
    customer_metrics = per_customer.groupBy("store_id").agg(
        F.count("*").alias("customer_count"),
        F.count_if(F.col("order_count") >= 2).alias("repeat_customers"),
    )
    sales_metrics = sales.groupBy("store_id").agg(
        revenue(),
        order_count(),
        revenue_if(F.isnotnull(PROGRAM_ID)).alias("member_revenue"),
        date_key_to_date(F.max("date_key")).alias("last_sale_date"),
    )
    top_categories = (
        with_category(sales, products)
        .filter("category IS NOT NULL")
        .groupBy("store_id", "category")
        .agg(revenue())
        .groupBy("store_id")
        .agg(
            F.min_by("category", F.struct(-F.col("revenue"), "category")).alias(
                "top_category"
            )
        )
    )
    store_metrics = sales_metrics.join(customer_metrics, "store_id").join(
        top_categories, "store_id", "left"
    )
    return stores.join(store_metrics, "store_id", "left").select(
        "store_id",
        "store_type",
        F.zeroifnull("revenue").cast(MONEY_TOTAL).alias("revenue"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("order_count", "customer_count", "repeat_customers")
        ),
        F.zeroifnull("member_revenue").cast(MONEY_TOTAL).alias("member_revenue"),
        "last_sale_date",
        "top_category",
    )
