"""Revenue trend reports. A period is partial if the data starts after its first day or ends before its last."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    date_key,
    is_weekend,
    date_key_to_date,
    date_key_to_month_start,
    key_year,
    month_index,
)
from tillhouse.functions.measures import (
    average_order_value,
    growth_rate,
    money_sum,
    order_count,
    safe_divide,
    revenue,
    revenue_if,
)
from tillhouse.operators.spine import date_bounds, date_spine
from tillhouse.reports.view import get_sales_date_range, with_region
from tillhouse.schema import MONEY_TOTAL

BASELINE_WEEKS = 8
ANOMALY_FACTOR = 3


def _date_range_aggs() -> list[Column]:
    return [
        date_key_to_date(F.min("date_key")).alias("first_day"),
        date_key_to_date(F.max("date_key")).alias("last_day"),
    ]


def _is_partial_period(start: Column, end: Column) -> Column:
    """Flag periods that the data only partly covers. Requires the columns from ``_date_range_aggs``."""
    all_periods = Window.partitionBy()
    return (
        (start < F.min("first_day").over(all_periods))
        | (end > F.max("last_day").over(all_periods))
    ).alias("is_partial")


def _is_partial_year() -> Column:
    return _is_partial_period(
        F.expr("make_date(year, 1, 1)"), F.expr("make_date(year, 12, 31)")
    )


def _lag_by_period(value_col: str, window: WindowSpec, offset: int) -> Column:
    """Return the value exactly ``offset`` periods earlier. Unlike ``lag``, the result is null if that period is missing."""
    return F.sum(value_col).over(window.rangeBetween(-offset, -offset))


def yearly_performance(sales: DataFrame) -> DataFrame:
    """Rank years by revenue, with a least-squares trend fitted to complete years and a next-year projection."""
    daily_by_year = (
        sales.groupBy("date_key").agg(revenue()).groupBy(key_year().alias("year"))
    )
    yearly = daily_by_year.agg(
        money_sum("revenue").alias("revenue"),
        F.count("*").cast("int").alias("trading_days"),
        *_date_range_aggs(),
    )
    ranked = yearly.join(
        sales.groupBy(key_year().alias("year")).agg(order_count()), "year"
    ).select(
        "year",
        "revenue",
        "order_count",
        "trading_days",
        F.dense_rank().over(Window.orderBy(F.desc("revenue"))).alias("revenue_rank"),
        _is_partial_year(),
    )
    full_year_revenue = F.when(~F.col("is_partial"), F.col("revenue").cast("double"))
    slope = F.regr_slope(full_year_revenue, "year").over(Window.partitionBy())
    intercept = F.regr_intercept(full_year_revenue, "year").over(Window.partitionBy())
    trend = intercept + slope * F.col("year")
    return ranked.withColumns(
        {"trend_revenue": trend, "next_year_projection": trend + slope}
    )


def revenue_yoy(sales: DataFrame) -> DataFrame:
    """Return revenue per calendar year with year-over-year growth."""
    yearly = sales.groupBy(key_year().alias("year")).agg(revenue(), *_date_range_aggs())
    return yearly.withColumn(
        "previous_revenue", _lag_by_period("revenue", Window.orderBy("year"), 1)
    ).select(
        "year",
        "revenue",
        "previous_revenue",
        growth_rate("revenue", "previous_revenue").alias("growth"),
        _is_partial_year(),
    )


def revenue_mom(sales: DataFrame) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year growth."""
    monthly = sales.groupBy(date_key_to_month_start().alias("start")).agg(
        revenue(), *_date_range_aggs()
    )
    month_window = Window.orderBy("number")
    return monthly.withColumn("number", month_index("start")).select(
        F.year("start").alias("year"),
        F.month("start").alias("month"),
        "revenue",
        growth_rate("revenue", _lag_by_period("revenue", month_window, 1)).alias(
            "mom_growth"
        ),
        growth_rate("revenue", _lag_by_period("revenue", month_window, 12)).alias(
            "yoy_growth"
        ),
        _is_partial_period(F.col("start"), F.last_day("start")),
    )


def weekday_vs_weekend(sales: DataFrame) -> DataFrame:
    """Compare weekday and weekend sales, in total and per calendar day, including days without sales."""
    days_by_type = date_spine(date_bounds(sales, date_key_to_date()), "day").groupBy(
        is_weekend("day").alias("is_weekend")
    )
    sales_metrics = sales.groupBy(
        is_weekend(date_key_to_date()).alias("is_weekend")
    ).agg(revenue(), order_count())
    return (
        days_by_type.agg(F.count("*").cast("int").alias("calendar_days"))
        .join(sales_metrics, "is_weekend", "left")
        .withColumns(
            {
                "revenue": F.zeroifnull("revenue").cast(MONEY_TOTAL),
                "order_count": F.zeroifnull("order_count"),
            }
        )
        .select(
            "*",
            average_order_value(),
            safe_divide("revenue", "calendar_days").alias("revenue_per_day"),
        )
    )


def year_to_date_comparison(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each region's year-to-date revenue with the prior year, cutting off at the latest sale's month and day."""
    _, last_day = get_sales_date_range(sales)
    sales_lines = with_region(sales, stores).withColumn(
        "to_date", F.col("date_key") % 10000 <= date_key(last_day) % 10000
    )
    yearly = sales_lines.groupBy("store_region", key_year().alias("year")).agg(
        revenue().alias("year_revenue"),
        revenue_if(F.col("to_date")).alias("ytd_revenue"),
    )
    previous_ytd = _lag_by_period(
        "ytd_revenue", Window.partitionBy("store_region").orderBy("year"), 1
    )
    return yearly.withColumn("previous_ytd_revenue", previous_ytd).withColumn(
        "ytd_growth", growth_rate("ytd_revenue", "previous_ytd_revenue")
    )


def daily_revenue_anomalies(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return days on which a region's revenue is over three times, or under a third of, its baseline.

    The baseline is the median for the same weekday over the previous eight weeks. Days without sales
    count as 0, so a region whose sales stop is also flagged.
    """
    first_day, last_day = get_sales_date_range(sales)
    daily = (
        with_region(sales, stores)
        .groupBy("store_region", date_key_to_date().alias("sale_date"))
        .agg(revenue())
    )
    # Extend each sale date to a range ending the day before the next one, to fill gaps without a second scan.
    region_window = Window.partitionBy("store_region").orderBy("sale_date")
    date_ranges = daily.withColumns(
        {
            "first_day": F.when(
                F.row_number().over(region_window) == 1, first_day
            ).otherwise(F.col("sale_date")),
            "last_day": F.coalesce(
                F.date_sub(F.lead("sale_date").over(region_window), 1), last_day
            ),
        }
    )
    daily_filled = date_spine(date_ranges, "day").selectExpr(
        "store_region",
        "day AS sale_date",
        f"CAST(if(day = sale_date, revenue, 0) AS {MONEY_TOTAL}) AS revenue",
    )

    weekday_window = Window.partitionBy(
        "store_region", F.dayofweek("sale_date")
    ).orderBy("sale_date")
    history = F.array_sort(
        F.collect_list("revenue").over(weekday_window.rowsBetween(-BASELINE_WEEKS, -1))
    )
    twice_median = F.get("history", (BASELINE_WEEKS - 1) // 2) + F.get(
        "history", BASELINE_WEEKS // 2
    )
    twice_revenue = F.col("revenue") * 2
    direction = F.when(twice_revenue > twice_median * ANOMALY_FACTOR, "high").when(
        twice_revenue * ANOMALY_FACTOR < twice_median, "low"
    )
    return (
        daily_filled.withColumn("history", history)
        .filter(
            (F.size("history") == BASELINE_WEEKS)
            & (twice_median > 0)
            & direction.isNotNull()
        )
        .withColumns(
            {
                "baseline": (twice_median / 2).cast("decimal(38,3)"),
                "direction": direction,
            }
        )
        .drop("history")
    )
