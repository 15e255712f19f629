"""Forecast monthly revenue per region from trend and seasonality, and backtest the forecast."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_month_start, month_index
from tillhouse.functions.measures import money_sum, safe_divide, revenue
from tillhouse.reports.view import get_sales_date_range, with_region

MIN_TRAINING_MONTHS = 24


def monthly_revenue_forecast(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Forecast each region's revenue for the twelve months after the last complete month.

    The model is a linear trend with an intercept per calendar month, fitted by least squares to
    all complete months. Months without sales count as 0. No forecast is produced with less than
    two years of complete months.
    """
    fitted = _fit_seasonal_trend(
        _complete_month_revenue(sales, stores), is_training=F.lit(True)
    )
    return fitted.select("store_region", "month_start", "forecast_revenue")


def forecast_backtest(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Backtest each region's forecast, holding out the last twelve complete months.

    ``forecast_error`` is the weighted absolute percentage error (WAPE) over those months. ``naive_error``
    is the WAPE of a seasonal naive baseline that repeats the previous year, which the model should beat.
    """
    is_training = F.col("month") <= F.add_months("last_month", -12)

    def compute_wape(prediction_col: str) -> Column:
        return safe_divide(
            F.sum(F.abs(F.col(prediction_col) - F.col("held_out"))),
            F.sum(F.abs("held_out")),
        )

    return (
        _fit_seasonal_trend(_complete_month_revenue(sales, stores), is_training)
        .groupBy("store_region")
        .agg(
            money_sum("held_out").alias("actual_revenue"),
            F.sum("forecast_revenue").alias("forecast_revenue"),
            compute_wape("forecast_revenue").alias("forecast_error"),
            compute_wape("year_before").alias("naive_error"),
        )
    )


def _complete_month_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue per region for every month fully covered by the data, through ``last_month``."""
    first_day, last_day = get_sales_date_range(sales)
    bounds = {
        "first_month": F.add_months(F.trunc(F.date_sub(first_day, 1), "month"), 1),
        "last_month": F.add_months(F.trunc(F.date_add(last_day, 1), "month"), -1),
    }
    monthly = (
        with_region(sales, stores)
        .groupBy("store_region", date_key_to_month_start().alias("month"))
        .agg(revenue())
    )
    return (
        monthly.groupBy("store_region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
                "revenues"
            )
        )
        .withColumns(bounds)
        .filter("first_month <= last_month")
        .withColumn(
            "month",
            F.expr("explode(sequence(first_month, last_month, INTERVAL 1 MONTH))"),
        )
        .selectExpr(
            "store_region",
            "month",
            "last_month",
            "zeroifnull(revenues[month]) AS revenue",
        )
    )


def _fit_seasonal_trend(monthly_revenue: DataFrame, is_training: Column) -> DataFrame:
    """Forecast each calendar month's next occurrence after the training period.

    The least-squares fit has a closed form: the slope is pooled across the twelve calendar-month
    regressions, and each month's line passes through its mean.
    """
    x = F.when(is_training, month_index("month"))
    y = F.when(is_training, F.col("revenue").cast("double"))
    seasonal_stats = monthly_revenue.groupBy("store_region", F.month("month")).agg(
        F.add_months(F.max_by("month", x), 12).alias("month_start"),
        F.max_by("revenue", x).alias("year_before"),
        F.max(F.when(~is_training, F.col("revenue"))).alias("held_out"),
        F.count(x).alias("months"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
    )
    region_window = Window.partitionBy("store_region")
    slope = safe_divide(
        F.sum("sxy").over(region_window), F.sum("sxx").over(region_window)
    )
    forecast = F.col("mean_y") + slope * (month_index("month_start") - F.col("mean_x"))
    fitted = seasonal_stats.withColumns(
        {
            "forecast_revenue": forecast,
            "training_months": F.sum("months").over(region_window),
        }
    )
    return fitted.filter(F.col("training_months") >= MIN_TRAINING_MONTHS)
