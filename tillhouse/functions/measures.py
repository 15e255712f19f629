"""Business measures shared by all reports.

Null amounts count as 0. Returns (negative values) and duplicates are included like any other line item.
Monetary amounts stay decimal; only ratios are doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.schema import MONEY_TOTAL


def money_sum(amount: ColumnOrName) -> Column:
    """Sum an amount as an exact decimal, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL)


def revenue() -> Column:
    """Sum the amounts charged to customers."""
    return money_sum("total_amount").alias("revenue")


def revenue_if(condition: Column) -> Column:
    """Sum revenue over the line items that match ``condition``."""
    return money_sum(F.when(condition, F.col("total_amount")))


def net_units() -> Column:
    """Sum units sold, net of returns."""
    return F.zeroifnull(F.sum("quantity")).alias("units")


def line_count() -> Column:
    """Count sales line items."""
    return F.count("*").alias("line_count")


def order_count() -> Column:
    """Count distinct orders. The count is non-additive: an order can span groups, so never sum it."""
    return F.count_distinct("order_id").alias("order_count")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0 or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def growth_rate(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute the change from ``base`` to ``current`` as a fraction of ``base``."""
    return safe_divide(as_column(current) - as_column(base), base)


def average_order_value() -> Column:
    """Compute revenue per order from the aggregated ``revenue`` and ``order_count`` columns."""
    return safe_divide("revenue", "order_count").alias("aov")
