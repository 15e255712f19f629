"""A cube of dashboard metrics, pre-aggregated for every combination of the four filter dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import key_year
from tillhouse.operators.cube import cube_with_distinct_counts
from tillhouse.reports.view import with_category, with_region, with_tier
from tillhouse.schema import MONEY_TOTAL

CUBE = "report_dashboard_cube"
CUBE_DIMENSIONS = ("year", "store_region", "category", "tier_level")


def dashboard_cube(
    sales: DataFrame, stores: DataFrame, products: DataFrame, programs: DataFrame
) -> DataFrame:
    """Compute revenue, units, and exact distinct order and customer counts for each grouping set.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, from 8 for the year to 1 for the tier. It
    distinguishes a subtotal from a group whose value is null.
    """
    enriched_sales = with_tier(
        with_region(with_category(sales, products), stores), programs
    ).withColumn("year", key_year())
    cube = cube_with_distinct_counts(
        enriched_sales,
        CUBE_DIMENSIONS,
        sums={"revenue": "total_amount", "units": "quantity"},
        distinct={"order_count": "order_id", "customer_count": "customer_id"},
    )
    return cube.withColumns(
        {
            "revenue": F.zeroifnull("revenue").cast(MONEY_TOTAL),
            "units": F.zeroifnull("units"),
        }
    )
