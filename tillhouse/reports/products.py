"""Sales reports by category, brand and product."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_date, key_year
from tillhouse.functions.measures import (
    money_sum,
    safe_divide,
    revenue,
    revenue_if,
    net_units,
)
from tillhouse.operators.asof import asof_join
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.ranking import running_totals
from tillhouse.reports.view import with_category
from tillhouse.schema import MONEY_TOTAL

# Maximum cumulative revenue share for ABC classes A and B.
CLASS_A_SHARE = Fraction(80, 100)
CLASS_B_SHARE = Fraction(95, 100)


def category_brand_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue by category and brand, with its share of category revenue and of total revenue."""
    brand_totals = (
        sales.groupBy("product_id")
        .agg(revenue())
        .join(products, "product_id", "left")
        .groupBy("category", "brand")
        .agg(money_sum("revenue").alias("revenue"))
    )
    category_totals = (
        brand_totals.groupBy(F.col("category").alias("of_category"))
        .agg(F.sum("revenue").alias("category_revenue"))
        .withColumn("all_revenue", F.sum("category_revenue").over(Window.partitionBy()))
    )
    return brand_totals.join(
        category_totals, F.col("category").eqNullSafe(F.col("of_category"))
    ).select(
        "category",
        "brand",
        "revenue",
        safe_divide("revenue", "category_revenue").alias("category_share"),
        safe_divide("revenue", "all_revenue").alias("total_share"),
    )


def top_products_per_category(
    sales: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by revenue per year and category, breaking ties by lowest product id."""
    yearly = sales.groupBy(key_year().alias("year"), "product_id").agg(
        revenue(), net_units()
    )
    # Spark applies the rank limit in each task before the shuffle, so a full category is never sent to one partition.
    rank_window = Window.partitionBy("year", "category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        yearly.join(products, "product_id", "left")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= n)
        .select(
            "year",
            "category",
            "position",
            "product_id",
            "product_name",
            "revenue",
            "units",
        )
    )


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share of total positive revenue."""
    has_positive_revenue = F.col("revenue") > 0
    ranked = running_totals(
        sales.groupBy("product_id").agg(revenue()),
        order=[F.desc("revenue"), "product_id"],
        totals={
            "position": F.lit(1),
            "earned": F.when(has_positive_revenue, F.col("revenue")),
        },
    )

    def is_within_share(share: Fraction) -> Column:
        return has_positive_revenue & (
            F.col("earned") * share.denominator
            <= F.col("earned_overall") * share.numerator
        )

    return ranked.select(
        "product_id",
        "revenue",
        "position",
        F.when(has_positive_revenue, safe_divide("earned", "earned_overall")).alias(
            "cumulative_share"
        ),
        F.when(is_within_share(CLASS_A_SHARE), "A")
        .when(is_within_share(CLASS_B_SHARE), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def sales_at_effective_price(sales: DataFrame, staging: DataFrame) -> DataFrame:
    """Join each sale to the staging list price as of its date, and compute gross minus the value at list price.

    The product table only has the current price. If a day has several prices, the last order's price is used.
    """
    observed_prices = staging.select(
        "product_id", "order_date", "order_id", "unit_price"
    ).dropna(subset=["product_id", "order_date", "unit_price"])
    daily_prices = latest_per_key(
        observed_prices, ["product_id", "order_date"], ["order_id"]
    ).selectExpr("product_id", "order_date AS price_date", "unit_price AS list_price")
    sales_lines = sales.select(
        "sales_id",
        "product_id",
        date_key_to_date().alias("sale_date"),
        "quantity",
        "order_amount",
    )
    price_gap = F.col("order_amount") - F.col("quantity") * F.col("list_price")
    return asof_join(
        sales_lines,
        daily_prices,
        "product_id",
        "sale_date",
        "price_date",
        spread_by="sales_id",
    ).select(
        "sales_id",
        "product_id",
        "sale_date",
        "price_date",
        "list_price",
        price_gap.cast(MONEY_TOTAL).alias("price_gap"),
    )


def return_rates(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales, returns and return rates by year and category. Net revenue alone hides returns.

    A return is a line with a negative quantity; returned units and refunds are reported as positive values.
    """
    is_sale = F.col("quantity") > 0
    is_return = F.col("quantity") < 0
    totals = (
        with_category(sales, products)
        .groupBy(key_year().alias("year"), "category")
        .agg(
            F.sum(F.greatest("quantity", F.lit(0))).alias("units_sold"),
            (-F.sum(F.least("quantity", F.lit(0)))).alias("units_returned"),
            revenue_if(is_sale).alias("takings"),
            (-revenue_if(is_return)).alias("refunds"),
        )
    )
    return totals.withColumns(
        {
            "unit_return_rate": safe_divide("units_returned", "units_sold"),
            "refund_rate": safe_divide("refunds", "takings"),
        }
    )


def revenue_bridge(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into additive volume, price and range effects.

    For a product with positive units in both years, ``volume_effect`` is its change in units times the
    prior year's revenue per unit, and ``price_effect`` is the remainder. ``range_effect`` is the revenue
    change of all other products, such as new or discontinued ones.

    Only calendar days covered by the data in both years are compared. ``is_partial`` flags years with
    excluded days: an incomplete last year, and the year after an incomplete first year.
    """
    min_key, max_key = (
        sales.select(agg_fn("date_key")).scalar() for agg_fn in (F.min, F.max)
    )
    # Adding or subtracting this offset shifts a date key to the same day in the next or previous year.
    year_offset, date_key = 10_000, F.col("date_key")
    # Assign each sale to its own year and to the next year's baseline, in each case only if the comparison day is covered.
    year_cols = F.when(date_key - year_offset >= min_key, key_year()), F.when(
        date_key + year_offset <= max_key, key_year() + 1
    )
    yearly = sales.groupBy(
        "product_id", year_cols[0].alias("own"), year_cols[1].alias("next")
    ).agg(revenue(), net_units())
    exploded = yearly.select(
        "product_id", "revenue", "units", F.posexplode(F.array("own", "next"))
    ).dropna(subset="col")
    is_base = F.col("pos") == 1
    product_yoy = exploded.groupBy("product_id", F.col("col").alias("year")).agg(
        money_sum(F.when(~is_base, F.col("revenue"))).alias("now"),
        money_sum(F.when(is_base, F.col("revenue"))).alias("base"),
        F.sum(F.when(~is_base, F.col("units")).otherwise(0)).alias("units_now"),
        F.sum(F.when(is_base, F.col("units")).otherwise(0)).alias("units_base"),
    )
    is_partial = ((F.col("year") - 1) * year_offset + 101 < min_key) | (
        F.col("year") * year_offset + 1231 > max_key
    )
    sold_in_both_years = F.least("units_now", "units_base") > 0
    revenue_change = F.col("now") - F.col("base")
    volume_effect = (F.col("units_now") - F.col("units_base")) * safe_divide(
        "base", "units_base"
    )
    return (
        product_yoy.join(products, "product_id", "left")
        .groupBy("year", "category")
        .agg(
            money_sum("base").alias("previous_revenue"),
            F.zeroifnull(F.sum(F.when(sold_in_both_years, volume_effect))).alias(
                "volume_effect"
            ),
            F.zeroifnull(
                F.sum(F.when(sold_in_both_years, revenue_change - volume_effect))
            ).alias("price_effect"),
            money_sum(F.when(~sold_in_both_years, revenue_change)).alias(
                "range_effect"
            ),
            money_sum("now").alias("revenue"),
        )
        .withColumn("is_partial", is_partial)
    )
