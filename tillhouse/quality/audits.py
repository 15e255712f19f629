"""Audits for issues that the load does not reject: duplicate lines, amount mismatches and gaps in store sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_to_date
from tillhouse.schema import EXTRACT_COLUMNS, MONEY_TOTAL


def find_duplicate_sales(staging: DataFrame) -> DataFrame:
    """Return one row per group of duplicate lines, ignoring source file, with the surplus revenue they add.

    Columns that are only needed for comparison are shuffled as a single SHA-256 digest, which
    shrinks each row to about a fifth of its size.
    """
    output_columns = ["order_date", "order_id", "customer_id", "product_id"]
    hashed_columns = [
        name
        for name in EXTRACT_COLUMNS
        if name not in (*output_columns, "total_amount")
    ]
    group_keys = [*output_columns, "total_amount", "digest"]
    copy_counts = (
        staging.withColumn(
            "digest", F.unhex(F.sha2(F.to_json(F.struct(*hashed_columns)), 256))
        )
        .groupBy(*group_keys, "source_file")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("copy_count"),
            F.count("*").alias("file_count"),
            F.min("source_file").alias("first_file"),
        )
    )
    surplus_revenue = (F.zeroifnull("total_amount") * (F.col("copy_count") - 1)).cast(
        MONEY_TOTAL
    )
    return copy_counts.filter("copy_count > 1").select(
        *output_columns,
        "copy_count",
        "file_count",
        "first_file",
        surplus_revenue.alias("surplus_revenue")
    )


def find_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Return lines whose total is null or differs from gross - discount + shipping, skipping null gross amounts."""
    expected_total = (
        F.col("order_amount")
        - F.zeroifnull("discount_amount")
        + F.zeroifnull("shipping_cost")
    )
    return sales.filter(
        F.isnotnull("order_amount") & ~expected_total.eqNullSafe(F.col("total_amount"))
    ).select(
        "sales_id",
        "source_file",
        "total_amount",
        expected_total.cast(MONEY_TOTAL).alias("expected_total"),
        (F.col("total_amount") - expected_total).cast(MONEY_TOTAL).alias("difference"),
    )


def find_store_sales_gaps(sales: DataFrame, min_days: int = 7) -> DataFrame:
    """Return gaps of at least ``min_days`` days without sales between a store's consecutive trading days."""
    trading_days = (
        sales.select("store_id", "date_key")
        .distinct()
        .withColumn("day", date_key_to_date())
    )
    previous_day = F.lag("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = trading_days.select(
        "store_id",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).alias("gap_days"),
    )
    return gaps.filter(F.col("gap_days") >= min_days)
