"""Row counts and totals for validating and reconciling a load."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import revenue, revenue_if
from tillhouse.functions.text import is_not_blank
from tillhouse.operators.reshape import union_all
from tillhouse.schema import CALENDAR, DIMENSIONS, FACT, MONEY_TOTAL, REJECTS, STAGING
from tillhouse.sources.catalog import CATALOG_NAMES
from tillhouse.sources.warehouse import Warehouse

_DIMENSION_COUNTS = {
    "dim_date_count": CALENDAR,
    **{f"dim_{d.name}_count": d.table for d in DIMENSIONS},
}


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (``metric``, ``value``) row per table, with its name and row count."""
    return union_all(
        df.select(F.lit(name).alias("metric"), F.count("*").alias("value"))
        for name, df in tables.items()
    )


def count_warehouse_rows(
    warehouse: Warehouse, table_names: Iterable[str], count_col: str
) -> DataFrame:
    """Return each ``table_name`` with its row count as of this call in ``count_col``. Missing tables count as 0."""
    tables = {
        name: warehouse.read(name) if name in warehouse else warehouse.spark.range(0)
        for name in table_names
    }
    return count_rows(tables).toDF("table_name", count_col)


def count_distinct_values(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one (``metric``, ``value``) row per entry in ``columns``, with the column's exact distinct count."""
    return union_all(
        df.select(
            F.lit(metric).alias("metric"), F.count_distinct(column).alias("value")
        )
        for metric, column in columns.items()
    )


def compute_validation_metrics(staging: DataFrame, sales: DataFrame) -> DataFrame:
    """Count the staging and fact rows, and the distinct customer and product ids in staging."""
    row_counts = count_rows({"stg_count": staging, "fact_count": sales})
    distinct_counts = count_distinct_values(
        staging,
        {"distinct_customers": "customer_id", "distinct_products": "product_id"},
    )
    return row_counts.unionByName(distinct_counts)


def compute_load_metrics(warehouse: Warehouse) -> DataFrame:
    """Return a loaded warehouse's validation metrics, plus the row counts of its reject and dimension tables."""
    tables = {"reject_count": REJECTS, **_DIMENSION_COUNTS}
    row_counts = count_rows(
        {metric: warehouse.read(table) for metric, table in tables.items()}
    )
    return compute_validation_metrics(
        warehouse.read(STAGING), warehouse.read(FACT)
    ).unionByName(row_counts)


def compute_load_totals(warehouse: Warehouse) -> DataFrame:
    """Return a single row with the row count of every table that a load writes, and the fact table's revenue."""
    tables = {
        "stg_count": STAGING,
        "reject_count": REJECTS,
        "fact_count": FACT,
        **_DIMENSION_COUNTS,
    }
    row_counts = (
        warehouse.read(table).select(F.count("*")).scalar().alias(metric)
        for metric, table in tables.items()
    )
    return warehouse.read(FACT).select(revenue()).select(*row_counts, "revenue")


def compute_catalog_totals(spark: SparkSession) -> DataFrame:
    """Query each table by its catalog name and return its row count, plus revenue for staging and the fact table."""

    def compute_totals(table: str, catalog_name: str) -> DataFrame:
        revenue_sql = (
            "zeroifnull(sum(total_amount))" if table in (STAGING, FACT) else "NULL"
        )
        aggregates_sql = (
            f"count(*) AS row_count, CAST({revenue_sql} AS {MONEY_TOTAL}) AS revenue"
        )
        return spark.sql(
            f"SELECT '{catalog_name}' AS table_name, {aggregates_sql} FROM {catalog_name}"
        )

    return union_all(
        compute_totals(table, catalog_name)
        for table, catalog_name in CATALOG_NAMES.items()
    )


def reconcile_load(staging: DataFrame) -> DataFrame:
    """Return loaded and dropped rows and revenue per source file, with dropped rows counted by reason.

    A row is counted only under the first check it fails, so the counts add up to ``staged_rows``.
    """
    drop_conditions = {
        "undated_rows": F.isnull("order_date"),
        "no_store_rows": ~is_not_blank("store_id"),
        "no_customer_rows": ~is_not_blank("customer_id"),
        "no_product_rows": ~is_not_blank("product_id"),
    }
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in drop_conditions.items()),
        F.lit("fact_rows"),
    )
    is_loaded = F.col("outcome") == "fact_rows"
    return (
        staging.withColumn("outcome", outcome)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("staged_rows"),
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in (*drop_conditions, "fact_rows")
            ),
            revenue_if(is_loaded).alias("fact_revenue"),
            revenue_if(~is_loaded).alias("dropped_revenue"),
        )
    )
