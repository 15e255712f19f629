"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import audits, counts
from tillhouse.schema import CUSTOMERS, FACT, PRODUCTS, PROGRAMS, STAGING, STORES
from tillhouse.sources.tables import EXTRACT_ROWS, read_table, read_tables


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four standard validation counts for the staging and fact tables."""
    return counts.compute_validation_metrics(
        *read_tables(spark, data_dir, STAGING, FACT)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded and dropped rows per source file, including the drop reasons."""
    return counts.reconcile_load(read_table(spark, data_dir, STAGING))


def duplicate_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales lines in staging."""
    return audits.find_duplicate_sales(read_table(spark, data_dir, STAGING))


def amount_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact lines whose total is inconsistent with their gross, discount and shipping amounts."""
    return audits.find_amount_mismatches(read_table(spark, data_dir, FACT))


def store_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in which a store reported no sales."""
    return audits.find_store_sales_gaps(read_table(spark, data_dir, FACT))
