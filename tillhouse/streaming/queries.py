"""Run the streaming jobs against a data directory until all available input is processed.

Each call writes to a new warehouse in shared scratch space and reads its result from the published tables.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import revenue
from tillhouse.runtime import new_scratch_path
from tillhouse.schema import FACT, REJECTS, STAGING
from tillhouse.sources.archive import restore_delivery
from tillhouse.sources.tables import read_dimensions, stream_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import customers, extracts, fact, resent, store_kpis


def stream_stage_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered extracts into staging and return row counts and revenue per source file."""
    warehouse = _drained(
        spark,
        partial(extracts.watch_extracts, spark, restore_delivery(spark, data_dir)),
    )
    staged = warehouse.read(STAGING).selectExpr(
        "source_file", "true AS is_staged", "order_date", "total_amount"
    )
    rejected = warehouse.read(REJECTS).selectExpr("source_file", "false AS is_staged")
    return (
        staged.unionByName(rejected, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.count_if("is_staged").alias("staged_rows"),
            F.count_if(~F.col("is_staged")).alias("rejected_rows"),
            F.count_if(F.col("is_staged") & F.isnull("order_date")).alias(
                "undated_rows"
            ),
            revenue(),
        )
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staging rows into an empty fact table and return totals per source file and routing outcome."""
    return fact.compute_routing_totals(_run_fact_stream(spark, data_dir))


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from a stream of staging rows."""
    start = partial(
        customers.maintain_customers, stream_table(spark, data_dir, STAGING)
    )
    return customers.read_live_customers(_drained(spark, start))


def stream_daily_store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily store KPIs from a stream of fact rows."""
    start = partial(store_kpis.maintain_store_kpis, stream_table(spark, data_dir, FACT))
    return _drained(spark, start).read(store_kpis.DAILY_KPIS)


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of staging rows and return the distinct sale lines."""
    start = partial(resent.drop_resent_rows, stream_table(spark, data_dir, STAGING))
    return _drained(spark, start).read(resent.DISTINCT_LINES)


def _drained(spark: SparkSession, start: Callable[[str], StreamingQuery]) -> Warehouse:
    target = new_scratch_path(spark, "warehouse")
    start(target).awaitTermination()
    return Warehouse(spark, target)


def _run_fact_stream(spark: SparkSession, data_dir: str) -> Warehouse:
    sales = stream_table(spark, data_dir, STAGING)
    load_dimensions = partial(read_dimensions, spark, data_dir)
    return _drained(spark, partial(fact.append_sales, sales, load_dimensions))
