"""Queries that run the extract readers and the database sink against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_count, revenue
from tillhouse.runtime import materialize
from tillhouse.schema import STAGING
from tillhouse.sources import database
from tillhouse.sources.archive import restore_delivery
from tillhouse.sources.tables import read_table


def write_staging_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into the configured database, read it back and return totals per source file.

    The load runs twice, so the totals also show that it is idempotent.
    """
    staging_df = read_table(spark, data_dir, STAGING)
    with database.open_configured_database(spark) as target_db:
        database.write_staging(staging_df, target_db)
        database.write_staging(staging_df, target_db)
        loaded_df = database.read_staging(spark, target_db)
        totals_df = loaded_df.groupBy("source_file").agg(
            line_count(),
            F.count("order_date").alias("dated_lines"),
            F.count_if(F.isnull("customer_id")).alias("null_customer_ids"),
            F.count_if(F.length("customer_id") == 0).alias("empty_customer_ids"),
            revenue(),
        )
        return materialize(totals_df, "database-totals")
