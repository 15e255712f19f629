"""Register warehouse tables under stable names in the Spark catalog for SQL clients and BI tools.

Each table is exposed as a view over its current files. Querying the view doesn't require this package,
and a single statement points it to the next release. Views persist across sessions if the catalog
is backed by a metastore.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from tillhouse import filesystem
from tillhouse.schema import (
    CALENDAR,
    CUSTOMERS,
    FACT,
    PRODUCTS,
    PROGRAMS,
    STAGING,
    STORES,
)

CATALOG_NAMES_KEY = "catalog_names"

# Table names used by dashboards and relational databases.
CATALOG_NAMES = {
    STAGING: "stg.SalesRaw",
    CALENDAR: "dw.DimDate",
    PROGRAMS: "dw.DimLoyaltyProgram",
    CUSTOMERS: "dw.DimCustomer",
    PRODUCTS: "dw.DimProduct",
    STORES: "dw.DimStore",
    FACT: "dw.FactSales",
}


def register_in_catalog(
    spark: SparkSession,
    view_name: str,
    root: str,
    paths: Sequence[str],
    fields: Sequence[StructField],
) -> None:
    """Create or update a view over the Parquet ``paths`` under ``root``, creating its namespace if needed."""
    namespace = view_name.partition(".")[0]
    if not spark.catalog.databaseExists(namespace):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {{home}}",
            home=f"{root}/_catalog/{namespace}",
        )
    if paths:
        pattern = f"{filesystem.escape_glob(root)}/{{{','.join(paths)}}}".replace(
            "`", "``"
        )
        query = f"SELECT {', '.join(field.name for field in fields)} FROM parquet.`{pattern}`"
    else:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
        query = f"SELECT {', '.join(null_exprs)} WHERE false"
    # Use ALTER because replacing a view drops it first, making it briefly unavailable to readers.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
    )
