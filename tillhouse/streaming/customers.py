"""Streaming upserts into the customer table from out-of-order sales."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.latest import latest_per_key
from tillhouse.plans.dimensions import RECENCY_COLUMNS, get_latest_dimension_records
from tillhouse.runtime import materialize
from tillhouse.schema import CUSTOMER
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream

LIVE_CUSTOMERS = "dw_live_customers"

_LAST_SALE_COLUMNS = {name: f"last_{name}" for name in RECENCY_COLUMNS}
_PARTITION_COLUMN = "id_part"


def maintain_customers(
    sales: DataFrame, target: str, every: str | None = None, parts: int = 64
) -> StreamingQuery:
    """Upsert into ``dw_live_customers`` from a stream of staging rows.

    Each record stores the date and order ID of its source sale, so a late-arriving older sale can't
    overwrite it. The table is the job's only state. It is hash-partitioned by customer ID into ``parts``
    partitions, and each micro-batch reads and rewrites only those containing its customers.
    The partition count is fixed on the first run.
    """
    upsert = partial(_upsert, parts=parts)
    return start_stream(
        sales.select(*CUSTOMER.columns, *RECENCY_COLUMNS),
        target,
        "customers",
        upsert,
        every,
    )


def read_live_customers(warehouse: Warehouse) -> DataFrame:
    """Read the live customer table without its partition column."""
    return warehouse.read(LIVE_CUSTOMERS).drop(_PARTITION_COLUMN)


def _upsert(warehouse: Warehouse, batch: DataFrame, parts: int) -> None:
    partition_expr = F.pmod(
        F.hash(F.xxhash64(CUSTOMER.key)),
        F.lit(warehouse.notes.setdefault("customers.parts", parts)),
    )
    customers_df = (
        get_latest_dimension_records(batch, CUSTOMER)
        .withColumnsRenamed(_LAST_SALE_COLUMNS)
        .withColumn(_PARTITION_COLUMN, partition_expr)
    )
    if LIVE_CUSTOMERS in warehouse:
        updates_df = materialize(customers_df, "arrived-customers")
        affected_partitions = [
            value
            for (value,) in updates_df.select(_PARTITION_COLUMN).distinct().collect()
        ]
        customers_df = (
            warehouse.read(LIVE_CUSTOMERS)
            .filter(F.col(_PARTITION_COLUMN).isin(affected_partitions))
            .unionByName(updates_df)
        )
        warehouse.drop_partitions(LIVE_CUSTOMERS, affected_partitions)
    latest_df = latest_per_key(
        customers_df.repartition(_PARTITION_COLUMN),
        [_PARTITION_COLUMN, CUSTOMER.key],
        list(_LAST_SALE_COLUMNS.values()),
    )
    warehouse.append(LIVE_CUSTOMERS, latest_df, _PARTITION_COLUMN)
