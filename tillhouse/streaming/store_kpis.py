"""Incrementally aggregate revenue, units and orders per store and day from a stream of fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import date_key_to_date
from tillhouse.functions.measures import line_count, money_sum, revenue, net_units
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream

DAILY_KPIS = "dw_daily_store_kpis"
COUNTED_ORDERS = "dw_counted_orders"

_STORE_DAY_KEYS = ["store_id", "sale_date"]
_ORDER_KEYS = [*_STORE_DAY_KEYS, "order_id"]


def maintain_store_kpis(
    sales: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of fact rows into ``dw_daily_store_kpis``, applying late rows to their sale date.

    Counted orders are tracked in a table, so an order counts once even if its lines span multiple
    batches. Each batch reads that table only for the sale dates it contains.
    """
    lines = sales.select("store_id", "date_key", "order_id", "quantity", "total_amount")
    return start_stream(lines, target, "store_kpis", _merge_batch, every)


def _merge_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    orders = (
        batch.withColumn("sale_date", date_key_to_date())
        .groupBy(*_ORDER_KEYS)
        .agg(line_count(), revenue(), net_units())
    )
    orders = materialize(orders, "orders")
    new_orders = orders.filter("order_id IS NOT NULL").select(*_ORDER_KEYS)
    metrics = orders.drop("order_id")
    if DAILY_KPIS in warehouse:
        date_literals = [
            f"DATE '{day}'"
            for (day,) in orders.select("sale_date").distinct().collect()
        ]
        counted_orders = warehouse.read(COUNTED_ORDERS).filter(
            f"sale_date IN ({', '.join(date_literals) or 'NULL'})"
        )
        new_orders = new_orders.join(counted_orders, _ORDER_KEYS, "left_anti")
        metrics = metrics.unionByName(
            warehouse.read(DAILY_KPIS), allowMissingColumns=True
        )

    updated_kpis = (
        metrics.unionByName(
            new_orders.selectExpr(*_STORE_DAY_KEYS, "1L AS order_count"),
            allowMissingColumns=True,
        )
        .groupBy(*_STORE_DAY_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.zeroifnull(F.sum("order_count")).alias("order_count"),
        )
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(DAILY_KPIS, updated_kpis),
            lambda: warehouse.append(
                COUNTED_ORDERS, new_orders.sortWithinPartitions("sale_date")
            ),
        ],
    )
