"""Sales fact load: filter staging rows and assign their date and surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.text import blank_to_null, is_not_blank
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import assign_ids
from tillhouse.plans.layout import write_fact
from tillhouse.runtime import scratch_scope
from tillhouse.schema import FACT_COLUMNS, PROGRAM_ID, REQUIRED_IDS
from tillhouse.sources.warehouse import Warehouse

LINE_COLUMNS = tuple(name for name in FACT_COLUMNS if name != "sales_id")


def has_fact_keys() -> Column:
    """Return a predicate matching staging rows with a date, store, customer and product. It is never null."""
    condition = F.isnotnull("order_date")
    for key in REQUIRED_IDS:
        condition &= is_not_blank(key)
    return condition


def lookup_date_key(staging: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar's ``date_key`` for each ``order_date``, dropping unmatched rows."""
    date_keys_df = calendar.selectExpr("full_date AS order_date", "date_key")
    return lookup_join(staging, date_keys_df, "order_date").filter(
        "date_key IS NOT NULL"
    )


def build_fact_lines(
    staging: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Build the fact rows from staging, without ``sales_id``.

    Duplicates are kept and amounts are copied, never recomputed. Non-members get a null program id.
    The date key is looked up in ``calendar`` if given, and computed otherwise.
    """
    sales_df = staging.filter(has_fact_keys()).withColumn(
        PROGRAM_ID, blank_to_null(PROGRAM_ID)
    )
    if calendar is None:
        return sales_df.withColumn("date_key", date_key("order_date")).select(
            *LINE_COLUMNS
        )
    return lookup_date_key(sales_df, calendar).select(*LINE_COLUMNS)


def load_fact(
    warehouse: Warehouse, staging: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Replace the fact table with the output of ``build_fact_lines``, assigning ``sales_id`` from 1."""
    with scratch_scope(warehouse.spark):
        return write_fact(
            warehouse, *assign_ids(build_fact_lines(staging, calendar), "sales_id")
        )
