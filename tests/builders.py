"""Builders for small test tables and extracts. All customers, stores and products are synthetic."""

import csv
import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import EXTRACT_FIELDS, FACT, STAGING
from tillhouse.sources.tables import SCHEMAS

HEADER = [field.header for field in EXTRACT_FIELDS]

_HEADER_TO_COLUMN = {field.header: field.name for field in EXTRACT_FIELDS}
_LINE_ITEM_DEFAULTS = {
    "order_id": "O1",
    "store_id": "S1",
    "customer_id": "C1",
    "product_id": "P1",
    "quantity": 1,
}
_STAGING_DEFAULTS = {
    **_LINE_ITEM_DEFAULTS,
    "order_date": "2024-03-01",
    "source_file": "a.csv",
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Accepts ISO date strings, any numeric amount and missing columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))

    def cast_value(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_date(data_type)
            else value
        )

    return pa.Table.from_pylist(
        [{f.name: cast_value(row.get(f.name), f.type) for f in schema} for row in rows],
        schema,
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_staging_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build staging rows, filling omitted fields with defaults that are valid for the fact table load."""
    return [{**_STAGING_DEFAULTS, **row} for row in rows]


def make_fact_rows(rows: Iterable[Mapping]) -> list[dict]:
    defaults = {**_LINE_ITEM_DEFAULTS, "date_key": 20240301, "source_file": "a.csv"}
    return [
        {"sales_id": sales_id, **defaults, **row}
        for sales_id, row in enumerate(rows, 1)
    ]


def make_staging_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, STAGING, make_staging_rows(rows))


def make_fact_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, FACT, make_fact_rows(rows))


def make_extract_csv(
    rows: Iterable[Mapping], header: Sequence[str] = HEADER, line_terminator: str = "\n"
) -> str:
    """Serialize ``make_staging_rows(rows)`` as a CSV extract. Unknown header columns get the value "extra"."""
    records = [header]
    records += [
        [
            row.get(_HEADER_TO_COLUMN[name]) if name in _HEADER_TO_COLUMN else "extra"
            for name in header
        ]
        for row in make_staging_rows(rows)
    ]

    def format_record(record: Sequence) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return "".join(map(format_record, records))


def make_extract_filename(label: object) -> str:
    return f"raw_offline_retail_sales_{label}.csv"


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values as a sorted list."""
    return sorted(row[0] for row in df.select(column).collect())
