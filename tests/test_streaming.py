"""Streaming jobs with out-of-order input, multiple micro-batches, restarts and crashes."""

import os
import random
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    to_multiset,
    make_staging_rows,
    table,
    values,
)
from tests.comparison import assert_matches_sql
from tillhouse.definitions import load_sql_definition
from tillhouse.schema import FACT, STAGING
from tillhouse.sources.tables import read_dimensions, stream_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.customers import (
    LIVE_CUSTOMERS,
    read_live_customers,
    maintain_customers,
)
from tillhouse.streaming.extracts import watch_extracts
from tillhouse.streaming.fact import append_sales, compute_routing_totals
from tillhouse.streaming.resent import DISTINCT_LINES, drop_resent_rows
from tillhouse.streaming.store_kpis import DAILY_KPIS, maintain_store_kpis


@pytest.fixture
def run_roughly(spark, awkward_data, tmp_path, monkeypatch):
    """Stream a table to a job in four shuffled batches, injecting one failure before a publish and one after."""

    def run(table_name: str, start_query: Callable) -> Warehouse:
        rows = pq.read_table(f"{awkward_data}/{table_name}.parquet")
        indices = random.Random(6).sample(range(rows.num_rows), rows.num_rows)
        (tmp_path / f"{table_name}.parquet").mkdir()
        target = str(tmp_path / "warehouse")
        original_publish = Warehouse.publish

        def run_to_completion() -> None:
            start_query(
                stream_table(spark, str(tmp_path), table_name), target=target
            ).awaitTermination()

        def fail_before_publish(_: Warehouse) -> None:
            raise ConnectionError("cluster lost")

        def fail_after_publish(warehouse: Warehouse) -> None:
            original_publish(warehouse)
            fail_before_publish(warehouse)

        for batch, failing_publish in enumerate(
            [None, fail_before_publish, fail_after_publish, None]
        ):
            pq.write_table(
                rows.take(indices[batch::4]),
                tmp_path / f"{table_name}.parquet" / f"{batch}.parquet",
            )
            if failing_publish is None:
                run_to_completion()
                continue
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Warehouse, "publish", failing_publish)
                run_to_completion()
        return Warehouse(spark, target)

    return run


@pytest.mark.parametrize(
    ("source", "start", "result", "sql"),
    [
        (STAGING, maintain_customers, LIVE_CUSTOMERS, "streaming/stream_dim_customer"),
        (
            STAGING,
            drop_resent_rows,
            DISTINCT_LINES,
            "streaming/stream_drop_resent_rows",
        ),
        (FACT, maintain_store_kpis, DAILY_KPIS, "streaming/stream_daily_store_kpis"),
    ],
)
def test_output_is_unaffected_by_ordering_batching_and_failures(
    run_roughly, awkward_data, source, start, result, sql
):
    assert_matches_sql(
        run_roughly(source, start).read(result).drop("id_part"),
        load_sql_definition(sql),
        awkward_data,
    )


def test_streamed_sales_are_routed_exactly_once_with_unique_ids(
    spark, run_roughly, awkward_data
):
    warehouse = run_roughly(
        STAGING,
        lambda sales, target: append_sales(
            sales, lambda: read_dimensions(spark, awkward_data), target
        ),
    )
    assert_matches_sql(
        compute_routing_totals(warehouse),
        load_sql_definition("streaming/stream_fact_append"),
        awkward_data,
    )
    assert values(warehouse.read(FACT), "sales_id") == list(
        range(1, warehouse.read(FACT).count() + 1)
    )


def test_single_customer_upsert_rewrites_one_partition(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    source_dir = tmp_path / f"{STAGING}.parquet"
    source_dir.mkdir()

    def upsert(file_name: str, rows: list[dict]) -> set[str]:
        pq.write_table(
            make_arrow_table(STAGING, make_staging_rows(rows)), source_dir / file_name
        )
        maintain_customers(
            stream_table(spark, str(tmp_path), STAGING), target, parts=8
        ).awaitTermination()
        return set(Warehouse(spark, target).folders(LIVE_CUSTOMERS))

    before = upsert("all.parquet", [{"customer_id": f"C{n}"} for n in range(100)])
    after = upsert(
        "one.parquet",
        [{"customer_id": "C7", "order_date": "2024-04-01", "customer_city": "Ash"}],
    )
    assert (len(before), len(before & after)) == (8, 7)
    assert to_multiset(
        read_live_customers(Warehouse(spark, target)), "customer_city"
    ) == {(None,): 99, ("Ash",): 1}
