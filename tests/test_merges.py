"""Merging incoming batches into existing tables, including reruns of the same batch."""

from datetime import date

import pytest

from tests.builders import to_multiset, make_fact_df, make_staging_df, table, values
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.compaction import compact_table
from tillhouse.plans.layout import (
    append_fact,
    get_next_sales_id,
    read_fact,
    set_partition_period,
    write_fact,
)
from tillhouse.plans.merge import merge_dimension, merge_fact
from tillhouse.plans.summary import SUMMARY, load_summary, refresh_summary
from tillhouse.schema import FACT, PRODUCT, PRODUCTS
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def standing(spark):
    return make_fact_df(
        spark,
        [
            {
                "sales_id": 3,
                "date_key": 20221230,
                "source_file": "kept.csv",
                "total_amount": 1,
            },
            {
                "sales_id": 5,
                "date_key": 20230101,
                "source_file": "kept.csv",
                "total_amount": 2,
            },
            {
                "sales_id": 7,
                "date_key": 20230102,
                "source_file": "resent.csv",
                "total_amount": 4,
            },
            {
                "sales_id": 9,
                "date_key": 20230201,
                "source_file": "emptied.csv",
                "total_amount": 8,
            },
        ],
    )


@pytest.fixture
def delivery(spark):
    return make_staging_df(
        spark,
        [
            {
                "order_date": "2023-01-02",
                "source_file": "resent.csv",
                "total_amount": 16,
            },
            {"order_date": None, "source_file": "emptied.csv", "total_amount": 32},
            {"order_date": "2023-03-02", "source_file": "new.csv", "total_amount": 64},
        ],
    )


def test_merge_replaces_resent_rows_without_rewriting_other_partitions(
    warehouse, standing, delivery
):
    write_fact(warehouse, standing)
    unaffected_partition = warehouse.folders(FACT)[0]
    assert merge_fact(warehouse, delivery) == 10
    assert values(read_fact(warehouse), "sales_id") == [3, 5, 10, 11]
    assert unaffected_partition.endswith(
        "sale_year=2022"
    ) and unaffected_partition in warehouse.folders(FACT)

    merge_fact(warehouse, delivery)
    compact_table(warehouse, FACT, 1 << 20)
    assert values(read_fact(warehouse), "total_amount") == [1, 2, 16, 64]
    assert get_next_sales_id(warehouse) == 14


def test_merge_interrupted_before_publish_can_be_retried(
    spark, warehouse, standing, delivery
):
    set_partition_period(warehouse, "sale_month")
    write_fact(warehouse, standing)
    warehouse.publish()
    merge_fact(warehouse, delivery)

    restarted = Warehouse(spark, warehouse.root)
    assert to_multiset(read_fact(restarted)) == to_multiset(standing)
    merge_fact(restarted, delivery)
    assert values(read_fact(restarted), "total_amount") == [1, 2, 16, 64]


def test_late_arriving_rows_do_not_overwrite_newer_dimension_rows(spark, warehouse):
    existing_ids = ["same", "late", "undated", "same_day", "unsold", "absent"]
    warehouse.replace(
        PRODUCTS,
        table(
            spark,
            PRODUCTS,
            [{"product_id": key, "brand": "old"} for key in existing_ids],
        ),
    )
    sales = make_fact_df(
        spark,
        [
            {"product_id": key, "date_key": 20240301}
            for key in existing_ids
            if key != "unsold"
        ],
    )
    staging_df = make_staging_df(
        spark,
        [
            {"product_id": "same", "brand": "old", "order_date": "2020-01-01"},
            {"product_id": "late", "brand": "new", "order_date": "2024-02-29"},
            {"product_id": "undated", "brand": "new", "order_date": None},
            {"product_id": "same_day", "brand": None, "unit_price": 1},
            {"product_id": "unsold", "brand": "new", "order_date": None},
            {"product_id": "added", "brand": "new"},
            {"product_id": " ", "brand": "new"},
        ],
    )

    changes = merge_dimension(warehouse, staging_df, sales, PRODUCT)

    assert set(to_multiset(changes, "product_id", "action", "changed_columns")) == {
        ("same", "unchanged", ""),
        ("late", "stale", "brand"),
        ("undated", "stale", "brand"),
        ("same_day", "updated", "brand,unit_price"),
        ("unsold", "updated", "brand"),
        ("added", "inserted", None),
    }
    merged = warehouse.read(PRODUCTS)
    assert values(merged.filter("brand = 'old'"), "product_id") == [
        "absent",
        "late",
        "same",
        "undated",
    ]
    assert set(
        values(merge_dimension(warehouse, staging_df, sales, PRODUCT), "action")
    ) == {"unchanged", "stale"}
    assert to_multiset(warehouse.read(PRODUCTS)) == to_multiset(merged)


def test_incremental_summary_refresh_matches_full_rebuild(
    warehouse, standing, delivery
):
    load_summary(warehouse, standing)
    assert set(to_multiset(refresh_summary(warehouse, delivery))) == {
        (date(2023, 1, 1), "S1", 2, 2, 6, 18),
        (date(2023, 2, 1), "S1", 1, 0, 8, 0),
        (date(2023, 3, 1), "S1", 0, 1, 0, 64),
    }
    assert refresh_summary(warehouse, delivery).isEmpty()
    refreshed = to_multiset(warehouse.read(SUMMARY))

    write_fact(warehouse, standing)
    merge_fact(warehouse, delivery)
    assert refreshed == to_multiset(load_summary(warehouse, read_fact(warehouse)))


def test_merge_rewrites_only_affected_files_within_a_partition(
    spark, warehouse, standing, monkeypatch
):
    monkeypatch.setattr("tillhouse.plans.layout._ROWS_PER_FILE", 1)
    files_before = set(write_fact(warehouse, standing).inputFiles())
    merge_fact(
        warehouse,
        make_staging_df(spark, [{"source_file": "resent.csv", "total_amount": 16}]),
    )
    assert (
        len(files_before) == 4
        and len(files_before - set(read_fact(warehouse).inputFiles())) == 1
    )

    append_fact(
        warehouse,
        make_fact_df(
            spark,
            [{"sales_id": 50, "date_key": 20100101, "source_file": "streamed.csv"}],
        ),
    )
    resent_rows = [
        {"source_file": name, "total_amount": 0}
        for name in ("streamed.csv", "kept.csv")
    ]
    merge_fact(warehouse, make_staging_df(spark, resent_rows))
    assert values(read_fact(warehouse), "total_amount") == [0, 0, 8, 16]
