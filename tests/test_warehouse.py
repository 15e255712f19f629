"""Writing and publishing tables."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import to_multiset, make_fact_df, values
from tests.comparison import assert_matches_sql
from tillhouse.definitions import load_sql_definition
from tillhouse.errors import ConcurrentPublishError, MissingTableError
from tillhouse.plans.compaction import (
    compact_table,
    run_maintenance,
    get_storage_stats_by_year,
)
from tillhouse.plans.layout import append_fact, read_fact, publish_fact
from tillhouse.plans.queries import compact_fact
from tillhouse.schema import FACT
from tillhouse.sources import retention
from tillhouse.sources.retention import remove_superseded, superseded
from tillhouse.sources.warehouse import Warehouse


def test_publish_is_atomic_and_readers_have_snapshot_isolation(spark, warehouse):
    warehouse.replace("dw_a", spark.range(1))
    warehouse.publish()
    before = Warehouse(spark, warehouse.root)

    warehouse.replace("dw_a", spark.range(2))
    warehouse.replace("dw_b", spark.range(3))
    during = Warehouse(spark, warehouse.root)
    assert during.read("dw_a").count() == 1
    with pytest.raises(MissingTableError):
        during.read("dw_b")

    warehouse.publish()
    after = Warehouse(spark, warehouse.root)
    assert [
        after.read("dw_a").count(),
        after.read("dw_b").count(),
        before.read("dw_a").count(),
    ] == [2, 3, 1]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("dw_a", spark.range(1))
    with pytest.raises(ValueError, match="struct<id:bigint>"):
        warehouse.append("dw_a", spark.range(1).toDF("other"))


def test_concurrent_publish_is_rejected(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.publish()
    with pytest.raises(ConcurrentPublishError):
        concurrent_writer.publish()


def test_draft_is_retained_until_next_release(spark, warehouse):
    warehouse.replace("dw_a", spark.range(1))
    warehouse.save_draft("step")
    restarted = Warehouse(spark, warehouse.root)
    assert superseded(spark, warehouse.root) == []
    assert restarted.resume_draft("step") and "dw_a" in restarted
    restarted.publish()
    assert not Warehouse(spark, warehouse.root).resume_draft("step")


def test_superseded_folders_are_listed_but_not_deleted(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "odd [name] 100%"))
    warehouse.replace("dw_a", spark.range(1))
    replaced = warehouse.folders("dw_a")
    warehouse.replace(
        "dw_a",
        spark.range(4).selectExpr("id", "int(id % 2) AS part"),
        partition_by="part",
    )
    dropped = warehouse.folders("dw_a")[:1]
    warehouse.drop_partitions("dw_a", [0])

    assert values(warehouse.read("dw_a"), "id") == [1, 3]
    warehouse.publish_in_catalog({"dw_a": "dw.Odd"})
    assert values(spark.table("dw.Odd"), "id") == [1, 3]
    assert set(superseded(spark, warehouse.root)) == set(replaced + dropped)
    assert all(
        Path(warehouse.root.removeprefix("file:"), folder).is_dir()
        for folder in replaced + dropped
    )


def test_compaction_preserves_rows(spark, warehouse):
    for row_id in range(3):
        warehouse.append("stg_scattered", spark.range(row_id, row_id + 1))
    warehouse.replace("stg_whole", spark.range(1))
    assert [
        compact_table(warehouse, name, 1 << 20)
        for name in ("stg_scattered", "stg_whole")
    ] == [True, False]
    assert len(warehouse.read("stg_scattered").inputFiles()) == 1
    assert values(warehouse.read("stg_scattered"), "id") == [0, 1, 2]


def test_maintenance_compacts_only_small_files_and_is_idempotent(spark, warehouse):
    sales = make_fact_df(spark, [{}] * 5_000).withColumn(
        "order_id", F.sha2(F.col("sales_id").cast("string"), 512)
    )
    append_fact(warehouse, sales.filter("sales_id > 2"))
    (large_file,) = read_fact(warehouse).inputFiles()
    for sales_id in (1, 2):
        append_fact(warehouse, sales.filter(f"sales_id = {sales_id}"))
    warehouse.publish()

    for _ in range(2):
        run_maintenance(
            spark,
            warehouse.root,
            file_bytes=Path(large_file.removeprefix("file:")).stat().st_size,
        )
        current = Warehouse(spark, warehouse.root)
        assert (
            current.release == 2
            and len(set(read_fact(current).inputFiles()) - {large_file}) == 1
        )
    assert (
        to_multiset(read_fact(current))
        == to_multiset(read_fact(warehouse))
        == to_multiset(sales)
    )
    assert (
        run_maintenance(spark, warehouse.root, file_bytes=1, keep_for=timedelta()) == []
    )
    assert list(
        to_multiset(get_storage_stats_by_year(current), "line_count", "files")
    ) == [(5_000, 2)]


def test_small_year_partitions_are_compacted_by_separate_tasks(spark, warehouse):
    sales = make_fact_df(
        spark,
        [
            {"date_key": year * 10_000 + 101}
            for year in range(2020, 2024)
            for _ in range(10)
        ],
    )
    for batch in range(2):
        append_fact(warehouse, sales.filter(f"sales_id % 2 = {batch}"))
    assert compact_table(warehouse, FACT, 1 << 20) and not compact_table(
        warehouse, FACT, 1 << 20
    )
    task_ids = [
        Path(file).name.split("-")[1] for file in read_fact(warehouse).inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 4
    assert to_multiset(read_fact(warehouse)) == to_multiset(sales)


def test_republishing_fact_table_does_not_duplicate_data(spark, warehouse):
    for _ in range(2):
        publish_fact(warehouse, make_fact_df(spark, [{}] * 10))
    assert spark.read.parquet(warehouse.home(FACT)).count() == 10


def test_cleanup_removes_only_folders_written_by_current_process(
    spark, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(retention, "note_written", lambda folder: None)
        previous_run_df = warehouse.replace("dw_a", spark.range(1))
    untracked_folders = warehouse.folders("dw_a")
    for size in (2, 3):
        warehouse.replace("dw_a", spark.range(size))
    warehouse.publish()
    assert (
        remove_superseded(spark, warehouse.root)
        == superseded(spark, warehouse.root)
        == untracked_folders
    )
    assert (previous_run_df.count(), warehouse.read("dw_a").count()) == (1, 3)


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_fact_compaction_reduces_file_count_and_preserves_totals(
    request, spark, tables
):
    result = compact_fact(spark, request.getfixturevalue(tables))
    totals = result.drop("files_before", "files_after")
    assert_matches_sql(
        totals,
        load_sql_definition("plans/fact_by_year"),
        request.getfixturevalue(tables),
    )
    assert (
        set(values(result, "files_after")) == {1}
        and min(values(result, "files_before")) > 1
    )
