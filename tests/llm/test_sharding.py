import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
    add_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    fisher_yates_position,
    shuffle_into_shards,
    write_shards,
)


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (n, i) for n in range(num_shards) for i in range(sizes[n])
    ]


def test_fisher_yates_position_matches_in_place_shuffle(spark):
    steps_df = spark.range(300).select(F.col("id").cast("int").alias("step"))
    swap_index_col = F.pmod(F.xxhash64(F.lit(7), "step"), F.col("step") + 1)
    rows = steps_df.select(
        "step",
        swap_index_col,
        fisher_yates_position(F.col("step"), F.lit(300), F.lit(7)),
    ).collect()
    items = list(range(300))
    for step, swap_index, _ in rows:
        items[step], items[swap_index] = items[swap_index], items[step]
    assert [items[position] for *_, position in rows] == list(range(300))


def test_permutations_are_uniformly_distributed(spark):
    permutation = F.array(
        *(
            fisher_yates_position(F.lit(start), F.lit(4), F.col("id"))
            for start in range(4)
        )
    )
    counts = np.array(
        [
            row["count"]
            for row in spark.range(24_000).groupBy(permutation).count().collect()
        ]
    )
    assert len(counts) == 24 and ((counts - 1_000) ** 2 / 1_000).sum() < 50


def test_shuffle_order_depends_on_seed_not_partitioning(spark, configure):
    docs = make_documents(
        spark, ("copy" if n % 3 else f"text {n}" for n in range(3_001))
    )

    def get_shuffled_ids(df, seed):
        rows = shuffle_into_shards(df, 7, seed=seed, bucket_rows=50).collect()
        assert_balanced_and_contiguous(rows, 7)
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    baseline_ids = get_shuffled_ids(docs, 1)
    assert sorted(baseline_ids) == list(range(3_001))
    assert (
        np.abs(
            np.corrcoef([baseline_ids, get_shuffled_ids(docs, 2), range(3_001)])
            - np.eye(3)
        ).max()
        < 0.07
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert get_shuffled_ids(docs.repartition(5), 1) == baseline_ids


def test_writes_shards_in_slot_order_with_one_shuffle_and_no_python_udfs(
    spark, tmp_path
):
    sharded_df = shuffle_into_shards(
        make_documents(spark, map(str, range(1_000))), 3, bucket_bytes=200
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Exchange ") == 1 and "Python" not in plan
    assert write_shards(sharded_df, str(tmp_path / "shards")).count() == 1_000
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    docs = add_conflicting_columns(
        make_edge_case_documents(spark), "draw", "bucket", "task", "size"
    )
    sharded_df = shuffle_into_shards(add_conflicting_columns(docs, "Shard"), shards)
    assert_balanced_and_contiguous(sharded_df.collect(), shards)
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        docs.collect()
    )


def test_shards_stay_balanced_when_duplicate_rows_skew_a_bucket(spark):
    docs = make_documents(spark, ["same"] * 500, doc_id=[1] * 500)
    assert_balanced_and_contiguous(
        shuffle_into_shards(docs, 4, bucket_rows=10).collect(), 4
    )


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert (
        write_shards(
            shuffle_into_shards(make_documents(spark, []), 4), str(tmp_path / "shards")
        ).collect()
        == []
    )


def test_sharding_preserves_sample_corpus(spark, sample_data):
    rows = queries.shuffled_shards(spark, sample_data).collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_sample_rows(sample_data, "documents")
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts.items()
    )
