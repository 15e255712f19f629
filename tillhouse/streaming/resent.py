"""Deduplicate streamed sale lines that are resent in overlapping extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import default_settings
from tillhouse.schema import MEASURES, REQUIRED_IDS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream

DISTINCT_LINES = "stg_distinct_lines"
DEDUP_KEYS = ("order_date", "order_id", *REQUIRED_IDS, *MEASURES)

# State is never evicted and grows with every distinct line, so it must be stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def drop_resent_rows(
    sales: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends the first occurrence of each staged sale line to ``stg_distinct_lines``.

    ``dropDuplicates`` would shuffle every duplicate of a line to one task, whereas partial aggregation
    combines duplicates before the shuffle. The aggregate tracks the first and last batch timestamp
    of each line, and a line is new when the two are equal.
    """
    line_timestamps = (
        sales.withColumn("batch_time", F.current_timestamp())
        .groupBy(*DEDUP_KEYS)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    with default_settings(sales.sparkSession, _STATE_SETTINGS):
        return start_stream(
            line_timestamps,
            target,
            "distinct_lines",
            _append_new_lines,
            every,
            output_mode="update",
        )


def _append_new_lines(warehouse: Warehouse, sightings: DataFrame) -> None:
    warehouse.append(
        DISTINCT_LINES, sightings.filter("first_seen = last_seen").select(*DEDUP_KEYS)
    )
