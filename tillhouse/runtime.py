"""Helpers for multi-step jobs: shared scratch storage, size estimates and concurrent execution."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import filesystem
from tillhouse.errors import ConfigurationError

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, the folder that all executors share.

    Only a local session may go without that setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    path = filesystem.qualify_path(
        spark,
        f"{checkpoint_dir}/tillhouse-{sc.applicationId}/{label}-{uuid.uuid4().hex}",
    )
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    Use this for steps that write their results to a warehouse, since DataFrames backed by these
    directories can't be read afterwards.
    """
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result is computed once, survives executor loss, has its lineage truncated, and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one created from a list, it has a size estimate."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def iter_rows(df: DataFrame) -> Iterator[Row]:
    """Iterate over rows to log audit findings, holding one rebalanced partition in memory at a time."""
    return df.hint("rebalance").toLocalIterator()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run independent steps concurrently, so small jobs can use the cores that large jobs leave idle.

    Waits for all steps, then returns their results in order or raises the first failed step's exception.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding those explicitly set on the session.

    The settings are visible to other threads using the session, so they must not affect query results.
    Each setting is reference-counted and unset when the last context using it exits.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def many_files_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for reading thousands of files with highly skewed sizes.

    File listing uses one task per core instead of one per file, and files are bin-packed by actual size.
    Spark's default open cost of 4 MB per file would put all the large files into the first task.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 16 << 10,
    }
    return default_settings(spark, settings)
