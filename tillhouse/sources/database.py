"""Bulk-load tables into a relational database over JDBC."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.errors import ConfigurationError, ControlTotalError
from tillhouse.runtime import is_local, new_scratch_path
from tillhouse.schema import STAGING_COLUMNS, TEXT, TEXT_FIELDS

SETTINGS_PREFIX = "spark.tillhouse.jdbc."
MAX_BATCH_ROWS = 50_000

_STAGING_TABLE = "stg.sales"
_TEXT_LENGTHS = {
    "month_name": 20,
    "day_name": 20,
    **{column.name: column.max_length for column in TEXT_FIELDS},
}
_LOAD_ATTEMPTS = 3
_DERBY_SHUT_DOWN = "08006"
_DERBY_TUNING = {
    "derby.storage.pageSize": "32768",
    "derby.storage.logBufferSize": "1048576",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, properties and maximum number of concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Build connection settings for the database at ``spark.tillhouse.jdbc.url``.

        ``spark.tillhouse.jdbc.connections`` limits concurrent connections. Any other setting with
        that prefix, such as ``user``, becomes a connection property.
        """
        keys = [key for key in spark.conf.getAll if key.startswith(SETTINGS_PREFIX)]
        settings = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key) for key in keys
        }
        url = settings.pop("url", None)
        max_connections = int(settings.pop("connections", cls.connections))
        if not url:
            raise ConfigurationError(
                f"Set {SETTINGS_PREFIX}url to a database that every executor can reach."
            )
        return cls(url, settings, max_connections)

    @property
    def product(self) -> str:
        return self.url.split(":")[1]


def open_configured_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Return a context manager for the configured database, falling back to embedded Derby in local mode."""
    if is_local(spark) and not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        return in_process_database(spark)
    return nullcontext(Database.from_settings(spark))


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Create an embedded Derby database in scratch storage, accessible only from the local session's JVM."""
    scratch_path = new_scratch_path(spark, "database")
    if not (is_local(spark) and scratch_path.startswith("file:")):
        raise ConfigurationError(
            "An in-process database needs a local session with scratch space on local disk."
        )
    filesystem.make_directory(spark, scratch_path)
    derby_dir = scratch_path.removeprefix("file:")
    url = f"jdbc:derby:{derby_dir}/data"
    for key, value in {
        **_DERBY_TUNING,
        "derby.stream.error.file": f"{derby_dir}/derby.log",
    }.items():
        spark._jvm.System.getProperties().putIfAbsent(key, value)
    with _connect(spark, Database(f"{url};create=true")):
        pass
    try:
        yield Database(url)
    finally:
        try:
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
        except Py4JJavaError as exc:
            # Derby reports a clean shutdown as an exception.
            if exc.java_exception.getSQLState() != _DERBY_SHUT_DOWN:
                raise


def write_staging(
    staging: DataFrame, database: Database, batch_rows: int = 5_000
) -> None:
    """Recreate and load ``stg.sales`` using ``write_table``."""
    write_table(
        staging.select(*STAGING_COLUMNS),
        database,
        _STAGING_TABLE,
        batch_rows=batch_rows,
    )


def read_staging(spark: SparkSession, database: Database) -> DataFrame:
    """Read the staging table from the database."""
    return read_jdbc_table(spark, database, _STAGING_TABLE, split_by="order_date")


def write_table(
    rows: DataFrame,
    database: Database,
    table: str,
    key: str | None = None,
    batch_rows: int = 5_000,
) -> None:
    """Recreate ``schema.table`` with explicit column types and ``key`` NOT NULL, then load it from the executors.

    Each task inserts in batches within one transaction. If an executor is lost just after committing,
    Spark retries the task and inserts duplicates, so the row count is checked and the load is retried
    on a mismatch.

    Raises:
        ControlTotalError: If the row count still doesn't match after three attempts.
    """
    if not 0 < batch_rows <= MAX_BATCH_ROWS:
        raise ValueError(f"batch_rows must be between 1 and {MAX_BATCH_ROWS}.")
    spark = rows.sparkSession
    expected_count = rows.count()
    columns = {
        name: _column_type(database, name, dtype) + " NOT NULL" * (name == key)
        for name, dtype in rows.dtypes
    }
    for _ in range(_LOAD_ATTEMPTS):
        _recreate_table(spark, database, table, columns)
        (_insert_into_derby if database.product == "derby" else _insert)(
            rows, database, table, batch_rows
        )
        # COUNT(*) returns a 32-bit integer in Derby and SQL Server and could overflow.
        actual_count = (
            _fetch_first_row(
                spark, database, f"SELECT SUM(CAST(1 AS BIGINT)) AS n FROM {table}"
            )[0]
            or 0
        )
        if actual_count == expected_count:
            return
    raise ControlTotalError(
        f"{table} holds {actual_count} rows instead of {expected_count}."
    )


def read_jdbc_table(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a JDBC table, optionally in parallel by range-partitioning on the date or integer column ``split_by``."""
    reader = spark.read.format("jdbc").options(
        **_get_jdbc_options(database), dbtable=table, fetchsize=10_000
    )
    if split_by:
        lower_bound, upper_bound = _fetch_first_row(
            spark,
            database,
            f"SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}",
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
            )
    df = reader.load()
    return df.toDF(*(name.lower() for name in df.columns))


def execute(spark: SparkSession, database: Database, statements: Iterable[str]) -> None:
    """Execute SQL statements sequentially without fetching results."""
    with _connect(spark, database) as connection, closing(
        connection.createStatement()
    ) as statement:
        for sql in statements:
            statement.execute(sql)


def drop_table(spark: SparkSession, database: Database, table: str) -> None:
    """Drop ``schema.table`` if it exists."""
    with _connect(spark, database) as connection:
        metadata = connection.getMetaData()
        exists = _has_rows(
            metadata.getTables(
                None, *_get_identifier_normalizer(metadata)(table).split("."), None
            )
        )
    if exists:
        execute(spark, database, [f"DROP TABLE {table}"])


def _column_type(database: Database, name: str, kind: str) -> str:
    if kind != TEXT:
        return (
            "BIT"
            if (kind, database.product) == ("boolean", "sqlserver")
            else kind.upper()
        )
    # SQL Server and Derby measure string length in UTF-16 code units, and one character can take two.
    if database.product == "sqlserver":
        return f"NVARCHAR({2 * _TEXT_LENGTHS[name]})"
    if database.product == "derby":
        return f"VARCHAR({2 * _TEXT_LENGTHS[name]})"
    return f"VARCHAR({_TEXT_LENGTHS[name]})"


def _insert_into_derby(
    rows: DataFrame, database: Database, table: str, batch_rows: int
) -> None:
    """Insert rows into Derby, routing those with null strings through a temporary landing table.

    Spark binds null strings as CLOB, which Derby rejects for VARCHAR columns.
    """
    spark = rows.sparkSession
    landing_table = f"{table}_landing"
    has_null_text = F.expr(
        " OR ".join(f"{name} IS NULL" for name, dtype in rows.dtypes if dtype == TEXT)
    )
    _insert(rows.filter(~has_null_text), database, table, batch_rows)

    _recreate_table(
        spark,
        database,
        landing_table,
        {name: "CLOB" if dtype == TEXT else dtype for name, dtype in rows.dtypes},
    )
    _insert(rows.filter(has_null_text), database, landing_table, batch_rows)
    # Cast to Derby's maximum VARCHAR length so oversized strings fail the insert instead of being truncated.
    select_exprs = (
        f"CAST({name} AS VARCHAR(32672))" if dtype == TEXT else f'"{name.upper()}"'
        for name, dtype in rows.dtypes
    )
    insert_sql = (
        f"INSERT INTO {table} SELECT {', '.join(select_exprs)} FROM {landing_table}"
    )
    execute(spark, database, [insert_sql, f"DROP TABLE {landing_table}"])


def _insert(rows: DataFrame, database: Database, table: str, batch_rows: int) -> None:
    rows.write.format("jdbc").options(
        **_get_jdbc_options(database), dbtable=table, batchsize=batch_rows
    ).mode("append").save()


def _fetch_first_row(spark: SparkSession, database: Database, query: str) -> tuple:
    return (
        spark.read.format("jdbc")
        .options(**_get_jdbc_options(database), query=query)
        .load()
        .first()
    )


def _get_jdbc_options(database: Database) -> dict[str, object]:
    return {
        **database.properties,
        "url": database.url,
        "numPartitions": database.connections,
    }


def _recreate_table(
    spark: SparkSession, database: Database, table: str, columns: Mapping[str, str]
) -> None:
    drop_table(spark, database, table)
    with _connect(spark, database) as connection, closing(
        connection.createStatement()
    ) as statement:
        metadata = connection.getMetaData()
        schema = table.partition(".")[0]
        normalize = _get_identifier_normalizer(metadata)
        quote = metadata.getIdentifierQuoteString()
        if not _has_rows(metadata.getSchemas(None, normalize(schema))):
            statement.execute(f"CREATE SCHEMA {schema}")
        # Quote column names because some, such as year, are reserved words.
        column_defs = ", ".join(
            f"{quote}{normalize(name)}{quote} {sql_type}"
            for name, sql_type in columns.items()
        )
        statement.execute(f"CREATE TABLE {table} ({column_defs})")


def _get_identifier_normalizer(metadata) -> Callable[[str], str]:
    """Return a function that applies the database's case folding for unquoted identifiers."""
    if metadata.storesUpperCaseIdentifiers():
        return str.upper
    return str.lower if metadata.storesLowerCaseIdentifiers() else str


def _has_rows(result_set) -> bool:
    with closing(result_set):
        return result_set.next()


def _connect(spark: SparkSession, database: Database) -> closing:
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    return closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    )
