"""Tests for the JDBC sink, using an in-process Derby database."""

import pytest

from tests.builders import to_multiset, make_staging_df, table
from tillhouse.errors import ConfigurationError, ControlTotalError
from tillhouse.schema import STAGING
from tillhouse.sources import database
from tillhouse.sources.database import (
    Database,
    in_process_database,
    read_staging,
    write_staging,
)
from tillhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def derby(spark):
    with in_process_database(spark) as connection:
        yield connection


def test_values_round_trip_and_reload_overwrites(spark, derby, awkward_data):
    boundary_values = {
        "gender": "\N{GRINNING FACE}" * 20,
        "dob": "0001-01-01",
        "annual_fee": "-9999999999999999.99",
    }
    staging_df = read_table(spark, awkward_data, STAGING).unionByName(
        make_staging_df(spark, [boundary_values])
    )
    write_staging(make_staging_df(spark, [{}]), derby)
    write_staging(staging_df, derby, batch_rows=100)
    assert to_multiset(read_staging(spark, derby)) == to_multiset(staging_df)


@pytest.mark.parametrize("rows", [[], [{"order_date": None}], [{}]])
def test_reads_tables_without_date_range(spark, derby, rows):
    write_staging(make_staging_df(spark, rows), derby)
    assert read_staging(spark, derby).count() == len(rows)


def test_retries_load_after_duplicate_inserts(spark, derby, monkeypatch):
    original_insert = database._insert_into_derby
    copies_per_attempt = iter([2, 1, 2, 2, 2])

    def insert_with_simulated_task_retry(*args):
        for _ in range(next(copies_per_attempt)):
            original_insert(*args)

    monkeypatch.setattr(
        database, "_insert_into_derby", insert_with_simulated_task_retry
    )
    write_staging(make_staging_df(spark, [{}]), derby)
    assert read_staging(spark, derby).count() == 1
    with pytest.raises(ControlTotalError, match="2 rows instead of 1"):
        write_staging(make_staging_df(spark, [{}]), derby)


def test_reads_connection_settings_from_spark_config(spark, configure):
    with pytest.raises(ConfigurationError):
        Database.from_settings(spark)
    # The JDBC URL and password are dummy test values.
    for key, value in {
        "url": "jdbc:postgresql://db.example/shop",
        "password": "made-up",
        "connections": "3",
    }.items():
        configure(database.SETTINGS_PREFIX + key, value)
    connection = Database.from_settings(spark)
    assert connection == Database(
        "jdbc:postgresql://db.example/shop", {"password": "made-up"}, connections=3
    )
    assert "made-up" not in repr(connection)
