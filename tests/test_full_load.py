"""Full load from extracts, using a dataset small enough to verify by hand."""

import logging

import pytest

from tests.builders import to_multiset, make_staging_df, table, values
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.dimensions import PROGRAM_CONFLICTS, load_programs
from tillhouse.reports.queries import kpi_summary, top_stores, weekday_vs_weekend
from tillhouse.schema import (
    PROGRAM_ID,
    REQUIRED_IDS,
)
from tillhouse.sources.warehouse import Warehouse

COLUMNS = (
    "order_date",
    "order_id",
    *REQUIRED_IDS,
    PROGRAM_ID,
    "customer_city",
    "total_amount",
)
SALES = [
    dict(zip(COLUMNS, row, strict=True))
    for row in [
        ("28-02-2024", "O1", "S1", "C1", "P1", "L1", "Ash", "$100"),
        ("02-03-2024", "O9", "S1", "C1", "P2", "L2", "Birch", "50"),
        ("02-03-2024", "O10", "S2", "C1", "P1", "L2", "Cedar", "30"),
        ("03-03-2024", "O11", "S2", "C2", "P1", "", "Dale", "20"),
        ("03-03-2024", "O11", "S2", "C2", "P1", "", "Dale", "20"),
        ("unknown", "O12", "S1", "C3", "P3", "L1", "Elm", "70"),
        ("04-03-2024", "O13", "S1", "", "P1", "", "Fir", "10"),
    ]
]


def open_warehouse(spark, base_dir) -> Warehouse:
    return Warehouse(spark, str(base_dir / "warehouse"))


def test_every_conflicting_program_is_reported(spark, warehouse, caplog):
    conflicting_rows = [
        {PROGRAM_ID: f"L{n}", "tier_level": tier}
        for n in range(150)
        for tier in ("Gold", "Silver")
    ]
    assert (
        load_programs(
            warehouse,
            make_staging_df(spark, [*conflicting_rows, {PROGRAM_ID: "sound"}]),
        ).count()
        == 301
    )
    assert set(
        to_multiset(warehouse.read(PROGRAM_CONFLICTS), "key_value", "row_count")
    ) == {(f"L{n}", 2) for n in range(150)}
    assert "150 loyalty programs" in caplog.text
