"""Test the reports against hand-calculated results for nine sales line items.

The data covers a duplicate, a return, null measures and order ids, orphan foreign keys, a tie,
a category with zero gross sales and a year without sales.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    to_multiset,
    make_fact_df,
    make_fact_rows,
    table,
)
from tillhouse.reports import queries
from tillhouse.reports.products import revenue_bridge
from tillhouse.reports.trends import revenue_yoy
from tillhouse.schema import (
    CUSTOMERS,
    FACT,
    MEASURES,
    PRODUCTS,
    PROGRAM_ID,
    PROGRAMS,
    REQUIRED_IDS,
    STORES,
)

COLUMNS = ("date_key", "order_id", *REQUIRED_IDS, PROGRAM_ID, *MEASURES)
LINE_ITEMS = [
    (20210101, "O1", "S1", "C1", "tea", "L1", 2, 100, 10, 10, 100),
    (20210101, "O1", "S1", "C1", "tea", "L1", 2, 100, 10, 10, 100),
    (20210116, "O2", "S2", "C2", "mug", None, 1, 50, None, 10, 60),
    (20210320, None, "S1", "C2", "mug", None, -1, -50, None, None, -60),
    (20220110, "O9", "S1", "C1", "jam", "L2", 1, 40, 0, 0, 40),
    (20220110, "O10", "S1", "C1", "toy", None, 5, 250, 25, 25, 260),
    (20220115, "O5", "S2", "C2", "lost", "L7", 1, 100, 20, 20, 100),
    (20240229, "O6", "S7", "C1", "tea", "L1", 3, 200, 100, 100, 200),
    (20240301, None, "S1", "C7", "odd", None, None, None, None, None, None),
]
DIMENSIONS = {
    PRODUCTS: (
        ("product_id", "category", "brand"),
        [
            ("tea", "Food", "A"),
            ("jam", "Food", "B"),
            ("toy", "Toys", "A"),
            ("mug", "Home", "C"),
            ("odd", None, "D"),
        ],
    ),
    STORES: (
        ("store_id", "store_type", "store_region", "store_opening_date"),
        [
            ("S1", "Mall", "North", "2021-01-01"),
            ("S2", "Kiosk", "South", "2021-01-02"),
            ("S3", "Mall", None, None),
        ],
    ),
    PROGRAMS: (
        (PROGRAM_ID, "tier_level"),
        [("L1", "Gold"), ("L2", "Gold"), ("L3", "Silver")],
    ),
    CUSTOMERS: (
        ("customer_id", "gender", PROGRAM_ID),
        [("C1", "F", "L3"), ("C2", "M", None), ("C3", "F", "L1")],
    ),
}
EXPECTED = {
    "category_profit": [
        ("Food", 440, 120, 120, 200, 200 / 440, 1),
        ("Toys", 250, 25, 25, 200, 0.8, 1),
        (None, 100, 20, 20, 60, 0.6, 2),
        ("Home", 0, 0, 10, -10, None, 3),
    ],
    "category_brand_contribution": [
        ("Food", "A", 400, 400 / 440, 0.5),
        ("Food", "B", 40, 40 / 440, 0.05),
        ("Toys", "A", 260, 1, 0.325),
        ("Home", "C", 0, None, 0),
        (None, None, 100, 1, 0.125),
        (None, "D", 0, 0, 0),
    ],
    "loyalty_tier_revenue": [
        (True, "Gold", 4, 440, 0.55),
        (True, None, 1, 100, 0.125),
        (False, None, 4, 260, 0.325),
    ],
    "loyalty_repeat_sales": [
        (True, "Gold", 1, 1, 1, 440),
        (True, None, 1, 0, 0, 0),
        (False, None, 3, 0, 0, 0),
    ],
    "revenue_yoy": [
        (2021, 200, None, None, False),
        (2022, 400, 200, 1, False),
        (2024, 200, None, None, True),
    ],
    "shipping_margin_impact": [
        ("North", "Food", 240, 20, 20 / 240, 220, 200),
        ("North", "Home", -50, 0, 0, -50, -50),
        ("North", "Toys", 250, 25, 0.1, 225, 200),
        ("North", None, 0, 0, None, 0, 0),
        ("South", "Home", 50, 10, 0.2, 50, 40),
        ("South", None, 100, 20, 0.2, 80, 60),
        (None, "Food", 200, 100, 0.5, 100, 0),
    ],
    "customer_summary": [
        ("C1", 4, 700, 175, date(2021, 1, 1), date(2024, 2, 29)),
        ("C2", 2, 100, 50, date(2021, 1, 16), date(2022, 1, 15)),
        ("C7", 0, 0, None, date(2024, 3, 1), date(2024, 3, 1)),
    ],
    "cohort_retention": [
        (date(2021, 1, 1), 0, 2, 2, 1, 260),
        (date(2021, 1, 1), 2, 2, 1, 0.5, -60),
        (date(2021, 1, 1), 12, 2, 2, 1, 400),
        (date(2021, 1, 1), 37, 2, 1, 0.5, 200),
        (date(2024, 3, 1), 0, 1, 1, 1, 0),
    ],
    "store_scorecard": [
        ("S1", "Mall", 440, 3, 3, 1, 240, date(2024, 3, 1), "Toys"),
        ("S2", "Kiosk", 160, 2, 1, 1, 100, date(2022, 1, 15), "Home"),
        ("S3", "Mall", 0, 0, 0, 0, 0, None, None),
    ],
    "same_store_growth": [(2022, 1, 1, 300, 200, 0.5)],
    "customer_loyalty_history": [
        ("C1", 1, "L1", date(2021, 1, 1), date(2022, 1, 10), False),
        ("C1", 2, "L2", date(2022, 1, 10), date(2024, 2, 29), False),
        ("C1", 3, "L1", date(2024, 2, 29), None, True),
        ("C2", 1, None, date(2021, 1, 16), date(2022, 1, 15), False),
        ("C2", 2, "L7", date(2022, 1, 15), None, True),
        ("C7", 1, None, date(2024, 3, 1), None, True),
    ],
    "return_rates": [
        (2021, "Food", 4, 0, 200, 0, 0, 0),
        (2021, "Home", 1, 1, 60, 60, 1, 1),
        (2022, "Food", 1, 0, 40, 0, 0, 0),
        (2022, "Toys", 5, 0, 260, 0, 0, 0),
        (2022, None, 1, 0, 100, 0, 0, 0),
        (2024, "Food", 3, 0, 200, 0, 0, 0),
        (2024, None, 0, 0, 0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("example")
    for name, (columns, rows) in {FACT: (COLUMNS, LINE_ITEMS), **DIMENSIONS}.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            make_arrow_table(
                name, make_fact_rows(records) if name == FACT else records
            ),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, report):
    assert to_multiset(getattr(queries, report)(spark, data_dir)) == dict.fromkeys(
        EXPECTED[report], 1
    )


def test_sales_view_preserves_all_rows_and_includes_both_tiers(spark, data_dir):
    columns = (
        "sales_id",
        "is_weekend",
        "store_region",
        "category",
        "gender",
        "tier_at_sale",
        "tier_current",
        "quantity",
    )
    assert queries.sales_view(spark, data_dir).select(*columns).orderBy(
        "sales_id"
    ).collect() == [
        (1, False, "North", "Food", "F", "Gold", "Silver", 2),
        (2, False, "North", "Food", "F", "Gold", "Silver", 2),
        (3, True, "South", "Home", "M", None, None, 1),
        (4, True, "North", "Home", "M", None, None, -1),
        (5, False, "North", "Food", "F", "Gold", "Silver", 1),
        (6, False, "North", "Toys", "F", None, "Silver", 5),
        (7, True, "South", None, "M", None, None, 1),
        (8, False, None, "Food", "F", "Gold", "Silver", 3),
        (9, False, "North", None, None, None, None, None),
    ]


def test_yoy_growth_is_null_when_prior_year_revenue_is_zero(spark):
    sales = make_fact_df(
        spark,
        [
            {"date_key": 20230101, "total_amount": 0},
            {"date_key": 20241231, "total_amount": 5},
        ],
    )
    assert revenue_yoy(sales).filter("year = 2024").collect() == [
        (2024, 5, 0, None, False)
    ]


def test_revenue_bridge_effects_are_zero_for_flat_sales_across_partial_years(spark):
    date_keys = [
        year * 10_000 + month * 100 + 15
        for year in range(2020, 2024)
        for month in range(1, 13)
    ][6:-6]
    sales = make_fact_df(
        spark,
        [
            {"date_key": key, "product_id": f"P{key // 100 % 100}", "total_amount": 10}
            for key in date_keys
        ],
    )
    assert set(to_multiset(revenue_bridge(sales, table(spark, PRODUCTS, [])))) == {
        (2021, None, 60, 0, 0, 0, 60, True),
        (2022, None, 120, 0, 0, 0, 120, False),
        (2023, None, 60, 0, 0, 0, 60, True),
    }
