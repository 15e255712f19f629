"""Check that sketch estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tests.builders import make_fact_df, table
from tests.comparison import connect_duckdb
from tillhouse.definitions import load_sql_definition
from tillhouse.reports import queries
from tillhouse.reports.sketches import (
    distinct_rollup,
    find_heavy_hitters,
    build_monthly_sketches,
    order_value_quantiles,
)
from tillhouse.schema import REQUIRED_IDS, STORES


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH sales AS ({load_sql_definition('reports/described_sales')}) {sql}"
        ).fetchall()


def test_distinct_counts(spark, data_dir):
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_distinct_rollup(spark, data_dir).collect()
    }
    exact_rows = run_exact_query(
        data_dir,
        """SELECT ['year_region', 'year', 'region', 'total'][1 + grouping(year, store_region)], year, store_region,
                  count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
           FROM sales GROUP BY CUBE (year, store_region)""",
    )
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        assert estimates[row[:3]][0] == row[3]
        assert estimates[row[:3]][1:] == pytest.approx(row[4:], rel=0.05, abs=2)


def test_order_value_quantiles(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_order_value_quantiles(spark, data_dir).collect()
    }
    exact_rows = run_exact_query(
        data_dir,
        """SELECT year, store_region, list(amount ORDER BY amount)
           FROM (SELECT year, store_region, order_id, coalesce(sum(total_amount), 0) AS amount
                 FROM sales WHERE order_id IS NOT NULL GROUP BY ALL)
           GROUP BY ALL""",
    )
    assert len(estimates) == len(exact_rows)
    for year, region, amounts in exact_rows:
        n_orders, *quantiles = estimates[year, region]
        assert n_orders == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tol = 0.01 * n_orders + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= probability * n_orders <= max_rank + tol
            )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = [
        Decimal("0.07"),
        Decimal("1234567890123456.78"),
        Decimal("9999999999999999.99"),
    ]
    sales = make_fact_df(
        spark, [{"order_id": str(amount), "total_amount": amount} for amount in amounts]
    )
    row = order_value_quantiles(sales, table(spark, STORES, [])).first()
    assert (row.p50, row.p99) == (amounts[1], amounts[2])


def test_heavy_hitters(spark, data_dir):
    estimates = {
        row[:2]: row[2] for row in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    for key in REQUIRED_IDS:
        counts = dict(
            run_exact_query(data_dir, f"SELECT {key}, count(*) FROM sales GROUP BY ALL")
        )
        total_rows = sum(counts.values())
        for value, count in counts.items():
            if (key, value) in estimates:
                assert (
                    count >= 0.008 * total_rows
                    and abs(estimates[key, value] - count) <= 0.001 * total_rows
                )
            else:
                assert count < 0.01 * total_rows


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    sales = spark.range(0, 400_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 130 = 1 THEN 'less' ELSE string(id) END AS customer_id",
        "string(id % 100000) AS order_id",
        "string(id) AS product_id",
        "string(id % 500) AS store_id",
        "int(20240101 + id % 12 * 100) AS date_key",
    )
    ((_, value, estimated_count),) = find_heavy_hitters(sales).collect()
    assert value == "one percent" and estimated_count == pytest.approx(4000, abs=400)
    total = (
        distinct_rollup(build_monthly_sketches(sales, table(spark, STORES, [])))
        .filter("level = 'total'")
        .first()
    )
    assert total.approx_orders == pytest.approx(100_000, rel=0.05)
