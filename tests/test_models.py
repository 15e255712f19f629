"""Validate the models against holdout sales, simulated effects and reference calculations."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.builders import to_multiset, make_fact_df, table, values
from tillhouse.functions.dates import date_key_to_date
from tillhouse.models import queries, recommendations
from tillhouse.models.discounts import discount_response_model
from tillhouse.models.forecast import forecast_backtest, monthly_revenue_forecast
from tillhouse.models.holdout import holdout_cutoff, filter_sales_up_to
from tillhouse.models.repeat_purchase import repeat_purchase_model
from tillhouse.models.segments import customer_segments
from tillhouse.models.uplift import discount_causal_uplift
from tillhouse.schema import CUSTOMERS, FACT, PRODUCTS, PROGRAMS, STORES
from tillhouse.sources.tables import read_table


def test_forecast_matches_least_squares_fit(spark):
    rng = random.Random(7)
    revenues = [0 if month == 5 else rng.randrange(1000) for month in range(31)]
    months = [date(2020 + month // 12, month % 12 + 1, 1) for month in range(43)]
    lines = [
        {"date_key": int(f"{months[n]:%Y%m%d}"), "total_amount": v}
        for n, v in enumerate(revenues)
        if v
    ]
    partial_month = {"date_key": 20220830, "total_amount": 99999}

    forecast = monthly_revenue_forecast(
        make_fact_df(spark, [*lines, partial_month]), table(spark, STORES, [])
    )

    design_matrix = np.column_stack([np.arange(43), np.eye(12)[np.arange(43) % 12]])
    expected = (
        design_matrix[31:]
        @ np.linalg.lstsq(design_matrix[:31], revenues, rcond=None)[0]
    )
    assert dict(forecast.drop("store_region").collect()) == pytest.approx(
        dict(zip(months[31:], expected, strict=True))
    )


@pytest.mark.parametrize(
    ("first", "last", "rows"),
    [(20200101, 20211231, 12), (20200102, 20211231, 0), (20200102, 20200103, 0)],
)
def test_forecast_requires_24_complete_months(spark, first, last, rows):
    sales = make_fact_df(spark, [{"date_key": first}, {"date_key": last}])
    assert monthly_revenue_forecast(sales, table(spark, STORES, [])).count() == rows


def test_backtest_has_zero_error_on_linear_trend(spark):
    lines = [
        {"date_key": 20200101 + 10000 * (n // 12) + 100 * (n % 12), "total_amount": n}
        for n in range(36)
    ]
    result = forecast_backtest(
        make_fact_df(spark, [*lines, {"date_key": 20221231}]), table(spark, STORES, [])
    ).first()
    assert result.actual_revenue == 354
    assert (result.forecast_error, result.naive_error) == pytest.approx((0, 144 / 354))


def test_slope_is_null_when_discount_rate_is_constant_across_amounts(spark):
    lines = [
        {"quantity": n, "order_amount": n, "discount_amount": f"0.{n}0"}
        for n in (1, 3, 7)
    ]
    fit = discount_response_model(
        make_fact_df(spark, lines), table(spark, PRODUCTS, [])
    ).first()
    assert tuple(fit) == (None, 3, None, None, None)


def run_uplift(spark, lines):
    return discount_causal_uplift(
        make_fact_df(spark, lines),
        *(table(spark, n, []) for n in (CUSTOMERS, PRODUCTS, PROGRAMS)),
    )


def test_uplift_recovers_true_effect_under_confounding(spark):
    """December has both higher sales and more frequent discounts. The true effect of a 10% discount is one unit."""
    rng = random.Random(8)
    lines, true_uplifts = [], []
    for _ in range(6000):
        is_december = rng.random() < 0.5
        baseline_units = rng.randint(1, 3) + 6 * is_december
        is_discounted = rng.random() < (0.8 if is_december else 0.2)
        units = baseline_units + is_discounted
        amounts = {
            "order_amount": 20 * units,
            "discount_amount": 2 * units * is_discounted,
        }
        lines.append(
            {
                "date_key": 20231204 if is_december else 20230605,
                "quantity": units,
                **amounts,
            }
        )
        true_uplifts += [18 * units - 20 * baseline_units] * is_discounted

    estimate = run_uplift(spark, lines).first()

    assert estimate.extra_units_per_line == pytest.approx(1, abs=0.1)
    assert estimate.standard_error < 1
    assert estimate.uplift_per_line == pytest.approx(
        np.mean(true_uplifts), abs=3 * estimate.standard_error
    )
    assert estimate.naive_uplift_per_line > 10 * np.mean(true_uplifts)


def test_uplift_is_null_without_control_group(spark):
    estimate = run_uplift(spark, [{"order_amount": 10, "discount_amount": 1}]).first()
    assert (
        estimate.discounted_lines,
        estimate.comparison_lines,
        estimate.revenue_uplift,
    ) == (1, 0, None)


def test_uplift_handles_edge_case_data(spark, awkward_data):
    estimates = queries.discount_causal_uplift(spark, awkward_data).toPandas()
    has_both_groups = (estimates.discounted_lines > 0) & (
        estimates.comparison_lines > 0
    )
    assert (
        has_both_groups.any()
        and (np.isfinite(estimates.revenue_uplift) == has_both_groups).all()
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_segments_converge_with_inertia_no_worse_than_revenue_quintiles(
    spark, request, data
):
    customers = queries.customer_segments(
        spark, request.getfixturevalue(data)
    ).toPandas()
    customers = customers.sort_values(["revenue", "customer_id"])
    points = np.log1p(
        customers[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = customers.segment.to_numpy() - 1
    assert set(labels) == set(range(5))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert squared_distances[np.arange(len(points)), labels].sum() <= baseline_inertia


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [([], 0), ([5, 5], 1), ([5, 5, 9], 2), ([1] * 500 + [2, 3, 4, 1e9], 5)],
)
def test_segment_count_matches_distinct_point_count(spark, amounts, segments):
    sales = make_fact_df(
        spark,
        [
            {"customer_id": f"C{n}", "total_amount": amount}
            for n, amount in enumerate(amounts)
        ],
    )
    assert set(values(customer_segments(sales), "segment")) == set(
        range(1, segments + 1)
    )


def test_repeat_purchase_meets_baselines_without_data_leakage(spark, sample_data):
    scored = queries.repeat_purchase_model(spark, sample_data).toPandas()
    labels = scored.came_back

    def roc_auc(scores) -> float:
        return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert roc_auc(scored.probability) >= roc_auc(-scored.recency_days) - 0.03
    assert ((scored.probability - labels) ** 2).mean() < labels.var(ddof=0)

    sales = read_table(spark, sample_data, FACT)
    cutoff = holdout_cutoff(sales)
    train_only = repeat_purchase_model(
        filter_sales_up_to(sales, cutoff), cutoff
    ).select("customer_id", "probability")
    assert dict(train_only.collect()) == pytest.approx(
        scored.set_index("customer_id").probability.to_dict(), abs=1e-4
    )


def test_repeat_purchase_beats_constant_baseline_on_under_two_years_of_sales(
    spark, sample_data
):
    sales = read_table(spark, str(Path(sample_data).with_name("sf0.1")), FACT)
    start_date = holdout_cutoff(sales) - timedelta(days=350)
    scored = repeat_purchase_model(
        sales.where(date_key_to_date() >= start_date)
    ).toPandas()
    assert ((scored.probability - scored.came_back) ** 2).mean() < scored.came_back.var(
        ddof=0
    )


def test_repeat_purchase_handles_sparse_history(spark):
    visits = [("C1", 20230101), ("C1", 20240301), ("C2", 20230302), ("C3", 20230303)]
    scored = repeat_purchase_model(
        make_fact_df(
            spark, [{"customer_id": key, "date_key": day} for key, day in visits]
        )
    )
    assert set(to_multiset(scored.drop("probability"))) == {
        ("C1", 60, True),
        ("C2", 0, False),
    }
    assert all(0 < probability < 1 for probability in values(scored, "probability"))


def count_holdout_hits(spark, data_dir: str) -> tuple[int, int]:
    """Validate the recommendation lists and return holdout hit counts for the model and the best-seller baseline."""
    lines = (
        read_table(spark, data_dir, FACT)
        .select("customer_id", "product_id", date_key_to_date())
        .collect()
    )
    cutoff = max(day for *_, day in lines) - timedelta(days=365)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product, day in lines:
        (train_purchases if day <= cutoff else holdout_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for row in (
        queries.product_recommendations(spark, data_dir).orderBy("position").collect()
    ):
        recommended[row.customer_id].append(row)

    hits = baseline_hits = 0
    assert recommended.keys() <= train_purchases.keys()
    for customer, products in train_purchases.items():
        candidates = [product for product in best_sellers if product not in products]
        rows = recommended[customer]
        assert [row.position for row in rows] == list(range(1, len(candidates[:5]) + 1))
        assert len({row.product_id for row in rows} & set(candidates)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += any(row.product_id in holdout_purchases[customer] for row in rows)
        baseline_hits += bool(holdout_purchases[customer] & set(candidates[:5]))
    return hits, baseline_hits


def test_recommendations_beat_best_sellers_on_holdout_year(spark, sample_data):
    hits, baseline_hits = count_holdout_hits(spark, sample_data)
    assert hits > baseline_hits


@pytest.mark.usefixtures("without_broadcasts")
def test_recommendations_are_complete_for_customers_who_bought_most_products(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_AT_ONCE", 3)
    count_holdout_hits(spark, awkward_data)


def test_recommendations_do_not_truncate_long_histories_or_large_orders(spark):
    orders = {
        ("big", "O0"): ["tea", "pot", *(f"P{n}" for n in range(1_500))],
        ("small", "O1"): ["tea", "pot"],
    }
    orders |= {
        ("asks", "O2"): ["tea"],
        **{(f"C{n}", f"B{n}"): ["bread"] for n in range(3)},
    }
    orders |= {(f"D{n}", f"S{n}"): [f"Q{n}"] for n in range(40)}
    lines = [
        {"customer_id": c, "order_id": o, "product_id": p}
        for (c, o), basket in orders.items()
        for p in basket
    ]
    top_products = recommendations.recommend_products(
        make_fact_df(spark, lines), n=2
    ).where("customer_id = 'asks'")
    # Two of the three orders with tea also contain a pot; there are 46 orders and 46 customers in total.
    expected = [
        ("pot", pytest.approx((2 - 3 * 2 / 46) / 13 + 2 / 46)),
        ("bread", pytest.approx(3 / 46)),
    ]
    assert (
        top_products.orderBy("position").select("product_id", "score").collect()
        == expected
    )


def test_partition_count_scales_with_candidates_without_changing_results(
    spark, monkeypatch, capsys
):
    orders = {n: ["tea", "pot"] if n < 20 else [f"P{n}"] for n in range(40)}
    orders |= {40: ["tea", *(f"Q{n}" for n in range(39))]}
    lines = [
        {"customer_id": f"C{n}", "order_id": f"O{n}", "product_id": p}
        for n in orders
        for p in orders[n]
    ]
    expected = to_multiset(
        recommendations.recommend_products(make_fact_df(spark, lines))
    )
    monkeypatch.setattr(recommendations, "_OFFERS_PER_TASK", 20)
    repartitioned = recommendations.recommend_products(make_fact_df(spark, lines))
    repartitioned.explain()
    # The 446 rows come from 41 related products, 100 purchases and 100 + 5 * 41 best-sellers.
    num_partitions = max(446 // 20 + 1, spark.sparkContext.defaultParallelism)
    assert re.search(
        rf"hashpartitioning\(customer_id#\d+, _salt#\d+, {num_partitions}\)",
        capsys.readouterr().out,
    )
    assert to_multiset(repartitioned) == expected
