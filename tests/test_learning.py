"""Test ML models against naive baselines on holdout data, and their observed values against SQL."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, connect, collect_rows
from tests.samples import Line, create_raw_transactions, create_input_df
from tillbook.functions.expressions import with_columns
from tillbook.learning import anomalies, buyers, clusters, demand, recommendations
from tillbook.marts.rfm import segment_buyers
from tillbook.model.cleaning import clean_lines
from tillbook.queries import learning
from tillbook.queries.inputs import ledger
from tillbook.queries.vocabulary import LINE_CTES, round_money_sql

AXES = ["recency_z", "frequency_z", "monetary_z"]
WITH_HOLDOUT = f"""{LINE_CTES}, known AS (
    SELECT *, day - (SELECT max(day) - 89 FROM fact) AS t FROM sales WHERE customer_id IS NOT NULL
)"""


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_cluster_inertia_does_not_exceed_rfm_segment_inertia(spark, medium_dir):
    result_pdf = learning.customer_clusters(spark, medium_dir).toPandas()
    features = result_pdf[AXES].to_numpy()
    assert np.allclose(features.mean(axis=0), 0) and np.allclose(
        features.std(axis=0), 1
    )
    centroids = result_pdf.groupby("cluster")[AXES].mean()
    assert list(centroids.index) == list(range(6))
    distances = np.linalg.norm(features[:, None] - centroids.to_numpy(), axis=2)
    assert np.allclose(
        result_pdf["distance"],
        distances[np.arange(len(result_pdf)), result_pdf["cluster"]],
    )
    assert (distances.argmin(axis=1) == result_pdf["cluster"]).mean() >= 0.95
    segment_residuals = (
        features - result_pdf.groupby("segment")[AXES].transform("mean").to_numpy()
    )
    assert (result_pdf["distance"] ** 2).sum() <= (segment_residuals**2).sum()


def test_propensity_ranks_as_well_as_recency_and_is_calibrated(spark, medium_dir):
    result_df = learning.repurchase_propensity(spark, medium_dir)
    reference_sql = f"""{WITH_HOLDOUT}
    SELECT customer_id, -max(t) FILTER (t < 0) AS recency_days, max(t) >= 0 AS repurchased
    FROM known GROUP BY 1 HAVING min(t) < 0"""
    assert_matches_sql(result_df.drop("probability"), reference_sql, medium_dir)
    result_pdf = result_df.toPandas()
    labels = result_pdf["repurchased"]
    probabilities = result_pdf["probability"]
    assert probabilities.between(0, 1).all()
    assert (
        roc_auc(labels, probabilities)
        >= roc_auc(labels, -result_pdf["recency_days"]) - 0.01
    )
    assert ((probabilities - labels) ** 2).mean() < 0.85 * labels.var(ddof=0)


def test_value_forecast_identifies_high_value_customers(spark, medium_dir):
    result_df = learning.customer_value_forecast(spark, medium_dir)
    reference_sql = f"""{WITH_HOLDOUT}
    SELECT customer_id, {round_money_sql("sum(if(t BETWEEN -90 AND -1, amount, 0))")} AS prior_revenue,
        {round_money_sql("sum(if(t >= 0, amount, 0))")} AS actual_revenue
    FROM known GROUP BY 1 HAVING min(t) < 0"""
    assert_matches_sql(result_df.drop("predicted_revenue"), reference_sql, medium_dir)
    result_pdf = result_df.toPandas()

    def sum_top_quintile_revenue(rank_column: str) -> float:
        return result_pdf.nlargest(len(result_pdf) // 5, rank_column)[
            "actual_revenue"
        ].sum()

    assert (result_pdf["predicted_revenue"] >= 0).all()
    assert (
        0.85
        < result_pdf["predicted_revenue"].sum() / result_pdf["actual_revenue"].sum()
        < 1.2
    )
    assert sum_top_quintile_revenue("predicted_revenue") >= sum_top_quintile_revenue(
        "prior_revenue"
    )


def test_demand_forecast_outperforms_last_week_and_zero_baselines(spark, medium_dir):
    result_df = learning.product_demand_forecast(spark, medium_dir)
    reference_sql = f"""{LINE_CTES}, shifted AS (
        SELECT *, origin + 7 * unnest([0, 1, 2, 3]) AS week_start
        FROM goods, (SELECT date_trunc('week', max(day))::DATE - 28 AS origin FROM sales)
    )
    SELECT product_id, week_start,
        sum(if(day - week_start BETWEEN 0 AND 6, quantity, 0))::BIGINT AS actual_units,
        sum(if(origin - day BETWEEN 1 AND 7, quantity, 0))::BIGINT AS last_week_units
    FROM shifted GROUP BY ALL HAVING bool_or(day < origin)"""
    assert_matches_sql(result_df.drop("forecast_units"), reference_sql, medium_dir)
    result_pdf = result_df.toPandas()
    forecasts = (result_pdf["forecast_units"], result_pdf["last_week_units"], 0)
    model_error, *baseline_errors = (
        (result_pdf["actual_units"] - units).abs().sum() for units in forecasts
    )
    assert model_error < 0.85 * min(baseline_errors)


def check_recommendations(spark, data_dir: str) -> tuple[int, int]:
    """Validate recommendations and count customers with a hit for the model and popularity baseline."""
    purchases_sql = f"""{WITH_HOLDOUT}
    SELECT customer_id, product_id, t < 0 FROM known WHERE is_merchandise"""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for customer, product, is_train in (
        connect(data_dir).execute(purchases_sql).fetchall()
    ):
        (train_purchases if is_train else holdout_purchases)[customer].add(product)
    for customer, *rec in sorted(
        collect_rows(learning.product_recommendations(spark, data_dir))
    ):
        recs_by_customer[customer].append(rec)
    popularity = Counter(
        product for products in train_purchases.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )

    assert recs_by_customer.keys() <= train_purchases.keys()
    model_hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        candidates, recs = [
            product for product in ranked_products if product not in products
        ], recs_by_customer[customer]
        positions, recommended, scores, bought_later = (
            [rec[i] for rec in recs] for i in range(4)
        )
        assert positions == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(recommended) & set(candidates)) == len(recommended)
        assert scores == sorted(scores, reverse=True)
        assert bought_later == [
            product in holdout_purchases[customer] for product in recommended
        ]
        model_hits += any(bought_later)
        baseline_hits += not holdout_purchases[customer].isdisjoint(candidates[:10])
    return model_hits, baseline_hits


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    model_hits, baseline_hits = check_recommendations(spark, medium_dir)
    assert model_hits > 1.1 * baseline_hits


def test_recommendations_are_complete_with_few_unpurchased_products(spark, awkward_dir):
    check_recommendations(spark, awkward_dir)


@pytest.mark.parametrize(
    ("predict", "outcome", "hidden_days"),
    [
        (buyers.repurchase_propensity, "repurchased", 90),
        (buyers.customer_value_forecast, "actual_revenue", 90),
        (demand.product_demand_forecast, "actual_units", 28),
        (recommendations.product_recommendations, "bought_later", 90),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_dir, predict, outcome, hidden_days
):
    lines_df = ledger(spark, small_dir)
    invoiced_df = lines_df.where("invoice_no IS NOT NULL")
    (last_day,) = invoiced_df.selectExpr("date(max(invoice_date))").first()
    is_holdout = f"datediff('{last_day}', invoice_date) < {hidden_days}"
    perturbed_df = with_columns(
        lines_df,
        quantity=f"if({is_holdout}, 50 * quantity, quantity)",
        customer_id=f"if({is_holdout}, customer_id + 1, customer_id)",
    )
    before_df, after_df = (predict(clean_lines(df)) for df in (lines_df, perturbed_df))
    assert_same_rows(
        collect_rows(after_df.drop(outcome)), collect_rows(before_df.drop(outcome))
    )
    assert set(collect_rows(after_df)) != set(collect_rows(before_df))


def test_models_handle_identical_customers_and_no_history(spark):
    lines = [Line(customer_id=customer) for customer in range(3)]
    raw_df = create_raw_transactions(
        spark, [*lines, Line(customer_id=None, invoice_date=datetime(2024, 5, 1))]
    )
    clusters_df = clusters.customer_clusters(segment_buyers(raw_df))
    assert {row[2:] for row in collect_rows(clusters_df)} == {(0,) * 5}
    assert [row[-1] for row in collect_rows(buyers.repurchase_propensity(raw_df))] == [
        0.5
    ] * 3
    # Without history, the forecast is the 0.5 repurchase probability times 10.00 spent per visit.
    assert [
        row[-1] for row in collect_rows(buyers.customer_value_forecast(raw_df))
    ] == [5.0] * 3


def test_models_predict_future_periods_when_backtest_is_disabled(spark):
    mondays = [datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(60)]
    weekly_sales = [
        Line(str(monday), quantity=9, invoice_date=monday) for monday in mondays
    ]
    raw_df = create_raw_transactions(
        spark,
        [*weekly_sales, Line("new", "10002", invoice_date=mondays[-1], customer_id=2)],
    )

    forecasts = sorted(demand.product_demand_forecast(raw_df, backtest=False).collect())
    assert forecasts[0].week_start == mondays[-1].date()
    assert [row.forecast_units for row in forecasts] == pytest.approx([9] * 4, rel=0.01)
    for predict in (buyers.repurchase_propensity, buyers.customer_value_forecast):
        assert sorted(
            row[0] for row in collect_rows(predict(raw_df, backtest=False))
        ) == [1, 2]
    recommendations_df = recommendations.product_recommendations(raw_df, backtest=False)
    assert sorted(row[:3] for row in collect_rows(recommendations_df)) == [
        (1, 1, "10002"),
        (2, 1, "10001"),
    ]


def test_injected_anomalies_rank_first_and_normal_wholesale_orders_are_not_flagged(
    spark,
):
    rng = np.random.default_rng(8)
    wholesaler_id = 0
    normal_lines = [
        Line(
            str(invoice_no),
            str(product),
            quantity=int(rng.integers(2, 9))
            * (60 if invoice_no % 20 == wholesaler_id else 1),
            unit_price=float(product * rng.choice([1, 1, 0.8])),
            customer_id=invoice_no % 20,
        )
        for invoice_no in range(400)
        for product in rng.choice(range(1, 15), 3)
    ]
    # Synthetic anomalies: a misplaced decimal point, a small shop's bulk order, an inflated refund.
    injected_lines = [
        Line("slipped", "3", quantity=4, unit_price=0.03, customer_id=5),
        Line("bulk", "1", quantity=300, unit_price=1.0, customer_id=6),
        Line("small", "2", quantity=2, unit_price=2.0, customer_id=77),
        *[Line("Crefund", "9", quantity=-5, unit_price=9.0, customer_id=77)] * 9,
    ]
    ranked = anomalies.unusual_invoices(
        clean_lines(create_input_df(spark, normal_lines + injected_lines))
    ).collect()
    assert sorted(row.position for row in ranked) == list(range(1, 405))
    flagged = {
        (row.invoice_id, row.reason, row.product_id)
        for row in ranked
        if row.needs_review
    }
    assert flagged == {
        ("slipped", "price", "3"),
        ("bulk", "quantity", "1"),
        ("Crefund", "refund", None),
    }
    assert all(row.needs_review == (row.position <= 3) for row in ranked)
