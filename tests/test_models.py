"""Evaluate models against simple baselines on holdout orders, and check for data leakage."""

from datetime import date, timedelta
from math import inf

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import read_shop
from orderlens.models import clusters, forecast, loyalty, pricing, queries, returns
from orderlens.models.fitting import cutoff_date
from tests.compare import duckdb_rows, sorted_rows
from tests.shops import make_shop

LATEST_ORDER_DATE_SQL = "(SELECT max(order_date) FROM shop_orders)"


@pytest.fixture(params=["medium_data", "patterned_data"])
def data(request):
    return request.getfixturevalue(request.param)


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_repurchase_model_beats_constant_baseline_and_matches_recency_auc(spark, data):
    history_sql = f"""
        SELECT customer_id, max(order_date) FILTER (order_date <= {LATEST_ORDER_DATE_SQL} - 90) AS last_day,
               max(order_date) > {LATEST_ORDER_DATE_SQL} - 90
        FROM shop_orders JOIN shop_customers USING (customer_id) WHERE status = 'completed'
        GROUP BY 1 HAVING last_day IS NOT NULL ORDER BY 1
    """
    ids, last_order_dates, repurchased = map(list, zip(*duckdb_rows(data, history_sql)))
    buyers = (
        queries.repurchase_model(spark, data)
        .orderBy("customer_id")
        .toPandas()
        .assign(last_day=last_order_dates)
    )
    assert list(buyers.customer_id) == ids and list(buyers.repurchased) == repurchased
    assert ((buyers.probability - buyers.repurchased) ** 2).mean() < np.var(repurchased)
    recency_auc = roc_auc(buyers.last_day, buyers.repurchased)
    assert roc_auc(buyers.probability, buyers.repurchased) >= recency_auc - 0.01


def test_value_model_beats_past_spend_baseline_in_top_decile(spark, data):
    spend_sql = f"""
        SELECT customer_id, (sum(quantity * unit_price) FILTER (order_date <= {LATEST_ORDER_DATE_SQL} - 180))::DOUBLE AS past,
               sum(if(order_date > {LATEST_ORDER_DATE_SQL} - 180, quantity * unit_price, 0))::DOUBLE
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
        WHERE status = 'completed' GROUP BY 1 HAVING past IS NOT NULL ORDER BY 1
    """
    result_df = queries.customer_value_model(spark, data)
    assert sorted_rows(result_df.drop("predicted_spend")) == duckdb_rows(
        data, spend_sql
    )
    buyers = result_df.orderBy("customer_id").toPandas()
    assert 0.5 < buyers.predicted_spend.sum() / buyers.actual_spend.sum() < 2
    top_predicted, top_past = (
        buyers.nlargest(len(buyers) // 10, col)
        for col in ("predicted_spend", "past_spend")
    )
    assert top_predicted.actual_spend.sum() > top_past.actual_spend.sum()


@pytest.mark.parametrize(
    "first_day, last_day",
    [
        ("2025-07-10", "2025-12-31"),
        ("2025-06-01", "2025-12-31"),
        ("2023-01-01", "2024-09-30"),
        ("2023-01-01", "2024-12-31"),
        ("2023-01-01", "2025-06-30"),
        ("2023-01-01", "2025-12-31"),
    ],
    ids=["6 months", "7 months", "9 months", "12 months", "18 months", "24 months"],
)
def test_loyalty_models_meet_baselines_across_history_lengths(
    spark, data_root, first_day, last_day
):
    shop = read_shop(spark, str(data_root / "sf0.1"))
    shop = shop.replacing(
        orders=shop.orders.where(F.col("order_date").between(first_day, last_day))
    )
    history_df = shop.orders.where(
        (F.col("status") == "completed")
        & (F.col("order_date") <= cutoff_date(shop, 90))
    )
    last_order_df = history_df.groupBy("customer_id").agg(
        F.max("order_date").alias("last_day")
    )
    buyers = (
        loyalty.repurchase_model(shop).join(last_order_df, "customer_id").toPandas()
    )
    assert len(buyers) >= 3000 and (
        (buyers.probability - buyers.repurchased) ** 2
    ).mean() < np.var(buyers.repurchased)
    recency_auc = roc_auc(buyers.last_day, buyers.repurchased)
    assert roc_auc(buyers.probability, buyers.repurchased) >= recency_auc - 0.01

    # The value model holds out 180 days, so the shortest history has no buyers before the cutoff.
    if cutoff_date(shop, 180) > date.fromisoformat(first_day):
        buyers = loyalty.customer_value_model(shop).orderBy("customer_id").toPandas()
        assert (
            len(buyers) >= 3000
            and 0.5 < buyers.predicted_spend.sum() / buyers.actual_spend.sum() < 2
        )
        top_predicted, top_past = (
            buyers.nlargest(len(buyers) // 10, col)
            for col in ("predicted_spend", "past_spend")
        )
        assert top_predicted.actual_spend.sum() > top_past.actual_spend.sum()


def test_outlier_trimming_can_be_disabled(spark, small_data):
    shop = read_shop(spark, small_data)
    spend_df = loyalty.customer_value_model(
        shop, peak_factor=inf, bulk_factor=inf, max_influence=inf
    )
    forecast_df = forecast.category_demand_forecast(
        shop, spike_fence=inf, max_growth=inf
    )
    for predictions in (
        spend_df.toPandas().predicted_spend,
        forecast_df.toPandas().forecast_units,
    ):
        assert (
            np.isfinite(predictions).all()
            and predictions.min() >= 0
            and predictions.sum() > 0
        )


def test_return_risk_model_beats_base_rate(spark, data):
    delivered_sql = "SELECT order_id, status = 'returned' FROM shop_orders WHERE status <> 'cancelled'"
    result_df = queries.return_risk_model(spark, data)
    holdout_rows = duckdb_rows(
        data,
        f"{delivered_sql} AND order_date > {LATEST_ORDER_DATE_SQL} - 90 ORDER BY 1",
    )
    assert sorted_rows(result_df.drop("probability")) == holdout_rows
    base_rate = np.mean(
        [
            row[1]
            for row in duckdb_rows(
                data, f"{delivered_sql} AND order_date <= {LATEST_ORDER_DATE_SQL} - 90"
            )
        ]
    )
    orders = result_df.toPandas()
    assert log_loss(orders.probability, orders.was_returned) < log_loss(
        base_rate, orders.was_returned
    )


def purchases_around_cutoff(data_dir):
    sql = f"""
        SELECT customer_id, list(product_id) FILTER (order_date <= {LATEST_ORDER_DATE_SQL} - 90) AS owned, list(product_id)
        FROM shop_order_items JOIN shop_orders USING (order_id)
        SEMI JOIN shop_customers USING (customer_id) SEMI JOIN shop_products USING (product_id)
        WHERE status = 'completed' GROUP BY 1 HAVING owned IS NOT NULL
    """
    return {
        customer: (set(pre_cutoff), set(all_time))
        for customer, pre_cutoff, all_time in duckdb_rows(data_dir, sql)
    }


def test_forecast_beats_trailing_mean_baseline(spark, data):
    demand_sql = f"""
        SELECT category, order_date, order_date - ({LATEST_ORDER_DATE_SQL} - 28), sum(quantity)::BIGINT
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) GROUP BY ALL
    """
    history = duckdb_rows(data, demand_sql)
    result = queries.category_demand_forecast(spark, data).toPandas()
    assert result.groupby("category").size().to_dict() == {
        category: 28 for category, _, day, _ in history if day <= 0
    }
    actual = {
        (category, order_date): units for category, order_date, _, units in history
    }
    assert list(result.actual_units) == [
        actual.get(key, 0) for key in zip(result.category, result.forecast_date)
    ]
    recent = [
        (category, units) for category, _, day, units in history if -28 < day <= 0
    ]
    trailing_mean = [
        sum(units for category, units in recent if category == name) / 28
        for name in result.category
    ]
    assert (
        abs(result.forecast_units - result.actual_units).sum()
        < abs(trailing_mean - result.actual_units).sum()
    )


def test_forecast_captures_weekly_seasonality_and_ignores_spike(spark, tmp_path):
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(140)]
    shop = make_shop(
        spark,
        tmp_path,
        products=[(1, "Mug", "Home", "1.00")],
        orders=[(i, 1, day, "cancelled") for i, day in enumerate(days)],
        order_items=[
            (i, i, 1, 5000 if i == 100 else 10 + 5 * day.weekday(), "1.00")
            for i, day in enumerate(days)
        ],
    )
    result = forecast.category_demand_forecast(shop).toPandas()
    assert list(result.forecast_units) == pytest.approx(list(result.actual_units))


@pytest.mark.parametrize(
    "model, holdout_days, outcome",
    [
        (loyalty.repurchase_model, 90, "repurchased"),
        (loyalty.customer_value_model, 180, "actual_spend"),
        (forecast.category_demand_forecast, 28, "actual_units"),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, small_data, model, holdout_days, outcome
):
    shop = read_shop(spark, small_data)
    order_date = F.col("order_date")
    is_training_or_last_day = (order_date <= cutoff_date(shop, holdout_days)) | (
        order_date == cutoff_date(shop, 0)
    )
    filtered_shop = shop.replacing(
        orders=shop.orders.where(is_training_or_last_day).repartition(3)
    )
    assert sorted_rows(model(filtered_shop).drop(outcome)) == sorted_rows(
        model(shop).drop(outcome)
    )


def test_models_predict_beyond_last_order_date_without_holdout(spark, patterned_data):
    shop = read_shop(spark, patterned_data)
    forecasts = forecast.category_demand_forecast(shop, holdout_days=0).toPandas()
    assert (
        forecasts.forecast_date.min() == cutoff_date(shop, -1)
        and forecasts.forecast_units.sum() > 0
    )
    buyers = loyalty.repurchase_model(shop, holdout_days=0).toPandas()
    assert buyers.probability.max() > 0.5 and not buyers.repurchased.any()


def test_holdout_labels_do_not_leak_into_return_risk(spark, small_data):
    shop = read_shop(spark, small_data)
    is_holdout = F.col("order_date") > cutoff_date(shop, 90)
    flipped_df = shop.orders.where(is_holdout).replace(
        {"completed": "returned", "returned": "completed"}
    )
    flipped_shop = shop.replacing(
        orders=shop.orders.where(~is_holdout).union(flipped_df)
    )
    risks = [
        sorted_rows(returns.return_risk_model(data).drop("was_returned"))
        for data in (shop, flipped_shop)
    ]
    assert risks[0] == risks[1]


@pytest.mark.parametrize("scant", ["awkward_data", "example_data", "empty_data"])
def test_predictions_stay_in_range_with_sparse_history(spark, request, scant):
    data_dir = request.getfixturevalue(scant)
    for query in (queries.repurchase_model, queries.return_risk_model):
        assert all(0 < row.probability < 1 for row in query(spark, data_dir).collect())
    assert all(
        0 <= row.predicted_spend < 1e6
        for row in queries.customer_value_model(spark, data_dir).collect()
    )
    assert all(
        0 <= row.forecast_units < 1e3
        for row in queries.category_demand_forecast(spark, data_dir).collect()
    )


def scatter(points, labels):
    return sum(
        points[labels == label].var(0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def reference_kmeans(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    labels = None
    while True:
        nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        if np.array_equal(nearest, labels):
            return labels
        labels = nearest
        centroids = np.array(
            [points[nearest == label].mean(0) for label in set(nearest)]
        )


def test_cluster_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data):
    buyers = queries.rfm_clusters(spark, data).toPandas()
    points = np.column_stack(
        [
            buyers.recency_days,
            np.log(buyers.frequency),
            np.log1p(buyers.monetary.clip(lower=0)),
        ]
    )
    points = (points - points.mean(0)) / points.std(0)
    assert set(buyers.cluster_no) == {1, 2, 3, 4, 5}
    assert scatter(points, buyers.cluster_no) <= 1.2 * min(
        scatter(points, reference_kmeans(points, seed)) for seed in range(10)
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(
    spark, tmp_path, distinct_points
):
    quantities = [4**i for i in range(distinct_points) for _ in range(1 if i else 50)]
    shop = make_shop(
        spark,
        tmp_path,
        customers=[
            (i, "Ana", "Alton", "North", "2024-01-01") for i in range(len(quantities))
        ],
        orders=[(i, i, "2024-02-01", "completed") for i in range(len(quantities))],
        order_items=[
            (i, i, 1, quantity, "1.00") for i, quantity in enumerate(quantities)
        ],
    )
    assignments = {
        (buyer.monetary, buyer.cluster_no)
        for buyer in clusters.rfm_clusters(shop).collect()
    }
    assert len(assignments) == distinct_points
    assert {cluster for _, cluster in assignments} == set(
        range(1, min(distinct_points, 5) + 1)
    )


def test_discount_effect_is_recovered_despite_confounder(spark, tmp_path):
    """Northern customers get more discounts and repurchase more often. The true effect is 10 percentage points."""
    customers = []
    orders = [(-1, -1, "2024-12-31", "cancelled")]
    lines = []
    for i in range(8000):
        is_north = i < 4000
        is_discounted = 800 <= i < 4800
        customers.append(
            (i, "Ana", "Alton", "North" if is_north else "South", "2024-01-01")
        )
        orders.append((i, i, "2024-02-01", "completed"))
        lines.append((i, i, 1, 1, "85.00" if is_discounted else "100.00"))
        if i % 10 < (6 if is_north else 1) + is_discounted:
            orders.append((10_000 + i, i, "2024-03-01", "completed"))
    products = [(1, "Lamp", "Home", "100.00")]
    shop = make_shop(
        spark,
        tmp_path,
        customers=customers,
        products=products,
        orders=orders,
        order_items=lines,
    )
    [band] = pricing.discount_effect_on_repeat(shop).collect()
    assert band.discount_band == "10% to 20%" and band.matched == band.customers
    assert (band.raw_difference, band.effect) == (0.4, 0.1)
    assert 0.05 < band.effect_low < 0.1 < band.effect_high < 0.15


def test_welcome_discount_effect_matches_ground_truth(spark, data_root):
    bands = queries.welcome_discount_effect(spark, str(data_root / "sf0.1")).collect()
    assert [band.effect for band in bands] == pytest.approx(
        [0.03, 0.08, 0.14], abs=0.02
    )
    assert all(band.raw_difference < band.effect - 0.03 for band in bands)
