"""Test that approximate queries stay within their documented error bounds."""

from math import ceil

import pytest

from orderlens.customers.queries import approx_rfm_scores
from orderlens.revenue.queries import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)
from tests.compare import duckdb_rows, rows

COMPLETED_SALES_SQL = "(FROM shop_order_items JOIN shop_orders USING (order_id) WHERE status = 'completed')"


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def quantile(values, probability):
    return sorted(values)[ceil(probability * len(values)) - 1]


def test_approx_distinct_buyers_within_tolerance(spark, data):
    exact_sql = f"""
        SELECT strftime(order_date, '%Y-%m') AS month, category, count(DISTINCT customer_id)
        FROM {COMPLETED_SALES_SQL} JOIN shop_products USING (product_id) GROUP BY CUBE (month, category)
    """
    estimates = {row[:2]: row[2] for row in rows(approx_distinct_buyers(spark, data))}
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in duckdb_rows(data, exact_sql)}, rel=0.05, abs=2
    )


def test_approx_order_value_quantiles_within_rank_error(spark, data):
    order_values_sql = f"""
        SELECT state, list(amount) FROM (
            SELECT state, sum(quantity * unit_price)::DOUBLE AS amount
            FROM {COMPLETED_SALES_SQL} JOIN shop_customers USING (customer_id) GROUP BY state, order_id
        ) GROUP BY state
    """
    amounts_by_state = dict(duckdb_rows(data, order_values_sql))
    result = rows(approx_order_value_quantiles(spark, data))
    assert {row[0]: row[1] for row in result} == {
        state: len(amounts) for state, amounts in amounts_by_state.items()
    }
    for state, _, *estimates in result:
        for q, estimate in zip([0.25, 0.5, 0.75, 0.99], estimates):
            assert (
                quantile(amounts_by_state[state], q - 0.005)
                <= estimate
                <= quantile(amounts_by_state[state], q + 0.005)
            )


def test_approx_rfm_score_boundaries_within_rank_error(spark, data):
    buyers = approx_rfm_scores(spark, data).toPandas()
    buckets_by_measure = {
        "recency_days": 4 - buyers.r_score,
        "frequency": buyers.f_score - 1,
        "monetary": buyers.m_score - 1,
    }
    for measure, buckets in buckets_by_measure.items():
        values = buyers[measure]
        assert buckets.groupby(values).nunique().max() == 1
        for i, q in enumerate([0.25, 0.5, 0.75]):
            assert (buckets[values <= quantile(values, q - 0.01)] <= i).all()
            assert (buckets[values > quantile(values, q + 0.01)] > i).all()
