"""Ad hoc SQL queries over the four tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.model import TABLES
from orderlens.sources.parquet import read_shop

ORDERS_BY_STATE_CATEGORY_AND_STATUS = """
WITH order_categories AS (
    SELECT order_id, category, sum(quantity) AS units, sum(quantity * order_items.unit_price) AS amount
    FROM order_items JOIN products USING (product_id)
    GROUP BY order_id, category
)
SELECT state, category, status, count(*) AS orders, sum(units) AS units,
       CAST(sum(amount) AS DOUBLE) AS amount, max(order_date) AS last_order_date
FROM order_categories JOIN orders USING (order_id) JOIN customers USING (customer_id)
GROUP BY state, category, status
"""


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Register ``customers``, ``products``, ``orders`` and ``order_items`` as temp views and run a Spark SQL query."""
    shop = read_shop(spark, data_dir)
    for table in TABLES:
        shop[table].createOrReplaceTempView(table.name)
    return spark.sql(query)
