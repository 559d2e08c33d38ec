"""Generators for synthetic customers, orders and order items.

Every random value is a function of the seed and the row's id, and new ids are running sums of child row counts, so
no step needs a global counter.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.draws import DEFAULT_SEED, RowRandomGenerator
from orderlens.functions.money import CENT
from orderlens.model import CUSTOMERS, ORDER_ITEMS, PRICE_TYPE
from orderlens.operators.ordered import with_running_columns, sum_before
from orderlens.operators.search import RangeBoundaries
from orderlens.sources.scratch import materialize
from orderlens.synthesis import profile
from orderlens.synthesis.calendar import sample_calendar
from orderlens.synthesis.numbering import with_dense_ids


def weighted_choice(
    df: DataFrame,
    key: str,
    output_column: str,
    weights: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``output_column`` with a weighted random label that depends only on the seed and the row's ``key``."""
    return df.withColumn(
        output_column, RowRandomGenerator(seed, key).weighted(output_column, weights)
    )


def synth_customers(
    locations_df: DataFrame,
    count: int,
    first_signup: date = profile.FIRST_DAY,
    last_signup: date = profile.LAST_SIGNUP_DAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate customers 1 to ``count`` with uniformly sampled names, signup dates and locations.

    Locations are sampled from the distinct city and state pairs in ``locations_df``.
    """
    distinct_locations_df = materialize(
        locations_df.select("city", "state").distinct(), "places"
    )
    location_count = distinct_locations_df.count()
    if count and not location_count:
        raise ValueError("sample customers need at least one city and state")
    rng = RowRandomGenerator(seed, "customer_id")
    name_parts = [
        rng.one_of("first name", profile.FIRST_NAMES),
        rng.one_of("last name", profile.LAST_NAMES),
    ]
    signup_offset = rng.integer("signup", 0, (last_signup - first_signup).days).cast(
        "int"
    )
    customers_df = locations_df.sparkSession.range(1, count + 1).toDF("customer_id")
    return (
        customers_df.withColumns(
            {
                "customer_name": F.concat_ws(" ", *name_parts),
                "signup_date": F.date_add(F.lit(first_signup), signup_offset),
                "place_no": rng.integer("place", 1, max(location_count, 1)),
            }
        )
        .join(
            with_dense_ids(distinct_locations_df, ["state", "city"], "place_no"),
            "place_no",
        )
        .select(CUSTOMERS.columns)
    )


def sample_orders(
    customers_df: DataFrame,
    calendar_df: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate orders for customers who signed up by the end of ``calendar_df``, numbered by customer and date.

    A customer's buyer class determines their order count. Dates are sampled with replacement from the signup date
    onward, by binary search over the calendar's cumulative weights, which hold one value per day.
    """
    calendar_df = (
        sample_calendar(customers_df.sparkSession)
        if calendar_df is None
        else calendar_df
    )
    calendar_stats = calendar_df.agg(
        F.min("calendar_date").alias("first"),
        F.count("*").alias("length"),
        F.max("cumulative_weight").alias("total_weight"),
    ).first()
    cumulative_weights = RangeBoundaries(calendar_df.select("cumulative_weight"))

    rng = RowRandomGenerator(seed, "customer_id")
    order_count = F.coalesce(
        *(
            F.when(
                F.col("buyer_class") == buyer_class, rng.integer("orders", *order_range)
            )
            for buyer_class, order_range in profile.BUYER_CLASS_ORDER_RANGES.items()
        )
    )
    buyers_df = (
        weighted_choice(
            customers_df,
            "customer_id",
            "buyer_class",
            profile.BUYER_CLASS_WEIGHTS,
            seed,
        )
        .select(
            "customer_id",
            F.datediff("signup_date", F.lit(calendar_stats.first)).alias("signup_day"),
            order_count.alias("order_count"),
        )
        .filter(F.col("signup_day") < calendar_stats.length)
    )

    def sample_weight_offset(order_no: Column) -> Column:
        weight_before_signup = F.zeroifnull(
            F.get(cumulative_weights.array(), F.col("signup_day") - 1).cumulative_weight
        )
        return RowRandomGenerator(seed, "customer_id", order_no).uniform(
            "order date", weight_before_signup, calendar_stats.total_weight
        )

    weight_offsets = F.sort_array(
        F.transform(F.sequence(F.lit(1), "order_count"), sample_weight_offset)
    )
    orders_df = with_running_columns(
        buyers_df, ["customer_id"], first_id=sum_before(F.col("order_count"), start=1)
    ).select(
        "customer_id",
        "first_id",
        F.posexplode(weight_offsets).alias("order_no", "point"),
    )
    return cumulative_weights.with_bucket(orders_df, "day", ["point"]).select(
        (F.col("first_id") + F.col("order_no")).alias("order_id"),
        "customer_id",
        F.date_add(
            F.lit(calendar_stats.first),
            F.least("day", F.lit(calendar_stats.length - 1)),
        ).alias("order_date"),
        RowRandomGenerator(seed, "customer_id", "order_no")
        .weighted("status", profile.STATUS_WEIGHTS)
        .alias("status"),
    )


def sample_order_items(
    orders_df: DataFrame, products_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate items for each order: distinct, uniformly sampled products with a quantity and a discounted price.

    Products are sampled by catalog position, so the cost per order does not grow with the catalog size.
    """
    catalog_size = products_df.count()
    line_count = F.least(
        RowRandomGenerator(seed, "order_id").integer(
            "lines", *profile.LINES_PER_ORDER_RANGE
        ),
        F.lit(catalog_size),
    )
    numbered_orders_df = with_running_columns(
        orders_df.select("order_id", line_count.alias("line_count")),
        ["order_id"],
        first_id=sum_before(F.col("line_count"), start=1),
    )
    rng = RowRandomGenerator(seed, "order_id", "line_no")
    price_cents = F.rint(
        F.col("unit_price") * 100 * rng.uniform("price", *profile.PRICE_FACTOR_RANGE)
    ).cast("long")
    return (
        _sample_catalog_positions(numbered_orders_df, catalog_size, seed)
        .join(
            with_dense_ids(
                products_df.select("product_id", "unit_price"),
                ["product_id"],
                "position",
            ),
            "position",
        )
        .withColumns(
            {
                "order_item_id": F.col("first_id") + F.col("line_no"),
                "quantity": rng.integer("quantity", *profile.QUANTITY_RANGE).cast(
                    "int"
                ),
                "unit_price": (price_cents * CENT).cast(PRICE_TYPE),
            }
        )
        .select(ORDER_ITEMS.columns)
    )


def _sample_catalog_positions(
    orders_df: DataFrame, catalog_size: int, seed: int
) -> DataFrame:
    """Return ``line_count`` rows per order, with positions sampled without replacement from 1 to ``catalog_size``.

    Uses Floyd's algorithm: every subset is equally likely, and collisions need no retries.
    """
    position_columns = [
        f"pick_{step}" for step in range(max(profile.LINES_PER_ORDER_RANGE))
    ]
    for step, name in enumerate(position_columns):
        upper_bound = catalog_size - F.col("line_count") + step + 1
        candidate = RowRandomGenerator(seed, "order_id").integer(name, 1, upper_bound)
        orders_df = orders_df.withColumn(
            name,
            F.when(
                candidate.isin(*map(F.col, position_columns[:step])), upper_bound
            ).otherwise(candidate),
        )
    return orders_df.select(
        "*", F.posexplode(F.array(*position_columns)).alias("line_no", "position")
    ).filter("line_no < line_count")


def default_places(spark: SparkSession) -> DataFrame:
    """Return fictional city and state pairs, for use when there is no template dataset."""
    locations = [
        (city, profile.STATES[index % len(profile.STATES)])
        for index, city in enumerate(profile.CITIES)
    ]
    return spark.createDataFrame(locations, "city string, state string")


def synth_products(
    spark: SparkSession, count: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate products 1 to ``count`` with random categories and list prices, for datasets without a catalog."""
    rng = RowRandomGenerator(seed, "product_id")
    category = rng.one_of("category", profile.CATEGORIES)
    return (
        spark.range(1, count + 1)
        .toDF("product_id")
        .select(
            "product_id",
            F.format_string("%s item %d", category, "product_id").alias("product_name"),
            category.alias("category"),
            rng.uniform("list price", *profile.LIST_PRICE_RANGE)
            .cast(PRICE_TYPE)
            .alias("unit_price"),
        )
    )
