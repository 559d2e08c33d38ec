"""Small test datasets. All names, places and corrupted values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlens import read_shop
from orderlens.model import STATUSES, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
FEED_START = datetime(2026, 1, 31, 20, tzinfo=timezone.utc)


def write_rows(path, schema, rows):
    """Write tuples to a Parquet file. Dates and prices may be passed as strings."""
    columns = [
        pa.array([row[i] for row in rows]).cast(ARROW_TYPES[dtype])
        for i, dtype in enumerate(schema.values())
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, names=list(schema)), path)


def write_data(folder, **rows):
    """Write all eight tables from rows keyed by table or feed name. Omitted tables are written empty."""
    for table in TABLES:
        write_rows(
            f"{folder}/{table.stored_name}.parquet",
            table.types,
            rows.get(table.name, []),
        )
        write_rows(
            f"{folder}/{table.feed_name}.parquet",
            table.feed_types,
            rows.get(table.feed_name, []),
        )
    return str(folder)


def make_shop(spark, folder, **rows):
    return read_shop(spark, write_data(folder, **rows))


def feed_time(minutes):
    return FEED_START + timedelta(minutes=minutes)


def feed_record(record_id, minutes, *values):
    """Build a change feed row whose event time and ingestion time are both `minutes` after FEED_START."""
    return (record_id, *values, feed_time(minutes), feed_time(minutes))


def worked_example():
    """Return a dataset small enough to verify every report by hand.

    It includes duplicate names, a tie, a gap between months and an order with no line items.
    """
    return {
        "customers": [
            (1, "Ana", "Alton", "North", "2024-01-05"),
            (2, "Ben", "Alton", "North", "2024-01-10"),
            (3, "Cy", "Brook", "North", "2024-01-20"),
            (4, "Dee", "Brook", "North", "2024-02-01"),
            (5, "Eli", "Alton", "North", "2024-02-15"),
            (6, "Ana", "Cove", "South", "2024-02-20"),
            (7, "Gus", "Cove", "South", "2024-01-25"),
            (8, "Hal", "Cove", "South", "2024-03-03"),
            (9, "Ivy", "Dale", "South", "2024-01-02"),
            (10, "Jo", "Dale", "South", "2024-04-01"),
        ],
        "products": [
            (1, "Lamp", "Home", "100.00"),
            (2, "Mug", "Home", "25.00"),
            (3, "Pen", "Office", "10.00"),
            (4, "Pen", "Office", "50.00"),
            (5, "Mat", "Sport", "40.00"),
        ],
        "orders": [
            (101, 1, "2024-01-06", "completed"),
            (102, 1, "2024-05-20", "completed"),
            (103, 2, "2024-01-12", "completed"),
            (104, 3, "2024-02-10", "completed"),
            (105, 4, "2024-04-15", "completed"),
            (106, 5, "2024-02-14", "completed"),
            (107, 5, "2024-05-25", "completed"),
            (108, 6, "2024-01-30", "completed"),
            (109, 7, "2024-06-30", "cancelled"),
            (110, 9, "2024-01-03", "completed"),
            (111, 9, "2024-01-15", "completed"),
            (112, 10, "2024-04-20", "completed"),
            (113, 2, "2024-03-08", "returned"),
        ],
        "order_items": [
            (1, 101, 1, 2, "100.00"),
            (2, 101, 2, 2, "25.00"),
            (3, 102, 1, 1, "90.00"),
            (4, 103, 1, 2, "100.00"),
            (5, 104, 2, 4, "25.00"),
            (6, 105, 4, 2, "50.00"),
            (7, 106, 3, 3, "9.95"),
            (8, 108, 2, 1, "22.50"),
            (9, 109, 5, 1, "40.00"),
            (10, 110, 3, 1, "10.00"),
            (11, 111, 1, 1, "85.50"),
            (12, 112, 3, 2, "10.00"),
            (13, 113, 1, 1, "100.00"),
        ],
    }


EDGE_CASE_STRINGS = [
    "North",
    "north",
    "North ",
    "",
    "NULL",
    'a,"b"\\',
    "two\r\nlines",
    "Zéro",
    "Ｚ",
    "\U0001f6d2",
]
INVALID_DATES = [
    "2026-02-30",
    "2026-1-5",
    "2026-01-05\n",
    " 2026-01-05",
    "0000-01-01",
    "2026-01-05 10:00",
    "05/01/26",
    "",
]
INVALID_STATUSES = ["pending", "Completed", "returned ", ""]


def edge_case_shop(seed):
    """Generate random low-cardinality rows so that ties, orphan records, hot keys and boundary values are common."""
    rng = random.Random(seed)
    dates = [date(2023, 11, 30) + timedelta(days=rng.randrange(500)) for _ in range(14)]
    customer_ids = [-7, 0, *range(1, 30), 2**40]
    product_ids = [-1, *range(1, 12), 2**35]
    order_ids = [-3, *range(1, 160), 2**50]
    line_ids = list(range(-5, 520))

    def skewed_choice(values):
        return values[2] if rng.random() < 0.3 else rng.choice(values)

    def random_text():
        return rng.choice(EDGE_CASE_STRINGS)

    def random_price():
        return Decimal(
            rng.choice(
                ["-2.50", "0.00", "0.01", "2.50", "2.50", "5.00", "5.00", "19.99"]
            )
        )

    def random_status():
        return rng.choices(STATUSES, [6, 1, 1])[0]

    row_factories = {
        "customers": (
            customer_ids,
            lambda: [
                random_text(),
                random_text(),
                rng.choice(EDGE_CASE_STRINGS[:4]),
                rng.choice(dates),
            ],
        ),
        "products": (
            product_ids,
            lambda: [random_text(), random_text(), random_price()],
        ),
        "orders": (
            order_ids,
            lambda: [
                skewed_choice(customer_ids),
                skewed_choice(dates),
                random_status(),
            ],
        ),
        "order_items": (
            line_ids,
            lambda: [
                skewed_choice(order_ids),
                skewed_choice(product_ids),
                skewed_choice([-1, 0, 1, 2, 3]),
                random_price(),
            ],
        ),
    }
    rows = {}
    for table in TABLES:
        ids, make_values = row_factories[table.name]
        snapshot = {key: make_values() for key in ids if rng.random() < 0.75}
        rows[table.name] = [(key, *row) for key, row in snapshot.items()]
        rows[table.feed_name] = _edge_case_feed(
            rng,
            table,
            [skewed_choice(ids) for _ in range(2 * len(ids))],
            snapshot,
            make_values,
        )
    return rows


def _edge_case_feed(rng, table, keys, snapshot, make_values):
    feed = []
    for record_id, key in enumerate(keys):
        row = dict(
            zip(
                table.columns,
                [
                    key,
                    *(
                        snapshot[key]
                        if key in snapshot and rng.random() < 0.3
                        else make_values()
                    ),
                ],
            )
        )
        for column in table.date_columns:
            row[column] = (
                rng.choice(INVALID_DATES)
                if rng.random() < 0.1
                else row[column].isoformat()
            )
        if "status" in row and rng.random() < 0.1:
            row["status"] = rng.choice(INVALID_STATUSES)
        if rng.random() < 0.1:
            row[rng.choice(table.columns)] = None
        event_time = feed_time(15 * rng.randrange(24)) + timedelta(
            days=rng.choice([0, 0, 0, 3, 9]), microseconds=rng.choice([0, 0, 0, 1])
        )
        feed.append(
            (
                record_id,
                *row.values(),
                event_time,
                event_time + timedelta(minutes=rng.choice([0, 15, 60, 75])),
            )
        )
    feed += rng.choices(feed, k=len(feed) // 5) + [feed[0]] * (len(feed) // 2)
    rng.shuffle(feed)
    return feed


def patterned_shop(seed):
    """Generate two years of orders with patterns a model can learn, plus a few edge-case rows.

    Each customer orders from one product group at their own rate until they churn, and buys larger quantities at
    weekends. One category has a much higher return rate than the others.
    """
    rng = random.Random(seed)
    start_date = date(2024, 1, 1)
    customers, orders, order_items = [], [], []
    for customer_id in range(400):
        day = rng.randrange(700)
        product_group = rng.randrange(6)
        mean_gap_days = rng.choice([20, 40, 80])
        last_active_day = min(day + rng.expovariate(1 / 200), 730)
        customers.append(
            (
                customer_id,
                "Ana",
                "Alton",
                rng.choice(EDGE_CASE_STRINGS),
                start_date + timedelta(days=day),
            )
        )
        while day <= last_active_day:
            order_date = start_date + timedelta(days=day)
            quantity = 4 if order_date.weekday() >= 5 else 1
            for product_id in rng.sample(
                range(8 * product_group, 8 * product_group + 8), 2
            ):
                order_items.append(
                    (len(order_items), len(orders), product_id, quantity, "9.00")
                )
            is_returned = rng.random() < (0.5 if product_group == 0 else 0.03)
            orders.append(
                (
                    len(orders),
                    customer_id,
                    order_date,
                    "returned" if is_returned else "completed",
                )
            )
            day += round(rng.expovariate(1 / mean_gap_days))
    orders += [
        (-1, -1, start_date, "completed"),
        (-2, 0, start_date + timedelta(days=730), "completed"),
    ]
    order_items += [
        (-1, -1, 0, 1, "9.00"),
        (-2, 0, -1, -3, "0.00"),
        (-3, -9, 0, 1, "9.00"),
        (-4, 1, 0, -1, "900.00"),
    ]
    products = [
        (product_id, "Mug", EDGE_CASE_STRINGS[product_id // 16], "10.00")
        for product_id in range(48)
    ]
    return {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": order_items,
    }
