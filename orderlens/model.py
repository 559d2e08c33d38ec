"""Table specs for the shop's four tables and their change feeds, and a container that passes them between jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

COMPLETED = "completed"
CANCELLED = "cancelled"
RETURNED = "returned"
STATUSES = (COMPLETED, CANCELLED, RETURNED)

PRICE_TYPE = "decimal(12,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, with the primary key first, and the parent tables that its foreign keys reference."""

    name: str
    feed_name: str
    types: dict[str, str]
    parents: tuple[TableSpec, ...] = ()

    @property
    def stored_name(self) -> str:
        return f"shop_{self.name}"

    @property
    def stamps_name(self) -> str:
        return f"{self.name}_stamps"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def date_columns(self) -> list[str]:
        return [
            column for column, data_type in self.types.items() if data_type == "date"
        ]

    @property
    def feed_types(self) -> dict[str, str]:
        """The change feed schema: a full row image, with dates as strings, plus CDC metadata columns."""
        payload = self.types | dict.fromkeys(self.date_columns, "string")
        return {
            "record_id": "bigint",
            **payload,
            "changed_at": "timestamp",
            "received_at": "timestamp",
        }


CUSTOMERS = TableSpec(
    "customers",
    "customer_feed",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "city": "string",
        "state": "string",
        "signup_date": "date",
    },
)
PRODUCTS = TableSpec(
    "products",
    "product_feed",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": PRICE_TYPE,
    },
)
ORDERS = TableSpec(
    "orders",
    "order_feed",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "status": "string",
    },
    parents=(CUSTOMERS,),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    "order_item_feed",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": PRICE_TYPE,
    },
    parents=(ORDERS, PRODUCTS),
)
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
OUTLET_TABLES = (ORDERS, ORDER_ITEMS)


def to_ddl_schema(column_types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )


class Tables:
    """A container with one DataFrame per table, for either the stored shop tables or their four change feeds.

    Each table is loaded lazily and memoised, so a job requires only the tables that it reads and sees
    a consistent set of files. For a table with merged change feeds, ``stamps`` returns the version metadata
    (``changed_at`` and ``record_id``) of each row that came from a feed.
    """

    def __init__(
        self,
        open_table: Callable[[TableSpec], DataFrame],
        stamps: Callable[[TableSpec], DataFrame | None] = lambda _: None,
    ):
        self._open_table = cache(open_table)
        self.stamps = cache(stamps)

    @classmethod
    def of(cls, **dfs: DataFrame) -> Tables:
        """Create an instance from DataFrames keyed by table name."""
        return cls(lambda table: dfs[table.name])

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, for example with orders filtered by date."""
        return Tables(
            lambda table: (
                overrides[table.name] if table.name in overrides else self[table]
            ),
            lambda table: None if table.name in overrides else self.stamps(table),
        )

    def __getitem__(self, table: TableSpec) -> DataFrame:
        return self._open_table(table)

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def order_items(self) -> DataFrame:
        return self[ORDER_ITEMS]
