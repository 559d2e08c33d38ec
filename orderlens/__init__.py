"""Order analytics for a web shop, as Spark jobs over customers, products, orders and order lines."""

from orderlens.model import Tables
from orderlens.session import build_session
from orderlens.sources.parquet import read_feeds, read_shop

__all__ = ["Tables", "build_session", "read_feeds", "read_shop"]
