"""Streaming validation and exactly-once ingestion of order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.feeds.validation import quarantine_table_name, rejected_rows, valid_rows
from orderlens.model import ORDERS
from orderlens.operators.frames import union_by_name
from orderlens.streaming.runner import FeedStream

ACCEPTED_TABLE = "accepted_orders"
QUARANTINE_TABLE = quarantine_table_name(ORDERS)


def start_order_ingest(stream: FeedStream) -> None:
    """Append valid, typed records to the accepted table and quarantine the rest unchanged with a rejection reason.

    The state store retains every record ID, so duplicates are dropped no matter how late they arrive.
    """
    stream.claim("order ingest")
    for table_name, select_rows in (
        (ACCEPTED_TABLE, valid_rows),
        (QUARANTINE_TABLE, rejected_rows),
    ):
        stream.append(
            table_name,
            select_rows(ORDERS, stream.feed(ORDERS)).dropDuplicates(["record_id"]),
        )


def read_order_ingest(stream: FeedStream) -> DataFrame:
    """Return all records with an ``outcome`` of 'accepted' or the rejection reason. Rejected ones have a null date."""
    tables = stream.tables()
    accepted_df = tables.read(ACCEPTED_TABLE).withColumn("reason", F.lit("accepted"))
    records_df = union_by_name(
        [accepted_df, tables.read(QUARANTINE_TABLE).drop("order_date")]
    )
    return records_df.select(
        "record_id", *ORDERS.columns, F.col("reason").alias("outcome")
    )
