"""Delivery quality metrics for the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import seconds_between, to_utc_date
from orderlens.model import TABLES, TableSpec, Tables
from orderlens.operators.frames import union_by_name
from orderlens.operators.ordered import max_before, with_running_columns
from orderlens.sources.scratch import materialize


def feed_delivery_quality(feeds: Tables, late_after_seconds: int = 3600) -> DataFrame:
    """Count replayed, late and out-of-order records per feed and UTC arrival date, including invalid records.

    A record is out of order (``overtaken_records``) if a strictly newer version of its key arrived strictly before it.
    Records with the same arrival time are sorted oldest first, so checking the max preceding ``changed_at`` is enough.
    """

    def select_record_metadata(table: TableSpec) -> DataFrame:
        # A record with a null key gets its own group, so it is never counted as out of order.
        return feeds[table].select(
            F.lit(table.feed_name).alias("feed"),
            F.col(table.key).isNull().alias("keyless"),
            F.coalesce(table.key, "record_id").alias("key"),
            "received_at",
            "changed_at",
            "record_id",
        )

    metadata = union_by_name(map(select_record_metadata, TABLES))
    records = with_running_columns(
        materialize(
            metadata.groupBy(metadata.columns).agg(F.count("*").alias("copies")),
            "records",
        ),
        ["received_at", "changed_at", "record_id"],
        ["feed", "keyless", "key"],
        newest_before=max_before(F.col("changed_at")),
    )
    delay_seconds = seconds_between("changed_at", "received_at")
    return records.groupBy(
        "feed", to_utc_date("received_at").alias("received_date")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("records"),
        F.count_if(delay_seconds > late_after_seconds).alias("late_records"),
        F.count_if(F.col("newest_before") > F.col("changed_at")).alias(
            "overtaken_records"
        ),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
