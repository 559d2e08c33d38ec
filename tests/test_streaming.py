"""Streaming jobs must match batch results regardless of arrival order and recover from a stop at any point."""

import random
from functools import partial
from pathlib import Path

import pytest

from orderlens.catalog import all_queries, get_equivalent_sql
from orderlens.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES
from orderlens.session import session_settings
from orderlens.sources.parquet import SchemaError
from orderlens.sources.releases import publish
from orderlens.streaming.jobs import STREAM_JOBS
from orderlens.streaming.runner import FeedStream
from tests.compare import assert_same_table, duckdb_result
from tests.shops import (
    edge_case_shop,
    feed_time,
    feed_record,
    worked_example,
    write_rows,
)


class StreamJobHarness:
    """Run a streaming job against feed directories that a test populates incrementally."""

    def __init__(self, spark, folder, name, stored=None, **options):
        self.name, self.data_dir = name, f"{folder}/data"
        self.new_stream = partial(
            FeedStream, spark, self.data_dir, f"{folder}/output", **options
        )
        self.stream = self.new_stream()
        self.deliveries = 0
        for table in TABLES:
            write_rows(
                f"{self.data_dir}/{table.stored_name}.parquet",
                table.types,
                (stored or {}).get(table.name, []),
            )

    def deliver(self, table, records):
        self.deliveries += 1
        staging_path = Path(self.data_dir, f"{table.feed_name}.parquet", "_arriving")
        write_rows(staging_path, table.feed_types, records)
        staging_path.rename(staging_path.with_name(f"{self.deliveries}.parquet"))

    def start(self):
        self.stream = self.new_stream()
        STREAM_JOBS[self.name].start(self.stream)

    def result(self):
        return STREAM_JOBS[self.name].read(self.stream)

    def catch_up(self):
        self.start()
        return sorted(
            tuple(row.values()) for row in self.result().toArrow().to_pylist()
        )

    def assert_equals_batch_answer(self):
        batch_sql = get_equivalent_sql(all_queries()[f"stream_{self.name}"])
        assert_same_table(self.result(), duckdb_result(self.data_dir, batch_sql))


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def count_input_rows(spark, queries):
    """Return the total input row count across all Spark jobs started by the streaming queries."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = [
        tracker.getJobInfo(job_id)
        for query in queries
        for job_id in tracker.getJobIdsForGroup(query.runId)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "name", ["order_ingest", "customer_activity", "orders_missing_lines"]
)
def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path, name):
    data = edge_case_shop(seed=3)
    job = StreamJobHarness(spark, tmp_path, name, data)
    for batch_id in range(2):
        for table in (ORDERS, ORDER_ITEMS):
            job.deliver(table, data[table.feed_name][batch_id::2])
        job.start()
        for commit_file in list(
            tmp_path.glob(f"output/_checkpoints/*/commits/*{batch_id}*")
        ):
            commit_file.unlink()
    job.assert_equals_batch_answer()


@pytest.mark.parametrize(
    "name", ["status_breakdown", "customer_activity", "orders_missing_lines"]
)
def test_upsert_batch_cost_is_independent_of_table_size(spark, tmp_path, name):
    def measure_batch_cost(num_orders):
        initial_data = {
            "orders": [(i, i, "2024-01-01", "completed") for i in range(num_orders)]
        }
        job = StreamJobHarness(spark, tmp_path / str(num_orders), name, initial_data)
        for table in (ORDERS, ORDER_ITEMS):
            job.deliver(table, [])
        job.start()
        job.deliver(
            ORDERS,
            [feed_record(i, 0, i, i, "2026-01-31", "returned") for i in (0, 10**9)],
        )
        job.start()
        batches = [
            batch for query in job.stream.queries for batch in query.recentProgress
        ]
        updated_state_rows = sum(
            operator.numRowsUpdated
            for batch in batches
            for operator in batch.stateOperators
        )
        return count_input_rows(spark, job.stream.queries), updated_state_rows

    assert (0, 0) < measure_batch_cost(20_000) == measure_batch_cost(100) < (20, 0)


def test_initial_state_is_published_before_first_feed_file(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, "status_breakdown", worked_example())
    Path(job.data_dir, "order_feed.parquet").mkdir()
    assert job.catch_up() == [
        ("cancelled", 1, 7.69),
        ("completed", 11, 84.62),
        ("returned", 1, 7.69),
    ]


def test_late_order_merges_bursts_and_earlier_version_splits_them(spark, tmp_path):
    def make_order(record_id, minutes, order_id, customer_id=1):
        return feed_record(
            record_id, minutes, order_id, customer_id, "2026-01-31", "completed"
        )

    job = StreamJobHarness(spark, tmp_path, "order_bursts")
    job.deliver(
        ORDERS,
        [
            make_order(1, 0, 1),
            make_order(2, 10, 2),
            make_order(3, 40, 3),
            make_order(4, 40, 4),
        ],
    )
    separate_bursts = [
        (1, feed_time(0), feed_time(10), 2),
        (1, feed_time(40), feed_time(40), 2),
    ]
    assert job.catch_up() == separate_bursts
    job.deliver(ORDERS, [make_order(5, 25, 5)])
    assert job.catch_up() == [(1, feed_time(0), feed_time(40), 5)]
    job.deliver(ORDERS, [make_order(6, 24, 5, customer_id=2)])
    assert job.catch_up() == separate_bursts


def test_orders_in_adjacent_time_buckets_share_state_rows(spark, tmp_path):
    job = StreamJobHarness(
        spark, tmp_path, "order_bursts", {"orders": [(0, 0, "2024-01-01", "completed")]}
    )
    job.deliver(
        ORDERS,
        [
            feed_record(i, 20 * i, i, i // 3, "2026-01-31", "completed")
            for i in range(-300, 300)
        ],
    )
    job.start()
    job.assert_equals_batch_answer()
    assert (
        0
        < max(
            query.lastProgress.stateOperators[0].numRowsTotal
            for query in job.stream.queries
        )
        < 20
    )


def test_cohort_state_stays_small_with_long_customer_names(spark, tmp_path):
    rng = random.Random(1)
    # Customer names are synthetic random strings.
    initial_data = {
        "customers": [
            (i, rng.randbytes(200).hex(), "Alton", "North", "2024-01-05")
            for i in range(5000)
        ],
        "orders": [(i, i, "2024-02-01", "completed") for i in range(1000)],
    }
    job = StreamJobHarness(spark, tmp_path, "cohort_retention", initial_data)
    job.deliver(CUSTOMERS, [feed_record(1, 0, 7, None, "Alton", "North", "2024-02-01")])
    job.deliver(ORDERS, [])
    assert job.catch_up() == [("2024-01", "2024-02", 1000, 5000, 20.0)]
    assert (
        sum(
            file.stat().st_size
            for file in tmp_path.glob("output/**/*")
            if file.is_file()
        )
        < 100 * 5000
    )


def test_trending_state_is_compact_and_supports_top_product_retraction(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, "trending_products")
    line_items = [feed_record(i, 10, i, 1, i, 1 + i % 3, "1.25") for i in range(20_000)]
    outliers = [
        feed_record(-1, 10, -1, 1, 7, 2**30, "9000000000.00"),
        feed_record(-2, 10, -2, 1, 8, 50, "-1234567890.12"),
    ]
    job.deliver(ORDER_ITEMS, line_items + outliers)
    job.start()
    job.assert_equals_batch_answer()
    state_files = tmp_path.glob("output/_checkpoints/shard_leaders/state/**/1.*")
    assert 0 < sum(file.stat().st_size for file in state_files) < 4 * 7 * 20_000
    job.deliver(ORDER_ITEMS, [feed_record(-3, 5, -1, 1, 9, -4, "1.00")])
    job.start()
    job.assert_equals_batch_answer()


def test_running_job_unflags_order_when_late_line_item_is_within_window(
    spark, tmp_path
):
    job = StreamJobHarness(
        spark, tmp_path, "orders_missing_lines", every="100 milliseconds"
    )
    job.deliver(
        ORDERS, [feed_record(i, 0, i, 1, "2026-01-31", "cancelled") for i in (1, 2)]
    )
    job.deliver(ORDER_ITEMS, [])
    job.start()
    try:
        job.stream.catch_up()
        assert {row.order_id for row in job.result().collect()} == {1, 2}
        line_items = [
            feed_record(1, 60, 1, 1, 9, 1, "1.00"),
            feed_record(2, 61, 2, 2, 9, 1, "1.00"),
        ]
        job.deliver(ORDER_ITEMS, line_items)
        job.stream.catch_up()
        assert {row.order_id for row in job.result().collect()} == {2}
    finally:
        job.stream.stop()


def test_start_raises_on_missing_feed(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_feed"):
        StreamJobHarness(spark, tmp_path, "order_ingest").start()


def test_start_raises_on_missing_feed_column(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, "order_ingest")
    write_rows(
        f"{job.data_dir}/order_feed.parquet/1.parquet", {"record_id": "bigint"}, [(1,)]
    )
    with pytest.raises(SchemaError, match="order_id"):
        job.start()


def test_job_starts_with_empty_feed_directory(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, "order_ingest")
    Path(job.data_dir, "order_feed.parquet").mkdir()
    job.start()
    job.deliver(ORDERS, [feed_record(1, 0, 7, 1, "", "completed")])
    assert job.catch_up() == [(1, 7, 1, None, "completed", "bad_date")]


def test_start_raises_on_existing_output_without_checkpoint(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, "order_ingest")
    job.deliver(ORDERS, [])
    with publish(spark, job.stream.output_dir) as draft:
        draft.notes.update(job="order ingest")
    with pytest.raises(FileExistsError, match="no checkpoint"):
        job.start()


def test_start_raises_on_output_owned_by_another_job(spark, tmp_path):
    job = StreamJobHarness(spark, tmp_path, "status_breakdown")
    job.deliver(ORDERS, [])
    job.catch_up()
    with pytest.raises(FileExistsError, match="customer activity"):
        StreamJobHarness(spark, tmp_path, "customer_activity").start()
