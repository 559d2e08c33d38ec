from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderlens import read_feeds, read_shop
from orderlens.model import CUSTOMERS, ORDER_ITEMS, ORDERS, TABLES
from orderlens.quality.queries import check_schemas
from orderlens.quality.schemas import check_table_schema
from orderlens.sources.csv import read_csv, write_csv
from orderlens.sources.parquet import SchemaError
from orderlens.sources.releases import (
    DraftRelease,
    current_release,
    publish,
    publish_table,
    list_superseded_folders,
)
from orderlens.sources.scratch import drop_materialized, materialize, get_checkpoint_dir
from tests.compare import rows, sorted_rows
from tests.shops import EDGE_CASE_STRINGS, make_shop, write_rows


def test_publish_replaces_written_tables_and_preserves_others(spark, tmp_path):
    with publish(spark, str(tmp_path)) as draft:
        for name in ("kept", "replaced"):
            draft.replace(name, spark.range(1))
    with publish(spark, str(tmp_path)) as draft:
        draft.replace("replaced", spark.range(5, 6))
    release = current_release(spark, str(tmp_path))
    rows_by_table = {name: sorted_rows(release.read(name)) for name in release.tables}
    assert rows_by_table == {"kept": [(0,)], "replaced": [(5,)]}
    assert list_superseded_folders(spark, str(tmp_path)) == []


def test_failed_publish_keeps_previous_release_and_leaves_no_partial_output(
    spark, tmp_path
):
    publish_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made-up outage"), publish(
        spark, str(tmp_path)
    ) as draft:
        draft.replace("numbers", spark.range(2))
        draft.replace(
            "broken", spark.range(1).filter(F.raise_error("made-up outage").isNull())
        )
    assert rows(current_release(spark, str(tmp_path)).read("numbers")) == [(0,)]

    stale_dirs = {str(path) for path in tmp_path.glob("0*")}
    assert publish_table(spark.range(3), str(tmp_path), "numbers").count() == 3
    assert (
        len(stale_dirs) == 1
        and set(list_superseded_folders(spark, str(tmp_path))) == stale_dirs
    )


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    stale_draft = DraftRelease(current_release(spark, str(tmp_path)))
    publish_table(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(FileExistsError):
        stale_draft.commit()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_drop_materialized_only_deletes_materialized_tables(spark, example):
    materialized_df = materialize(spark.range(3), "numbers")
    table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    assert table_dir.exists()
    drop_materialized(materialized_df)
    assert not table_dir.exists()
    with pytest.raises(KeyError):
        drop_materialized(example.orders)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_read_shop_reports_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_customers"):
        read_shop(spark, str(tmp_path), verify=TABLES)


def test_read_feeds_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    column_types = ORDERS.feed_types | {"order_id": "string"}
    del column_types["status"]
    write_rows(tmp_path / "order_feed.parquet", column_types, [])
    with pytest.raises(
        SchemaError, match="order_id must be bigint but is string; status .* is missing"
    ):
        read_feeds(spark, str(tmp_path), verify=[ORDERS])


def test_schema_check_counts_values_incompatible_with_declared_type(spark):
    source_df = spark.createDataFrame(
        [
            ("1", [1], 1, 2**40, 0.125),
            ("1.5", None, 1, 3, 0.5),
            ("", [2], None, None, None),
        ],
        "order_item_id string, order_id array<int>, Product_ID long, quantity long, unit_price double",
    )
    assert rows(check_table_schema(ORDER_ITEMS, source_df)) == [
        ("order_item_id", "other_type", 3, 2),
        ("order_id", "other_type", 2, 2),
        ("product_id", "missing", 0, 0),
        ("quantity", "other_type", 2, 1),
        ("unit_price", "other_type", 2, 1),
        ("Product_ID", "extra", 2, 0),
    ]


def test_schema_check_reports_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="shop_customers"):
        check_schemas(spark, str(tmp_path))


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    fragments = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "\uffff",
    ]
    texts = [prefix + suffix for prefix in fragments for suffix in fragments] + [
        "long " * 50_000
    ]
    customers = [
        (customer_id, text, text, text, "0987-06-05")
        for customer_id, text in enumerate(texts)
    ]
    source_df = make_shop(spark, tmp_path, customers=customers).customers
    write_csv(CUSTOMERS, source_df, f"{tmp_path}/csv")
    assert sorted_rows(read_csv(spark, CUSTOMERS, f"{tmp_path}/csv")) == sorted_rows(
        source_df
    )


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "order_id,customer_id,order_date,status\n1,2,01/02/2024,completed\n",
        "order_id,customer_id,order_date,status\n1,2,2024-02-01\n",
        "customer_id,order_id,order_date,status\n1,2,2024-02-01,completed\n",
    ],
)
def test_read_csv_raises_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "orders.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, ORDERS, str(tmp_path)).collect()
