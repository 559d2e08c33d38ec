import pytest

from orderlens import read_shop
from orderlens.cli import main
from orderlens.quality.constraints import ConstraintError
from orderlens.sources.releases import current_release
from tests.shops import worked_example, write_data


def test_end_to_end_from_sample_data_to_reports(spark, tmp_path, capsys):
    data_dir = f"{tmp_path}/data"
    reports_dir = f"{tmp_path}/reports"
    main(["sample", data_dir, "--customers", "50"])
    main(["reports", data_dir, reports_dir, "repeat_purchase_rate"])
    main(["query", data_dir, "status_breakdown", "--output", reports_dir])
    release = current_release(spark, reports_dir)
    assert release.read("repeat_purchase_rate").first().total_customers == 50
    order_count = sum(
        row.order_count for row in release.read("status_breakdown").collect()
    )
    assert order_count == read_shop(spark, data_dir).orders.count()

    capsys.readouterr()
    main(
        [
            "sql",
            data_dir,
            "SELECT concat(count(*), ' in the catalog') AS size FROM products",
        ]
    )
    main(["tables", reports_dir])
    stdout = capsys.readouterr().out
    assert "20 in the catalog" in stdout and release.path("status_breakdown") in stdout


@pytest.mark.parametrize(
    "command, table",
    [
        ("dashboard", "chart_series"),
        ("mart", "order_lines"),
        ("cluster", "orders"),
        ("extract", "customers"),
    ],
)
def test_job_publishes_output_table(spark, example_data, tmp_path, command, table):
    main([command, example_data, str(tmp_path)])
    assert not current_release(spark, str(tmp_path)).read(table).isEmpty()


def test_replace_command_raises_on_constraint_violation(spark, tmp_path):
    data = worked_example()
    data["orders"].append((114, 1, "2024-06-01", "pending"))
    with pytest.raises(ConstraintError, match="'orders': 1"):
        main(["replace", write_data(tmp_path / "data", **data), f"{tmp_path}/target"])
