from datetime import date

import pyarrow.parquet as pq
import pytest

from marketloom import cli
from marketloom.plans import (
    cohorts_sql,
    full_run,
    orders_sql,
    sales,
    sales_sql,
    upkeep_sql,
)
from tests.builders import failing_write
from tests.comparison import collect_sorted_rows, run_sql

USERS_WITH_A_RECENT_QUERY = ("", "ann", "di", "twin1", "twin2", 'é, "ed"')


def test_failed_run_resumes_from_cli(spark, odd_dir, tmp_path):
    out_dir = tmp_path / "out"
    with failing_write("order_documents"):
        full_run.full_analytics_run(spark, odd_dir, str(out_dir))
    assert not (out_dir / "user_segmentation_job").exists()
    completed_files = sorted((out_dir / "shop_layout_job").rglob("*.parquet"))
    for view in sales.VIEWS:
        spark.catalog.dropTempView(view)

    path_args = [
        "--data-dir",
        odd_dir,
        "--out-dir",
        str(out_dir),
        "--save",
        str(tmp_path / "record"),
    ]
    cli.main(["full_analytics_run", *path_args])

    assert collect_sorted_rows(pq.read_table(tmp_path / "record")) == [
        (1, "shop_layout_job", len(run_sql(odd_dir, upkeep_sql.LAYOUT_CONTENTS))),
        (2, "reporting_views_job", len(run_sql(odd_dir, sales_sql.VIEW_READS))),
        (3, "cohort_analysis_job", len(run_sql(odd_dir, cohorts_sql.COHORT_ACTIVITY))),
        (4, "order_full_sync", len(run_sql(odd_dir, orders_sql.ORDER_DOCUMENTS))),
        (5, "user_segmentation_job", len(USERS_WITH_A_RECENT_QUERY)),
    ]
    assert sorted((out_dir / "shop_layout_job").rglob("*.parquet")) == completed_files
    assert all(spark.catalog.tableExists(view) for view in sales.VIEWS)


def test_parameters_become_typed_cli_options():
    arguments = [
        "session_history",
        "--data-dir",
        "d",
        "--as-of",
        "2024-05-01",
        "--users",
        "a",
        "b",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.as_of, options.days_back, options.users) == (
        date(2024, 5, 1),
        30,
        ["a", "b"],
    )


def test_query_command_prints_rows(spark, odd_dir, capsys):
    cli.main(["top_stores", "--data-dir", odd_dir, "--size", "1"])
    stdout = capsys.readouterr().out
    assert "Avalon" in stdout and "early" not in stdout


@pytest.mark.parametrize("command", [[]])
def test_help_describes_jobs(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([*command, "--help"])
    assert "5% of the users" in " ".join(capsys.readouterr().out.split())
