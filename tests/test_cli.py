"""Test the command-line interface."""

import re
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.registry import get_all_jobs
from tallyhouse.sources.warehouse import Warehouse


def test_list_shows_every_job_with_its_summary(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(
        name in listing and job.__doc__.splitlines()[0] in listing
        for name, job in get_all_jobs().items()
    )


def test_jobs_md_lists_all_registered_jobs():
    overview = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`", overview, re.MULTILINE) == list(get_all_jobs())


def test_run_passes_options_to_job_and_writes_output(spark, sample_tables, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "top_orders_with_customer",
            sample_tables,
            "count=3",
            "first_day=2000-01-01",
            "--output",
            output_path,
        ]
    )
    order_dates = [row.order_date for row in spark.read.parquet(output_path).collect()]
    assert len(order_dates) == 3 and min(order_dates).year >= 2000


def test_run_writes_tables_to_specified_warehouse(
    spark, sample_tables, tmp_path, capsys
):
    main(
        [
            "run",
            "mart_date_dimension",
            sample_tables,
            "--warehouse",
            str(tmp_path),
            "--schema",
            "by_cli",
            "--explain",
        ]
    )
    stored_df = Warehouse(spark, str(tmp_path)).stored("dim_date").read()
    assert stored_df.count() == spark.table("by_cli.dim_date").count() > 0
    assert "week_of_year" in capsys.readouterr().out


def test_string_options_are_not_coerced(spark, sample_tables, capsys):
    main(["run", "profile_data_dictionary", sample_tables, "search=on"])
    assert "region_id" in capsys.readouterr().out


def test_unknown_option_is_reported(sample_tables, capsys):
    with pytest.raises(SystemExit):
        main(["run", "weekly_growth", sample_tables, "colour=red"])
    assert "no option colour" in capsys.readouterr().err


def test_missing_required_option_is_reported(sample_tables, capsys):
    with pytest.raises(SystemExit):
        main(["run", "region_order_lookup", sample_tables])
    assert "needs a value for region" in capsys.readouterr().err
