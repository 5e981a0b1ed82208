"""End-to-end tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from remitlake.cli import main
from remitlake.jobs import get_all_jobs
from tests.builders import RATE_HEADER, quote, tx, write_file
from tests.comparison import assert_same_rows


def test_list_command_prints_jobs(capsys):
    main(["list"])
    assert "top_senders  " in capsys.readouterr().out


def test_readme_documents_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"- `{name}`: " not in readme] == []


def test_warehouse_commands_end_to_end(spark, warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root.uri]
    landing_args = ["--landing", str(tmp_path / "landing")]
    euro_tx = tx("2024-01-01 09:00", currency="978", country="spain")
    write_file(
        tmp_path / "landing/transactions/2024-01-02/a.csv", [tx("2024-01-01 10:00")]
    )
    write_file(tmp_path / "landing/transactions/2024-01-03/a.csv", [euro_tx])
    write_file(
        tmp_path / "bucket/rates.csv",
        [quote("978", "840", "2024-01-01", 2.0)],
        RATE_HEADER,
    )

    main(["recreate", *warehouse_args, "--catalog", "cli"])
    main(
        [
            "daily",
            *warehouse_args,
            "--bucket",
            str(tmp_path / "bucket"),
            "--rate-files",
            "rates.csv",
        ]
    )
    main(["daily", *warehouse_args, *landing_args, "--catalog", "cli"])
    assert spark.table("cli_mart.global_metrics").count() == 1

    expected = [
        (date(2024, 1, 1), code, total, 1, 1.0, 1)
        for code, total in (("840", 10.0), ("978", 20.0))
    ]
    for command in (
        ["recover", *landing_args],
        ["compact", "--since", "2024-01-01", "--catalog", "cli"],
        ["refresh", "--mode", "from-last-day"],
        ["rebuild", "2024-01-01", "2024-01-31"],
    ):
        main([*command, *warehouse_args])
        assert_same_rows(warehouse.mart.read(), expected)
    assert spark.sql("SHOW PARTITIONS cli_staging.transactions").count() == 1

    main(
        [
            "run",
            "global_metrics",
            "--data",
            warehouse.root.uri,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_stream_command_loads_files_into_mart(warehouse, tmp_path):
    write_file(tmp_path / "landing/transactions/2024-01-02/a.csv", [tx(), tx()])
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    main(["stream", "--warehouse", warehouse.root.uri, *path_args])
    assert_same_rows(
        warehouse.mart.read(), [(date(2024, 1, 1), "840", 20.0, 2, 2.0, 1)]
    )
