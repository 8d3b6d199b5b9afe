"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, write_landing_files
from tillhouse.cli import all_jobs, main


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_passes_options_to_job_and_writes_result(spark, tmp_path):
    landing = write_landing_files(
        tmp_path / "landing",
        {"a.json": ['{"id": "a"}', "junk"], "b.json": ['{"id": "b"}']},
    )
    main(
        [
            "load_staging",
            landing,
            "--files",
            "a.json",
            "--on-error",
            "quarantine",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result").select("id"), [("a",)])


def test_previews_result_by_default(spark, odd_dir, capsys):
    main(["approx_active_customers", odd_dir, "--cutover", "2024-12-25"])
    assert "active_28d" in capsys.readouterr().out


def test_rejects_invalid_choice(capsys):
    with pytest.raises(SystemExit):
        main(["daily_load_run", "anywhere", "--target", "staging"])
    assert "invalid choice" in capsys.readouterr().err
