"""Tests for running jobs by name from the command line."""

from pathlib import Path

import pytest

from cellweek.__main__ import main
from cellweek.jobs import discover_jobs
from cellweek.sources.workspace import Workspace


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in discover_jobs())


def test_documented_jobs_match_discovered_jobs():
    lines = (Path(__file__).parents[1] / "JOBS.md").read_text().splitlines()
    assert [
        line.removeprefix("### ") for line in lines if line.startswith("### ")
    ] == list(discover_jobs())


def test_passes_parameters_to_job_and_saves_result(spark, small_data, out_dir, capsys):
    filter_args = [
        "--set",
        "area=null",
        "--set",
        "dates=null",
        "--set",
        "probability=[0, 0.2]",
    ]
    label_args = ["--set", "label=NOT A HOTSPOT"]
    main(
        [
            "filter_history",
            small_data,
            "--cores",
            "8",
            "--out",
            out_dir,
            *label_args,
            *filter_args,
        ]
    )
    rows = Workspace(spark, out_dir).table("results/filter_history").read().collect()
    assert all(
        row.prediction_label == "NOT A HOTSPOT" and row.probability <= 0.2
        for row in rows
    )
    assert (
        len({row.area_name for row in rows}) > 1
        and "position" in capsys.readouterr().out
    )


def test_passes_output_directory_to_jobs_that_write_tables(spark, small_data, out_dir):
    main(["history_dashboard", small_data, "--cores", "8", "--out", out_dir])
    workspace = Workspace(spark, out_dir)
    for panel in ("headline", "histogram", "trend", "map"):
        assert workspace.table(f"dashboard/{panel}").exists()


def test_rejects_unknown_parameter(small_data, capsys):
    with pytest.raises(SystemExit):
        main(["label_hotspots", small_data, "--set", "size=1"])
    assert "cell_size" in capsys.readouterr().err


def test_check_exits_with_violations_only_in_strict_mode(spark, awkward_data, capsys):
    main(["check_leakage", awkward_data, "--cores", "8", "--set", "strict=False"])
    with pytest.raises(SystemExit, match="1"):
        main(["check_leakage", awkward_data, "--cores", "8", "--set", "strict=true"])
    assert "columns leak into forests" in capsys.readouterr().err
