"""End-to-end CLI tests, from loading synthetic files to warehouse maintenance."""

import pytest

from kerbstone.cli import main
from kerbstone.schema import DRIVERS, LAP_TIMES, RESULTS
from kerbstone.streaming import timing
from tests.comparing import rows_of
from tests.samples import make_csv_lines, write_delivery


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_load_and_maintenance_commands_end_to_end(spark, run, tmp_path, warehouse):
    source = tmp_path / "incoming"
    target = warehouse.root.path
    write_delivery(
        source,
        drivers=make_csv_lines(DRIVERS, {"forename": "Kim", "surname": "Abel"}),
        results=make_csv_lines(RESULTS, {"points": 25}, {"points": 25}),
    )
    run("check", source)
    run("load-dimensions", source, target)
    run("replay", source, target, "--batch-size", "1")
    run("recover", source, target)
    assert "raw.results.v1" in run("consume", target)
    run("lag", target)
    assert "mart_season_summary" in run("build", target)
    assert "1 wins, 1 podiums, 1 entries" in run("report", target)
    assert "Kim Abel" in run("dashboards", target)
    run("stream", "live-timing", target)
    run("stream", "overdue-runs", target)
    assert warehouse.read(timing.TIMING_BOARD).count() == 1
    assert "best_lap_ms" in run("refresh-laps", target)
    assert run("superseded", target) == ""
    run("compact", target)
    assert warehouse.raw(RESULTS).count() == 1
    assert "raw_results" in run("superseded", target)
    run("expire", target, "--as-of", "2100-01-01")
    run("query", "producer_summary", target, "--output", tmp_path / "summary")
    assert rows_of(spark.read.parquet(str(tmp_path / "summary"))) == [
        (0, 0, 0, 0, None)
    ]
    assert "Kim Abel" in run("query", "top_drivers", target)
    assert "Kim Abel" in run(
        "sql", "SELECT * FROM mart_driver_performance WHERE wins = 1", target
    )
    assert "dropped" in run("rollback", target, "2000-01-01", "2100-01-01")


def test_errors_are_reported_with_nonzero_exit_code(run, tmp_path):
    write_delivery(
        tmp_path / "in",
        races=None,
        lap_times=make_csv_lines(LAP_TIMES, {"lap": "first"}),
    )
    assert "races.csv" in run("check", tmp_path / "in", exit_code=1)
    assert "unreadable_number" in run(
        "quarantine", tmp_path / "in", tmp_path / "out", exit_code=1
    )
    assert "refused" in run("load", tmp_path / "in", tmp_path / "out", exit_code=1)
    run("rebuild", tmp_path / "in", tmp_path / "out", exit_code=1)
    assert "refused" in run("rebuild", tmp_path / "in", tmp_path / "new", exit_code=1)
    run("sql", "SELECT typo FROM dim_races", tmp_path / "new", exit_code=1)
    run("report", tmp_path / "typo", exit_code=1)


@pytest.mark.parametrize("wrong", [["--batch-size", "0"], ["--table", "drivers"]])
def test_rejects_invalid_arguments(wrong):
    with pytest.raises(SystemExit):
        main(["replay", "in", "out", *wrong])


def test_query_accepts_command_line_parameters(run, awkward_tables):
    assert (
        run("query", "top_drivers", awkward_tables, "--set", "count=2").count("\n|")
        == 3
    )
    empty_result = run(
        "query",
        "batch_outcomes_per_minute",
        awkward_tables,
        "--set",
        "start=2100-01-01",
    )
    assert empty_result.count("\n|") == 1
    for invalid_param in ("count=many", "limit=2"):
        with pytest.raises(SystemExit):
            run("query", "top_drivers", awkward_tables, "--set", invalid_param)


def test_check_fails_on_empty_source(run, tmp_path):
    run("check", tmp_path, exit_code=1)
