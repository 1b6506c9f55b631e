"""Integration tests for the CLI commands, including failures that a scheduler must detect."""

from pathlib import Path

import pytest

from hourcast import cli
from hourcast.catalogue import discover_queries
from hourcast.jobs.publish import read_published
from tests.builders import frame, hour, collect_sorted_tuples, values, write_input
from tests.stand_in import REFUSED


@pytest.fixture
def run(spark, service, monkeypatch):
    monkeypatch.setattr(cli, "http_transport", lambda *_: service.transport)

    def run_command(command):
        args = cli.build_parser().parse_args(command.split())
        args.run(spark, args)

    return run_command


def test_load_backup_restore_and_publish_end_to_end(spark, run, tmp_path):
    rows = [
        hour("a", 0, run_id=1, temperature_2m=3.0),
        hour("b", 0, run_id=1, temperature_2m=1.0),
    ]
    write_input(tmp_path, "forecast_batches", rows)
    source_args = f"--table {tmp_path}/first --database cli_first"
    target_args = f"--table {tmp_path}/second --database cli_second"

    run(f"load {source_args} --batches {tmp_path}/forecast_batches.parquet")
    run(f"backup {source_args} --output {tmp_path}/dump")
    run(f"restore {target_args} --dump {tmp_path}/dump --work-dir {tmp_path}/work")
    run(f"check {target_args}")
    run(f"publish {target_args} --output {tmp_path}/reports --compare a b")

    comparison_df = read_published(spark, f"{tmp_path}/reports", "compare_locations")
    assert values(comparison_df, "temp_diff_c") == [(2.0,)]


def test_fetched_forecasts_are_streamed_into_the_table(spark, run, tmp_path):
    table_args = f"--table {tmp_path}/table --database cli_streamed"
    run(f"fetch --endpoint stand-in --work-dir {tmp_path} --allowance 5")
    run(f"ingest {table_args} --landing {tmp_path}/landing --work-dir {tmp_path}")
    assert spark.table("cli_streamed.avg_city_temp").count() == 5


def test_etl_fails_when_no_rows_are_loaded(run, tmp_path):
    location = dict(list_id=1, name="a", latitude=REFUSED, longitude=0.0)
    write_input(tmp_path, "forecast_locations", [location])
    table_args = f"--table {tmp_path}/table --database cli_refused"
    location_args = f"--locations {tmp_path}/forecast_locations.parquet"
    with pytest.raises(SystemExit, match="Nothing was loaded"):
        run(
            f"etl {table_args} {location_args} --endpoint stand-in --work-dir {tmp_path}"
        )


def test_runs_query_by_name(spark, run, tmp_path):
    write_input(tmp_path, "weather_forecast", [hour("a", 0), hour("a", 4)])
    run(f"query coverage_gaps --data-dir {tmp_path} --output {tmp_path}/gaps")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/gaps"), "missing_hours"
    ) == [(3,)]


def test_docs_list_every_query_with_its_docstring_summary():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    for name, query in discover_queries().items():
        assert f"- `{name}`: {query.__doc__.splitlines()[0]}" in query_docs
