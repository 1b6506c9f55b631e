"""Check that the physical query plans scale to large tables."""

import re

import pytest

from hourcast.catalogue import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name, data_dir=small_dir):
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["windiest_hours", "latest_conditions"])
def test_top_n_queries_avoid_sort_and_shuffle(plan_of, name):
    operators = parse_plan_operators(plan_of(name))
    assert "TakeOrderedAndProject" in operators and not {"Sort", "Exchange"} & set(
        operators
    )


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("monthly_precipitation", "GreaterThanOrEqual(time,", "precipitation"),
        ("compare_locations", "EqualTo(location_name,", "temperature_2m"),
        ("degree_days", "IsNotNull(temperature_2m)", "temperature_2m"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    plan = plan_of(name)
    assert all(pushed in filters for filters in re.findall(r"PushedFilters: .*", plan))
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        f"struct<location_name:string,time:timestamp,{columns}:double>"
    }


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("extreme_conditions", 0),
        ("implausible_values", 0),
        ("moving_average_7h", 1),
        ("rain_after_pressure_falls", 1),
        ("peak_24h_rain", 1),
        ("wet_spells", 1),
        ("daily_conditions", 1),
        ("temperature_anomalies", 1),
        ("flatten_hourly", 1),
        ("local_time_correction", 1),
    ],
)
def test_row_level_queries_avoid_python_udfs_and_shuffle_at_most_once(
    plan_of, name, shuffles
):
    operators = parse_plan_operators(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        operator
        for operator in operators
        if "Python" in operator or "Arrow" in operator
    ]


@pytest.mark.parametrize("name", ["null_audit", "location_records", "forecast_as_of"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_response_bodies_are_parsed_once(plan_of):
    from_json_expr = (
        "from_json(StructField(values,ArrayType(StructType(StructField(latitude,"
    )
    assert plan_of("flatten_hourly").count(from_json_expr) == 1


def test_transform_explodes_rows_from_checkpointed_arrays(plan_of):
    assert "posexplode(instants" in plan_of("transform_responses")


def test_gap_filling_repartitions_by_chunk(plan_of):
    assert re.search(
        r"hashpartitioning\(location_name#\d+, chunk", plan_of("fill_hourly_gaps")
    )


@pytest.mark.usefixtures("everything_is_hot")
@pytest.mark.parametrize("name", ["location_list_audit", "neighbour_outliers"])
def test_joins_on_hot_keys_are_salted(plan_of, awkward_dir, name):
    assert "_salt" in plan_of(name, awkward_dir)


def test_exploded_rows_are_not_broadcast(plan_of):
    assert "BroadcastExchange" not in parse_plan_operators(plan_of("nearest_locations"))
