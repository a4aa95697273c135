"""Physical plan shape: broadcasts, partial top-k, no shuffle where none is needed, no Python UDFs."""

from __future__ import annotations

from quarry.operators import payroll, text, weather
from quarry.plans import queries as q
from quarry.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dictionary_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in final_plan(q.readings_with_quality_labels(spark, sf001))


def test_department_lookup_is_broadcast(spark, sf001):
    accepted = payroll.accepted_employee_lines(read_table(spark, sf001, "emp_lines"))
    depts = payroll.parse_departments(read_table(spark, sf001, "dept_lines"))
    assert "BroadcastHashJoin" in final_plan(payroll.employees_with_departments(accepted, depts))


def test_top_k_limits_before_the_shuffle(spark, sf001):
    p = plan(weather.top_temperatures_by_year(weather.parse_readings(read_table(spark, sf001, "weather_lines"))))
    assert "WindowGroupLimit" in p and "Partial" in p
    p = plan(text.top_words(read_table(spark, sf001, "text_lines")))
    assert "WindowGroupLimit" in p


def test_cleaning_is_map_only(spark, sf001):
    keyed = weather.key_by_temperature(weather.parse_readings(read_table(spark, sf001, "weather_lines")))
    assert "Exchange" not in plan(keyed)


def test_no_python_udfs_in_weather_and_payroll_plans(spark, sf001):
    for df in [q.station_year_temperature_stats(spark, sf001), q.dept_total_compensation(spark, sf001),
               q.word_count_by_file(spark, sf001), q.latest_observation_per_station_time(spark, sf001)]:
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_dedup_shuffles_only_needed_columns(spark, sf001):
    p = plan(weather.station_year_temperature_stats(read_table(spark, sf001, "weather_lines")))
    assert "ReadSchema: struct<file_path:string,byte_offset:bigint,value:string>" in p


def test_partial_aggregation_before_shuffle(spark, sf001):
    p = plan(payroll.direct_report_counts(payroll.current_employees(
        payroll.accepted_employee_lines(read_table(spark, sf001, "emp_lines")))))
    assert "partial_count" in p and "partial_sum" in p
