"""Every query that has reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from quarry.plans import oracles
from quarry.plans import queries as q
from tests.compare import diff, duck

CASES = [
    ("parse_readings", "PARSED_READINGS"),
    ("valid_readings", "VALID_READINGS"),
    ("suspect_readings", "SUSPECT_READINGS"),
    ("suspect_reading_count", "SUSPECT_READING_COUNT"),
    ("quality_code_counts", "QUALITY_CODE_COUNTS"),
    ("export_readings", "EXPORTED_READING_LINES"),
    ("max_temperature_by_year", "YEARLY_MAX_TEMPERATURE"),
    ("quality_dict_parse", "QUALITY_LABELS"),
    ("readings_with_quality_labels", "READINGS_WITH_LABELS"),
    ("top_temperatures_by_year", "TOP2_TEMPERATURES_BY_YEAR"),
    ("weather_line_defects", "WEATHER_LINE_DEFECTS"),
    ("ncdc_max_temperature_job", "YEARLY_MAX_TEMPERATURE"),
    ("ncdc_top2_by_year_job", "TOP2_TEMPERATURES_BY_YEAR"),
    ("ncdc_top2_with_labels_job", "TOP2_READINGS_WITH_LABELS"),
    ("ncdc_clean_and_key_job", "KEYED_CLEAN_RECORDS"),
    ("ncdc_hash_partitioned_sort_job", "KEYED_CLEAN_RECORDS"),
    ("ncdc_total_order_sort_job", "KEYED_CLEAN_RECORDS"),
    ("weather_lines_ingest", "INGESTED_OBSERVATIONS"),
    ("compact_weather_files", "COMPACTED_LINES_BY_FOLDER"),
    ("dedup_weather_lines", "LINE_COPIES"),
    ("latest_observation_per_station_time", "LATEST_OBSERVATION_VERSIONS"),
    ("late_arrivals_by_year", "LATE_ARRIVALS_BY_YEAR"),
    ("station_year_max_temperature", "STATION_YEAR_MAX"),
    ("station_year_temperature_stats", "STATION_YEAR_STATS"),
    ("monthly_mean_temperature", "MONTHLY_MEANS"),
    ("daily_temperature_range", "DAILY_RANGES"),
    ("daily_weather_summary_job", "DAILY_WEATHER_SUMMARY"),
    ("heat_waves", "HEAT_WAVES"),
    ("global_temperature_index_job", "GLOBAL_TEMPERATURE_INDEX"),
    ("yearly_record_station", "YEARLY_RECORD_STATIONS"),
    ("top_hottest_stations_by_year", "TOP10_HOTTEST_STATIONS"),
    ("station_completeness", "STATION_COMPLETENESS"),
    ("distinct_stations_by_year", "DISTINCT_STATIONS_BY_YEAR"),
    ("median_temperature_by_year", "MEDIAN_TEMPERATURE_BY_YEAR"),
    ("temperature_histogram_by_year", "TEMPERATURE_HISTOGRAM"),
    ("rolling_7day_station_max", "ROLLING_7DAY_MAX"),
    ("yearly_temperature_anomaly", "YEARLY_ANOMALIES"),
    ("station_drift_check", "STATION_DRIFT"),
    ("station_temperature_trend", "STATION_TRENDS"),
    ("quality_counts_by_station_year", "QUALITY_BY_STATION_YEAR"),
    ("diurnal_temperature_profile", "DIURNAL_PROFILES"),
    ("station_reporting_gaps", "STATION_REPORTING_GAPS"),
    ("suspect_readings_by_station", "SUSPECT_READINGS_BY_STATION"),
    ("word_count_job", "WORD_COUNTS"),
    ("word_collocations", "WORD_COLLOCATIONS"),
    ("log_events_ingest_job", "LOG_EVENTS"),
    ("top_words", "TOP100_WORDS"),
    ("word_count_by_file", "WORD_COUNTS_BY_FILE"),
    ("word_document_frequency", "WORD_DOCUMENT_FREQUENCY"),
    ("case_folded_word_count", "CASE_FOLDED_WORD_COUNTS"),
    ("dept_lines_parse", "DEPARTMENTS"),
    ("employee_lines_ingest", "ACCEPTED_EMPLOYEE_LINES"),
    ("parse_hire_dates", "HIRE_DATES"),
    ("employees_with_departments", "EMPLOYEES_WITH_DEPARTMENTS"),
    ("dept_total_salary_job", "DEPT_TOTAL_SALARY"),
    ("dept_headcount_avg_salary_job", "DEPT_HEADCOUNT_AVG_SALARY"),
    ("dept_earliest_hire_job", "DEPT_EARLIEST_HIRE"),
    ("city_total_salary_job", "CITY_TOTAL_SALARY"),
    ("paid_more_than_manager_job", "PAID_MORE_THAN_MANAGER"),
    ("employee_upsert", "CURRENT_EMPLOYEES"),
    ("manager_pay_at_change", "MANAGER_PAY_AT_CHANGE"),
    ("payroll_delivery_ledger_job", "PAYROLL_DELIVERY_LEDGER"),
    ("dept_total_compensation", "DEPT_TOTAL_COMPENSATION"),
    ("top_earners_by_dept", "TOP3_EARNERS_BY_DEPT"),
    ("salary_rank_in_dept", "SALARY_DENSE_RANKS"),
    ("employees_unknown_department", "EMPLOYEES_UNKNOWN_DEPARTMENT"),
    ("departments_without_employees", "DEPARTMENTS_WITHOUT_EMPLOYEES"),
    ("direct_report_counts", "DIRECT_REPORT_COUNTS"),
    ("management_chain_depth", "MANAGEMENT_CHAIN_DEPTHS"),
    ("manager_subtree_salary", "MANAGER_SUBTREE_SALARIES"),
    ("hires_by_year_and_dept", "HIRES_BY_YEAR_AND_DEPT"),
    ("job_salary_stats", "JOB_SALARY_STATS"),
    ("duplicate_employee_ids", "DUPLICATE_EMPLOYEE_IDS"),
    ("median_salary_by_dept", "MEDIAN_SALARY_BY_DEPT"),
    ("employee_line_defects", "EMPLOYEE_LINE_DEFECTS"),
    ("stream_yearly_max_temperature", "YEARLY_MAX_TEMPERATURE"),
    ("stream_quality_code_counts", "QUALITY_CODE_COUNTS"),
    ("stream_late_arrival_counts", "LATE_ARRIVALS_BY_INGEST_DATE"),
    ("stream_word_count", "WORD_COUNTS"),
    ("stream_dedup_weather_lines", "DISTINCT_LINES"),
    ("stream_record_alerts", "BROKEN_RECORDS"),
    ("yearly_max_incremental", "YEARLY_MAX_TEMPERATURE"),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name,sql_name", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, sql_name):
    con = duck(folder)
    df = getattr(q, name)(spark, folder)
    assert diff(df, con, getattr(oracles, sql_name)) == ""
