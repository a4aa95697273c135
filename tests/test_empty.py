"""Jobs whose stored output has no file or folder when the tables hold no rows."""

from __future__ import annotations

import pytest

from quarry.plans import queries as q

COLUMNS = {
    "weather_lines_ingest": "station", "compact_weather_files": "folder", "ncdc_clean_and_key_job": "key",
    "ncdc_total_order_sort_job": "key", "employee_upsert": "hire_date_raw", "paid_more_than_manager_job": "name",
    "manager_pay_at_change": "manager_version", "station_drift_check": "drift",
}


@pytest.fixture(scope="module")
def empty(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("weather_lines", "emp_lines", "emp_changes"):
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", COLUMNS)
def test_empty_tables_give_no_rows(spark, empty, name):
    got = getattr(q, name)(spark, empty)
    assert COLUMNS[name] in got.columns and got.count() == 0
