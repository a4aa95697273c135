"""Weather parsing, validation and the yearly reports on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators import weather
from quarry.plans.oracles import HEAT_WAVES
from tests.compare import diff, duck
from tests.lines import WEATHER_SCHEMA, ncdc_line, weather_rows

# (year, temperature text, quality, length) and the expected parse.
CASES = [
    ("1950", "+0022", "1", None, (1950, 22, "1")),
    ("1950", "+0022", "4", None, (1950, 22, "4")),
    ("1950", "00022", "5", None, (1950, 22, "5")),
    ("1950", "-0011", "0", None, (1950, -11, "0")),
    ("1950", "+9999", "9", None, (1950, 9999, "9")),
    ("1951", "+1000", "1", None, (1951, 1000, "1")),
    ("1951", "+1001", "9", None, (1951, 1001, "9")),
    ("1952", "-9999", "1", None, (1952, -9999, "1")),
    ("1953", "+0300", "2", None, (1953, 300, "2")),
    ("1950", " 0022", "1", None, (None, None, "bad")),
    ("19x0", "+0022", "1", None, (None, None, "bad")),
    ("1950", "+0022", "1", 92, (None, None, "bad")),
    ("1950", "+0022", "1", 10, (None, None, "bad")),
    ("1950", "+-011", "1", None, (None, None, "bad")),
    ("1950", "+0022", "a", None, (1950, 22, "a")),
    ("1950", "+0022", " ", None, (1950, 22, " ")),
]


@pytest.fixture()
def lines(spark):
    values = [ncdc_line(y, t, q, length=n) for y, t, q, n, _ in CASES] + [""]
    return spark.createDataFrame(weather_rows(values), WEATHER_SCHEMA)


def test_parse_readings_cases(lines):
    got = weather.parse_readings(lines).orderBy("byte_offset").collect()
    expected = [c[-1] for c in CASES] + [(None, None, "bad")]
    assert [(r.year, r.temperature, r.quality) for r in got] == expected
    assert all(r.raw is not None for r in got)


def test_yearly_maximum_counts_and_suspects(lines):
    readings = weather.parse_readings(lines)
    yearly = {r.year: r.max_temperature for r in weather.max_temperature_by_year(readings).collect()}
    assert yearly == {1950: 22, 1951: 1001, 1952: -9999}
    counts = {r.quality: r.n for r in weather.quality_code_counts(readings).collect()}
    assert counts == {"0": 1, "1": 3, "2": 1, "4": 1, "5": 1, "9": 2, "bad": 6, "a": 1, " ": 1}
    assert sum(counts.values()) == lines.count()
    assert weather.suspect_reading_count(readings).first().n == 1
    assert [r.temperature for r in weather.suspect_readings(readings).collect()] == [1001]


def test_suspect_count_is_zero_row_when_none(spark):
    df = spark.createDataFrame(weather_rows([ncdc_line("1950", "+0010", "1")]), WEATHER_SCHEMA)
    assert weather.suspect_reading_count(weather.parse_readings(df)).collect()[0].n == 0


def test_top_two_with_labels_breaks_ties_by_quality(spark, lines):
    # Dictionary lines: codes 1-9 labelled a-i and 0 labelled j.
    labels_src = [(i + 1, f"{c}\t{chr(ord('a') + (int(c) - 1) % 10)}") for i, c in enumerate("1234567890")]
    labels = weather.parse_quality_dict(spark.createDataFrame(labels_src, "line_no int, value string"))
    got = weather.top_temperatures_with_labels(weather.parse_readings(lines), labels).collect()
    assert sorted(tuple(r) for r in got) == sorted([
        (1950, 22, "1", "a"), (1950, 22, "4", "d"), (1951, 1001, "9", "i"),
        (1951, 1000, "1", "a"), (1952, -9999, "1", "a"),
    ])


def test_top_two_keeps_equal_values(lines):
    got = weather.top_temperatures_by_year(weather.parse_readings(lines)).collect()
    assert sorted((r.year, r.temperature) for r in got) == [
        (1950, 22), (1950, 22), (1951, 1000), (1951, 1001), (1952, -9999)
    ]


def test_key_by_temperature_keeps_lines_untouched(lines):
    keyed = weather.key_by_temperature(weather.parse_readings(lines)).collect()
    assert sorted(r.key for r in keyed) == [-9999, -11, 22, 22, 22, 1000, 1001]
    raw = {r.value for r in lines.collect()}
    assert all(r.value in raw for r in keyed)


def test_quality_dictionary_rules(spark):
    # Made-up dictionary lines with the defects the loader must skip.
    src = [(1, "1\tgood"), (2, "2\tfirst"), (3, ""), (4, "3 spaced"), (5, "4\t"),
           (6, "2\tsecond "), (7, "5\tfive\textra"), (8, "a\tLower"), (9, "A\tUpper")]
    got = {r.quality: r.quality_label for r in weather.parse_quality_dict(
        spark.createDataFrame(src, "line_no int, value string")).collect()}
    assert got == {"1": "good", "2": "second ", "5": "five", "a": "Lower", "A": "Upper"}


def test_export_lines(lines):
    got = [r.line for r in weather.export_readings(weather.parse_readings(lines)).collect()]
    assert "1950, -11, 0" in got and "1950, 9999, 9" in got and "null, null, bad" in got
    assert all(not s.startswith("\n") for s in got)


def test_line_defects_take_the_first_failure(spark):
    values = {
        "blank": "",
        "short": ncdc_line("1950", "+0022", "1", length=50),
        "bad_year": ncdc_line("19x0", "+0022", "1"),
        "bad_temperature": ncdc_line("1950", "+-022", "1"),
        "bad_station": ncdc_line("1950", "+0022", "1", station="01234A67890"),
        "bad_datetime": ncdc_line("1950", "+0022", "1", when="02301200"),
        "missing": ncdc_line("1950", "+9999", "2"),
        "rejected_quality": ncdc_line("1950", "+0022", "2"),
        "ok": ncdc_line("1950", "+0022", "1"),
    }
    df = spark.createDataFrame(weather_rows(list(values.values())), WEATHER_SCHEMA)
    got = {r.reason: r.n for r in weather.weather_line_defects(df).collect()}
    assert got == {k: 1 for k in values}


def test_ingest_deduplicates_and_quarantines(spark):
    good = ncdc_line("1990", "+0022", "1", when="01021530")
    rows = weather_rows([good, ncdc_line("1990", "+0022", "1", when="02301530"), ""])
    rows.append(rows[0])  # a repeated delivery of the first line
    df = spark.createDataFrame(rows, WEATHER_SCHEMA)
    obs = weather.ingest_observations(df).collect()
    assert len(obs) == 1
    o = obs[0]
    assert (o.station, o.year, o.temperature, o.quality, o.valid) == ("01234567890", 1990, 22, "1", True)
    assert o.observed_at == dt.datetime(1990, 1, 2, 15, 30)
    assert weather.quarantined_lines(df).count() == 2
    dedup = {r.byte_offset: r.n_copies for r in weather.dedup_weather_lines(df).collect()}
    assert dedup[0] == 2 and sum(dedup.values()) == 4


def test_revisions_latest_arrival_wins(spark):
    line_a = ncdc_line("1990", "+0022", "1", when="01021530")
    line_b = ncdc_line("1990", "+0030", "1", when="01021530")
    rows = [("ncdc/1990/x.gz", 0, dt.datetime(1990, 1, 3), line_a),
            ("ncdc/1991/x-rev.gz", 0, dt.datetime(1991, 3, 1), line_b)]
    df = spark.createDataFrame(rows, WEATHER_SCHEMA)
    got = weather.latest_observation_per_station_time(df).collect()
    assert len(got) == 1 and got[0].temperature == 30 and got[0].n_versions == 2
    late = weather.late_arrivals_by_year(df).collect()[0]
    assert (late.n_lines, late.n_late) == (2, 1)
    assert late.max_lag_hours == int((dt.datetime(1991, 3, 1) - dt.datetime(1990, 1, 2, 15, 30)).total_seconds() // 3600)


def test_rolling_window_spans_calendar_days(spark):
    vals = [ncdc_line("1990", t, "1", when=w) for t, w in
            [("+0100", "01011200"), ("+0050", "01051200"), ("+0010", "01081200"), ("+0020", "01091200")]]
    df = spark.createDataFrame(weather_rows(vals), WEATHER_SCHEMA)
    got = {str(r.obs_date): r.max_7day for r in weather.rolling_7day_station_max(df).collect()}
    assert got == {"1990-01-01": 100, "1990-01-05": 100, "1990-01-08": 50, "1990-01-09": 50}


def test_histogram_buckets_round_down(spark):
    vals = [ncdc_line("1990", t, "1", when=f"0101{i:02d}00") for i, t in enumerate(["-0011", "+0000", "+0099", "-9999"])]
    df = spark.createDataFrame(weather_rows(vals), WEATHER_SCHEMA)
    got = {r.bucket: r.n for r in weather.temperature_histogram_by_year(df).collect()}
    assert got == {-100: 1, 0: 2, -10000: 1}


def test_trend_slope_is_least_squares(spark):
    vals = [ncdc_line(str(y), f"+{t:04d}", "1") for y, t in [(1998, 10), (1999, 30), (2000, 20), (2001, 40)]]
    df = spark.createDataFrame(weather_rows(vals), WEATHER_SCHEMA)
    r = weather.station_temperature_trend(df).collect()[0]
    assert r.n_years == 4
    assert r.slope == pytest.approx(8.0)
    assert r.intercept == pytest.approx(25.0 + 8.0 * (2000 - 1999.5))


def test_median_by_year_even_and_odd(spark):
    vals = [ncdc_line(y, f"+{t:04d}", "1", when=f"0101{i:02d}00")
            for i, (y, t) in enumerate([("1990", 1), ("1990", 5), ("1990", 2), ("1991", 1), ("1991", 4)])]
    df = spark.createDataFrame(weather_rows(vals), WEATHER_SCHEMA)
    got = {r.year: (r.n, r.median_temperature) for r in weather.median_temperature_by_year(df).collect()}
    assert got == {1990: (3, 2.0), 1991: (2, 2.5)}


def test_parse_keeps_carriage_return_in_raw(spark):
    v = ncdc_line("1990", "+0022", "1") + "\r"
    df = spark.createDataFrame(weather_rows([v]), WEATHER_SCHEMA)
    r = weather.parse_readings(df).first()
    assert r.raw.endswith("\r") and r.temperature == 22
    assert weather.key_by_temperature(weather.parse_readings(df)).first().value == v


def test_yearly_record_station_counts_ties(spark):
    vals = [ncdc_line("1990", "+0050", "1", station=s, when=f"0101{i:02d}00")
            for i, s in enumerate(["22222222222", "11111111111", "33333333333"])]
    vals.append(ncdc_line("1990", "+0010", "1", station="00000000000"))
    df = spark.createDataFrame(weather_rows(vals), WEATHER_SCHEMA)
    r = weather.yearly_record_station(df).collect()[0]
    assert (r.max_temperature, r.n_stations, r.station) == (50, 3, "11111111111")
    top = weather.top_hottest_stations_by_year(df, k=2).collect()
    assert sorted(x.rank for x in top) == [1, 1, 1]


def test_columns_pruned_at_scan(spark, sf001):
    from quarry.sources.tables import read_table
    lines = read_table(spark, sf001, "weather_lines")
    plan = weather.max_temperature_by_year(weather.parse_readings(lines))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_short_layout(spark):
    df = spark.createDataFrame([("1950-011",), ("1950+022",), ("19x0-011",)], "value string")
    got = [(r.year, r.temperature, r.quality) for r in weather.parse_readings(df, layout="short").collect()]
    assert got == [(1950, -11, None), (1950, 22, None), (None, None, "bad")]


def test_analytics_over_the_ingested_table_match_raw_lines(spark, sf001, scratch):
    import os

    from quarry.plans import jobs
    from tests.compare import norm

    outs = jobs.weather_lines_ingest_job(spark, os.path.join(sf001, "weather_lines.parquet"),
                                         os.path.join(scratch, "ingest"))
    obs = spark.read.parquet(outs["observations"])
    raw = read_table_lines(spark, sf001)
    for fn in [weather.station_year_temperature_stats, weather.monthly_mean_temperature,
               weather.diurnal_temperature_profile, weather.rolling_7day_station_max,
               weather.late_arrivals_by_year, weather.station_completeness]:
        a = sorted(tuple(norm(x) for x in r) for r in fn(raw).collect())
        b = sorted(tuple(norm(x) for x in r) for r in fn(obs).select(*fn(raw).columns).collect())
        assert a == b, fn.__name__


def read_table_lines(spark, folder):
    from quarry.sources.tables import read_table

    return read_table(spark, folder, "weather_lines")


def test_reporting_gaps_and_suspects_by_station(spark):
    import datetime as dt

    vals = [ncdc_line("1990", t, "1", when=w) for t, w in
            [("+0100", "01011200"), ("+1200", "01021200"), ("+0010", "01061200"), ("+9999", "01081200"),
             ("+0020", "01101200")]]
    df = spark.createDataFrame(weather_rows(vals), WEATHER_SCHEMA)
    gaps = sorted((r.gap_start, r.gap_end, r.gap_days) for r in weather.station_reporting_gaps(df).collect())
    assert gaps == [(dt.date(1990, 1, 3), dt.date(1990, 1, 5), 3), (dt.date(1990, 1, 7), dt.date(1990, 1, 9), 3)]
    sus = weather.suspect_readings_by_station(df).collect()
    assert [(r.n_valid, r.n_suspect, r.max_suspect) for r in sus] == [(4, 1, 1200)]


def test_calendar_columns_ignore_the_session_time_zone(spark, sf001):
    from quarry.plans import queries as q
    from quarry.sources.tables import read_table

    lines = read_table(spark, sf001, "weather_lines")

    def snapshot():
        return (sorted(tuple(r) for r in weather.daily_temperature_range(lines).collect()),
                sorted(tuple(r) for r in q.stream_late_arrival_counts(spark, sf001).collect()))

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_station_reports_on_hand_worked_values(spark):
    a, b = "01234567890", "00000000001"
    readings = [
        ("1990", "+0100", "1", a, "01010600"), ("1990", "+0200", "1", a, "01011800"), ("1990", "+0300", "2", a, "02010600"),
        ("1991", "+0400", "1", a, "01010600"), ("1991", "+9999", "1", a, "01010600"), ("1990", "-0050", "5", b, "03050600"),
    ]
    lines = spark.createDataFrame(weather_rows([ncdc_line(*r) for r in readings]), WEATHER_SCHEMA)

    def rows(report):
        return sorted(tuple(r) for r in report(lines).collect())

    assert rows(weather.station_year_temperature_stats) == [
        (b, 1990, 1, -50, -50, -50.0), (a, 1990, 2, 100, 200, 150.0), (a, 1991, 1, 400, 400, 400.0)]
    assert rows(weather.monthly_mean_temperature) == [(b, 1990, 3, 1, -50.0), (a, 1990, 1, 2, 150.0), (a, 1991, 1, 1, 400.0)]
    assert rows(weather.daily_temperature_range) == [
        (b, dt.date(1990, 3, 5), -50, -50, 0), (a, dt.date(1990, 1, 1), 100, 200, 100), (a, dt.date(1991, 1, 1), 400, 400, 0)]
    assert rows(weather.diurnal_temperature_profile) == [(b, 6, 1, -50.0), (a, 6, 2, 250.0), (a, 18, 1, 200.0)]
    assert rows(weather.distinct_stations_by_year) == [(1990, 2), (1991, 1)]
    assert rows(weather.station_completeness) == [
        (b, 1990, 1, 1, 0, 0, 1.0), (a, 1990, 3, 2, 0, 1, pytest.approx(2 / 3)), (a, 1991, 2, 1, 1, 0, 0.5)]
    assert rows(weather.quality_counts_by_station_year) == [
        (b, 1990, "5", 1), (a, 1990, "1", 2), (a, 1990, "2", 1), (a, 1991, "1", 2)]
    assert rows(weather.yearly_temperature_anomaly) == [
        (b, 1990, -50.0, -50.0, 0.0), (a, 1990, 150.0, pytest.approx(700 / 3), pytest.approx(-250 / 3)),
        (a, 1991, 400.0, pytest.approx(700 / 3), pytest.approx(500 / 3))]


def test_heat_waves_are_runs_of_hot_days(spark):
    # Made-up January maxima of one station: 40 cool days over two years, and hot ones from the 30th on.
    cool = [(f"{y}", f"01{d:02d}1200", "+0010") for y in (1990, 1991) for d in range(1, 21)]
    hot = [("1990", "01301200", "+0200"), ("1990", "01311200", "+0210"), ("1990", "02011200", "+0220"),
           ("1991", "01251200", "+0200"), ("1991", "01271200", "+0200")]
    february = [("1990", f"02{d:02d}1200", "+0010") for d in range(10, 25)]
    lines = [ncdc_line(y, t, "1", when=when) for y, when, t in cool + hot + february]
    df = spark.createDataFrame(weather_rows(lines), WEATHER_SCHEMA)
    # 40 of 44 January days are lower than the hot ones, 15 of 16 in February.
    got = [(str(r.start_date), str(r.end_date), r.n_days, r.peak_temperature) for r in weather.heat_waves(df).collect()]
    assert got == [("1990-01-30", "1990-02-01", 3, 220)]
    assert weather.heat_waves(df, 4).count() == 0


def test_heat_waves_match_reference_sql_on_more_years(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert diff(weather.heat_waves(spark.read.parquet(f"{folder}/weather_lines.parquet")), duck(folder), HEAT_WAVES) == ""
