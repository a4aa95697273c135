"""Jobs run from real files and over small made-up tables with hand-worked results."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from decimal import Decimal

import pytest

from quarry.operators import payroll, text, weather
from quarry.plans import jobs
from quarry.sources import compaction, sequence
from quarry.streaming import incremental, sources
from quarry.streaming import weather as stream_weather
from tests.lines import WEATHER_SCHEMA, ncdc_line, weather_rows

LINES = "file_path string, line_no bigint, value string"


def test_sequence_output_is_replaced_on_rerun(spark, scratch):
    out = os.path.join(scratch, "seq")
    for word in ("old", "new"):
        sequence.write_sequence_file(spark.createDataFrame([(1, word)], "key int, value string"), out)
    assert spark.sparkContext.sequenceFile(out).collect() == [(1, "new")]


@pytest.fixture()
def small_files(scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(os.path.join(folder, "b"))
    for name, content in (("a.gz", gzip.compress(b"one\n\ntwo")), ("b/c.txt", b"three\n"), ("b/empty.gz", b"")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    return folder


def test_consolidation_reads_a_folder_of_compressed_files(spark, scratch, small_files):
    as_text = jobs.small_files_to_text_job(spark, small_files, os.path.join(scratch, "text"))
    assert sorted(r.value for r in spark.read.text(as_text).collect()) == ["", "one", "three", "two"]
    packed = jobs.lines_to_sequence_file_job(spark, small_files, os.path.join(scratch, "packed"))
    assert sorted(r.value for r in sequence.read_sequence_file(spark, packed, keyed=False).collect()) == ["", "one", "three", "two"]


@pytest.mark.parametrize("n", [1, 2, 3, 100])
def test_first_lines_follow_path_and_position(spark, small_files, n):
    got = compaction.first_lines(compaction.stored_files(spark, small_files), n).collect()
    want = [("a.gz", 1, "one"), ("a.gz", 2, ""), ("a.gz", 3, "two"), ("c.txt", 1, "three")]
    assert [(os.path.basename(r.path), r.line_no, r.line) for r in got] == want[:n]


def test_payroll_report_from_text_files(spark, scratch):
    emp, dept = os.path.join(scratch, "emp"), os.path.join(scratch, "dept")
    os.makedirs(emp)
    os.makedirs(dept)
    with open(os.path.join(emp, "a.csv"), "w") as fh:  # made-up employees
        fh.write("1,Ann,clerk,,1-1月-90,100,,10\n2,Bo,clerk,1,1-1月-91,50.5,,10\n")
    with open(os.path.join(dept, "d.csv"), "w") as fh:
        fh.write("10,Sales,Rome\n")
    outs = jobs.dept_total_salary_job(spark, emp, dept, os.path.join(scratch, "out"))
    assert [r.value for r in spark.read.text(outs["report"]).collect()] == ["10,Sales,Rome\t150.5"]


def test_jobs_that_need_offsets_refuse_text(spark, scratch, small_files):
    with pytest.raises(ValueError, match="byte_offset"):
        jobs.weather_lines_ingest_job(spark, small_files, os.path.join(scratch, "out"))


def weather_table(spark, scratch, values):
    src = os.path.join(scratch, "lines.parquet")
    spark.createDataFrame(weather_rows(values), WEATHER_SCHEMA).write.parquet(src)
    return src


def test_secondary_sort_keeps_years_whole_and_hottest_first(spark, scratch):
    lines = [ncdc_line(str(1990 + i % 7), f"+{i * 37 % 500:04d}", "1", tail=f"ADD\t{i}") for i in range(200)]
    out = jobs.ncdc_secondary_sort_job(spark, weather_table(spark, scratch, lines), os.path.join(scratch, "out"))
    seen, back = set(), []
    for name in (f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, name)) as fh:
            rows = [line.rstrip("\n").split("\t", 2) for line in fh]
        order = [(int(y), -int(t)) for y, t, _ in rows]
        assert order == sorted(order)
        assert not seen & {y for y, _ in order}
        seen |= {y for y, _ in order}
        back += [r[2] for r in rows]
    assert sorted(back) == sorted(lines)


def test_export_to_one_file_keeps_line_order(spark, scratch):
    src = weather_table(spark, scratch, [ncdc_line("1990", f"+{i:04d}", "1") for i in range(50)] + ["short"])
    out = jobs.export_readings_job(spark, src, os.path.join(scratch, "out"), one_file=True)
    (name,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, name)) as fh:
        assert fh.read() == "".join(f"1990, {i}, 1\n" for i in range(50)) + "null, null, bad\n"


def test_export_to_one_file_sorts_in_many_tasks(spark, scratch):
    # Made-up readings of 40 source files, delivered out of order.
    rows = [(f"ncdc/1990/s{f:02d}.gz", off, dt.datetime(2000, 1, 1), ncdc_line("1990", f"+{f * 10 + off:04d}", "1"))
            for off in reversed(range(10)) for f in range(40)]
    src = os.path.join(scratch, "lines.parquet")
    spark.createDataFrame(rows, WEATHER_SCHEMA).coalesce(1).write.parquet(src)
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup(scratch, "export")
    try:
        out = jobs.export_readings_job(spark, src, os.path.join(scratch, "out"), one_file=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    (name,) = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, name)) as fh:
        temperatures = [int(line.split(", ")[1]) for line in fh]
    blocks = [temperatures[i:i + 10] for i in range(0, 400, 10)]
    assert sorted(blocks) == [list(range(f * 10, f * 10 + 10)) for f in range(40)]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_station_catalogue_takes_the_latest_position(spark):
    def line(when, lat, lon, height):
        text = ncdc_line("1990", "+0010", "1", when=when)
        return text[:28] + lat + lon + text[41:46] + height + text[51:]

    rows = weather_rows([
        line("01010000", "+10000", "+020000", "+0100"), line("01020000", "-10500", "-020250", "+9999"),
        line("01030000", "+99999", "+020000", "+0300"), line("01030000", "+1x000", "+020000", "+0300"),
    ])
    (got,) = weather.station_catalogue(spark.createDataFrame(rows + rows[:1], WEATHER_SCHEMA)).collect()
    assert (got.latitude, got.longitude, got.elevation, got.n_lines) == (-10.5, -20.25, None, 4)
    assert (got.first_observed, got.last_observed) == (dt.datetime(1990, 1, 1), dt.datetime(1990, 1, 3))


def test_employee_history_names_changed_fields(spark):
    def accepted(*rows):
        return payroll.accepted_employee_lines(spark.createDataFrame(rows, LINES))

    first = accepted(("a", 1, "1,Ann,clerk,,1-1月-90,1600,,10"), ("a", 2, ",No,clerk,,,1,,10"))
    later = accepted(("b", 1, "1,Ann,clerk,9,1-1-90,1600.00,,10"), ("a", 1, "1,Ann,clerk,,1-1月-90,1700,5,10"),
                     ("b", 2, "1,Ann,clerk,9,1-1月-90,1600,,10"))
    got = payroll.employee_history(first, later).orderBy("version").collect()
    assert [(r.version, r.file_path, r.salary, r.changed) for r in got] == [
        (1, "a", Decimal("1600.00"), None), (2, "a", Decimal("1700.00"), ["salary", "commission"]),
        (3, "b", Decimal("1600.00"), ["manager_id", "salary", "commission"]), (4, "b", Decimal("1600.00"), []),
    ]


def test_line_index_lists_each_line_once(spark):
    lines = spark.createDataFrame([("f", 10, "a b a"), ("f", 9, "a"), ("g", 1, "b"), ("g", 2, "")], LINES)
    got = {(r.word, r.file_path): r.line_nos for r in text.line_index(lines).collect()}
    assert got == {("a", "f"): [9, 10], ("b", "f"): [10], ("b", "g"): [1]}


def test_new_checkpoint_continues_a_stored_table(spark, scratch):
    from quarry.streaming import tables

    for n, name in enumerate(("Ann", "Bo"), 1):
        files = os.path.join(scratch, f"in{n}")
        spark.createDataFrame([(f"f{n}", 1, f"{n},{name},clerk,,,1,,10")], LINES).write.parquet(files)
        stream = sources.read_stream(spark, files, sources.EMPLOYEE_SCHEMA)
        incremental.run_employee_upsert(
            stream, os.path.join(scratch, "table"), os.path.join(scratch, "bad"), os.path.join(scratch, f"checkpoint{n}"))
    assert sorted(r.name for r in tables.read_current(spark, os.path.join(scratch, "table")).collect()) == ["Ann", "Bo"]


def test_hourly_maximum_ignores_readings_from_the_future(spark):
    rows = weather_rows([ncdc_line("1990", "+0010", "1"), ncdc_line("2090", "+0020", "1")])
    got = stream_weather.station_hourly_max(spark.createDataFrame(rows, WEATHER_SCHEMA)).collect()
    assert [r.max_temperature for r in got] == [10]
