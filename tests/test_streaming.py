"""Streaming and incremental jobs: results equal the batch answer, restarts change nothing."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators import payroll, text, weather
from quarry.sources.tables import read_table
from quarry.streaming import incremental, runner, sources, tables
from quarry.streaming import text as stream_text
from quarry.streaming import weather as stream_weather


def land(df, folder, n):
    """Write ``df`` as ``n`` separate arrivals (one Parquet folder each) under ``folder``."""
    parts = df.randomSplit([1.0] * n, seed=11)
    for i, p in enumerate(parts):
        p.write.parquet(os.path.join(folder, f"arrival-{i:03d}"))
    return parts


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", "1").parquet(folder)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_yearly_max_stream_restarts_without_loss(spark, sf001, scratch):
    lines = read_table(spark, sf001, "weather_lines")
    landing = os.path.join(scratch, "landing")
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, p in enumerate(parts[:2]):
        p.write.parquet(os.path.join(landing, f"arrival-{i}"))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    runner.run_to_table(stream_weather.yearly_max_temperature(stream_of(spark, landing, sources.WEATHER_SCHEMA)),
                        table, ckpt)
    parts[2].write.parquet(os.path.join(landing, "arrival-2"))
    for _ in range(2):
        runner.run_to_table(
            stream_weather.yearly_max_temperature(stream_of(spark, landing, sources.WEATHER_SCHEMA)), table, ckpt)
    want = weather.max_temperature_by_year(weather.parse_readings(lines))
    assert rows(tables.read_current(spark, table), "year", "max_temperature") == rows(want, "year", "max_temperature")


def test_quality_counts_and_word_count_streams(spark, sf001, scratch):
    lines = read_table(spark, sf001, "weather_lines")
    landing = os.path.join(scratch, "w")
    land(lines, landing, 3)
    t, c = os.path.join(scratch, "qt"), os.path.join(scratch, "qc")
    runner.run_to_table(stream_weather.quality_code_counts(stream_of(spark, landing, sources.WEATHER_SCHEMA)), t, c)
    runner.run_to_table(stream_weather.quality_code_counts(stream_of(spark, landing, sources.WEATHER_SCHEMA)), t, c)
    want = weather.quality_code_counts(weather.parse_readings(lines))
    assert rows(tables.read_current(spark, t), "quality", "n") == rows(want, "quality", "n")

    tl = read_table(spark, sf001, "text_lines")
    tland = os.path.join(scratch, "t")
    land(tl, tland, 2)
    t2, c2 = os.path.join(scratch, "wt"), os.path.join(scratch, "wc")
    runner.run_to_table(stream_text.word_count(stream_of(spark, tland, sources.TEXT_SCHEMA)), t2, c2)
    assert rows(tables.read_current(spark, t2), "word", "n") == rows(text.word_count(tl), "word", "n")


def test_dedup_stream_emits_each_line_once(spark, sf001, scratch):
    lines = read_table(spark, sf001, "weather_lines")
    landing = os.path.join(scratch, "d")
    lines.write.parquet(os.path.join(landing, "arrival-0"))
    lines.limit(200).write.parquet(os.path.join(landing, "arrival-1"))  # a second delivery of copies
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        runner.run_append(stream_weather.dedup_lines(stream_of(spark, landing, sources.WEATHER_SCHEMA)), out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == weather.dedup_weather_lines(lines).count()
    assert got.select("file_path", "byte_offset").distinct().count() == got.count()


def test_incremental_yearly_max_is_idempotent(spark, sf001, scratch):
    lines = read_table(spark, sf001, "weather_lines")
    landing = os.path.join(scratch, "y")
    land(lines, landing, 4)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    runner.run_merging(stream_of(spark, landing, sources.WEATHER_SCHEMA), table, ckpt, incremental.merge_yearly_max)
    assert len(tables.committed_versions(spark, table)) == 4
    runner.run_merging(stream_of(spark, landing, sources.WEATHER_SCHEMA), table, ckpt, incremental.merge_yearly_max)
    want = weather.max_temperature_by_year(weather.parse_readings(lines))
    assert rows(tables.read_current(spark, table), "year", "max_temperature") == rows(want, "year", "max_temperature")


def test_replaying_a_batch_gives_the_same_table(spark, sf001, scratch):
    lines = read_table(spark, sf001, "weather_lines")
    a, b = lines.randomSplit([1.0, 1.0], seed=5)
    table = os.path.join(scratch, "table")
    sink = tables.merging_sink(table, incremental.merge_yearly_max)
    sink(a, 0)
    sink(b, 1)
    first = rows(tables.read_current(spark, table), "year", "max_temperature")
    sink(b, 1)
    assert rows(tables.read_current(spark, table), "year", "max_temperature") == first


def test_employee_upsert_in_batches(spark, sf001, scratch):
    emp = read_table(spark, sf001, "emp_lines")
    landing = os.path.join(scratch, "e")
    land(emp, landing, 3)
    table, quarantine, ckpt = (os.path.join(scratch, n) for n in ("table", "quarantine", "ckpt"))
    for _ in range(2):
        incremental.run_employee_upsert(stream_of(spark, landing, sources.EMPLOYEE_SCHEMA), table, quarantine, ckpt)
    want = payroll.current_employees(payroll.accepted_employee_lines(emp))
    cols = ["emp_id", "file_path", "line_no", "salary"]
    assert rows(tables.read_current(spark, table), *cols) == rows(want, *cols)
    rejected = spark.read.parquet(*[tables.snapshot_path(quarantine, v)
                                    for v in tables.committed_versions(spark, quarantine)])
    assert rejected.count() == incremental.employee_batch_quarantine(emp).count()


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    # Made-up people; later versions change one, add one, then change nothing.
    def people(*rows):
        return spark.createDataFrame(rows, "id string, place int, pay int")

    def latest(rows, keys):
        return rows.groupBy(*keys).agg(F.max_by(F.struct("place", "pay"), "place").alias("w")).select(*keys, "w.*")

    table = os.path.join(scratch, "people")
    tables.write_buckets(people(*[(str(i), 1, i) for i in range(200)]), table, "id", latest, 0, 16)
    for _ in range(2):  # a replayed batch starts from the same base
        tables.write_buckets(people(("7", 2, -7), ("new", 2, 5), ("8", 0, -8)), table, "id", latest, 1, 99)
    tables.write_buckets(people(("x", 1, 1)).limit(0), table, "id", latest, 2)
    want = {str(i): i for i in range(200)} | {"7": -7, "new": 5}
    assert {r.id: r.pay for r in tables.read_current(spark, table).collect()} == want
    written = [n for n in os.listdir(tables.snapshot_path(table, 1)) if n.startswith("bucket=")]
    assert 1 <= len(written) <= 3
    assert tables.committed_versions(spark, table) == [0, 1, 2]


def test_hourly_max_closes_windows_by_watermark(spark, scratch):
    import datetime as dt

    from tests.lines import WEATHER_SCHEMA, ncdc_line

    def batch(i, when, temp):
        return [("ncdc/1990/a.gz", i, dt.datetime(1990, 1, 2) + dt.timedelta(hours=i),
                 ncdc_line("1990", f"+{temp:04d}", "1", when=when))]

    landing = os.path.join(scratch, "h")
    # Late rows are judged against the previous batch's watermark, so the late
    # reading (10:20, value 99) arrives one batch after its window closed.
    arrivals = [batch(0, "01011010", 10), batch(1, "01011050", 30), batch(2, "01011500", 5),
                batch(3, "01011600", 7), batch(4, "01011020", 99), batch(5, "01012300", 1)]
    for i, b in enumerate(arrivals):
        folder = os.path.join(landing, f"arrival-{i}")
        spark.createDataFrame(b, WEATHER_SCHEMA).coalesce(1).write.parquet(folder)
        # The file source takes files oldest first: give each arrival its own time.
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (1_000_000 + i * 10, 1_000_000 + i * 10))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    runner.run_append(stream_weather.station_hourly_max(stream_of(spark, landing, WEATHER_SCHEMA), "2 hours"),
                      out, ckpt)
    got = {(r.window_start.hour, r.max_temperature) for r in spark.read.parquet(out).collect()}
    assert (10, 30) in got and all(t != 99 for _, t in got)


def test_replayed_hourly_max_is_repeatable(spark, sf001):
    from quarry.plans import queries as q

    first = rows(q.stream_station_hourly_max(spark, sf001), "station", "window_start", "max_temperature", "n")
    again = rows(q.stream_station_hourly_max(spark, sf001), "station", "window_start", "max_temperature", "n")
    assert first == again and len(first) > 0


def test_replay_reads_a_large_batch_from_several_files(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    # Made-up arrivals, one a minute.
    rows = [("a.gz", i, dt.datetime(2000, 1, 1) + dt.timedelta(minutes=i), str(i)) for i in range(4000)]
    lines = spark.createDataFrame(rows, sources.WEATHER_SCHEMA)
    stream = sources.replay_in_arrival_order(lines, os.path.join(scratch, "in"), sources.WEATHER_SCHEMA, rows_per_file=100)
    batches = []

    def note(batch, _):
        read = batch.withColumn("source", F.input_file_name())
        batches.append(read.agg(F.count_distinct("source"), F.min("byte_offset"), F.max("byte_offset"),
                                F.count("value")).first())

    runner.run_batches(stream, note, os.path.join(scratch, "ckpt"))
    assert len(batches) == 8 and sum(b[3] for b in batches) == 4000
    assert all(b[0] == 5 for b in batches)
    assert all(a[2] < b[1] for a, b in zip(batches, batches[1:]))


def test_dedup_stream_with_watermark(spark, sf001, scratch):
    lines = read_table(spark, sf001, "weather_lines")
    landing = os.path.join(scratch, "dw")
    lines.write.parquet(os.path.join(landing, "arrival-0"))
    lines.limit(100).write.parquet(os.path.join(landing, "arrival-1"))  # copies delivered again
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    runner.run_append(stream_weather.dedup_lines(stream_of(spark, landing, sources.WEATHER_SCHEMA), "3650 days"),
                      out, ckpt)
    got = spark.read.parquet(out)
    assert got.select("file_path", "byte_offset").distinct().count() == got.count()
    assert got.count() == weather.dedup_weather_lines(lines).count()


def test_streams_read_one_file_several_or_none(spark, sf001, scratch):
    from quarry.plans import queries

    lines, texts, emps = (read_table(spark, sf001, t) for t in ("weather_lines", "text_lines", "emp_lines"))
    for name, limit in (("many", None), ("none", 0)):
        for table, df in (("weather_lines", lines), ("text_lines", texts), ("emp_lines", emps)):
            df = df if limit is None else df.limit(limit)
            df.repartition(3).write.parquet(os.path.join(scratch, name, f"{table}.parquet"))
    for query in (queries.stream_yearly_max_temperature, queries.stream_word_count, queries.yearly_max_incremental,
                  queries.stream_dedup_weather_lines, queries.employee_upsert):
        one = query(spark, sf001)
        assert Counter(one.collect()) == Counter(query(spark, os.path.join(scratch, "many")).collect())
        none = query(spark, os.path.join(scratch, "none"))
        assert none.columns == one.columns and none.count() == 0
