"""The delivery ledger, log events, record alerts, feed comparison and temperature index against plain loops."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import math
import os
import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.operators import logs, payroll, relational, weather
from quarry.plans import jobs
from quarry.streaming import incremental, sources, tables
from tests.lines import WEATHER_SCHEMA, ncdc_line


def test_running_sums_over_one_key(spark):
    draw = random.Random(2)
    rows = [(0 if i % 3 else i, f"{i:04d}", draw.randrange(9)) for i in range(3000)]
    got = relational.running_sums(spark.createDataFrame(rows, "k int, at string, n int"), "k", ["at"], {"n": "so_far"})
    totals, want = Counter(), {}
    for k, at, n in rows:
        totals[k] += n
        want[at] = totals[k]
    assert {r["at"]: r.so_far for r in got.collect()} == want


def test_delivery_ledger_with_one_employee_on_a_third_of_the_lines(spark):
    draw = random.Random(3)
    rows = []  # employee lines made up for this test, in 150 files
    for f in range(150):
        for i in range(0 if f % 50 == 49 else 12):
            emp = "1" if i % 3 == 0 else draw.choice(["", *map(str, range(2, 200))])
            rows.append((f"hr/{f:03d}.csv", i, f"{emp},N,JOB,,1-1-90,{draw.choice(['100', '250.50', '900', 'x'])},,10"))
        rows.append((f"hr/{f:03d}.csv", 99, ""))
    latest, want = {}, {}
    for path, _, value in rows:
        n = want.setdefault(path, Counter())
        n["lines"] += value != ""
        emp, *_, pay, _, _ = value.split(",") if value else [""] * 8
        if emp and pay != "x":
            n["new" if emp not in latest else "unchanged" if latest[emp] == float(pay) else "changed"] += 1
            latest[emp] = float(pay)
        elif value:
            n["rejected"] += 1
        n["headcount"], n["payroll"] = len(latest), sum(latest.values())
    lines = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    got = payroll.delivery_ledger(lines.filter("file_path < 'hr/100'"), lines.filter("file_path >= 'hr/100'")).collect()
    assert len(got) == 150 == len({r.file_path for r in got})
    names = ["lines", "rejected", "new", "changed", "unchanged"]
    for r in got:
        n = want[r.file_path]
        assert [r[f"n_{name}"] for name in names] == [n[name] for name in names]
        assert (r.headcount_after, r.payroll_after) == (n["headcount"], n["payroll"])


def test_log_events_keep_every_line_once(spark):
    # Log lines made up for this test; those marked False only look like one.
    made = [
        ("2024-02-29 23:59:59 WARN [worker-3] disk  almost full", True), ("2024-02-29 00:00:00 INFO [a b]", True),
        ("2024-02-29 00:00:00 INFO [a] ", True), ("2023-02-29 00:00:00 INFO [a] no such day", False),
        ("2024-01-01 24:00:00 INFO [a] x", False), ("2024-01-01 00:00:60 INFO [a] x", False), ("", False),
        ("2024-01-01 00:00:00 INFO [] x", False), ("2024-01-01 00:00:00 info [a] x", False), ("\tat Main.java:3", False),
        ("2024-01-01 00:00:00 INFO [a]x", False), (" 2024-01-01 00:00:00 INFO [a] x", False), ("x\r", False),
        ("0000-01-01 00:00:00 INFO [a] x", False), ("2024-01-01 00:00:00 E [a] b] c\r", True),
    ]
    draw, rows, events, loose, at = random.Random(4), [], {}, set(), {}
    for i in range(4000):
        path = "big.log" if i % 4 else f"{i % 7}.log"
        value, opens = draw.choice(made[3:10]) if i < 60 else draw.choice(made)
        rows.append((path, i, value))
        if opens:
            at[path] = i
            events[path, i] = [value.split("] ", 1)[1] if "] " in value else ""]
        elif path in at:
            events[path, at[path]].append(value)
        else:
            loose.add((path, i))
    lines = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    got = logs.log_events(lines).collect()
    assert len(got) == len(events) and loose
    assert {(r.file_path, r.line_no): (r.n_lines, r.message) for r in got} == {k: (len(v), "\n".join(v)) for k, v in events.items()}
    first = next(r for r in got if r.level == "WARN")
    assert first.source == "worker-3" and first.logged_at.isoformat() == "2024-02-29T23:59:59"
    assert {(r.file_path, r.line_no) for r in logs.lines_before_events(lines).collect()} == loose


def test_record_alerts_over_batches_and_a_restart(spark, scratch):
    draw, highs, landing = random.Random(5), defaultdict(dict), os.path.join(scratch, "landing")
    table, records, checkpoint = (os.path.join(scratch, n) for n in ("alerts", "records", "checkpoint"))
    start = dt.datetime(2001, 1, 1)
    for batch in range(4):
        rows = []
        for i in range(300):
            when = start + dt.timedelta(hours=200 * batch + i // 2)
            station = "00000000001" if i % 3 else f"{draw.randrange(2, 9):011d}"
            t, quality = draw.randrange(-9999, 400 * (batch + 1)), draw.choice("1112")
            rows += [(f"{batch}.gz", i, when, ncdc_line("2001", f"{t:+05d}", quality, station))] * draw.choice([1, 1, 2])
            if quality == "1":
                highs[station][when] = max(t, highs[station].get(when, t))
        spark.createDataFrame(rows, WEATHER_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{batch}"))
        # A stream started again with the same checkpoint takes only what is new.
        stream = spark.readStream.schema(sources.WEATHER_SCHEMA).parquet(os.path.join(landing, "*"))
        incremental.run_record_alerts(stream, table, records, checkpoint)
    want = set()
    for station, by_time in highs.items():
        record = None
        for when, t in sorted(by_time.items()):
            if record is not None and t > record:
                want.add((station, when, t, record))
            record = t if record is None else max(record, t)
    got = [tuple(r) for r in tables.read_all(spark, table, incremental.ALERT_SCHEMA).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(tables.committed_versions(spark, table)) == 4


def test_feed_reconciliation_of_stored_files(spark, scratch):
    draw = random.Random(6)

    def line():
        return ncdc_line("2001", f"{draw.randrange(3):+05d}", draw.choice("12"), f"{draw.randrange(3):011d}",
                         f"01{draw.randrange(1, 29):02d}{draw.randrange(24):02d}00", length=draw.choice([None] * 9 + [50]))

    feed = [("f.gz", i, dt.datetime(2001, 2, 1) + dt.timedelta(minutes=i), line()) for i in range(900)]
    pack = {".gz": gzip.compress, ".bz2": bz2.compress, ".deflate": zlib.compress, ".txt": bytes}
    archive = {f"{i:02d}{suffix}": [line() for _ in range(40)] for i, suffix in enumerate([*pack] * 5)}
    spark.createDataFrame(feed, WEATHER_SCHEMA).write.parquet(f"{scratch}/lines.parquet")
    spark.createDataFrame([(p, pack[os.path.splitext(p)[1]]("\n".join(v).encode())) for p, v in archive.items()],
                          "path string, content binary").write.parquet(f"{scratch}/files.parquet")

    def latest(lines):
        return {(v[4:15], v[15:27]): (int(v[87:92]), v[92]) for v in lines if len(v) >= 93}

    ours, theirs = latest(r[3] for r in feed), latest(v for p in sorted(archive) for v in archive[p])
    want = defaultdict(Counter)
    for key in ours.keys() | theirs.keys():
        a, b = ours.get(key), theirs.get(key)
        want[key[0]]["n_feed_only" if b is None else "n_archive_only" if a is None else "n_equal" if a == b else "n_conflicting"] += 1
    for _ in range(2):  # a rerun replaces the outputs
        outs = jobs.weather_feed_reconciliation_job(spark, f"{scratch}/lines.parquet", f"{scratch}/files.parquet", f"{scratch}/out")
    got = {r.station: r.asDict() for r in spark.read.parquet(outs["report"]).collect()}
    assert got == {s: {"station": s, "year": 2001, **n} for s, n in want.items()} and all(len(n) == 4 for n in want.values())
    conflicts = {(r.station, r.observed_at.strftime("%Y%m%d%H%M")): ((r.feed_temperature, r.feed_quality), (r.archive_temperature, r.archive_quality))
                 for r in spark.read.parquet(outs["conflicts"]).collect()}
    assert conflicts == {k: (ours[k], theirs[k]) for k in ours.keys() & theirs.keys() if ours[k] != theirs[k]}


def test_temperature_index_weights_cells_by_area(spark):
    places = {"00000000001": (90000, 180000), "00000000002": (85000, -180000),  # one cell at the pole
              "00000000003": (0, 4999), "00000000004": (-1, 0), "00000000005": (4999, 0)}
    warming = dict(zip(places, (10, 30, 40, 80, 60)))  # from 2001 to 2002
    rows = []
    for station, (lat, lon) in places.items():
        for year in (2001, 2002):
            line = ncdc_line(str(year), f"{(year - 2001) * warming[station]:+05d}", "1", station)
            rows.append(line[:28] + f"{lat:+06d}{lon:+07d}" + line[41:])
    rows.append(ncdc_line("2002", "+0900", "1", "00000000009"))  # no position
    rows.append(rows[0][:15] + "200103" + rows[0][21:])  # a month of one year only
    lines = spark.createDataFrame([("a", i, dt.datetime(2003, 1, 1), v) for i, v in enumerate(rows)], WEATHER_SCHEMA)
    got = {(r.year, r.month): r for r in weather.global_temperature_index(lines).orderBy(F.col("year")).collect()}
    # Cells: the pole (stations 1 and 2), the one north of the equator (3 and 5), the one south of it (4).
    polar, equatorial = math.cos(math.radians(87.5)), math.cos(math.radians(2.5))
    want = (polar * 10 + equatorial * 25 + equatorial * 40) / (polar + 2 * equatorial)
    assert set(got) == {(2001, 1), (2002, 1)}
    assert (got[2002, 1].n_stations, got[2002, 1].n_cells) == (5, 3)
    assert math.isclose(got[2002, 1].anomaly, want) and math.isclose(got[2001, 1].anomaly, -want)
