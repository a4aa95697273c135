"""Layout of the sort jobs: file counts, order within and across files, key placement."""

from __future__ import annotations

import os

import pytest

from quarry.plans import jobs
from quarry.sources import sequence
from tests.lines import WEATHER_SCHEMA, ncdc_line, weather_rows


def read_file_in_order(spark, path):
    return [tuple(kv) for kv in spark.sparkContext.sequenceFile(
        path, sequence.INT, sequence.TEXT, minSplits=1).collect()]


@pytest.fixture()
def clean(spark, scratch):
    # Made-up lines with one temperature holding a third of the rows.
    vals = []
    for i in range(600):
        t = 123 if i % 3 == 0 else (i * 37) % 900 - 400
        vals.append(ncdc_line("1990", f"{'-' if t < 0 else '+'}{abs(t):04d}", "1", tail=f"ADD{i}"))
    src = os.path.join(scratch, "lines.parquet")
    spark.createDataFrame(weather_rows(vals), WEATHER_SCHEMA).write.parquet(src)
    out = jobs.ncdc_clean_and_key_job(spark, src, os.path.join(scratch, "clean"))
    return out, sorted(vals)


def test_clean_job_is_block_gzip_sequence_files(spark, clean):
    out, vals = clean
    names = sequence.list_part_files(spark, out)
    with open(os.path.join(out, names[0]), "rb") as fh:
        head = fh.read(200)
    assert head.startswith(b"SEQ") and b"GzipCodec" in head
    back = sequence.read_sequence_file(spark, out).collect()
    assert sorted(r.value for r in back) == vals


def test_hash_partitioned_sort_layout(spark, clean, scratch):
    src, vals = clean
    out = jobs.ncdc_hash_partitioned_sort_job(spark, src, os.path.join(scratch, "hash"))
    names = sequence.list_part_files(spark, out)
    assert len(names) == 30
    seen_in: dict[int, str] = {}
    total = []
    for n in names:
        recs = read_file_in_order(spark, os.path.join(out, n))
        keys = [k for k, _ in recs]
        assert keys == sorted(keys)
        for k in set(keys):
            assert seen_in.setdefault(k, n) == n
        total.extend(v for _, v in recs)
    assert sorted(total) == vals


def test_total_order_sort_layout(spark, clean, scratch):
    src, vals = clean
    out = jobs.ncdc_total_order_sort_job(spark, src, os.path.join(scratch, "total"))
    names = sequence.list_part_files(spark, out)
    assert 1 <= len(names) <= 30
    keys, total, files_with_hot_key = [], [], 0
    for n in names:
        recs = read_file_in_order(spark, os.path.join(out, n))
        keys.extend(k for k, _ in recs)
        total.extend(v for _, v in recs)
        files_with_hot_key += any(k == 123 for k, _ in recs)
    assert keys == sorted(keys)
    assert sorted(total) == vals
    assert files_with_hot_key > 1


def test_top2_job_output_is_ordered(spark, sf001, scratch):
    out = jobs.ncdc_top2_by_year_job(spark, os.path.join(sf001, "weather_lines.parquet"), os.path.join(scratch, "t2"))
    rows = []
    for n in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, n)) as fh:
            rows += [tuple(int(x) for x in line.rstrip("\n").split("\t")) for line in fh]
    assert rows == sorted(rows, key=lambda r: (r[0], -r[1]))
    from collections import Counter

    assert set(Counter(r[0] for r in rows).values()) <= {1, 2}


def test_compaction_keeps_source_files_contiguous(spark, scratch):
    import datetime as dt
    import gzip

    # Made-up lines: three year folders, several files each, one repeated delivery.
    rows = []
    for y in ("1990", "1991", "1992"):
        for f in range(5):
            for off in range(20):
                rows.append((f"ncdc/{y}/s{f}.gz", off * 100, dt.datetime(2000, 1, 1), f"{y}|{f}|{off:03d}"))
    rows.append(rows[7])
    src = os.path.join(scratch, "lines.parquet")
    spark.createDataFrame(rows, "file_path string, byte_offset bigint, ingest_ts timestamp, value string").write.parquet(src)
    out = jobs.compact_weather_files_job(spark, src, os.path.join(scratch, "compact"), files_per_folder=2)
    seen = []
    for folder in sorted(os.listdir(out)):
        if not folder.startswith("folder="):
            continue
        parts = [p for p in os.listdir(os.path.join(out, folder)) if p.startswith("part-")]
        assert 1 <= len(parts) <= 2
        for p in parts:
            with gzip.open(os.path.join(out, folder, p), "rt") as fh:
                lines = fh.read().split("\n")[:-1]
            keys = [tuple(line.split("|")) for line in lines]
            files = [k[:2] for k in keys]
            # each source file forms one block, and offsets ascend inside it
            blocks = [f for i, f in enumerate(files) if i == 0 or files[i - 1] != f]
            assert len(blocks) == len(set(blocks))
            for f in set(files):
                offs = [k[2] for k in keys if k[:2] == f]
                assert offs == sorted(offs)
            seen += lines
    assert sorted(seen) == sorted(r[3] for r in rows)


def test_each_compacted_file_has_a_task_of_its_own(spark, scratch):
    import datetime as dt

    # Made-up lines: more folders than shuffle partitions.
    rows = [(f"ncdc/{y}/s{f}.gz", 0, dt.datetime(2000, 1, 1), f"{y}|{f}") for y in range(1980, 2000) for f in range(3)]
    src = os.path.join(scratch, "lines.parquet")
    spark.createDataFrame(rows, "file_path string, byte_offset bigint, ingest_ts timestamp, value string").write.parquet(src)
    out = jobs.compact_weather_files_job(spark, src, os.path.join(scratch, "compact"))
    tasks = [p.split("-")[1] for _, _, files in os.walk(out) for p in files if p.startswith("part-")]
    assert len(tasks) == len(set(tasks)) == 20
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(r[3] for r in rows)


def test_ingest_rerun_gives_the_same_tables(spark, sf001, scratch):
    src = os.path.join(sf001, "weather_lines.parquet")
    dst = os.path.join(scratch, "ingest")
    first = jobs.weather_lines_ingest_job(spark, src, dst)
    a = sorted(map(tuple, spark.read.parquet(first["observations"]).collect()))
    qa = spark.read.parquet(first["quarantine"]).count()
    again = jobs.weather_lines_ingest_job(spark, src, dst)
    assert sorted(map(tuple, spark.read.parquet(again["observations"]).collect())) == a
    assert spark.read.parquet(again["quarantine"]).count() == qa
