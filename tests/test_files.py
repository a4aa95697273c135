"""File sources and sinks: round trips, compaction and SequenceFiles."""

from __future__ import annotations

import bz2
import gzip
import os
import zlib

import pytest

from quarry.plans import jobs
from quarry.sources import compaction, sequence, sinks
from quarry.sources.text import read_delimited, read_lines, read_whole_files


def stored_files(spark):
    # Made-up small files in every codec, with the edge cases the readers must keep.
    big = "".join(f"line {i:07d} " + "x" * 40 + "\n" for i in range(50_000))
    files = {
        "a/1.gz": gzip.compress(b"g1\ng2\n"),
        "a/2.bz2": bz2.compress(b"b1\n\nb3"),
        "a/3.deflate": zlib.compress(b"d1\r\nd2\n"),
        "a/4.txt": b"p1\np2",
        "a/5.gz": b"",
        "a/6.gz": gzip.compress(big.encode()),
        "a/7.txt": "café\n".encode(),
    }
    expected = {
        "a/1.gz": ["g1", "g2"], "a/2.bz2": ["b1", "", "b3"], "a/3.deflate": ["d1\r", "d2"],
        "a/4.txt": ["p1", "p2"], "a/5.gz": [], "a/6.gz": big.split("\n")[:-1], "a/7.txt": ["café"],
    }
    df = spark.createDataFrame(list(files.items()), "path string, content binary")
    return df, files, expected


def test_file_lines_and_inventory(spark):
    df, files, expected = stored_files(spark)
    got: dict[str, list] = {}
    for r in compaction.file_lines(df).orderBy("path", "line_no").collect():
        got.setdefault(r.path, []).append(r.line)
    assert got == {k: v for k, v in expected.items() if v}
    inv = {r.path: r for r in compaction.small_file_inventory(df).collect()}
    assert inv["a/1.gz"].codec == "gzip" and inv["a/2.bz2"].codec == "bzip2"
    assert inv["a/3.deflate"].codec == "deflate" and inv["a/4.txt"].codec == "plain"
    assert inv["a/5.gz"].content_bytes == 0 and inv["a/5.gz"].line_count == 0
    assert inv["a/6.gz"].content_bytes > 2 * 1024 * 1024
    assert inv["a/4.txt"].ends_with_newline is False and inv["a/1.gz"].ends_with_newline is True
    for p, r in inv.items():
        assert r.stored_bytes == len(files[p]) and r.line_count == len(expected[p])


def test_compaction_keeps_files_contiguous(spark, scratch):
    df, _, expected = stored_files(spark)
    out = os.path.join(scratch, "text")
    compaction.compact_text_files(df, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8", newline="") as fh:
        written = fh.read().split("\n")[:-1]
    pos = 0
    blocks = {}
    while pos < len(written):
        for p, lines in expected.items():
            if lines and p not in blocks and written[pos:pos + len(lines)] == lines:
                blocks[p] = pos
                pos += len(lines)
                break
        else:
            pytest.fail(f"line {pos} does not start a source file")
    assert set(blocks) == {p for p, v in expected.items() if v}


def test_merge_to_one_keyless_sequence_file(spark, scratch):
    df, _, expected = stored_files(spark)
    out = os.path.join(scratch, "seq")
    compaction.merge_to_sequence_file(df, out)
    assert len(sequence.list_part_files(spark, out)) == 1
    with open(os.path.join(out, sequence.list_part_files(spark, out)[0]), "rb") as fh:
        assert fh.read(3) == b"SEQ"
    got = sorted(r.value for r in sequence.read_sequence_file(spark, out, keyed=False).collect())
    assert got == sorted(x for v in expected.values() for x in v)


@pytest.mark.parametrize("codec", [None, "gzip"])
def test_keyed_sequence_round_trip(spark, scratch, codec):
    words = ["One", "Two", "Three", "Four", "Five"]
    rows = [(100 - i, words[i % 5]) for i in range(100)]
    df = spark.createDataFrame(rows, "key int, value string")
    out = os.path.join(scratch, f"seq-{codec}")
    sequence.write_sequence_file(df, out, codec=codec)
    back = sequence.read_sequence_file(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_guard_refuses_overlapping_output():
    with pytest.raises(ValueError):
        sinks.guard_output("/data/in", "/data/in")
    with pytest.raises(ValueError):
        sinks.guard_output("/data/in/out", "/data/in")
    with pytest.raises(ValueError):
        sinks.guard_output("/data", "/data/in/x.parquet")
    sinks.guard_output("/data/out", "/data/in")


def test_tsv_nulls_and_rerun_replaces(spark, scratch):
    df = spark.createDataFrame([(1, None, "x"), (2, 3.5, None)], "a int, b double, c string")
    out = os.path.join(scratch, "tsv")
    sinks.write_tsv(df, out, sort_by=["a"])
    sinks.write_tsv(df, out, sort_by=["a"])
    back = sinks.read_tsv(spark, out, ["a", "b", "c"], ["int", "double", "string"], nullable=("c",)).collect()
    assert sorted(tuple(r) for r in back) == [(1, None, "x"), (2, 3.5, None)]
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "1\tnull\tx\n2\t3.5\tnull\n"


def test_text_sources(spark, scratch):
    d = os.path.join(scratch, "in")
    os.makedirs(d)
    with gzip.open(os.path.join(d, "a.gz"), "wt") as fh:
        fh.write("10,A,X\n20,B,Y\n")
    with open(os.path.join(d, "b.txt"), "w") as fh:
        fh.write("30,C\n")
    assert read_lines(spark, d).count() == 3
    whole = {os.path.basename(r.path): r.content for r in read_whole_files(spark, d).collect()}
    assert whole == {"a.gz": "10,A,X\n20,B,Y\n", "b.txt": "30,C\n"}
    fields = read_delimited(spark, d, ["dept_id", "dept_name", "city"])
    got = sorted((r.dept_id, r.city, r.n_fields) for r in fields.collect())
    assert got == [("10", "X", 3), ("20", "Y", 3), ("30", None, 2)]


def test_small_files_job_rerun(spark, scratch):
    df, _, expected = stored_files(spark)
    src = os.path.join(scratch, "small.parquet")
    df.write.parquet(src)
    dst = os.path.join(scratch, "out")
    for _ in range(2):
        jobs.small_files_to_text_job(spark, src, dst)
    back = spark.read.option("lineSep", "\n").text(dst).count()
    assert back == sum(len(v) for v in expected.values())
    with pytest.raises(ValueError):
        jobs.small_files_to_text_job(spark, src, src)


def test_export_job_writes_plain_lines(spark, scratch):
    from tests.lines import WEATHER_SCHEMA, ncdc_line, weather_rows

    src = os.path.join(scratch, "w.parquet")
    spark.createDataFrame(weather_rows([ncdc_line("1950", "-0011", "0"), ""]), WEATHER_SCHEMA).write.parquet(src)
    out = jobs.export_readings_job(spark, src, os.path.join(scratch, "export"))
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert sorted(text.split("\n")[:-1]) == ["1950, -11, 0", "null, null, bad"]
    assert not text.startswith("\n")


def test_overwrite_output_replaces_and_guards(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "key int, value string")
    for fmt in ("parquet", "sequence"):
        out = os.path.join(scratch, fmt)
        sinks.overwrite_output(df, out, fmt)
        sinks.overwrite_output(df, out, fmt)
        back = spark.read.parquet(out) if fmt == "parquet" else sequence.read_sequence_file(spark, out)
        assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        sinks.overwrite_output(df, os.path.join(scratch, "parquet", "x"), inputs=(os.path.join(scratch, "parquet"),))


def test_malformed_utf8_does_not_fail_the_file(spark):
    # Made-up file content with one byte that is not valid UTF-8.
    df = spark.createDataFrame([("x/bad.txt", bytearray(b"ok\nab\xffcd\n"))], "path string, content binary")
    got = [r.line for r in compaction.file_lines(df).orderBy("line_no").collect()]
    assert got == ["ok", "ab\ufffdcd"]


def test_sequence_rerun_supersedes_earlier_output(spark, scratch):
    out = os.path.join(scratch, "seq-rerun")
    sequence.write_sequence_file(spark.createDataFrame([(1, "old")], "key int, value string"), out)
    sequence.write_sequence_file(spark.createDataFrame([(2, "new")], "key int, value string"), out)
    assert [tuple(r) for r in sequence.read_sequence_file(spark, out).collect()] == [(2, "new")]


def test_text_reports_return_what_was_written(spark, scratch):
    df = spark.createDataFrame([("null", 1), ("a\tb", 2), ("", None)], "name string, n int")
    out = os.path.join(scratch, "names")
    sinks.write_tsv(df, out)
    back = sinks.read_tsv(spark, out, ["name", "n"], ["string", "int"]).collect()
    assert sorted(tuple(r) for r in back) == [("", None), ("a\tb", 2), ("null", 1)]


def test_guard_knows_other_spellings_of_a_path(spark):
    with pytest.raises(ValueError):
        sinks.guard_output("file:///data/in", "/data/in")
    sinks.guard_output("file:///data/out", "/data/in")
