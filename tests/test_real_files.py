"""Jobs that read folders of real files: weather ingest and the payroll reconciliation."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest

from quarry.plans import jobs
from quarry.sources.text import read_numbered_lines
from tests.lines import ncdc_line


def store(folder: str, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        place = os.path.join(folder, path)
        os.makedirs(os.path.dirname(place), exist_ok=True)
        with open(place, "wb") as out:
            out.write(content)
    return folder


def test_numbered_lines_keep_paths_and_positions(spark, scratch):
    # Made-up files with names that a URI has to escape.
    folder = store(os.path.join(scratch, "in put"), {
        "a/x+y %20.txt": b"1\n\n3", "a/é.gz": gzip.compress("ü\r\n".encode()), "b/none.gz": b"", "c.txt": b"\xff\n"})
    got = {(r.file_path, r.line_no, r.value) for r in read_numbered_lines(spark, folder).collect()}
    assert got == {("a/x+y %20.txt", 1, "1"), ("a/x+y %20.txt", 2, ""), ("a/x+y %20.txt", 3, "3"),
                   ("a/é.gz", 1, "ü\r"), ("c.txt", 1, "�")}


def test_weather_files_are_ingested_or_quarantined(spark, scratch):
    good, late = ncdc_line("1990", "+0012", "1"), ncdc_line("1991", "-0005", "2", when="12312359")
    folder = store(os.path.join(scratch, "in"), {
        "n/1.gz": gzip.compress(f"{good}\n\n{good}\n".encode()), "n/2.bz2": bz2.compress(f"short\n{late}".encode()),
        "n/3.gz": b""})
    for _ in range(2):  # a rerun replaces both outputs
        outs = jobs.weather_files_ingest_job(spark, folder, os.path.join(scratch, "out"))
    got = {(r.path, r.line_no, r.station, r.year, r.temperature, r.quality, r.valid)
           for r in spark.read.parquet(outs["observations"]).collect()}
    assert got == {("n/1.gz", 1, "01234567890", 1990, 12, "1", True), ("n/1.gz", 3, "01234567890", 1990, 12, "1", True),
                   ("n/2.bz2", 2, "01234567890", 1991, -5, "2", False)}
    rest = spark.read.parquet(outs["quarantine"])
    assert {tuple(r) for r in rest.select("path", "line_no", "value").collect()} == {("n/1.gz", 2, ""), ("n/2.bz2", 1, "short")}


def test_payroll_is_compared_before_and_after_later_deliveries(spark, scratch):
    # Made-up people: 1 moves to another department, 2 gets a raise, 3 is new, 4 has no department.
    first = store(os.path.join(scratch, "first"), {
        "hr/a.csv": b"1,A,J,,1-1-80,9.00,,10\n1,A,J,,1-1-80,100.10,,10\n2,B,J,1,1-1-80,50,,10\nshort\n",
        "hr/b.csv": b"4,D,J,1,1-1-80,7,,\n"})
    later = store(os.path.join(scratch, "later"), {
        "hr/c.csv": b"1,A,J,,1-1-80,100.10,,20\n2,B,J,1,1-1-80,60.5,5,10\n3,C,J,1,1-1-80,1,,99\n3,C,J,1,1-1-80,N/A,,10\n"})
    depts = store(os.path.join(scratch, "depts"), {"d.csv": b"10,Old,X\n20,Sales,Y\n\n10,Accounts,X\n20\n"})
    out = jobs.payroll_reconciliation_job(spark, first, later, depts, os.path.join(scratch, "out"))
    got = {tuple(r) for r in jobs.read_payroll_reconciliation(spark, out).collect()}
    assert got == {
        ("10", "Accounts", "X", 2, 1, 150.1, 60.5, -89.6), ("20", "Sales", "Y", 0, 1, 0.0, 100.1, 100.1),
        ("99", None, None, 0, 1, 0.0, 1.0, 1.0), (None, None, None, 1, 1, 7.0, 7.0, 0.0)}


def test_output_inside_a_read_folder_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        jobs.weather_files_ingest_job(spark, scratch, os.path.join(scratch, "out"))
