"""Builders of made-up raw lines for tests."""

from __future__ import annotations

import datetime as dt


def ncdc_line(year: str, temp: str, quality: str, station: str = "01234567890",
              when: str = "01011200", tail: str = "", length: int | None = None) -> str:
    """A fixed-width weather line: station at 5-15, time 16-27, temperature 88-92, quality 93."""
    head = "0000" + station + year + when
    line = head + "7" * (87 - len(head)) + temp + quality + tail
    return line[:length] if length is not None else line


def weather_rows(values, start=dt.datetime(2000, 1, 1), path="ncdc/1950/a.gz"):
    """Rows of the weather_lines layout, one byte offset per value."""
    rows, off = [], 0
    for i, v in enumerate(values):
        rows.append((path, off, start + dt.timedelta(minutes=i), v))
        off += len(v.encode()) + 1
    return rows


WEATHER_SCHEMA = "file_path string, byte_offset bigint, ingest_ts timestamp, value string"
