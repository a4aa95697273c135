"""Events from the lines of log files.

A log line starts with a time, a level and a source in square brackets::

    2024-05-06 07:08:09 WARN [worker-3] disk almost full

The lines up to the file's next log line, such as a stack trace, belong to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import relational

#: Time, level, source and, after one space, the message.
LOG_LINE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9] ([A-Z]+) \[([^\]]+)\](?: ([\s\S]*))?\z"


def logged_at(value: Column | str) -> Column:
    """The time of a log line, read as UTC; NULL for any other line, and for a date or time that doesn't exist."""
    v = F.col(value) if isinstance(value, str) else value
    year, *rest = (F.substring(v, start, n).try_cast("int") for start, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)))
    return F.when(v.rlike(LOG_LINE) & (year > 0), F.try_make_timestamp(year, *rest, F.lit("UTC")))


def log_events(lines: DataFrame) -> DataFrame:
    """One row per log line, its ``message`` continued by the lines that follow it.

    ``lines`` has ``file_path``, ``line_no`` and ``value``.  A file may hold most of
    all lines: finding each line's event cuts such a file into ranges, and only
    the lines of one event come together.
    """
    timed = lines.select("file_path", "line_no", "value", logged_at("value").alias("logged_at"))
    opening = timed.filter("logged_at IS NOT NULL")
    following = relational.last_before(
        timed.filter("logged_at IS NULL"), opening, "file_path", "file_path", ["line_no"], {"line_no": "event"})
    held = opening.withColumn("event", F.col("line_no")).unionByName(following.filter("event IS NOT NULL"))
    events = held.groupBy("file_path", F.col("event").alias("line_no")).agg(
        F.max("logged_at").alias("logged_at"), F.count(F.lit(1)).alias("n_lines"),
        F.transform(F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda line: line["value"]).alias("values"),
    )
    level, source, message = (F.regexp_extract(F.col("values")[0], LOG_LINE, i) for i in (1, 2, 3))
    more = F.slice("values", F.lit(2), F.size("values"))
    return events.select(
        "file_path", "line_no", "logged_at", level.alias("level"), source.alias("source"), "n_lines",
        F.array_join(F.concat(F.array(message), more), "\n", "").alias("message"),
    )


def lines_before_events(lines: DataFrame) -> DataFrame:
    """The lines that belong to no event: those before their file's first log line."""
    first = lines.filter(logged_at("value").isNotNull()).groupBy("file_path").agg(F.min("line_no").alias("_first"))
    placed = relational.lookup_join(lines, first, ["file_path"])
    return placed.filter(F.col("_first").isNull() | (F.col("line_no") < F.col("_first"))).select(
        "file_path", "line_no", "value")
