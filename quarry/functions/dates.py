"""Raw hire dates such as ``20-2月-81`` as calendar dates.

The first ``月`` (month marker) is dropped; what remains must be day, month
and year separated by ``-``: one or two ASCII digits of day, one or two of
month, and two or four of year.  A two-digit year ``YY`` means the year in
``[century_start, century_start + 99]`` that ends in ``YY``; four-digit years
are taken as written.  Impossible dates (31 February) and any other text give
NULL, never an error, so bad lines can be quarantined instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written after the month number in the payroll files.
MONTH_MARKER = "月"
DEFAULT_CENTURY_START = 1950
_SHAPE = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2}|[0-9]{4})\z"


def hire_date(raw: Column | str, century_start: int = DEFAULT_CENTURY_START) -> Column:
    col = F.col(raw) if isinstance(raw, str) else raw
    text = F.regexp_replace(col, "^([^月]*)月", "$1")
    ok = text.rlike(_SHAPE)
    day = F.regexp_extract(text, _SHAPE, 1).try_cast("int")
    month = F.regexp_extract(text, _SHAPE, 2).try_cast("int")
    year_txt = F.regexp_extract(text, _SHAPE, 3)
    yy = year_txt.try_cast("int")
    year = F.when(
        F.length(year_txt) == 2,
        F.lit(century_start) + F.pmod(yy - F.lit(century_start), F.lit(100)),
    ).otherwise(yy)
    made = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, made.cast("date"))
