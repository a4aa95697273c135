"""Fixed-width weather observation fields as Spark column expressions.

A line holds one observation.  Offsets below are 1-based character positions,
as Spark's ``substring`` counts them:

* 5-15   station (USAF and WBAN ids, eleven digits)
* 16-19  year, 16-27 observation time ``yyyyMMddHHmm`` in UTC
* 88-92  air temperature: a sign or digit and four digits, tenths of a degree
* 93     temperature quality code

Other measured elements are in ELEMENTS.

Everything here is a built-in expression, so parsing stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality codes that mark a temperature as usable.
ACCEPTED_QUALITY = ("0", "1", "4", "5", "9")
# Temperature text that marks a missing reading (only the positive value).
MISSING_TEMPERATURE = 9999
# Readings strictly above this many tenths of a degree are reported as suspect.
SUSPECT_THRESHOLD = 1000
# A line needs at least this many characters to reach the quality code.
MIN_LINE_CHARS = 93
# First character, width and missing value of each measured element; its quality code follows it.
ELEMENTS = {
    "wind_speed": (66, 4, 9999),
    "visibility": (79, 6, 999999),
    "temperature": (88, 5, MISSING_TEMPERATURE),
    "dew_point": (94, 5, 9999),
    "pressure": (100, 5, 99999),
}
# Elements written with a sign; the others hold digits only.
SIGNED_ELEMENTS = ("temperature", "dew_point")
# Quality label given to a line that cannot be parsed.
BAD = "bad"

_YEAR = r"^[0-9]{4}$"
_TEMPERATURE = r"^[-+0-9][0-9]{4}$"
_STATION = r"^[0-9]{11}$"
_DATETIME = r"^[0-9]{12}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def year_text(value: Column | str) -> Column:
    return F.substring(_c(value), 16, 4)


def temperature_text(value: Column | str) -> Column:
    return F.substring(_c(value), 88, 5)


def quality_text(value: Column | str) -> Column:
    return F.substring(_c(value), 93, 1)


def station_text(value: Column | str) -> Column:
    return F.substring(_c(value), 5, 11)


def datetime_text(value: Column | str) -> Column:
    return F.substring(_c(value), 16, 12)


def has_year(value: Column | str) -> Column:
    return year_text(value).rlike(_YEAR)


def has_temperature(value: Column | str) -> Column:
    return temperature_text(value).rlike(_TEMPERATURE)


def long_enough(value: Column | str) -> Column:
    return F.length(_c(value)) >= MIN_LINE_CHARS


def well_formed(value: Column | str) -> Column:
    """Long enough, four ASCII digits of year, sign-or-digit plus four digits."""
    return long_enough(value) & has_year(value) & has_temperature(value)


def parsed_year(value: Column | str) -> Column:
    return F.when(well_formed(value), year_text(value).try_cast("int"))


def parsed_temperature(value: Column | str) -> Column:
    """Five characters read as a number: '+' ignored, '-' negates, '00022' is 22."""
    return F.when(well_formed(value), temperature_text(value).try_cast("int"))


def parsed_quality(value: Column | str) -> Column:
    return F.when(well_formed(value), quality_text(value)).otherwise(F.lit(BAD))


def is_valid(temperature: Column | str, quality: Column | str) -> Column:
    """Present (not NULL, not +9999) and carrying an accepted quality code."""
    t = _c(temperature)
    ok = t.isNotNull() & (t != F.lit(MISSING_TEMPERATURE)) & _c(quality).isin(*ACCEPTED_QUALITY)
    return F.coalesce(ok, F.lit(False))


def element(value: Column | str, name: str) -> Column:
    """A measured element as a number, NULL where it is missing, unreadable, cut off or of rejected quality."""
    start, width, missing = ELEMENTS[name]
    text = F.substring(_c(value), start, width)
    first = "[-+0-9]" if name in SIGNED_ELEMENTS else "[0-9]"
    number = text.try_cast("int")
    usable = text.rlike(f"^{first}[0-9]{{{width - 1}}}$") & (number != missing)
    return F.when(usable & F.substring(_c(value), start + width, 1).isin(*ACCEPTED_QUALITY), number)


def has_station(value: Column | str) -> Column:
    return station_text(value).rlike(_STATION)


def observed_at(value: Column | str) -> Column:
    """Characters 16-27 as a UTC timestamp, NULL unless a real date and time."""
    t = datetime_text(value)

    def part(start: int, n: int) -> Column:
        return F.substring(t, start, n).try_cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0), F.lit("UTC")
    )
    return F.when(t.rlike(_DATETIME), ts)


def observed_month(value: Column | str) -> Column:
    """UTC calendar month of the observation, read from the fixed fields."""
    return F.substring(datetime_text(value), 5, 2).try_cast("int")


def observed_hour(value: Column | str) -> Column:
    """UTC hour of the observation, read from the fixed fields."""
    return F.substring(datetime_text(value), 9, 2).try_cast("int")


def observed_date(value: Column | str) -> Column:
    """UTC calendar date of the observation, read from the fixed fields."""
    t = datetime_text(value)
    return F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 5, 2).try_cast("int"),
        F.substring(t, 7, 2).try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    )
