"""Service-day time arithmetic as built-in column expressions.

A service day is the operating day of the network: clock times before the
rollover hour (03:00 by default) belong to the previous day and are written
24:00-26:59.  Times of day are integer *service seconds* since the service
day's midnight; instants are naive wall-clock ``timestamp_ntz`` values.  All
functions here return Columns and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLLOVER_HOUR = 3

_HMS = r"^\d{1,3}:[0-5]\d:[0-5]\d$"
_BOARD = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
_DAY = r"^\d{8}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_seconds(c) -> Column:
    """``H:MM:SS`` (hours may exceed 23, leading zero optional) to seconds.

    Empty or unparseable text gives null.  One pattern check, then plain
    substring arithmetic: small enough for whole-stage code generation.
    """
    t = F.trim(_col(c))
    h = F.substring_index(t, ":", 1).try_cast("int")
    m = F.substring(F.substring_index(t, ":", -2), 1, 2).try_cast("int")
    s = F.substring_index(t, ":", -1).try_cast("int")
    return F.when(t.rlike(_HMS), h * 3600 + m * 60 + s)


def yyyymmdd_to_date(c) -> Column:
    """``yyyyMMdd`` text to a date; anything else gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DAY), F.try_to_date(t, "yyyyMMdd"))


def board_timestamp(c) -> Column:
    """Board text ``dd/MM/yyyy HH:mm`` to a naive timestamp; impossible values give null."""
    t = F.trim(_col(c))

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast("int")

    return F.when(
        t.rlike(_BOARD),
        F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), F.lit(0)),
    )


def day_time_timestamp(day, time) -> Column:
    """``yyyyMMdd`` plus ``HH:MM:SS`` (a normal clock time) to a naive timestamp."""
    s = service_seconds(time)
    return service_timestamp(yyyymmdd_to_date(day), F.when(s < 86400, s))


def service_timestamp(service_date, seconds) -> Column:
    """Service day and service seconds to the wall-clock instant.

    Hours past 23 always roll over to the following calendar days.
    """
    return F.timestamp_add("SECOND", _col(seconds), _col(service_date).cast("timestamp_ntz"))


def service_date_of(ts, rollover_hour: int = ROLLOVER_HOUR) -> Column:
    """The service day an instant belongs to (before the rollover hour: the day before)."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(-rollover_hour), _col(ts)))


def service_seconds_of(ts, rollover_hour: int = ROLLOVER_HOUR) -> Column:
    """Seconds since the service day's midnight (so 01:32 becomes 91920)."""
    d = service_date_of(ts, rollover_hour)
    return F.timestamp_diff("SECOND", d.cast("timestamp_ntz"), _col(ts)).cast("int")


def format_service_time(seconds) -> Column:
    """Service seconds back to ``HH:MM:SS`` text (hours may exceed 23)."""
    s = _col(seconds)
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s % 3600 / 60), s % 60)


def seconds_between(a, b) -> Column:
    """Signed seconds from instant ``a`` to instant ``b`` (positive when b is later)."""
    return F.timestamp_diff("SECOND", _col(a), _col(b))


def epoch_seconds(service_date, seconds) -> Column:
    """Seconds since 1970-01-01 of the wall clock read as UTC."""
    return F.unix_date(_col(service_date)).cast("bigint") * 86400 + _col(seconds).cast("bigint")


def to_local_wall_clock(ts, zone: str = "Europe/Paris") -> Column:
    """A UTC instant to the naive wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def business_day(service_date) -> Column:
    """Monday to Friday; no holiday list is applied."""
    return F.weekday(_col(service_date)) < 5


def format_day(service_date) -> Column:
    return F.date_format(_col(service_date), "yyyyMMdd")


def station7(code) -> Column:
    """8-digit board code to the 7-digit station id; 7 digits stay; other lengths give null."""
    t = F.trim(_col(code))
    return F.when(t.rlike(r"^\d{8}$"), F.substring(t, 1, 7)).when(t.rlike(r"^\d{7}$"), t)


def station_of_stop(stop_id) -> Column:
    """Station id of a GTFS stop id: its last 7 characters."""
    return F.substring(_col(stop_id), -7, 7)


def train_num_of_trip(trip_id) -> Column:
    """Train number of a trip id: characters 6 to 11."""
    return F.substring(_col(trip_id), 6, 6)


def day_train_num(service_date, train_num) -> Column:
    return F.concat_ws("_", format_day(service_date), _col(train_num))


def null_text(c) -> Column:
    """Missing-value spellings (``nan``, ``Unknown``, empty) to a real null."""
    t = _col(c)
    return F.when(~F.lower(F.trim(t)).isin("nan", "unknown", ""), t)


def grid_points(lo, hi, begin: int, end: int, step: int) -> Column:
    """Array of grid instants ``begin + k*step`` (``<= end``) lying in ``[lo, hi]``.

    Empty when a bound is null or no grid instant falls in the interval; lets an operator explode
    only the snapshots that can matter for a row instead of the whole grid.
    """
    lo_c = F.greatest(_col(lo).cast("long"), F.lit(begin).cast("long"))
    hi_c = F.least(_col(hi).cast("long"), F.lit(end).cast("long"))
    first = F.lit(begin) + F.ceil((lo_c - F.lit(begin)) / F.lit(step)) * F.lit(step)
    last = F.lit(begin) + F.floor((hi_c - F.lit(begin)) / F.lit(step)) * F.lit(step)
    return F.when(
        _col(lo).isNotNull() & _col(hi).isNotNull() & (first <= last),
        F.sequence(first.cast("int"), last.cast("int"), F.lit(step)),
    ).otherwise(F.array().cast("array<int>"))


def full_grid(begin: int, end: int, step: int) -> Column:
    return F.sequence(F.lit(begin), F.lit(end), F.lit(step))
