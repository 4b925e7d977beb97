"""Epoch-second and zone-less time conversions.

Readings carry ``ts`` as whole epoch seconds and load times as zone-less
timestamps in UTC. Every conversion here is plain arithmetic against the
zone-less epoch, so results never depend on the session time zone, and all of
them stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Units accepted by boundary_diff, with the plural spellings older SQL used.
_UNITS = {
    "second": "SECOND",
    "seconds": "SECOND",
    "minute": "MINUTE",
    "minutes": "MINUTE",
    "hour": "HOUR",
    "hours": "HOUR",
    "day": "DAY",
    "days": "DAY",
}
_UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600, "DAY": 86400}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``seconds``, as a zone-less timestamp."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a zone-less timestamp, truncated (floor for
    times after 1970)."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ts))


def minute_index(seconds: Column | str) -> Column:
    """Whole minutes since the epoch of an epoch-second value (floor)."""
    return F.floor(_col(seconds) / F.lit(60)).cast("bigint")


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(day_number(seconds))


def day_number(seconds: Column | str) -> Column:
    """Whole UTC days since the epoch of an epoch-second value, as int."""
    return F.floor(_col(seconds) / F.lit(86400)).cast("int")


def epoch_hour(seconds: Column | str) -> Column:
    """Start of the UTC hour of an epoch-second value, zone-less."""
    return epoch_to_timestamp(F.floor(_col(seconds) / F.lit(3600)) * F.lit(3600))


def boundary_diff(unit: str, start_seconds: Column | str, end_seconds: Column | str) -> Column:
    """Signed count of ``unit`` boundaries crossed from start to end.

    Both ends are epoch seconds. 10:00:59 to 10:31:00 crosses 31 minute
    boundaries even though only 30 whole minutes elapse.
    """
    key = _UNITS.get(unit.strip().lower())
    if key is None:
        raise ValueError(f"unknown time unit {unit!r}")
    width = F.lit(_UNIT_SECONDS[key])
    return (
        F.floor(_col(end_seconds) / width) - F.floor(_col(start_seconds) / width)
    ).cast("bigint")


def as_epoch_seconds(instant: datetime) -> int:
    """Epoch seconds of a Python datetime; naive values are taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return int(instant.timestamp() // 1)


def recent_cutoff(as_of: datetime, minutes: int) -> int:
    """Smallest ``ts`` that lies within ``minutes`` minute boundaries of
    ``as_of``: the window reaches back to the start of the minute ``minutes``
    minutes before the minute of ``as_of``."""
    return (as_of_minute(as_of) - minutes) * 60


def as_of_minute(as_of: datetime) -> int:
    return as_epoch_seconds(as_of) // 60


def ntz_literal(instant: datetime) -> Column:
    """A zone-less timestamp literal with exactly the wall time of ``instant``.

    ``F.lit`` would interpret a naive datetime in the Python process's zone;
    a typed SQL literal does not.
    """
    if instant.tzinfo is not None:
        instant = instant.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ'{instant.isoformat(sep=' ')}'")
