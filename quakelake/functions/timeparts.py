"""Calendar parts of instants that do not depend on the session time zone.

For UTC the parts come from epoch arithmetic alone.  Other zones go through
``convert_timezone`` from the session zone, read when the plan is built.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

UTC_NAMES = {"UTC", "Z", "Etc/UTC", "GMT", "+00:00"}


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def _is_utc(zone: str) -> bool:
    return zone in UTC_NAMES


def _wall_clock(ts: Column, zone: str) -> Column:
    """Local wall-clock time of an instant in ``zone``, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit(_session_zone()), F.lit(zone), ts)


def local_date(ts: Column, zone: str = "UTC") -> Column:
    """Calendar date of an instant in ``zone``."""
    if _is_utc(zone):
        return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.to_date(_wall_clock(ts, zone))


def local_hour(ts: Column, zone: str = "UTC") -> Column:
    """Start of the hour holding an instant, with hours counted in ``zone``,
    returned as an instant."""
    if _is_utc(zone):
        micros = F.unix_micros(ts)
        return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
    # Taken off the instant itself: where clocks go back, a local hour names two instants.
    wall, micros = _wall_clock(ts, zone), F.unix_micros(ts)
    seconds = F.minute(wall) * 60 + F.floor(F.second(wall))
    return F.timestamp_micros(micros - seconds * 1_000_000 - F.pmod(micros, F.lit(1_000_000)))


def utc_midnight(day: Column) -> Column:
    """The instant at which a calendar date begins in UTC, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def utc_iso_text(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds and ``+00:00``."""
    wall = F.convert_timezone(F.lit(_session_zone()), F.lit("UTC"), ts)
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a double (negative when reversed)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def as_instant(value: datetime | date | str | None) -> datetime | None:
    """Normalise a run time to an aware UTC ``datetime``.

    Text is read as ISO-8601; text or datetimes without an offset are UTC.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_literal(value: datetime | date | str | None) -> Column:
    """A run-time literal; ``None`` means the query's current timestamp."""
    instant = as_instant(value)
    if instant is None:
        return F.current_timestamp()
    return F.lit(instant).cast("timestamp")
