"""Column functions that turn feed record texts into typed values.

Every function returns a ``Column`` built from Spark built-ins, so the whole
conversion of a record stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal numbers with optional sign, fraction and exponent, with
# surrounding white space allowed.  Spark's own cast also accepts Java
# suffixes such as "15d" or "2f"; the pattern keeps those out.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Date, time to the minute or finer, and "Z" or an offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"

# Length of the quake identity: a prefix of the SHA-256 hex digest.
EVENT_KEY_LENGTH = 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_or_null(text: Column | str) -> Column:
    """Decimal text read as a double; null when absent or not a number."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def instant_or_null(text: Column | str) -> Column:
    """Text with a full date, a time and an offset read as an instant, else
    null.  Spark's own cast would complete a bare time or year from today's
    date and read text without an offset in the session's zone."""
    t = _col(text)
    return F.when(t.rlike(INSTANT_PATTERN), t.try_cast("timestamp"))


def fail_when_null(value: Column, message: str, shown: Column | None = None) -> Column:
    """Return ``value``, failing the running job on the first null.

    ``shown`` is the text included in the error, usually the input that
    could not be read.
    """
    detail = F.coalesce(shown.cast("string"), F.lit("<absent or null>")) if shown is not None else F.lit("")
    return F.when(value.isNull(), F.raise_error(F.concat(F.lit(message + ": "), detail))).otherwise(value)


def required_text(record: Column | str, key: str) -> Column:
    """The text under ``key``; a missing key or a JSON null fails the job."""
    value = _col(record)[key]
    return fail_when_null(value, f"feed record without {key}")


def event_key(date_time: Column | str, coordinates: Column | str) -> Column:
    """Quake identity: the first 16 hex digits of SHA-256 over the UTF-8 bytes
    of the unparsed DateTime text directly followed by the Coordinates text.

    No separator, trimming or case change: the same instant written with
    another offset, or other spacing in the coordinates, is another quake.
    """
    return F.substring(F.sha2(F.concat(_col(date_time), _col(coordinates)), 256), 1, EVENT_KEY_LENGTH)


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 text with an offset read as an instant; unreadable text fails the job."""
    t = _col(text)
    return fail_when_null(instant_or_null(t), "unreadable DateTime", t)


def parse_magnitude(text: Column | str) -> Column:
    """Magnitude text read strictly as a number; absent or bad text fails the job."""
    t = _col(text)
    return fail_when_null(number_or_null(t), "unreadable Magnitude", t)


def parse_depth(text: Column | str) -> Column:
    """Depth text such as ``"15 km"`` in kilometres, null where unreadable.

    Every ``" km"`` (case-sensitive, with its leading space) is removed and
    the remainder trimmed, so ``"15km"`` and ``"15 KM"`` give null.
    """
    stripped = F.trim(F.replace(_col(text), F.lit(" km"), F.lit("")))
    return number_or_null(stripped)


def text_or_empty(record: Column | str, key: str) -> Column:
    """The text under ``key`` exactly as received; ``""`` when the key is
    absent and null when it holds JSON null."""
    r = _col(record)
    return F.when(F.map_contains_key(r, F.lit(key)), r[key]).otherwise(F.lit(""))


def coordinate_part(coordinates: Column | str, n: int) -> Column:
    """The n-th comma-separated piece of ``"lat,lon"`` as a number, else null."""
    return number_or_null(F.split_part(_col(coordinates), F.lit(","), F.lit(n)))


def latitude(coordinates: Column | str) -> Column:
    return coordinate_part(coordinates, 1)


def longitude(coordinates: Column | str) -> Column:
    return coordinate_part(coordinates, 2)
