"""Classes, validity flags, severity flags and time buckets of quakes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakelake.functions.timeparts import local_date, local_hour

# Magnitude classes: a value below each bound gets the label at the same
# position; anything else (including null) is "great".
MAGNITUDE_BOUNDS = (3.0, 4.0, 5.0, 6.0, 7.0, 8.0)
MAGNITUDE_LABELS = ("micro", "minor", "light", "moderate", "strong", "major")
MAGNITUDE_TOP_LABEL = "great"

# Depth classes in kilometres; anything else (including null) is "deep".
DEPTH_BOUNDS = (70.0, 300.0)
DEPTH_LABELS = ("shallow", "intermediate")
DEPTH_TOP_LABEL = "deep"

MAGNITUDE_CATEGORIES = (*MAGNITUDE_LABELS, MAGNITUDE_TOP_LABEL)
DEPTH_CATEGORIES = (*DEPTH_LABELS, DEPTH_TOP_LABEL)

# Inclusive range of a plausible magnitude.
MAGNITUDE_VALID_RANGE = (0.0, 10.0)

HIGH_MAGNITUDE = 6.0
MAJOR_MAGNITUDE = 7.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_label(
    value: Column | str,
    bounds: Sequence[float],
    labels: Sequence[str],
    otherwise: str,
    null_label: str | None = None,
) -> Column:
    """Label of the first bound the value lies below, else ``otherwise``.

    A null value falls through to ``otherwise`` unless ``null_label`` is given.
    """
    if len(bounds) != len(labels):
        raise ValueError("bounds and labels differ in length")
    v = _col(value)
    chain = None
    if null_label is not None:
        chain = F.when(v.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        cond = v < F.lit(bound)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit(otherwise))


def magnitude_category(magnitude: Column | str = "magnitude", null_label: str | None = None) -> Column:
    return step_label(magnitude, MAGNITUDE_BOUNDS, MAGNITUDE_LABELS, MAGNITUDE_TOP_LABEL, null_label)


def depth_category(depth_km: Column | str = "depth_km", null_label: str | None = None) -> Column:
    return step_label(depth_km, DEPTH_BOUNDS, DEPTH_LABELS, DEPTH_TOP_LABEL, null_label)


def magnitude_valid(magnitude: Column | str = "magnitude") -> Column:
    low, high = MAGNITUDE_VALID_RANGE
    return _col(magnitude).between(low, high)


def depth_valid(depth_km: Column | str = "depth_km") -> Column:
    return _col(depth_km) > F.lit(0.0)


def is_high_magnitude(magnitude: Column | str = "magnitude") -> Column:
    return _col(magnitude) >= F.lit(HIGH_MAGNITUDE)


def is_major_earthquake(magnitude: Column | str = "magnitude") -> Column:
    return _col(magnitude) >= F.lit(MAJOR_MAGNITUDE)


def event_date(ts: Column | str = "event_datetime", zone: str = "UTC") -> Column:
    return local_date(_col(ts), zone)


def event_hour(ts: Column | str = "event_datetime", zone: str = "UTC") -> Column:
    return local_hour(_col(ts), zone)
