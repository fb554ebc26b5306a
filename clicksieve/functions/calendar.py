"""Date and time features derived from the click timestamp."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofyear,
    hour,
    minute,
    second,
    weekday,
)

# ``dow`` runs from Monday = 0 to Sunday = 6, and ``day`` is the day of the month.
_EXTRACTORS = {
    "dow": weekday,
    "doy": dayofyear,
    "day": dayofmonth,
    "hour": hour,
    "minute": minute,
    "second": second,
}


def time_fields(names: Iterable[str]) -> dict[str, Column]:
    """Extract the named fields from ``click_time`` as a mapping for ``DataFrame.withColumns``."""
    return {name: _EXTRACTORS[name]("click_time").cast("bigint") for name in names}


def click_date() -> Column:
    """Return ``click_time`` cast to a date."""
    return col("click_time").cast("date")
