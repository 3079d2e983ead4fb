"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z\z"


def iso_utc_seconds(text: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC wall-clock TIMESTAMP_NTZ; NULL if unreadable."""
    def g(i: int) -> Column:
        return F.regexp_extract(text, _ISO, i).cast("int")
    ok = F.coalesce(text.rlike(_ISO), F.lit(False))
    return F.when(ok, F.try_make_timestamp_ntz(g(1), g(2), g(3), g(4), g(5),
                                               g(6).cast("decimal(16,6)")))


def date_midnight(text: Column) -> Column:
    """Read ``yyyy-MM-dd`` as a midnight TIMESTAMP_NTZ; NULL if unreadable."""
    return F.try_to_date(text, "yyyy-MM-dd").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def utc_now() -> Column:
    """The present as a UTC wall-clock TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())
