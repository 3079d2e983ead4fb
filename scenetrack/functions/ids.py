"""Column expressions for scene and granule identifiers.

A granule ID reads ``product.platform.tile.YYYYDDDTHHMMSS.vMAJOR.MINOR``;
a source scene ID is an underscore-separated Sentinel-2 product name whose
token 2 holds the sensing time and token 5 the tile. All functions here are
built-in Spark expressions, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def time_token_parts(token: Column | str) -> dict[str, Column]:
    """Parse a strict ``yyyyDDD'T'HHmmss`` token.

    Returns the date, the midnight-based timestamp and a validity flag.
    Four-digit year, day 001 to the year's last day, hour 00-23, minute and
    second 00-59; anything else is invalid (no day-of-year roll-over).
    """
    token = _col(token)
    shaped = F.coalesce(token.rlike(r"^[0-9]{7}T[0-9]{6}\z"), F.lit(False))
    day = F.when(shaped, F.try_to_date(F.substring(token, 1, 7), "yyyyDDD"))
    hh, mm, ss = _digits(token, 9, 2), _digits(token, 11, 2), _digits(token, 13, 2)
    time_ok = (hh < 24) & (mm < 60) & (ss < 60)
    valid = shaped & day.isNotNull() & F.coalesce(time_ok, F.lit(False))
    begin = F.when(valid, F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hh, mm, ss.cast("decimal(16,6)")))
    return {"valid": valid, "date": F.when(valid, day), "begin": begin}


def granule_parts(granule_id: Column | str) -> dict[str, Column]:
    """Split and validate a granule ID.

    Valid needs exactly six dot-separated parts with a strict time token in
    part 3. Derived columns are NULL for invalid IDs.
    """
    gid = _col(granule_id)
    parts = F.split(gid, r"\.", -1)
    six = F.coalesce(F.size(parts) == 6, F.lit(False))
    token = F.when(six, F.get(parts, 3))
    tp = time_token_parts(token)
    valid = six & tp["valid"]

    def part(i: int) -> Column:
        return F.when(valid, F.get(parts, i))

    version = F.when(valid, F.concat(F.get(parts, 4), F.lit("."), F.get(parts, 5)))
    return {
        "valid": F.coalesce(valid, F.lit(False)),
        "product": part(0),
        "platform": part(1),
        "tile": part(2),
        "begin_datetime": F.when(valid, tp["begin"]),
        "version": version,
        "acquisition_date": F.when(valid, tp["date"]),
        "time_token": part(3),
    }


def granule_acquisition_date(granule_id: Column | str) -> Column:
    """Acquisition date of a granule ID, NULL when the ID does not parse."""
    return granule_parts(granule_id)["acquisition_date"]


def granule_tile(granule_id: Column | str) -> Column:
    """Part 2 of the dot-split ID, NULL when there are fewer than three parts."""
    return F.get(F.split(_col(granule_id), r"\.", -1), 2)


def job_name(granule_id: Column | str, attempt: Column | str) -> Column:
    """Job name of a work item: dots become dashes, then ``_{attempt}``."""
    return F.concat(F.translate(_col(granule_id), ".", "-"), F.lit("_"),
                    _col(attempt).cast("string"))


def base_name(key: Column | str) -> Column:
    """Last path segment of an object key."""
    return F.substring_index(_col(key), "/", -1)


def strip_extension(name: Column | str) -> Column:
    """Drop the last extension, as a path splitter does: leading dots never
    start an extension, so ``x.SAFE.zip`` gives ``x.SAFE`` and ``.zip`` stays."""
    return F.regexp_replace(_col(name), r"(?s)^(\.*[^.].*)\.[^.]*$", "$1")


def scene_columns(df: DataFrame, source: str = "source_granule_id") -> DataFrame:
    """Add granule_id, tile, acquisition_date, attempt and a reject ``_reason``
    derived from the source scene ID column.

    Token 2 must start with a real ``yyyyMMdd`` date, then ``T`` and a valid
    ``HHmmss`` time; token 5 is the tile. Platform is S30 and version v2.0.
    Each step is its own projection so no value is computed twice.
    """
    tokens = df.withColumn("_tok", F.split(F.col(source), "_", -1))
    t = tokens.withColumn("_enough", F.coalesce(F.size("_tok") >= 6, F.lit(False))).withColumn(
        "_t2", F.when(F.col("_enough"), F.get(F.col("_tok"), 2))).withColumn(
        "tile", F.when(F.col("_enough"), F.get(F.col("_tok"), 5)))
    t = t.withColumn("_shaped", F.coalesce(F.col("_t2").rlike(r"^[0-9]{8}T[0-9]{6}"), F.lit(False)))
    t = t.withColumn("acquisition_date", F.when(
        F.col("_shaped"), F.try_to_date(F.substring("_t2", 1, 8), "yyyyMMdd"))).withColumn(
        "_hms", F.substring("_t2", 10, 6))
    hms = F.col("_hms")
    time_ok = (_digits(hms, 1, 2) < 24) & (_digits(hms, 3, 2) < 60) & (_digits(hms, 5, 2) < 60)
    t = t.withColumn("_date_ok", F.col("_shaped") & F.col("acquisition_date").isNotNull()
                     & F.coalesce(time_ok, F.lit(False)))
    t = t.withColumn("granule_id", F.when(F.col("_date_ok"), F.concat(
        F.lit("HLS.S30."), F.col("tile"), F.lit("."), F.date_format("acquisition_date", "yyyyDDD"),
        F.lit("T"), hms, F.lit(".v2.0"))))
    t = t.withColumn("_six", F.coalesce(F.size(F.split("granule_id", r"\.", -1)) == 6, F.lit(False)))
    reason = (F.when(~F.col("_enough"), F.lit("fewer than six name tokens"))
              .when(~F.col("_date_ok"), F.lit("bad sensing date or time"))
              .when(~F.col("_six"), F.lit("granule id does not have six parts")))
    return (t.withColumn("_reason", reason)
            .withColumn("acquisition_date", F.when(F.col("_date_ok"), F.col("acquisition_date")))
            .withColumn("attempt", F.lit(0))
            .drop("_tok", "_enough", "_t2", "_shaped", "_hms", "_date_ok", "_six"))
