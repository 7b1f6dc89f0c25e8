"""Forecast file names and times.

A short-range lead file is named
``nwm.YYYYMMDD/short_range/nwm.tHHz.short_range.channel_rt.fNNN.conus.nc``;
the path alone gives the cycle (run time) and the lead hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed-width tail of the path (date folder and file name): 70 characters.
FORECAST_TAIL_PATTERN = r"^nwm\.\d{8}/short_range/nwm\.t\d{2}z\.short_range\.channel_rt\.f\d{3}\.conus\.nc$"
FORECAST_TAIL_LENGTH = 70
# File name alone, as linked from an index page.
FORECAST_FILE_PATTERN = r"^nwm\.t(\d{2})z\.short_range\.channel_rt\.f(\d{3})\.conus\.nc$"


def utc_hour_timestamp(date8: Column, hour: Column) -> Column:
    """Timestamp of ``yyyyMMdd`` plus ``hour`` hours, in UTC; NULL when invalid."""
    return F.try_make_timestamp(
        F.substring(date8, 1, 4).cast("int"),
        F.substring(date8, 5, 2).cast("int"),
        F.substring(date8, 7, 2).cast("int"),
        hour.cast("int"),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def parse_forecast_path(path: Column) -> Column:
    """struct(run_time timestamp, lead_hour int); NULL fields when the path does not parse.

    The file name has a fixed width, so one anchored match on the path's tail
    validates it and the fields are read at fixed offsets: a single cheap test
    per row instead of one unanchored search per field.
    """
    tail = F.substring(path, -FORECAST_TAIL_LENGTH, FORECAST_TAIL_LENGTH)
    n = F.length(path)
    at_folder = (n == FORECAST_TAIL_LENGTH) | (
        (n > FORECAST_TAIL_LENGTH) & (F.substring(path, -FORECAST_TAIL_LENGTH - 1, 1) == "/")
    )
    date8 = F.substring(tail, 5, 8)
    hour = F.substring(tail, 31, 2)
    lead = F.substring(tail, 59, 3)
    ok = at_folder & tail.rlike(FORECAST_TAIL_PATTERN) & (hour.cast("int") < 24)
    run_time = F.when(ok, utc_hour_timestamp(date8, hour))
    lead_hour = F.when(run_time.isNotNull(), lead.cast("int"))
    return F.struct(run_time.alias("run_time"), lead_hour.alias("lead_hour"))


def add_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def utc_format(ts: Column, pattern: str, session_tz: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    if session_tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        return F.date_format(ts, pattern)
    return F.date_format(F.to_utc_timestamp(ts, session_tz), pattern)


def utc_hour_floor(ts: Column) -> Column:
    """Truncate an instant to the whole UTC hour (time-zone independent)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
