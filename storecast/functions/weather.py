"""Weather column expressions: temperature bands and observation times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature band labels of the reports, in kelvin as the service reports
# them.  Each band is open below and closed above; exactly 240 has no band.
BAND_BELOW_240 = "Temp < 240"
BAND_240_260 = "Temp - 240-260"
BAND_260_280 = "Temp - 260-280"
BAND_280_300 = "Temp - 280-300"
BAND_ABOVE_300 = "Temp > 300"

# Seconds from 1970 to the start of the year 1 and to the end of 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def temperature_band(temp: Column | str = "temp") -> Column:
    """The report's band of a temperature; NULL for NULL or exactly 240."""
    t = F.col(temp) if isinstance(temp, str) else temp
    return (F.when(t < 240, F.lit(BAND_BELOW_240))
            .when((t > 240) & (t <= 260), F.lit(BAND_240_260))
            .when((t > 260) & (t <= 280), F.lit(BAND_260_280))
            .when((t > 280) & (t <= 300), F.lit(BAND_280_300))
            .when(t > 300, F.lit(BAND_ABOVE_300)))


def local_time(epoch_seconds: Column, offset_seconds: Column) -> Column:
    """Local wall-clock time of an observation as ``timestamp_ntz``.

    ``1970-01-01 00:00:00`` plus ``dt + timezone`` seconds, computed without
    any session time zone, so it is the same in every zone.  NULL outside the
    years 1 to 9999.
    """
    seconds = F.try_add(epoch_seconds.try_cast("long"), offset_seconds.try_cast("long"))
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_add("SECOND", seconds, start))


def format_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zoneless time, with no zone shift.

    A plain cast never consults the session zone, unlike ``date_format``,
    which can move a wall-clock time that falls into a daylight-saving gap.
    """
    return ts.cast("timestamp_ntz").cast("string")
