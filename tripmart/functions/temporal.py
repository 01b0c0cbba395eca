"""Wall-clock time expressions.

Every timestamp in this library is ``timestamp_ntz``: hours and weekdays are
read from the written clock time, so a clock-change day keeps its hours no
matter what the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, optionally followed by a blank or 'T' and a time with optional seconds and fraction.
_PICKUP_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"
# 'HH:mm' or 'HH:mm:ss' with hour 0-23 and minutes and seconds 0-59.
_CLOCK_TEXT = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$"


def pickup_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp."""
    return F.hour(ts).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(ts).cast("int")


def day_name(ts: Column) -> Column:
    """Full English day name, such as 'Monday'."""
    return F.date_format(ts, "EEEE")


def parse_pickup_text(text: Column) -> Column:
    """Parse ISO pickup text into ``timestamp_ntz``; anything else gives NULL.

    Accepts 'yyyy-MM-dd' alone (midnight) or followed by a blank or 'T' and
    'HH:mm' or 'HH:mm:ss' with an optional fraction. Surrounding blanks are
    ignored and impossible calendar values give NULL.
    """
    trimmed = F.trim(text)
    parsed = F.expr("try_cast(NULL as timestamp_ntz)")
    candidate = F.regexp_replace(trimmed, "T", " ").try_cast("timestamp_ntz")
    return F.when(trimmed.rlike(_PICKUP_TEXT), candidate).otherwise(parsed)


def parse_clock_time(text: Column) -> Column:
    """Seconds after midnight for 'HH:mm' or 'HH:mm:ss' text; NULL for anything else."""
    h = F.regexp_extract(text, _CLOCK_TEXT, 1).try_cast("int")
    m = F.regexp_extract(text, _CLOCK_TEXT, 2).try_cast("int")
    s = F.coalesce(F.regexp_extract(text, _CLOCK_TEXT, 4).try_cast("int"), F.lit(0))
    return F.when(text.rlike(_CLOCK_TEXT), h * 3600 + m * 60 + s)


def at_time_of_day(day: Column, seconds: Column) -> Column:
    """The wall-clock timestamp ``seconds`` after midnight of ``day``."""
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))


def wall_clock_instant(ts: Column) -> Column:
    """A ``timestamp`` instant whose UTC reading equals the wall clock ``ts``.

    Streaming watermarks need instants; this mapping uses no session time
    zone, so windows keep the written clock times on clock-change days.
    """
    seconds = F.unix_date(F.to_date(ts)).cast("decimal(20,6)") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 \
        + F.date_part(F.lit("SECOND"), ts)
    return F.timestamp_micros((seconds * 1_000_000).cast("bigint"))


def instant_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`: the UTC reading of an instant as ``timestamp_ntz``."""
    micros = F.unix_micros(instant)
    day = F.date_from_unix_date((micros / 86_400_000_000).cast("bigint") - F.when(micros % 86_400_000_000 < 0, 1)
                                .otherwise(0))
    rem = micros - F.unix_date(day).cast("bigint") * 86_400_000_000
    return F.timestamp_add("MICROSECOND", rem, day.cast("timestamp_ntz"))
