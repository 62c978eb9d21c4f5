"""Calendar columns: weekday and time-slot codes and names, elapsed hours, ISO text.

All inputs are wall-clock ``timestamp_ntz`` values, so nothing depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (ISO weekday 1..7).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Time-slot names for slots 1..4.
SLOT_NAMES = ["Morning", "Afternoon", "Evening", "Night"]
# Last hour of each slot: 0-10 Morning, 11-16 Afternoon, 17-19 Evening, 20-23 Night.
SLOT_LAST_HOURS = [10, 16, 19, 23]


def day_code(ts: Column) -> Column:
    """ISO weekday: Monday 1 ... Sunday 7."""
    return (F.weekday(ts) + 1).cast("int")


def day_name(ts: Column) -> Column:
    """Full English weekday name."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), day_code(ts))


def day_name_of_code(code: Column) -> Column:
    """Weekday name for an ISO weekday code 1..7; other codes give null."""
    return F.try_element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), code)


def slot_code(ts: Column) -> Column:
    """Time slot of the clock hour: 1 Morning, 2 Afternoon, 3 Evening, 4 Night."""
    hour = F.hour(ts)
    expr = None
    for slot, last in enumerate(SLOT_LAST_HOURS, start=1):
        expr = F.when(hour <= last, F.lit(slot)) if expr is None else expr.when(hour <= last, F.lit(slot))
    return expr.cast("int")


def slot_name(ts: Column) -> Column:
    """Name of the time slot of the clock hour."""
    return F.element_at(F.array(*[F.lit(n) for n in SLOT_NAMES]), slot_code(ts))


def _wall_seconds(ts: Column) -> Column:
    """Seconds of the wall clock since 1970 began, with their fraction; no zone's clock changes count."""
    days = F.datediff(wall_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)


def wall_micros(ts: Column) -> Column:
    """Microseconds of the wall clock since 1970 began."""
    return (_wall_seconds(ts) * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds on the wall clock from start to end, truncated toward zero."""
    # Whole trip tables pass through this; an interval is far cheaper than adding up days, hours, minutes and seconds.
    return (end - start).cast("interval second").cast("long")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours on the wall clock from start to end, truncated toward zero (-59 min is 0 hours)."""
    seconds = seconds_between(start, end)
    return ((seconds - seconds % 3600) / 3600).cast("long")


def wall_text(ts: Column) -> Column:
    """Wall-clock time as yyyy-MM-dd HH:mm:ss."""
    return F.substring(ts.cast("string"), 1, 19)


def iso_timestamp(ts: Column, zone: str = "America/New_York") -> Column:
    """Wall-clock time as yyyy-MM-ddTHH:mm:ss.SSS plus the zone's UTC offset then.

    Example: 2015-03-10 23:41:51 in America/New_York gives
    2015-03-10T23:41:51.000-04:00.
    """
    offset = seconds_between(F.convert_timezone(F.lit(zone), F.lit("UTC"), ts), ts)
    magnitude = F.abs(offset)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    hh = F.lpad((magnitude / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((magnitude % 3600) / 60).cast("int").cast("string"), 2, "0")
    millis = F.rpad(F.substring(ts.cast("string"), 21, 3), 3, "0")
    return F.concat(F.replace(wall_text(ts), F.lit(" "), F.lit("T")), F.lit("."), millis, sign, hh, F.lit(":"), mm)


def hour_start(ts: Column) -> Column:
    """The wall-clock hour holding ts, as timestamp_ntz, without any zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.make_date(F.year(ts), F.month(ts), F.dayofmonth(ts))
