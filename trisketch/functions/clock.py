"""Time bucketing for TIMESTAMP_NTZ columns, using integer buckets that are cheap to group by and offset.

``date_trunc`` would convert through the session time zone and shift hours that fall in a daylight saving gap.
These expressions return the same result in every time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_GRAIN = {"hour": 1, "day": 24, "week": 168}
# 1970-01-05, the first Monday after the epoch.
_FIRST_MONDAY_EPOCH_HOUR = 96


def day_number(timestamp_col: str) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's date."""
    return F.expr(f"unix_date(date(`{timestamp_col}`))")


def hour_number(timestamp_col: str) -> Column:
    """Return the number of hours from 1970-01-01 to the timestamp's wall-clock hour."""
    return F.expr(f"unix_date(date(`{timestamp_col}`)) * 24 + hour(`{timestamp_col}`)")


def hour_start(hour: str | int, offset_minutes: int = 0) -> Column:
    """Return the start timestamp of an ``hour_number`` (a column name or literal), plus ``offset_minutes``."""
    hour_sql = f"`{hour}`" if isinstance(hour, str) else hour
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, {hour_sql}, {offset_minutes:d})"
    )


def truncate_hour_number(grain: str, hour_col: str) -> Column:
    """Truncate an ``hour_number`` to the start of its hour, day or week. Weeks start on Monday."""
    return F.expr(
        f"`{hour_col}` - pmod(`{hour_col}` - {_FIRST_MONDAY_EPOCH_HOUR}, {HOURS_PER_GRAIN[grain]})"
    )


def explode_hour_offsets(hour_col: str, offsets: range) -> Column:
    """Return a generator expression that emits one row per offset, with the hour shifted by that offset."""
    return F.expr(
        f"explode(sequence(`{hour_col}` + {offsets[0]}, `{hour_col}` + {offsets[-1]}))"
    )
