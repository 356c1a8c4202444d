"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc`` and datetime literals convert through the session time zone, which shifts timestamps that fall
in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def floor_to_second(timestamp: Column) -> Column:
    return _seconds_to_timestamp(_seconds_since(timestamp, datetime.min))


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes`` past the hour. ``minutes`` must divide 60 evenly."""
    seconds = _seconds_since(timestamp, datetime.min)
    return _seconds_to_timestamp(seconds - seconds % (60 * minutes))


def epoch_seconds(timestamp: Column) -> Column:
    return _seconds_since(timestamp, datetime(1970, 1, 1))


def _seconds_since(timestamp: Column, origin: datetime) -> Column:
    return (timestamp - timestamp_literal(origin)).cast("bigint")


def _seconds_to_timestamp(seconds: Column) -> Column:
    return timestamp_literal(datetime.min) + seconds.cast("interval second")
