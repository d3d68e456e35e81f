"""Wall-clock literals for columns without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """``value`` as TIMESTAMP_NTZ.

    It goes through ISO text: a datetime literal is a zoned timestamp, which the session's time zone
    would shift.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
