"""Zone-less timestamp literals.

`lit(datetime)` makes a zoned timestamp through the Python host's time zone,
and a cast to `timestamp_ntz` then goes through the session's zone, so a naive
wall-clock time could shift when the two zones differ.  Building the literal
from its text keeps the wall-clock value exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
