"""Reading event-line timestamp text in the two accepted layouts.

Lines carry ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``.  Two readers:

* lenient: the behaviour of a lenient Java ``SimpleDateFormat``.  Fields are
  one or more digits, anything after the seconds (fraction, zone) is ignored
  and the wall time kept, and out-of-range fields roll over into the next
  unit (Feb 30 is Mar 2, month 13 is January of the next year, hour 25 is
  1 am the next day).  The rollover is computed by adding days and
  seconds to the first of the month; only results outside Spark's range are null.
* strict: exactly the two layouts with two-digit fields and a real date.

Both return TIMESTAMP_NTZ at whole-second precision and null for text that
does not match.  Everything is a JVM expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LENIENT_PATTERN = r"^[0-9]+-[0-9]+-[0-9]+[ T][0-9]+:[0-9]+:[0-9]+"
STRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# No field above this value can give a timestamp in Spark's range, even in seconds.
_MAX_FIELD_VALUE = 10**13
# Likewise for the year after rollover, and for the days added to it.
_MAX_YEAR, _MAX_DAYS = 300_000, 200_000_000


def _using(value: Column, compute: Callable[[Column], Column]) -> Column:
    """``compute(value)`` with ``value`` evaluated once, however often ``compute`` uses it."""
    return F.get(F.transform(F.array(value), compute), F.lit(0))


def _fields(text: Column, pattern: str) -> Column:
    """The digit fields of text that matches as an array of numbers; values that no timestamp can have are null."""
    number = lambda x: F.when(x.try_cast("bigint") <= _MAX_FIELD_VALUE, x.try_cast("bigint"))
    return F.transform(F.split(F.regexp_extract(text, pattern, 0), "[-: T]"), number)


def _rolled_over(months: Column, seconds: Column) -> Column:
    """The timestamp that lies ``seconds`` after the start of a month, counted from January of the year 0."""
    whole_year = F.floor(months / 12)
    first = F.try_make_timestamp_ntz(
        F.when(whole_year <= _MAX_YEAR, whole_year).cast("int"), (F.pmod(months, F.lit(12)) + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    rest = F.pmod(seconds, F.lit(86400))
    days = F.floor((seconds - rest) / 86400)
    # One interval can't hold as many days as the range of timestamps, so they are added in two halves.
    shifted = lambda n: F.try_add(
        F.try_add(first, F.make_dt_interval(F.floor(n / 2).cast("int"))),
        F.make_dt_interval(n - F.floor(n / 2).cast("int"), F.lit(0), F.lit(0), rest.cast("decimal(18,6)")),
    )
    return _using(F.when(days <= _MAX_DAYS, days).cast("int"), shifted)


def lenient_timestamp(text: Column, trim_chars: str = " ") -> Column:
    """Lenient reading of timestamp text after trimming ``trim_chars`` from both ends."""

    def read(fields: Column) -> Column:
        year, month, day, hour, minute, second = (F.get(fields, F.lit(i)) for i in range(6))
        parts = F.struct((year * 12 + month - 1).alias("months"), ((day - 1) * 86400 + hour * 3600 + minute * 60 + second).alias("seconds"))
        return _using(parts, lambda p: _rolled_over(p["months"], p["seconds"]))

    return _using(_fields(F.btrim(text, F.lit(trim_chars)), LENIENT_PATTERN), read).cast("timestamp_ntz")


def strict_timestamp(text: Column) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` with a valid calendar date."""

    def read(fields: Column) -> Column:
        parts = [F.get(fields, F.lit(i)).cast("int") for i in range(6)]
        in_range = (parts[3] <= 23) & (parts[4] <= 59) & (parts[5] <= 59)
        return F.when(in_range, F.try_make_timestamp_ntz(*parts))

    return _using(_fields(text, STRICT_PATTERN), read)
