"""Time expressions. Event times are epoch milliseconds in a ``bigint``; derived times are
``timestamp_ntz`` holding UTC wall-clock time, so the session time zone never matters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(ts: str | Column = "ts") -> Column:
    """Whole-second ``timestamp_ntz`` of epoch milliseconds, truncated toward zero.

    Spark's ``%`` keeps the sign of the dividend, so ``ts - ts % 1000`` is ``ts`` truncated
    toward zero to whole seconds: -1500 ms gives 1969-12-31 23:59:59.
    """
    ms = _col(ts).cast("long")
    seconds = ((ms - ms % F.lit(1000)) / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))


def epoch_ms_to_unit(ts: str | Column, seconds: int) -> Column:
    """Start of the clock unit of ``seconds`` (60 a minute, 3600 an hour) that holds the
    whole second of epoch milliseconds. Integer arithmetic, so no time zone plays a part."""
    ms = _col(ts).cast("long")
    whole = ((ms - ms % F.lit(1000)) / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", whole - F.pmod(whole, F.lit(seconds)), F.expr(_EPOCH))


def epoch_ms_to_timestamp(ts: str | Column = "ts") -> Column:
    """``timestamp_ntz`` of epoch milliseconds, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ts).cast("long"), F.expr(_EPOCH))


def weekday_sunday0(t: str | Column) -> Column:
    """Day of week, Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(t)) - F.lit(1)


def calendar_parts(t: str | Column = "start_time") -> list[Column]:
    """Year, month, day of month, hour, ISO week and weekday (Sunday = 0).

    The week is the ISO-8601 week while the year stays the calendar year, so 2018-12-31 is
    year 2018, week 1.
    """
    c = _col(t)
    return [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.hour(c).alias("hour"),
        F.weekofyear(c).alias("week"),
        weekday_sunday0(c).cast("int").alias("weekday"),
    ]


def week_monday(t: str | Column) -> Column:
    """The Monday on or before the date of ``t``, as a date."""
    d = F.to_date(_col(t))
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def iso_week_year(t: str | Column) -> Column:
    """ISO-8601 week-numbering year: the calendar year of the week's Thursday.

    2021-01-01 (a Friday) belongs to ISO year 2020, week 53.
    """
    d = F.to_date(_col(t))
    days_from_monday = (F.dayofweek(d) + F.lit(5)) % F.lit(7)
    return F.year(F.date_add(d, F.lit(3) - days_from_monday))
