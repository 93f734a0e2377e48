"""Column expressions shared by the planning jobs. All are built-in Spark functions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

QTY_SUM = T.DecimalType(38, 4)

# Month-first, 12-hour times as the test benches log them, e.g. 1/5/2018 3:04:05 PM or
# 03/07/2018 09:00:00 AM. Single pattern letters accept one or two digits.
TEST_TIME_FORMAT = "M/d/yyyy h:m:s a"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qty(c: str | Column) -> Column:
    """A quantity widened to the type of the planning totals."""
    return col(c).cast(QTY_SUM)


def date_lit(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def trimmed_length(c: str | Column) -> Column:
    """Length ignoring trailing spaces, as the ERP database measures part numbers."""
    return F.length(F.rtrim(col(c)))


def job_status(completion: str | Column = "JobCompletionDate") -> Column:
    """'Open' while a job has no completion date, else 'Closed'."""
    return F.when(col(completion).isNull(), F.lit("Open")).otherwise(F.lit("Closed"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed), negative when ``end`` is earlier."""
    return F.datediff(col(end), col(start))


def first_of_month(year: str | Column, month: str | Column) -> Column:
    """First day of the month; null when the parts do not form a date."""
    return F.try_make_timestamp_ntz(col(year), col(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast(T.DateType())


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months are consecutive integers."""
    return col(year) * F.lit(12) + col(month) - F.lit(1)


def parse_test_time(text: str | Column, name: str = "time") -> Column:
    """Parses a bench time to a timestamp without zone.

    Null or empty text gives null; any other text that does not parse stops the job with an error
    naming the text, so bad log rows are never silently dropped.
    """
    raw = col(text)
    cleaned = F.when(raw == "", F.lit(None).cast(T.StringType())).otherwise(raw)
    parsed = F.to_timestamp_ntz(cleaned, F.lit(TEST_TIME_FORMAT))
    return F.when(cleaned.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {name}: "), cleaned)).cast(T.TimestampNTZType())
                  ).otherwise(parsed)


def second_of_day(ts: Column) -> Column:
    return F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.second(ts)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed, fractional minutes from ``start`` to ``end`` (times without zone); null if either is null.

    Counted from calendar days and seconds of the day, so no time zone, and no daylight-saving shift of
    the session's zone, enters the difference.
    """
    a, b = col(start), col(end)
    seconds = (F.datediff(F.to_date(b), F.to_date(a)).cast(T.LongType()) * F.lit(86400)
               + second_of_day(b) - second_of_day(a))
    return seconds.cast(T.DoubleType()) / F.lit(60.0)
