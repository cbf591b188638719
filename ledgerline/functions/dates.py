"""Date and time Column functions.

Stored results are ``timestamp_ntz`` (wall-clock time without a zone), built
with parsing and calendar arithmetic that do not depend on the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONTH_INVALID = "INVALID"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def parse_timestamp(c: ColumnOrName, fmt: str) -> Column:
    """Text to ``timestamp_ntz`` with a pattern that must match the whole text.

    Bad text or NULL gives NULL; a date-only pattern gives midnight.
    ``to_timestamp_ntz`` raises on bad text under ANSI mode, so it only runs
    on rows that the tolerant parser accepts.
    """
    s = _c(c)
    return F.when(F.try_to_timestamp(s, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(s, F.lit(fmt)))


def parse_timestamp_any(c: ColumnOrName, formats: list[str]) -> Column:
    """The first of several patterns that parses the whole text, else NULL."""
    return F.coalesce(*[parse_timestamp(c, f) for f in formats])


def reformat_date(c: ColumnOrName, from_fmt: str, to_fmt: str) -> Column:
    """Re-write date text from one pattern to another; bad text gives NULL."""
    return F.date_format(parse_timestamp(c, from_fmt), to_fmt)


def from_epoch_millis(c: ColumnOrName) -> Column:
    """Epoch milliseconds to the UTC wall-clock ``timestamp_ntz``, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _c(c), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """(end - start) in seconds as double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(1_000_000.0)


def int_key_to_date(c: ColumnOrName) -> Column:
    """A ``yyyyMMdd`` integer to DATE; NULL or an impossible date gives NULL."""
    return F.try_to_date(_c(c).cast("string"), "yyyyMMdd")


def date_to_int_key(d: Column) -> Column:
    """DATE to a ``yyyyMMdd`` integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def int_key(value: dt.date | str, shift_days: int = 0) -> int:
    """A date (optionally shifted) as a ``yyyyMMdd`` integer literal value."""
    d = as_date(value) + dt.timedelta(days=shift_days)
    return d.year * 10000 + d.month * 100 + d.day


def shift_days(c: ColumnOrName, days: int, as_int_key: bool = False) -> Column:
    """Day arithmetic; optionally returned as a ``yyyyMMdd`` integer."""
    out = F.date_add(_c(c), days)
    return date_to_int_key(out) if as_int_key else out


def month_name(d: ColumnOrName) -> Column:
    """Upper-case three-letter English month of a DATE, or 'INVALID'."""
    return F.coalesce(F.upper(F.date_format(_c(d), "MMM")), F.lit(MONTH_INVALID))


def stamp_run(df, run_ts: dt.datetime | None = None):
    """Add the run's date and timestamp to every row."""
    ts = F.lit(run_ts) if run_ts is not None else F.current_timestamp()
    return df.withColumns({"run_ts": ts, "run_date": F.to_date(ts)})
