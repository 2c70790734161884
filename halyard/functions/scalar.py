"""Column-level helpers shared by the study jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clock_hour(hhmm: ColumnOrName) -> Column:
    """Hour of a packed HHMM clock time; 2400 (midnight) gives 24."""
    return F.floor(_c(hhmm) / 100).cast("int")


def day_part(hour: ColumnOrName) -> Column:
    """Six-hour part of the day, 0..3 (hour 24 gives 4)."""
    return F.floor(_c(hour) / 6).cast("int")


def week_of_month(day: ColumnOrName) -> Column:
    """``day div 7 + 1``: days 1-6 are week 1 and day 28 starts week 5."""
    return (F.floor(_c(day) / 7) + 1).cast("int")


def digits_year(text: ColumnOrName) -> Column:
    """A year held as text: its integer when all digits and above 0, else
    null ('' , 'None', '0000' and other text give null)."""
    t = _c(text)
    value = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))
    return F.when(value > 0, value).cast("int")


def asset_age(year: ColumnOrName, built: ColumnOrName) -> Column:
    """Years between a build year (text) and an event year."""
    return (_c(year) - digits_year(built)).cast("int")


def date_from_parts(y: ColumnOrName, m: ColumnOrName, d: ColumnOrName) -> Column:
    """A date from year, month and day; impossible dates give null."""
    return F.try_to_date(F.concat_ws("-", _c(y), _c(m), _c(d)), "y-M-d")


def parse_local_time(text: ColumnOrName) -> Column:
    """Wall-clock timestamp from ``YYYY-MM-DD HH:MM:SS[+HH:MM]`` text: the first
    19 characters are read zone-free, the offset is dropped, not applied."""
    head = F.substring(_c(text), 1, 19)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  head.try_cast("timestamp_ntz"))


def month_label(ts: ColumnOrName) -> Column:
    """Unpadded ``year-month`` label such as '2017-3'."""
    return F.concat_ws("-", F.year(_c(ts)).cast("string"), F.month(_c(ts)).cast("string"))


def pip_scale(symbol: ColumnOrName) -> Column:
    """Pips per price unit: 100 when the quote currency (characters 4-6 of
    the pair) is JPY, else 10000."""
    return F.when(F.substring(_c(symbol), 4, 3) == "JPY", F.lit(100.0)).otherwise(F.lit(10000.0))


def recency_months(days: ColumnOrName) -> Column:
    """Elapsed mean months (30.436875 days each), truncated."""
    return F.floor(_c(days) / F.lit(30.436875)).cast("int")


def nan_to_null(col: ColumnOrName) -> Column:
    """NaN is treated as missing everywhere."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def is_bad_number(col: ColumnOrName) -> Column:
    """Null, NaN, +inf or -inf."""
    c = _c(col)
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def empty_to_null(arr: ColumnOrName) -> Column:
    """An empty list becomes missing."""
    a = _c(arr)
    return F.when(F.size(a) > 0, a)


def has_element(arr: ColumnOrName, value: str) -> Column:
    """Exact membership; false for a missing list."""
    return F.coalesce(F.array_contains(_c(arr), F.lit(value)), F.lit(False))


def safe_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Sample Pearson correlation over complete pairs, null when fewer than two
    pairs or either side is constant (``corr`` would raise or give NaN).

    Aggregate expression: use inside ``agg``."""
    xc, yc = _c(x).cast("double"), _c(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xx, yy = F.when(both, xc), F.when(both, yc)
    sx, sy = F.stddev_samp(xx), F.stddev_samp(yy)
    r = F.try_divide(F.covar_samp(xx, yy), sx * sy)
    return F.when((F.count(xx) >= 2) & (sx > 0) & (sy > 0),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
