"""Column expressions that turn the feeds' text cells into typed values.

The vendor files are read as text.  These functions apply the fixed
parsing rules of the summaries: which cells count as numbers, what a dash
means, how dates may be written, and how rounding is done.  They are plain
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed plain decimal number: "12", "-3.5", "+0.25", "1.", ".5".
# Spark's own cast also accepts forms such as "1d" and "NaN", so every
# numeric parse is guarded by this pattern first.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Accepted in-file date forms, tried in this order on the trimmed cell.
DATE_FORMS = (
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
)

# The pseudo-stock sector label carried by headline index rows in the stock feed.
INDEX_SECTOR = "株価指数"

# The file name's trailing YYYYMMDD before ".csv" is the snapshot date.
NAME_DATE = r"_([0-9]{8})\.csv$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_plain_number(col: Column | str) -> Column:
    """True when the cell is an optionally signed plain decimal number."""
    return F.coalesce(_c(col).rlike(PLAIN_NUMBER), F.lit(False))


def number_or_null(col: Column | str, strip_commas: bool = False) -> Column:
    """The cell as a double, or null when it is not a plain number."""
    c = _c(col)
    if strip_commas:
        c = F.replace(c, F.lit(","), F.lit(""))
    return F.when(is_plain_number(c), c.cast("double"))


def number_or_zero(col: Column | str, strip_commas: bool = False) -> Column:
    """The cell as a double; junk, dashes and nulls become 0."""
    return F.coalesce(number_or_null(col, strip_commas), F.lit(0.0))


def number_within(col: Column | str) -> Column:
    """The number in a hand-edited cell such as ``約 1.5`` or ``2.0％``: all but digits, points and minus signs is ignored."""
    return number_or_null(F.regexp_replace(_c(col), "[^0-9.-]", ""))


def market_cap_value(col: Column | str) -> Column:
    """Market cap in million yen: commas removed, exactly ``-`` is 0, junk null."""
    c = _c(col)
    return F.when(c == "-", F.lit(0.0)).otherwise(number_or_null(c, strip_commas=True))


def parse_date(col: Column | str) -> Column:
    """A trimmed ``YYYYMMDD``, ``YYYY/M/D`` or ``YYYY-M-D`` cell as a date, else null."""
    t = F.trim(_c(col))
    out = None
    for pattern, fmt in DATE_FORMS:
        out = (F if out is None else out).when(t.rlike(pattern), F.try_to_date(t, fmt))
    return out


def name_date(file_name: Column | str) -> Column:
    """The snapshot date encoded in a landed file's name."""
    return F.try_to_date(F.regexp_extract(_c(file_name), NAME_DATE, 1), "yyyyMMdd")


def is_partial(file_name: Column | str) -> Column:
    """True for partial downloads, whose names end in ``.part``."""
    return _c(file_name).endswith(".part")


def round_half_even(col: Column | str, places: int = 3) -> Column:
    """Round the way NumPy does: scale, round half to even, unscale.

    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**places)
    return F.rint(_c(col) * scale) / scale + F.lit(0.0)


def blank_non_finite(col: Column | str) -> Column:
    """Null out NaN and infinite values."""
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def format_date(col: Column | str, style: str = "slash") -> Column:
    """Render a date as ``YYYY/MM/DD`` (slash), ``YYYY-MM-DD`` (dash) or ``YYYYMMDD`` (compact)."""
    fmt = {"slash": "yyyy/MM/dd", "dash": "yyyy-MM-dd", "compact": "yyyyMMdd"}[style]
    return F.date_format(_c(col), fmt)


def cap_band(market_cap: Column | str, bounds: tuple[float, float, float] = (10_000, 100_000, 1_000_000)) -> Column:
    """Market-cap band in million yen: small, mid, large, else mega.

    A null cap fails every comparison and lands in ``mega``, as in the
    original daily job.
    """
    c = _c(market_cap)
    small, mid, large = bounds
    return (
        F.when(c < small, "small")
        .when(c < mid, "mid")
        .when(c < large, "large")
        .otherwise("mega")
    )


# Display order of bands inside one log batch: names sorted by their original
# Japanese labels, which puts them in this order.
BAND_ORDER = ("mid", "large", "small", "mega")


def band_order(band: Column | str) -> Column:
    """Sort key of a band inside a log batch; the ``all`` row sorts after every band."""
    c = _c(band)
    out = F.when(c == BAND_ORDER[0], 0)
    for i, name in enumerate(BAND_ORDER[1:], start=1):
        out = out.when(c == name, i)
    return out.otherwise(len(BAND_ORDER))
