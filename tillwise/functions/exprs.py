"""Column expressions shared by all operators.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Characters stripped from both ends of ids: Unicode white space, the no-break
# spaces and the ASCII separators U+001C..U+001F.
_WS_CLASS = r"[\s\u00A0\u2007\u202F\u0085\u001C-\u001F]"
_TRIM_PATTERN = rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+$"

# A plain decimal number, as written in the raw exports.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip Unicode white space, no-break spaces included, from both ends."""
    return F.regexp_replace(col(c), _TRIM_PATTERN, "")


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal value (Spark's HALF_UP)."""
    return F.round(col(c), digits)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Null-safe clip to [lo, hi]."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
    )


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (23:00 to 01:00 is 0, reversed -1)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("int")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields null for a zero or null divisor."""
    return F.try_divide(col(num), col(den))


def parse_number(c: str | Column) -> Column:
    """Parse text as a double after trimming; anything that is not a plain number is null."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_whole(c: str | Column, to: str = "bigint") -> Column:
    """Parse text as a whole number ('2.0' is 2); fractions and junk become null."""
    d = parse_number(c)
    return F.when(d == F.floor(d), d.try_cast(to))


def parse_local_time(c: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'dd/MM/yyyy HH:mm' as wall-clock time; else null."""
    t = trim_ws(c)
    iso = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
    dmy = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i).cast("int")

    iso_ts = F.try_make_timestamp_ntz(
        part(iso, 1), part(iso, 2), part(iso, 3), part(iso, 4), part(iso, 5), part(iso, 6).cast("decimal(16,6)")
    )
    dmy_ts = F.try_make_timestamp_ntz(
        part(dmy, 3), part(dmy, 2), part(dmy, 1), part(dmy, 4), part(dmy, 5), F.lit(0).cast("decimal(16,6)")
    )
    return F.when(t.rlike(iso), iso_ts).when(t.rlike(dmy), dmy_ts)


def null_count(cols: list[str], nan_cols: tuple[str, ...] = ("item_price",)) -> Column:
    """Number of null cells in a row over ``cols``; NaN in ``nan_cols`` counts as null."""
    terms = []
    for c in cols:
        cond = F.col(c).isNull()
        if c in nan_cols:
            cond = cond | F.isnan(F.col(c))
        terms.append(F.when(cond, 1).otherwise(0))
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out.cast("bigint")
