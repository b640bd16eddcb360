"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# --------------------------------------------------------------------------- text


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Trim, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def title_case(c: Column | str) -> Column:
    """First letter of every word upper case, the rest lower case; NULL stays NULL."""
    return F.initcap(_col(c))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def row_label(name: Column | str = "employee_name", number: Column | str = "employee_number") -> Column:
    """Display label ``name (#number)``."""
    return F.format_string("%s (#%d)", _col(name), _col(number).cast("long"))


def norm_key(c: Column | str) -> Column:
    """Case-insensitive comparison key (lower case, white space significant)."""
    return F.lower(_col(c))


def is_blank(c: Column | str) -> Column:
    return _col(c).isNull() | (strip_ws(c) == "")


# ------------------------------------------------------------------------ numbers


def round_ratio(num: Column | str, den: Column | str, digits: int) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` and ``den`` are integer valued. The rounding is done on the exact
    rational value with integer arithmetic, so results never depend on how a
    binary double happens to approximate an average. NULL when ``den`` is 0 or
    NULL.
    """
    scale = 10 ** digits
    dec = "decimal(38,0)"
    n = (_col(num).cast(dec) * F.lit(scale).cast(dec)).cast(dec)
    d = _col(den).cast(dec)
    q = (F.abs(n) * 2 + d).cast(dec)
    t = (d * 2).cast(dec)
    # floor(q / t) without a rounded decimal quotient: q - (q mod t) is a
    # multiple of t, so the division below is exact.
    magnitude = ((q - F.pmod(q, t)) / t).cast("double")
    rounded = F.signum(n) * magnitude / F.lit(float(scale))
    safe = F.when(d.isNull() | (d == 0), F.lit(None).cast("double"))
    return safe.otherwise(rounded)


def bankers_ratio(num: Column | str, den: int) -> Column:
    """``num / den`` rounded to a whole number, exact halves to the even number."""
    return F.bround(_col(num).cast("decimal(20,0)") / F.lit(den), 0).cast("long")


# ---------------------------------------------------------------------- dates


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date."""
    dc = _col(d)
    return (F.year(dc) * 10000 + F.month(dc) * 100 + F.dayofmonth(dc)).cast("int")


def in_date_range(d: Column | str, start: str, end: str) -> Column:
    dc = _col(d)
    return dc.isNotNull() & (dc >= F.to_date(F.lit(start))) & (dc <= F.to_date(F.lit(end)))


#: Labels of review ratings 1..5, used as default review comments.
RATING_LABELS = {
    1: "Needs significant improvement",
    2: "Below expectations",
    3: "Meets expectations",
    4: "Exceeds expectations",
    5: "Outstanding performance",
}


def rating_label(r: Column | str) -> Column:
    rc = _col(r)
    expr = None
    for value, label in RATING_LABELS.items():
        expr = F.when(rc == value, F.lit(label)) if expr is None else expr.when(rc == value, F.lit(label))
    return expr


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
