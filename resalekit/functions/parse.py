"""Safe and strict parsing of the raw text columns.

Numbers that cannot be read become NULL; a month that cannot be read stops the job.
A plain ``try_cast`` is too lenient for numbers: it reads ``'nan'`` as NaN (which
poisons averages), ``'1d'`` as 1.0 and ``'Infinity'`` as infinity. The decimal
pattern below admits only sign, digits, fraction and exponent before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from resalekit.functions.text import trim_text

# Decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Whole number: optional sign and digits only, so '1982.0' is not one.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Sale month text: four-digit year, dash, two-digit month.
MONTH_FORMAT = "yyyy-MM"
USUAL_MONTH_PATTERN = r"\A[12][0-9]{3}-[0-9]{2}\z"

_INF = float("inf")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_double(col: Column | str) -> Column:
    """Trimmed text read as a finite decimal number, else NULL."""
    t = trim_text(_col(col))
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(v) != F.lit(_INF)), v)


def safe_long(col: Column | str) -> Column:
    """Trimmed text read as a whole number (no fraction, no exponent), else NULL."""
    t = trim_text(_col(col))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_valid_month(col: Column | str) -> Column:
    """True when the text is a real ``YYYY-MM`` month; NULL text gives NULL."""
    c = _col(col)
    return F.when(c.isNotNull(), F.try_to_date(c, MONTH_FORMAT).isNotNull())


def parse_month_strict(col: Column | str) -> Column:
    """``YYYY-MM`` text to the first day of that month.

    NULL stays NULL. Any other text that is not a real month raises, whatever the
    session's ANSI setting, so a bad month fails the whole job instead of silently
    dropping a sale. Months in the usual form are cast, which is faster than parsing by a format.
    """
    c = _col(col)
    usual = F.when(c.rlike(USUAL_MONTH_PATTERN), F.concat(c, F.lit("-01")).try_cast("date"))
    failed = F.raise_error(F.concat(F.lit("invalid sale month: "), c)).cast("date")
    return F.when(c.isNotNull(), F.coalesce(usual, F.try_to_date(c, MONTH_FORMAT), failed))
