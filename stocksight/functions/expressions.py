"""Column expressions shared by the reports and the cleaning pipelines.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``strip_text``: the Unicode White_Space characters
# (tab to carriage return, space, next line, no-break space, Ogham space
# mark, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space) plus the
# four information separators U+001C to U+001F, the set Python's
# ``str.strip()`` removes.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Result type of every summed money or quantity column.
TOTAL_TYPE = "decimal(38,9)"
# Result type of a quantity times a price (two scale-9 decimals), exact.
AMOUNT_TYPE = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(c) -> Column:
    """A date or timestamp as its ``yyyy-MM`` month; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def day_key(c) -> Column:
    """The calendar day of a timestamp; NULL stays NULL."""
    return F.to_date(_col(c))


def fill_default(c, value) -> Column:
    """Fall back to ``value`` where ``c`` is NULL."""
    return F.coalesce(_col(c), F.lit(value))


def total(c) -> Column:
    """Sum of a scale-9 decimal column as ``decimal(38,9)``.

    Spark sums a ``decimal(19,9)`` into ``decimal(29,9)``; widening the
    result keeps every report's totals in one declared type.  NULLs are
    ignored and an all-NULL group gives NULL.
    """
    return F.sum(_col(c)).cast(TOTAL_TYPE)


def line_amount(quantity, price) -> Column:
    """Exact product of a quantity and a price, both scale-9 decimals.

    Multiplying two ``decimal(19,9)`` values would need 39 digits, so Spark
    would drop the last fractional digit.  The whole and the fractional part
    of the quantity are multiplied separately instead; both products are
    exact, and so is their ``decimal(38,18)`` sum.
    """
    quantity, price = _col(quantity), _col(price).cast("decimal(19,9)")
    whole = F.floor(quantity).cast("decimal(11,0)")
    rest = (quantity - whole).cast("decimal(10,9)")
    return (whole * price).cast("decimal(37,18)") + (rest * price).cast("decimal(37,18)")


def exact_difference(a, b, scale: int) -> Column:
    """``a - b`` for decimals of the given scale without losing digits.

    Subtracting two ``decimal(38,s)`` values asks for 39 digits and Spark
    would round away one fractional digit; both sides are narrowed to 37
    digits first so the result is an exact ``decimal(38,s)``.
    """
    t = f"decimal(37,{scale})"
    return (_col(a).cast(t) - _col(b).cast(t)).cast(f"decimal(38,{scale})")


def coerce_timestamp(c, fmt: str | None = None) -> Column:
    """Parse text into a zone-less timestamp; unparseable values become NULL.

    Each value is judged on its own (a distributed table has no first row
    to infer a format from).  Timestamps pass through unchanged.  With
    ``fmt`` only that pattern is accepted.
    """
    c = _col(c)
    if fmt is None:
        return c.try_cast("timestamp_ntz")
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def round_money(c) -> Column:
    """Round to two places with ties to even on the scaled double.

    ``rint(x * 100) / 100`` in double arithmetic reproduces the rounding of
    NumPy and pandas (0.125 gives 0.12, 0.545 gives 0.55, 1.015 gives 1.01);
    Spark's ``round`` and ``bround`` work on the decimal value and differ.
    """
    return F.rint(_col(c).cast("double") * F.lit(100.0)) / F.lit(100.0)


def parse_price(c) -> Column:
    """Price text or decimal as a double (``0E-9`` reads as zero)."""
    return _col(c).cast("double")


def truncate_to_int(c) -> Column:
    """Decimal or double to ``bigint``, truncating toward zero."""
    return _col(c).cast("bigint")


def id_to_string(c) -> Column:
    """An identifier as its decimal text; NULL stays NULL."""
    return _col(c).cast("string")


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode white space (see module list)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def line_value(quantity, price) -> Column:
    """Line value: a (truncated) pack quantity times a double price."""
    return (_col(quantity) * _col(price)).cast("double")


def is_finite(c) -> Column:
    """True for non-NULL values that are neither NaN nor infinite."""
    d = _col(c).cast("double")
    return (d.isNotNull() & ~F.isnan(d)
            & (d != F.lit(float("inf"))) & (d != F.lit(float("-inf"))))
