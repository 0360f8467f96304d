"""Numbers to wire text, and the fixed text patterns of the weather service.

``decimal_text`` writes the shortest plain decimal that reads back to the same double,
with at least one digit after the point (``280.0``, ``-73.95``). Spark's own text of a
double reads back and is nearly always shortest; it is kept unless one decimal place
fewer also reads back (rounding to fewer places never gets closer, so one check
suffices) or it is in exponent form. Only those rare values search the precisions one
by one. Everything runs inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places searched beyond the first significant digit: a double needs at most 17
# significant digits to read back.
_MAX_PLACES = 20


def is_finite(*numbers: Column) -> Column:
    """True where all ``numbers`` are finite; false or null otherwise. Filters use this, never
    a number's text: a filter is evaluated apart from the columns that it is made of."""
    return reduce(and_, [F.abs(x) < float("inf") for x in numbers])


def _fixed(places: Column, x: Column) -> Column:
    """``x`` with ``places`` decimal places."""
    return F.printf(F.concat(F.lit("%."), places.cast("string"), F.lit("f")), x)


def _searched_text(x: Column) -> Column:
    """Fewest decimal places that read back to ``x``, searched over the 21 place counts
    from where ``x``'s magnitude puts its first significant digit."""
    first = F.greatest(F.lit(1), (-F.floor(F.log10(F.abs(x)))).cast("int"))
    texts = F.transform(F.sequence(first, first + F.lit(_MAX_PLACES)), lambda d: _fixed(d, x))
    exact = F.filter(texts, lambda t: t.try_cast("double") == x)
    return F.coalesce(F.try_element_at(exact, F.lit(1)), x.cast("string"))


def decimal_text(x: Column) -> Column:
    """Plain decimal text reading back to ``x``, with at least one digit after the point;
    null for null and for what has
    none (not a number, infinite). It is the shortest such text for magnitudes from 0.001 up to 10
    million, the range of coordinates, temperatures and fares; beyond it the text keeps
    every integer digit rather than padding with zeros."""
    spark_text = x.cast("string")
    places = F.length(spark_text) - F.instr(spark_text, ".")
    shorter_reads_back = F.coalesce(_fixed(places - 1, x).try_cast("double") == x, F.lit(False))
    plain = ~spark_text.contains("E") & ~spark_text.contains("N") & ~spark_text.contains("I")
    return (
        F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None).cast("string"))
        .when(plain & ((places <= 1) | ~shorter_reads_back), spark_text)
        .otherwise(_searched_text(x))
    )


def integer_text(x: Column) -> Column:
    """The whole part of ``x`` as text, any fraction cut off (``1012.7`` gives ``1012``);
    null for null and for what has none (not a number, infinite)."""
    short = F.when(F.abs(x) < 2.0**63, x).cast("long").cast("string")
    # A double from 2^63 on has no fraction.
    return F.coalesce(short, F.when(is_finite(x), F.printf(F.lit("%.0f"), x)))


def join_fields(parts: list[Column], leading_separator: bool = False) -> Column:
    """Join text parts with the separator; a null part makes the whole record null."""
    parts = ([F.lit("")] if leading_separator else []) + parts
    joined = F.concat_ws("|", *parts)
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    return F.when(~any_null, joined)
