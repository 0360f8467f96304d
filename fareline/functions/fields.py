"""Column expressions over pipe-separated wire records.

Records are split the way the producers' string splitting behaves: trailing empty
fields are dropped, inner empty fields stay, and a value without a separator is a
single field. Numbers are checked with one pattern before they are cast, so a
malformed field becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number, once trimmed: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_SEP_RE = r"\|"
# White space trimmed from fields: space, tab, line feed, carriage return, form feed,
# vertical tab.
_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str) -> Column:
    """Fields of a record as ``array<string>``; null for a null value.

    ``'a|b||'`` gives ``[a, b]``, ``'a||b'`` gives ``[a, '', b]``, ``'||'`` gives ``[]``
    and ``''`` gives ``['']``.
    """
    v = _col(value)
    stripped = F.rtrim(v, F.lit("|"))
    return (
        F.when(v.isNull(), F.lit(None).cast("array<string>"))
        .when(v.contains("|") & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _SEP_RE))
    )


def field(fields: Column, position: int) -> Column:
    """Field at 1-based ``position``, null when the record is shorter."""
    return F.get(fields, position - 1)


def trim_space(text: Column) -> Column:
    """Text without white space (spaces, tabs, line breaks) at either end."""
    return F.trim(text, F.lit(_SPACE))


def is_number(text: Column) -> Column:
    """True when the trimmed text is a number; false for null or anything else."""
    return F.coalesce(F.regexp_like(trim_space(text), F.lit(NUMBER_PATTERN)), F.lit(False))


def as_double(text: Column) -> Column:
    """The trimmed text as a double when it is a number, else null."""
    return F.when(is_number(text), trim_space(text).try_cast("double"))


def is_whole_number(text: Column) -> Column:
    """True when the trimmed text is an optionally signed run of digits."""
    return F.coalesce(F.regexp_like(trim_space(text), F.lit(r"^[+-]?[0-9]+$")), F.lit(False))


def drop_first_field(value: Column | str, keep: int = 998) -> Column:
    """Fields 2 to ``keep + 1`` joined by the separator; ``''`` for a one-field record."""
    fields = split_fields(value)
    return F.when(
        fields.isNotNull(),
        F.array_join(F.slice(fields, 2, keep), "|"),
    )
