"""Built-in column expressions for the vehicle-safety jobs.

Everything here composes ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_list(col) -> Column:
    """Split a parent's comma list of member makes.

    One trailing comma is dropped, nothing is trimmed and empty members
    between two commas are kept, so ``'A,B,'`` gives ``['A', 'B']`` and
    ``'A,,B'`` gives ``['A', '', 'B']``.
    """
    return F.split(F.regexp_replace(_col(col), ",$", ""), ",", -1)


def percent_encode(col) -> Column:
    """Percent-encode text for a URL query value (RFC 3986 unreserved set).

    ``url_encode`` follows HTML form encoding: it writes a space as '+',
    leaves '*' bare and encodes '~'.  Rewriting those three gives strict
    percent-encoding with upper-case hex; a literal '+' is already '%2B'
    before the rewrite, so the '+' that remain are exactly the spaces.
    """
    e = F.url_encode(_col(col))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def year_int(col) -> Column:
    """Model-year text as an integer; null unless it is all ASCII digits."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]{1,9}\z"), c.cast(T.IntegerType()))


def parse_us_date(col) -> Column:
    """``MM/DD/YYYY`` text as a date; null when missing or not a real date."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
                  F.try_to_date(c, "MM/dd/yyyy"))


def parse_compact_date(col) -> Column:
    """``YYYYMMDD`` text as a date; null when missing or not a real date."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def hash_rank(seed: str, *cols) -> Column:
    """Repeatable pseudo-random sort key: md5 hex of the seed and the key.

    Used instead of ``rand()`` so a sample can be recomputed (and checked)
    from the key alone, under any partitioning.
    """
    return F.md5(F.concat_ws(":", F.lit(seed), *[_col(c).cast("string") for c in cols]))


@dataclass(frozen=True)
class SortSpec:
    """One sort term: a column, its direction and where nulls go."""

    col: object
    descending: bool = False
    nulls_last: bool = True


def asc(col, nulls_last: bool = True) -> SortSpec:
    return SortSpec(col, False, nulls_last)


def desc(col, nulls_last: bool = True) -> SortSpec:
    return SortSpec(col, True, nulls_last)


def _reverse_order(c: Column, dtype: T.DataType) -> Column:
    """An expression whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, T.TimestampType) or isinstance(dtype, T.TimestampNTZType):
        return -F.unix_micros(c.cast(T.TimestampType()))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -c.cast(T.LongType())
    if isinstance(dtype, T.LongType):
        return -c.cast(T.DecimalType(20, 0))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, T.StringType):
        # Complement every hex digit of the UTF-8 bytes and end with 'G',
        # which sorts above every complemented digit: a longer string with
        # the same prefix then sorts first, as it does in descending order.
        h = F.hex(F.encode(c, "UTF-8"))
        return F.concat(F.translate(h, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
    raise TypeError(f"cannot order {dtype} descending")


def ordering_struct(df, specs) -> list:
    """Struct fields whose ascending struct order equals ``specs``.

    Each term contributes a null flag (placing nulls first or last) and the
    value, reversed for a descending term.  Comparing such structs with
    ``min`` lets one aggregate pick a survivor, with map-side partial
    aggregation, instead of a window that must gather a whole key in one
    task.
    """
    fields = []
    for i, s in enumerate(specs):
        c = _col(s.col)
        dtype = df.select(c).schema.fields[0].dataType
        flag = c.isNull() if s.nulls_last else c.isNotNull()
        val = _reverse_order(c, dtype) if s.descending else c
        fields.append(flag.alias(f"_n{i}"))
        fields.append(val.alias(f"_v{i}"))
    return fields


def utc_instant(ts) -> Column:
    """A timestamp literal for a naive UTC ``datetime``, whatever the session zone."""
    import datetime as _dt
    aware = ts.replace(tzinfo=_dt.timezone.utc) if ts.tzinfo is None else ts
    micros = int(aware.timestamp()) * 1_000_000 + aware.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(col)) / F.lit(86_400_000_000)).cast("int"))


def parse_day_first_date(col) -> Column:
    """``DD/MM/YYYY`` text (recall report dates) as a date; null when not a real date."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(c, "dd/MM/yyyy"))
