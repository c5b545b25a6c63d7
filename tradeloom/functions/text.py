"""Text helpers for landed CSV lines and lenient parsing.

All of them are built-in expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number with optional sign and exponent, spaces around allowed.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# A timestamp written yyyy-MM-dd HH:mm:ss with an optional fraction of up to 6 digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The last segment of a slash-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def drop_trailing_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def csv_cells(line: Column | str) -> Column:
    """Cells of one CSV line: split on commas outside double quotes, then unquote.

    A cell wrapped in double quotes loses them and a doubled quote inside becomes
    one quote.  Empty cells stay ''.  Lines without any double quote, the usual
    case, take a plain split, which gives the same cells.
    """
    c = _col(line)
    # A comma followed by an even number of quotes separates cells.  Only there it becomes a line
    # feed, which a line cannot hold.
    parts = F.split(c, '"', -1)
    marked = F.transform(parts, lambda p, i: F.when((F.size(parts) - i) % 2 == 1, F.translate(p, ",", "\n")).otherwise(p))
    quoted = F.transform(
        F.split(F.array_join(marked, '"'), "\n", -1),
        lambda cell: F.when(
            (F.length(cell) >= 2) & cell.startswith('"') & cell.endswith('"'),
            F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(cell),
    )
    return F.when(c.contains('"'), quoted).otherwise(F.split(c, ",", -1))


def header_names(line: Column | str) -> Column:
    """Column names of a header line: cells split on commas, no other cleaning."""
    return F.split(_col(line), ",", -1)


def last_position(names: Column, name: str) -> Column:
    """1-based position of the last ``name`` in ``names``, 0 when absent.

    A repeated header name binds its last cell, as a dict built from the header does.
    """
    first_from_end = F.array_position(F.reverse(names), F.lit(name)).cast("int")
    return F.when(first_from_end > 0, F.size(names) - first_from_end + 1).otherwise(F.lit(0))


def lenient_decimal(text: Column | str, dtype: str = "decimal(24,8)") -> Column:
    """The decimal value of ``text`` when it is a finite decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast(dtype))


def strict_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` text as ``timestamp_ntz``; NULL when invalid."""
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))
