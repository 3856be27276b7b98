"""Delimited-text fields with the JVM's ``String.split`` semantics.

``"a;b;;".split(";")`` on the JVM drops trailing empty fields, while Spark's ``split`` keeps them.
The exports these jobs read depend on the JVM behaviour: a goods line whose twelfth and last field
is empty has only eleven fields and is rejected. ``split_fields`` reproduces it with built-in
expressions only, so it stays inside whole-stage code generation:

* right-trim the delimiter, then split on it (quoted, never as a regular expression);
* a non-empty line made only of delimiters has no fields at all;
* an empty line has one empty field.

There is no quoting, trimming or case folding: fields keep blanks, quotes, carriage returns and
byte-order marks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str, sep: str = ";") -> Column:
    """``array<string>`` of the fields of ``value`` cut at the one-character delimiter ``sep``."""
    if len(sep) != 1:
        raise ValueError("split_fields takes a one-character delimiter")
    value = _col(value)
    trimmed = F.rtrim(value, F.lit(sep))
    only_delimiters = (value != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "\\Q" + sep + "\\E")
    )


def field(fields: Column | str, index: int) -> Column:
    """Zero-based field ``index`` of a fields array, null when the array is shorter."""
    return F.get(_col(fields), index)
