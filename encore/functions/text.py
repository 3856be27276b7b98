"""Bytes to text and pair rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal invalid byte subpart becoming U+FFFD.

    This is the Unicode standard's recommended substitution practice; nothing else changes (no
    trimming, no normalisation, carriage returns kept). A null payload stays null.
    """
    return F.make_valid_utf8(_col(payload).cast("string"))


def is_utf8(payload: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (an empty payload is); null for null."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def pair_text(first: Column | str, second: Column | str) -> Column:
    """Render a pair as ``(first,second)``: unescaped, no blanks, the pair format of text outputs."""
    return F.concat(
        F.lit("("), _col(first).cast("string"), F.lit(","), _col(second).cast("string"), F.lit(")")
    )
