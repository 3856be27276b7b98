"""Normalised name keys for matching artist names that differ only in form.

Spark has no Unicode normalisation or full case folding function, so the key is computed by a
vectorised pandas UDF (Arrow batches, one call per batch, no per-row JVM round trip). It is a small
per-value helper; grouping and joining on the key stay in Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The characters with the Unicode White_Space property: U+0009..U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WHITE_RUN = re.compile("[" + re.escape(UNICODE_WHITE_SPACE) + "]+")


def name_key_text(name: str | None) -> str | None:
    """NFKC, full case folding, NFKC again, outer white space removed, inner runs made one blank."""
    if name is None:
        return None
    key = unicodedata.normalize("NFKC", name)
    key = unicodedata.normalize("NFKC", key.casefold())
    return _WHITE_RUN.sub(" ", key).strip(" ")


@pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(name: Column | str) -> Column:
    """Column form of :func:`name_key_text`."""
    return _name_key_udf(F.col(name) if isinstance(name, str) else name)
