"""Text rules of the line-oriented jobs, as Spark column expressions.

The raw line formats are defined by Java's ``String.split`` (trailing empty
fields are dropped, but an empty string stays one empty field) and
``String.trim`` (every character up to U+0020 is whitespace, including TAB
and CR).  Spark's own ``split`` keeps trailing
empty fields and its ``trim`` only strips spaces, so these helpers rebuild
the rules from ``regexp_replace`` and ``split``; everything stays JVM-side.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with code at most U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A decimal number: optional sign, digits, optional point and fraction,
# optional exponent.  NaN and the infinities are matched separately.
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
_SPECIAL = {"NaN": "NaN", "Infinity": "Infinity", "-Infinity": "-Infinity"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters with code at most U+0020."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def java_split(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter and drop trailing empty fields.

    An empty string gives one empty field; a string made only of delimiters
    gives no fields.  A null input gives null.
    """
    c = _col(c)
    d = re.escape(delimiter)
    stripped = F.regexp_replace(c, f"(?:{d})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d))
    )


def split_tokens(c: Column | str, delimiter: str) -> Column:
    """Split a list field: like ``java_split`` but an empty field gives []."""
    c = _col(c)
    parts = java_split(c, delimiter)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(parts)


def number_or_null(c: Column | str) -> Column:
    """Read decimal text as a double; NaN/Infinity/-Infinity as those values.

    Anything else (empty, words, a lone sign, hex) gives null.
    """
    c = _col(c)
    special = None
    for text, value in _SPECIAL.items():
        cond = c == text
        special = (F.when(cond, F.lit(value).cast("double")) if special is None
                   else special.when(cond, F.lit(value).cast("double")))
    return special.when(c.rlike(_DECIMAL), c.try_cast("double")).otherwise(F.lit(None).cast("double"))
