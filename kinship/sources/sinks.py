"""Text sinks: ``key<TAB>value`` lines as part files.

Writing never replaces an existing folder: the default save mode raises when
the output exists, so a rerun cannot silently mix old and new part files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def write_lines(df: DataFrame, line: Column | str, path: str, order_by: list | None = None) -> None:
    """Write one text line per row; optionally globally sorted (range-partitioned)."""
    out = df.select(_text(line).alias("value"), *(order_by or []))
    if order_by:
        out = out.orderBy(*order_by)
    out.select("value").write.mode("errorifexists").text(path)


def key_value_line(key: Column | str, *values: Column | str) -> Column:
    """``key<TAB>v1<TAB>v2...`` with nulls written as empty text."""
    return F.concat_ws("\t", _text(key), *[_text(v) for v in values])


def write_key_values(df: DataFrame, key: str, values: list[Column | str], path: str,
                     sort_by_key: bool = False) -> None:
    """Write ``key<TAB>value...`` lines; sorted by key bytes when asked."""
    order = [F.col(key)] if sort_by_key else None
    write_lines(df, key_value_line(key, *values), path, order_by=order)


def float_text(c: Column | str) -> Column:
    """Render a double as a 32-bit float's shortest text (49.666668)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("float").cast("string")
