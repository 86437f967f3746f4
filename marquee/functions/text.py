"""Text rendering of numbers and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed4(x: Column) -> Column:
    """Four decimals, half-to-even on the exact binary value, no thousands separator.

    ``format_number`` rounds the exact double (so 0.03125 gives 0.0312) but groups
    thousands; the commas are removed. NULL prints as 0.0000, NaN as ``nan``.
    """
    body = F.regexp_replace(F.format_number(x, 4), ",", "")
    return (F.when(x.isNull(), F.lit("0.0000"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .otherwise(body))


def _strip_zeros(text: Column) -> Column:
    trimmed = F.regexp_replace(text, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def plain_double(x: Column) -> Column:
    """Shortest decimal text of a double in plain notation with a fractional digit.

    Spark prints doubles below 1e-3 or from 1e7 in scientific notation; those are
    rewritten through a decimal. NULL prints ``None`` and NaN ``nan``.
    """
    text = x.cast("string")
    large = _strip_zeros(x.cast("decimal(38,6)").cast("string"))
    small = _strip_zeros(x.cast("decimal(38,24)").cast("string"))
    return (F.when(x.isNull(), F.lit("None"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(~text.contains("E"), text)
            .when(F.abs(x) >= 1.0, large)
            .otherwise(small))


def text_or_none(x: Column) -> Column:
    """A string value, or ``None`` for NULL, as a report prints it."""
    return F.coalesce(x.cast("string"), F.lit("None"))
