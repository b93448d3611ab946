"""Text cleaning and strict parsing as plain column expressions (JVM side)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as people write it: optional sign, digits with an optional
# fraction, optional exponent.  Anything else ('4,250', '1d', 'NaN') is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove spaces and tabs at both ends (``trim`` alone keeps tabs)."""
    return F.btrim(col_(c), F.lit(" \t"))


def nullify(c, tokens: Iterable[str]) -> Column:
    """Whole-cell missing-value tokens become SQL NULL."""
    c = col_(c)
    tokens = list(tokens)
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c) if tokens else c


def clean_text(c, tokens: Iterable[str] = ()) -> Column:
    """Trimmed text with the given missing tokens turned into NULL."""
    return nullify(strip_ws(c), tokens)


def parse_double(c) -> Column:
    """Text to double; anything that is not a plain decimal number becomes NULL."""
    s = strip_ws(col_(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_int(c) -> Column:
    """Text to integer; only plain integers parse ('1.0' does not)."""
    s = strip_ws(col_(c).cast("string"))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def double_or_null(c) -> Column:
    """A double column with NaN turned into NULL (NaN would win ``max``)."""
    c = col_(c)
    return F.when(~F.isnan(c), c)
