"""Column expressions for the U+0000 (NUL) character in text values.

NUL bytes break downstream loaders, so every text value is audited for and
cleaned of them. Only U+0000 counts: the four characters backslash, x, 0, 0
and every other control character are ordinary text here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_nul(c: Column | str, char: str = NUL) -> Column:
    """TRUE when the value holds at least one `char` (NUL by default), NULL for
    a NULL value. A literal substring test, not a regular expression."""
    return _col(c).contains(char)


def strip_nul(c: Column | str, char: str = NUL) -> Column:
    """The value with every `char` removed; NULL stays NULL and a value made
    only of `char` becomes ''."""
    return F.replace(_col(c), F.lit(char), F.lit(""))


def nul_count(c: Column | str, char: str = NUL) -> Column:
    """Number of `char` characters in the value."""
    return ((F.length(_col(c)) - F.length(strip_nul(c, char))) / F.lit(len(char))).cast("bigint")


def dirty_flag(c: Column | str, char: str = NUL) -> Column:
    """1 when the value is non-NULL and holds `char`, else 0."""
    return F.when(has_nul(c, char), F.lit(1)).otherwise(F.lit(0))


def dirty_cell_count(columns, char: str = NUL) -> Column:
    """Per row: how many of the given columns hold `char`."""
    cols = list(columns)
    if not cols:
        return F.lit(0)
    total = dirty_flag(cols[0], char)
    for c in cols[1:]:
        total = total + dirty_flag(c, char)
    return total
