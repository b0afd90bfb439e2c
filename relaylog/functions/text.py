"""Text helpers that match Python's notion of whitespace.

Spark's ``trim`` strips only the space character, while the job's text rules
use the full Unicode whitespace set of Python's ``str.strip``. ``btrim`` with an
explicit character set gives the same result on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's whitespace characters: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ws_literal() -> str:
    # Every whitespace character as a SQL unicode escape, so the SQL text carries no raw control characters.
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE) + "'"


def strip_ws_sql(column: str) -> str:
    """SQL text removing whitespace from both ends of the named column."""
    return f"btrim(`{column}`, {_ws_literal()})"


def strip_ws(c) -> Column:
    """Remove whitespace from both ends of a string column."""
    if isinstance(c, str):
        return F.expr(strip_ws_sql(c))
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True when the text is empty or whitespace only; null stays null."""
    return strip_ws(c) == F.lit("")


def has_text_sql(column: str) -> str:
    """SQL text: the column is not null and holds a non-whitespace character."""
    return f"(`{column}` IS NOT NULL AND {strip_ws_sql(column)} <> '')"


def has_text(c) -> Column:
    """True when the text is not null and holds a non-whitespace character."""
    if isinstance(c, str):
        return F.expr(has_text_sql(c))
    return c.isNotNull() & ~is_blank(c)
