"""Reading exported time text into ``timestamp_ntz`` values.

Accepted text is ISO 8601: a date, a space or ``T``, ``hh:mm:ss``, an optional
fraction of up to six digits and an optional ``Z`` or ``+hh:mm``/``-hh:mm``
offset below 24 hours, which is converted to UTC. Anything else, the empty string
and a trailing newline included, reads as null. The pattern check comes first because Spark's cast also accepts
partial forms such as ``2024``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"
                    r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z")


def read_time_sql(column: str) -> str:
    """The reading rule as a Spark SQL expression over the named column."""
    c = "`" + column.replace("`", "``") + "`"
    sign = f"substring({c}, -6, 1)"
    offset = (
        f"CASE WHEN {sign} IN ('+', '-') THEN (CASE WHEN {sign} = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substring({c}, -5, 2) AS INT) * 3600 + CAST(substring({c}, -2, 2) AS INT) * 60) ELSE 0 END"
    )
    local = (
        f"CASE WHEN endswith({c}, 'Z') THEN substr({c}, 1, length({c}) - 1) "
        f"WHEN {sign} IN ('+', '-') THEN substr({c}, 1, length({c}) - 6) ELSE {c} END"
    )
    pattern = ISO_TIME_PATTERN.replace("\\", "\\\\")
    return (
        f"CASE WHEN {c} RLIKE '{pattern}' THEN "
        f"timestampadd(SECOND, -({offset}), try_cast({local} AS TIMESTAMP_NTZ)) END"
    )


def read_format_sql(column: str, layout: str) -> str:
    """Reading text of another layout, such as ``dd/MM/yyyy HH:mm``, as a Spark SQL expression.

    ``yyyy MM dd HH mm ss`` stand for that many digits, anything else for itself. The whole
    text must fit and name a real time, taken as UTC; other text gives null.
    """
    parts = [p for p in re.split("(yyyy|MM|dd|HH|mm|ss)", layout) if p]
    fields = [p for p in parts if p in ("yyyy", "MM", "dd", "HH", "mm", "ss")]
    if len(set(fields)) < len(fields) or not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"time layout {layout!r} must name yyyy, MM and dd, and each field once")
    pattern = "^" + "".join(f"([0-9]{{{len(p)}}})" if p in fields else re.escape(p) for p in parts) + r"\z"
    year, month, day, hour, minute, second = (
        f"${fields.index(f) + 1}" if f in fields else "00" for f in ("yyyy", "MM", "dd", "HH", "mm", "ss")
    )
    c = "`" + column.replace("`", "``") + "`"
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    iso = f"regexp_replace({c}, {quoted}, '{year}-{month}-{day} {hour}:{minute}:{second}')"
    return f"CASE WHEN {c} RLIKE {quoted} THEN try_cast({iso} AS TIMESTAMP_NTZ) END"


def read_time(c) -> Column:
    """Read ISO 8601 text as a UTC ``timestamp_ntz``; other text gives null.

    A column name is turned into one SQL expression, which keeps plan building
    cheap when many time columns are read; a Column is handled with the same rule.
    """
    if isinstance(c, str):
        return F.expr(read_time_sql(c))
    n = F.length(c)
    has_z = c.endswith(F.lit("Z"))
    # After the pattern check, a sign six characters from the end can only start an offset.
    sign_char = F.substring(c, -6, 1)
    has_offset = sign_char.isin("+", "-")
    local_text = (
        F.when(has_z, c.substr(F.lit(1), n - 1))
        .when(has_offset, c.substr(F.lit(1), n - 6))
        .otherwise(c)
    )
    offset_seconds = F.when(
        has_offset,
        F.when(sign_char == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(c, -5, 2).cast("int") * 3600 + F.substring(c, -2, 2).cast("int") * 60),
    ).otherwise(F.lit(0))
    local = local_text.try_cast("timestamp_ntz")
    return F.when(c.rlike(ISO_TIME_PATTERN), F.timestamp_add("SECOND", -offset_seconds, local))


def duckdb_read_time(column_sql: str) -> str:
    """The same reading rule as DuckDB SQL text, for reference queries in tests."""
    x = column_sql
    pattern = ISO_TIME_PATTERN.replace("'", "''")
    return (
        f"(CASE WHEN regexp_matches({x}, '{pattern}') THEN "
        f"try_cast(regexp_replace({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '') AS TIMESTAMP) - "
        f"(CASE WHEN regexp_matches({x}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
        f"(CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({x}, -5, 2) AS INTEGER) * 3600 + CAST(substr({x}, -2, 2) AS INTEGER) * 60) "
        f"ELSE 0 END) * INTERVAL 1 SECOND END)"
    )


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` read as UTC wall-clock time.

    Built from the date and the clock fields, so it does not depend on the
    session time zone or its daylight-saving changes.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    )
