"""Data-quality counters, check rows, the report and its score.

All counters of one table come from one aggregate pass over it. The one-row
results of the two tables are combined by a union and a global sum rather than
a join, so nothing pairs rows across tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylog.functions.text import WHITESPACE, is_blank
from relaylog.functions.times import duckdb_read_time, read_time, read_time_sql
from relaylog.operators.cleaning import clean_messages, clean_statuses
from relaylog.schemas import MESSAGE_COLUMNS, STATUS_COLUMNS, STATUSES

COUNTERS = (
    "total_messages", "total_statuses", "messages_without_status", "invalid_statuses",
    "future_timestamps", "missing_required_fields", "duplicates_found",
)

# The four built-in checks: (check name, description, severity when the value is above 0).
BUILT_IN_CHECKS = (
    ("total_messages", "Total messages processed", "info"),
    ("total_statuses", "Total status records processed", "info"),
    ("missing_required_fields", "Records missing required fields", "error"),
    ("invalid_statuses", "Status records with invalid values", "error"),
)

CHECKED_COUNTERS = tuple(name for name, _, _ in BUILT_IN_CHECKS)

# Score of a report: 100, less 20 per failed error check and 5 per warning, floored at 0.
SCORE_START, ERROR_COST, WARNING_COST = 100, 20, 5


def ntz_sql(value: dt.datetime) -> str:
    """A ``timestamp_ntz`` literal as SQL text."""
    return f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.expr(ntz_sql(value))


def _one_row(df: DataFrame, **counters: str) -> DataFrame:
    """An aggregate over ``df`` giving every counter column; ``counters`` maps names to SQL aggregates."""
    return df.agg(*[F.expr(f"CAST({counters.get(name, '0')} AS BIGINT) AS `{name}`") for name in COUNTERS])


def _sum_rows(parts: list[DataFrame]) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.expr(f"CAST(sum(`{c}`) AS BIGINT) AS `{c}`") for c in COUNTERS])


def message_counters(messages_clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    ins = read_time_sql("inserted_at")
    return _one_row(
        messages_clean,
        total_messages="count(1)",
        missing_required_fields=f"count_if(`uuid` IS NULL OR ({ins}) IS NULL)",
        future_timestamps=f"count_if(({ins}) > {ntz_sql(as_of)})",
    )


def status_counters(statuses_clean: DataFrame, as_of: dt.datetime, domain=STATUSES) -> DataFrame:
    values = ", ".join(f"'{s}'" for s in domain)
    return _one_row(
        statuses_clean,
        total_statuses="count(1)",
        invalid_statuses=f"count_if(NOT coalesce(`status` IN ({values}), false))",
        future_timestamps=f"count_if(({read_time_sql('timestamp')}) > {ntz_sql(as_of)})",
    )


def messages_without_status_rows(messages_clean: DataFrame, statuses_clean: DataFrame) -> DataFrame:
    """Cleaned messages whose uuid no cleaned status row names (null uuids included)."""
    referenced = statuses_clean.select(F.col("message_uuid").alias("uuid")).distinct()
    return messages_clean.join(referenced, on="uuid", how="left_anti")


def quality_counters(messages: DataFrame, statuses: DataFrame, as_of: dt.datetime,
                     duplicates: DataFrame | None = None, cleaned: bool = False, only: tuple[str, ...] = COUNTERS,
                     duplicate_groups: DataFrame | None = None) -> DataFrame:
    """One row with the report counters named in ``only`` over the cleaned feeds.

    A feed is read, and messages are joined to statuses, only for counters that need it. Duplicates come
    as rows, or as groups with their number of ``records``.
    """
    m = messages if cleaned else clean_messages(messages)
    s = statuses if cleaned else clean_statuses(statuses)
    wanted, parts = set(only), []
    if wanted & {"total_messages", "missing_required_fields", "future_timestamps"}:
        parts.append(message_counters(m, as_of))
    if wanted & {"total_statuses", "invalid_statuses", "future_timestamps"}:
        parts.append(status_counters(s, as_of))
    if "messages_without_status" in wanted:
        parts.append(_one_row(messages_without_status_rows(m, s), messages_without_status="count(1)"))
    if duplicates is not None:
        parts.append(_one_row(duplicates, duplicates_found="count(1)"))
    if duplicate_groups is not None:
        parts.append(_one_row(duplicate_groups, duplicates_found="coalesce(sum(records), 0)"))
    return _sum_rows(parts).select(*only)


def _check_structs_sql() -> str:
    items = []
    for name, description, bad_severity in BUILT_IN_CHECKS:
        items.append(
            f"named_struct('check_name', '{name}', 'check_type', 'count', 'value', CAST(`{name}` AS BIGINT), "
            f"'description', '{description}', 'severity', "
            f"CASE WHEN `{name}` > 0 THEN '{bad_severity}' ELSE 'info' END)"
        )
    return "array(" + ", ".join(items) + ")"


def _check_structs() -> Column:
    return F.expr(_check_structs_sql())


def quality_checks(counters: DataFrame) -> DataFrame:
    """The four check rows, in report order."""
    return counters.selectExpr(f"inline({_check_structs_sql()})")


def quality_report(counters: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The one-row report: seven counters, the check list and the run time."""
    return counters.selectExpr(
        "total_messages", "total_statuses", "messages_without_status", "invalid_statuses",
        "future_timestamps", "missing_required_fields", "duplicates_found",
        f"{_check_structs_sql()} AS checks",
        f"{ntz_sql(as_of)} AS report_generated_at",
    )


def quality_summary(checks: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Score check rows: failed error and warning checks cost points; critical costs nothing."""
    errors = F.count_if(F.col("severity") == "error")
    warnings = F.count_if(F.col("severity") == "warning")
    agg = checks.agg(
        F.max(F.when(F.col("check_name") == "total_messages", F.col("value"))).alias("total_messages"),
        F.max(F.when(F.col("check_name") == "total_statuses", F.col("value"))).alias("total_statuses"),
        errors.alias("errors_found"),
        warnings.alias("warnings_found"),
    )
    score = F.greatest(
        F.lit(0), F.lit(SCORE_START) - F.lit(ERROR_COST) * F.col("errors_found") - F.lit(WARNING_COST) * F.col("warnings_found")
    )
    return agg.select(
        "total_messages", "total_statuses", score.cast("bigint").alias("data_quality_score"),
        F.col("errors_found").cast("bigint"), F.col("warnings_found").cast("bigint"),
        ntz(as_of).alias("report_generated_at"),
    )


# Rule kinds of a configurable rule table and the failing condition of each.
RULE_KINDS = ("not_null", "in_set", "not_blank", "parses_as_time", "not_after_run_time")


def _rule_fails(kind: str, column: str, allowed, as_of: dt.datetime) -> Column:
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "in_set":
        # A rule without a set allows nothing, so every present value fails it. A null in a set allows nothing either.
        return c.isNotNull() & ~c.isin(*(v for v in allowed or [] if v is not None))
    if kind == "not_blank":
        return c.isNotNull() & is_blank(column)
    if kind == "parses_as_time":
        return c.isNotNull() & read_time(column).isNull()
    if kind == "not_after_run_time":
        return read_time(column) > ntz(as_of)
    raise ValueError(f"unknown rule kind {kind!r}")


def configurable_quality_checks(rules: DataFrame, tables: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Apply the enabled rules of a rule table and count each rule's failing rows.

    The rule table is configuration of a fixed, small size, so it is read on the
    driver to build the plan; each target table is then scanned once with one
    conditional count per rule.
    """
    wanted = rules.where(F.col("enabled")).select(
        "rule_name", "target_table", "target_column", "rule_kind", "allowed_values", "severity"
    ).collect()
    parts = []
    for table_name, df in tables.items():
        mine = [r for r in wanted if r["target_table"] == table_name]
        if not mine:
            continue
        for r in mine:
            if r["target_column"] not in df.columns:
                raise ValueError(f"rule {r['rule_name']} names missing column {r['target_column']}")
        counts = df.agg(
            *[
                F.count_if(_rule_fails(r["rule_kind"], r["target_column"], r["allowed_values"], as_of)).alias(f"c{i}")
                for i, r in enumerate(mine)
            ]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(r["rule_name"]).alias("rule_name"),
                    F.lit(table_name).alias("target_table"),
                    F.col(f"c{i}").cast("bigint").alias("failed_rows"),
                    F.when(F.col(f"c{i}") > 0, F.lit(r["severity"])).otherwise(F.lit("info")).alias("severity"),
                )
                for i, r in enumerate(mine)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    unknown = {r["target_table"] for r in wanted} - set(tables)
    if unknown:
        raise ValueError(f"rules name unknown tables: {sorted(unknown)}")
    if not parts:
        spark = rules.sparkSession
        return spark.createDataFrame([], "rule_name string, target_table string, failed_rows bigint, severity string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over views named messages and statuses, run time 2024-06-01 00:00:00.
_AS_OF_SQL = "TIMESTAMP '2024-06-01 00:00:00'"
_CM = "(SELECT * FROM messages WHERE id IS NOT NULL AND inserted_at IS NOT NULL)"
_CS = "(SELECT * FROM statuses WHERE message_uuid IS NOT NULL AND status IS NOT NULL AND timestamp IS NOT NULL)"
ROW_TOTALS_SQL = f"SELECT (SELECT count(*) FROM {_CM}) AS total_messages, (SELECT count(*) FROM {_CS}) AS total_statuses"
MISSING_REQUIRED_COUNT_SQL = (
    f"SELECT count(*) AS missing_required_fields FROM {_CM} m "
    f"WHERE uuid IS NULL OR {duckdb_read_time('inserted_at')} IS NULL"
)
INVALID_STATUS_COUNT_SQL = (
    f"SELECT count(*) AS invalid_statuses FROM {_CS} s "
    f"WHERE NOT coalesce(status IN ('sent', 'delivered', 'read', 'failed', 'deleted'), false)"
)
MESSAGES_WITHOUT_STATUS_SQL = (
    f"SELECT count(*) AS messages_without_status FROM {_CM} m "
    f"WHERE m.uuid IS NULL OR NOT EXISTS (SELECT 1 FROM {_CS} s WHERE s.message_uuid = m.uuid)"
)
FUTURE_TIMESTAMPS_SQL = (
    f"SELECT (SELECT count(*) FROM {_CM} m WHERE {duckdb_read_time('inserted_at')} > {_AS_OF_SQL}) + "
    f"(SELECT count(*) FROM {_CS} s WHERE {duckdb_read_time('timestamp')} > {_AS_OF_SQL}) AS future_timestamps"
)
_COUNTS_SQL = (
    f"SELECT (SELECT count(*) FROM {_CM} a) AS total_messages, (SELECT count(*) FROM {_CS} b) AS total_statuses, "
    f"({MISSING_REQUIRED_COUNT_SQL}) AS missing_required_fields, ({INVALID_STATUS_COUNT_SQL}) AS invalid_statuses"
)
QUALITY_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, 'count' AS check_type, {name} AS value, '{description}' AS description, "
    f"CASE WHEN {name} > 0 THEN '{bad}' ELSE 'info' END AS severity FROM ({_COUNTS_SQL}) c"
    for name, description, bad in BUILT_IN_CHECKS
)
QUALITY_SUMMARY_SQL = (
    f"SELECT max(value) FILTER (WHERE check_name = 'total_messages') AS total_messages, "
    f"max(value) FILTER (WHERE check_name = 'total_statuses') AS total_statuses, "
    f"greatest(0, 100 - 20 * count(*) FILTER (WHERE severity = 'error') - 5 * count(*) FILTER (WHERE severity = 'warning')) "
    f"AS data_quality_score, count(*) FILTER (WHERE severity = 'error') AS errors_found, "
    f"count(*) FILTER (WHERE severity = 'warning') AS warnings_found, {_AS_OF_SQL} AS report_generated_at "
    f"FROM ({QUALITY_CHECKS_SQL}) k"
)


def _rules_sql(table: str, columns) -> str:
    cells = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in columns)
    ws = WHITESPACE.replace("'", "''")
    fails = (
        "CASE r.rule_kind WHEN 'not_null' THEN u.val IS NULL "
        "WHEN 'in_set' THEN u.val IS NOT NULL AND NOT list_contains(coalesce(r.allowed_values, []), u.val) "
        f"WHEN 'not_blank' THEN u.val IS NOT NULL AND trim(u.val, '{ws}') = '' "
        f"WHEN 'parses_as_time' THEN u.val IS NOT NULL AND {duckdb_read_time('u.val')} IS NULL "
        f"WHEN 'not_after_run_time' THEN coalesce({duckdb_read_time('u.val')} > {_AS_OF_SQL}, false) END"
    )
    return (
        f"SELECT r.rule_name, r.target_table, count(*) FILTER (WHERE {fails}) AS failed_rows, "
        f"CASE WHEN count(*) FILTER (WHERE {fails}) > 0 THEN r.severity ELSE 'info' END AS severity "
        f"FROM (SELECT * FROM quality_rules WHERE enabled AND target_table = '{table}') r "
        f"JOIN (SELECT * FROM (SELECT {cells} FROM {table}) t UNPIVOT INCLUDE NULLS (val FOR col IN ({', '.join(columns)}))) u "
        f"ON u.col = r.target_column GROUP BY r.rule_name, r.target_table, r.severity"
    )


CONFIGURABLE_QUALITY_CHECKS_SQL = (
    f"{_rules_sql('messages', MESSAGE_COLUMNS)} UNION ALL {_rules_sql('statuses', STATUS_COLUMNS)}"
)
