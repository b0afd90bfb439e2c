"""Rolling the status log up to one row per message.

The rollup is one grouped aggregate with a count for each status and a "latest"
value for each field of each status. Partial aggregation runs before its shuffle,
so a broadcast message that owns a large share of the log is cut down to a row
per map task. A field is carried with only as much of its rank as can decide it,
which keeps the shuffled rows short.

"Latest" is per field: each detail column holds the latest non-null value among
the rows of its status, ranked by (read timestamp, id, uuid) with nulls lowest,
so one output row can mix values of different events. The maximum over ranks that
end in the value, null for rows where the field is null, expresses exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaylog.functions.times import duckdb_read_time, read_time, read_time_sql
from relaylog.operators.cleaning import clean_statuses, known_statuses
from relaylog.schemas import STATUS_DETAIL_FIELDS, STATUS_TIME_COLUMNS, STATUSES


def _q(name: str) -> str:
    return "`" + name + "`"


def _rank_sql(value: str) -> str:
    # The value itself is the last tie-break so that rows equal on
    # (timestamp, id, uuid) give a deterministic answer.
    return f"named_struct('ts', `timestamp`, 'id', `id`, 'uuid', `uuid`, 'v', {_q(value)})"


def count_columns(statuses=STATUSES) -> list[Column]:
    """Zero-filled row counts per exact status value."""
    return [F.expr(f"count_if(`status` = '{s}') AS {_q(s)}") for s in statuses]


def latest_columns(statuses=STATUSES, fields=STATUS_DETAIL_FIELDS) -> list[Column]:
    """Latest non-null value of each detail field for each status."""
    out = []
    for s in statuses:
        for suffix, src, _dtype, _is_time in fields:
            keep = f"`status` = '{s}' AND {_q(src)} IS NOT NULL"
            out.append(F.expr(f"max_by({_q(src)}, CASE WHEN {keep} THEN {_rank_sql(src)} END) AS `{s}_{suffix}`"))
    return out


def _keyed_with_times(statuses: DataFrame) -> DataFrame:
    keyed = statuses.where("message_uuid IS NOT NULL")
    return keyed.selectExpr(
        *[f"{read_time_sql(c)} AS {_q(c)}" if c in STATUS_TIME_COLUMNS else _q(c) for c in keyed.columns]
    )


def status_counts(statuses: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """Per message uuid, the number of rows of each status (raw log)."""
    keyed = statuses.where(F.col("message_uuid").isNotNull()).select("message_uuid", "status")
    return keyed.groupBy("message_uuid").agg(*count_columns(statuses_domain))


def latest_status_fields(statuses: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """Per message uuid, the 35 latest detail fields without counts (raw log)."""
    return message_status_flat(statuses, statuses_domain).drop(*statuses_domain)


def message_status_flat(statuses: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """The 41-column rollup of the raw log: counts and latest details per message uuid.

    Unknown statuses and unreadable times stay in: a uuid with only unknown
    statuses gets a row of zeros.
    """
    return state_to_flat(rollup_state(statuses, statuses_domain), statuses_domain)


def status_wide_clean(statuses: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """The same 41 columns over cleaned rows with a known status only."""
    return rollup_known(known_statuses(statuses, statuses_domain), statuses_domain)


def rollup_known(known: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """Rollup of rows that are already cleaned, filtered to known statuses and time-read."""
    return state_to_flat(known.groupBy("message_uuid").agg(*state_columns(statuses_domain)), statuses_domain)


def latest_status(statuses: DataFrame, status: str = "read") -> DataFrame:
    """For one status, each message's latest time, status uuid and status id over cleaned rows."""
    cleaned = clean_statuses(statuses).where(F.col("status") == F.lit(status))
    timed = cleaned.select(
        "message_uuid", "status", "id", "uuid", read_time("timestamp").alias("timestamp")
    )
    fields = [f for f in STATUS_DETAIL_FIELDS if f[0] in ("timestamp", "status_uuid", "status_id")]
    return timed.groupBy("message_uuid").agg(*latest_columns((status,), fields))


# Reference SQL (DuckDB) over a view named statuses.
def _duck_latest(s: str, suffix: str, src: str, is_time: bool) -> str:
    v = f"t_{src}" if is_time else src
    return (
        f"first({v} ORDER BY t_timestamp DESC NULLS LAST, id DESC NULLS LAST, uuid DESC NULLS LAST, {v} DESC) "
        f"FILTER (WHERE status = '{s}' AND {v} IS NOT NULL) AS {s}_{suffix}"
    )


_DUCK_TIMED = (
    "SELECT *, " + ", ".join(f"{duckdb_read_time(c)} AS t_{c}" for c in STATUS_TIME_COLUMNS) + " FROM statuses"
)
_DUCK_COUNTS = ", ".join(f"count(*) FILTER (WHERE status = '{s}') AS {s}" for s in STATUSES)
_DUCK_LATEST = ", ".join(
    _duck_latest(s, suffix, src, is_time) for s in STATUSES for suffix, src, _t, is_time in STATUS_DETAIL_FIELDS
)
MESSAGE_STATUS_FLAT_SQL = (
    f"SELECT message_uuid, {_DUCK_COUNTS}, {_DUCK_LATEST} FROM ({_DUCK_TIMED}) t "
    f"WHERE message_uuid IS NOT NULL GROUP BY message_uuid"
)
STATUS_COUNTS_SQL = (
    f"SELECT message_uuid, {_DUCK_COUNTS} FROM statuses WHERE message_uuid IS NOT NULL GROUP BY message_uuid"
)
LATEST_STATUS_FIELDS_SQL = (
    f"SELECT message_uuid, {_DUCK_LATEST} FROM ({_DUCK_TIMED}) t "
    f"WHERE message_uuid IS NOT NULL GROUP BY message_uuid"
)
STATUS_WIDE_CLEAN_SQL = (
    f"SELECT message_uuid, {_DUCK_COUNTS}, {_DUCK_LATEST} FROM ({_DUCK_TIMED}) t "
    f"WHERE message_uuid IS NOT NULL AND timestamp IS NOT NULL "
    f"AND status IN ('sent', 'delivered', 'read', 'failed', 'deleted') GROUP BY message_uuid"
)
_READ_FIELDS = ", ".join(
    _duck_latest("read", suffix, src, is_time)
    for suffix, src, _t, is_time in STATUS_DETAIL_FIELDS
    if suffix in ("timestamp", "status_uuid", "status_id")
)
LATEST_READ_STATUS_SQL = (
    f"SELECT message_uuid, {_READ_FIELDS} FROM ({_DUCK_TIMED}) t "
    f"WHERE message_uuid IS NOT NULL AND timestamp IS NOT NULL AND status = 'read' GROUP BY message_uuid"
)


# Mergeable form of the rollup. Each detail column holds the winning
# struct(ts, id, uuid, v) instead of just v, so partial rollups of disjoint
# batches combine exactly: counts add and each field keeps the larger struct.
# Parts of the rank that the value repeats or outranks are left out.
_OWN_RANK = {
    "timestamp": "named_struct('v', `timestamp`)",
    "id": "named_struct('ts', `timestamp`, 'v', `id`)",
    "uuid": "named_struct('ts', `timestamp`, 'id', `id`, 'v', `uuid`)",
}


def _state_values(statuses=STATUSES, fields=STATUS_DETAIL_FIELDS) -> list[tuple[str, str]]:
    """(name, per-row SQL value) for every column of the mergeable rollup."""
    out = [(s, f"CAST(coalesce(`status` = '{s}', false) AS BIGINT)") for s in statuses]
    for s in statuses:
        for suffix, src, _dtype, _is_time in fields:
            out.append((f"{s}_{suffix}", f"CASE WHEN `status` = '{s}' AND {_q(src)} IS NOT NULL THEN {_OWN_RANK.get(src) or _rank_sql(src)} END"))
    return out


def state_columns(statuses=STATUSES, fields=STATUS_DETAIL_FIELDS) -> list[Column]:
    """Aggregates building the mergeable rollup from time-read status rows."""
    return [F.expr((f"sum({v})" if name in statuses else f"max({v})") + f" AS {_q(name)}")
            for name, v in _state_values(statuses, fields)]


def state_rows(statuses: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """Each raw status row in mergeable form, unaggregated, ready to be merged with a stored rollup."""
    timed = _keyed_with_times(statuses)
    return timed.selectExpr("message_uuid", *[f"{v} AS {_q(n)}" for n, v in _state_values(statuses_domain)])


def rollup_state(statuses: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """Mergeable rollup of raw status rows (times read here)."""
    return _keyed_with_times(statuses).groupBy("message_uuid").agg(*state_columns(statuses_domain))


def merge_states(*states: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """Combine mergeable rollups of disjoint batches into one."""
    union = states[0]
    for st in states[1:]:
        union = union.unionByName(st)
    details = [c for c in union.columns if c not in ("message_uuid", *statuses_domain)]
    return union.groupBy("message_uuid").agg(
        *[F.expr(f"CAST(sum({_q(s)}) AS BIGINT) AS {_q(s)}") for s in statuses_domain],
        *[F.expr(f"max({_q(c)}) AS {_q(c)}") for c in details],
    )


def _rank_parts(field: str) -> tuple[str, ...]:
    return {"timestamp": (), "id": ("ts",), "uuid": ("ts", "id")}.get(field, ("ts", "id", "uuid"))


def _each_ranked(state: DataFrame, form, statuses_domain) -> DataFrame:
    """``state`` with ``form(column, rank parts, their latest values)`` for each column that carries a rank."""
    forms = {}
    for s in statuses_domain:
        latest = {"ts": f"`{s}_timestamp`.v", "id": f"`{s}_status_id`.v", "uuid": f"`{s}_status_uuid`.v"}
        for suffix, src, *_ in STATUS_DETAIL_FIELDS:
            if parts := _rank_parts(src):
                c = f"{s}_{suffix}"
                forms[c] = f"CASE WHEN {_q(c)} IS NOT NULL THEN {form(_q(c), parts, latest)} END AS {_q(c)}"
    return state.selectExpr(*[forms.get(c, _q(c)) for c in state.columns])


def pack_state(state: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """The mergeable rollup as it is stored: a field has a rank of its own only where it is not that of the latest event."""
    def form(c, parts, latest):
        same = " AND ".join(f"{c}.{p} <=> {latest[p]}" for p in parts)
        own = ", ".join(f"'{p}', {c}.{p}" for p in parts)
        return f"named_struct('rank', CASE WHEN NOT ({same}) THEN named_struct({own}) END, 'v', {c}.v)"

    return _each_ranked(state, form, statuses_domain)


def unpack_state(packed: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """The mergeable rollup from its stored form."""
    def form(c, parts, latest):
        ranks = ", ".join(f"'{p}', CASE WHEN {c}.rank IS NULL THEN {latest[p]} ELSE {c}.rank.{p} END" for p in parts)
        return f"named_struct({ranks}, 'v', {c}.v)"

    return _each_ranked(packed, form, statuses_domain)


def state_to_flat(state: DataFrame, statuses_domain=STATUSES) -> DataFrame:
    """The 41-column rollup from its mergeable form."""
    details = [f"{s}_{suffix}" for s in statuses_domain for suffix, *_ in STATUS_DETAIL_FIELDS]
    return state.select(
        "message_uuid", *[F.col(s).cast("bigint").alias(s) for s in statuses_domain],
        *[F.col(f"{c}.v").alias(c) for c in details],
    )
