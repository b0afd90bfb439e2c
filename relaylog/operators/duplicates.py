"""Duplicate content, duplicate keys and their resolution.

Content groups are keyed by the SHA-256 of the text, so the counting shuffle
moves 32-byte keys instead of message bodies. Bulk templates make some groups
very large; their rows are spread over several tasks by a row-derived salt
before the join that brings the group size back to each row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaylog.functions.text import WHITESPACE, has_text, strip_ws
from relaylog.functions.times import duckdb_read_time, epoch_micros, read_time
from relaylog.operators.cleaning import clean_messages
from relaylog.operators.quality import ntz
from relaylog.schemas import DIRECTIONS, MESSAGE_COLUMNS
from relaylog.session import checkpoint_dir

# Number of salt values a content group is split into when rows are matched back to it.
DEFAULT_SALT_BUCKETS = 16


def content_key(col: str = "content"):
    """Hex SHA-256 of the UTF-8 text, the group key of exact content."""
    return F.sha2(F.col(col), 256)


def row_salt(df: DataFrame, buckets: int):
    """A deterministic salt in ``[0, buckets)`` derived from the row's own values."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))


def salted_semi_join(left: DataFrame, keys: DataFrame, key: str, buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Rows of ``left`` whose ``key`` occurs in ``keys`` (one row per key).

    Each key is replicated once per salt value and each left row picks one salt,
    so a key that owns a large share of ``left`` is matched by many tasks.
    """
    salted_left = left.withColumn("_salt", row_salt(left, buckets))
    salted_keys = keys.select(key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_left.join(salted_keys, on=[key, "_salt"], how="left_semi").drop("_salt")


def content_candidates(messages: DataFrame) -> DataFrame:
    """Cleaned messages whose content is not null and not whitespace only."""
    return clean_messages(messages).where(has_text("content"))


def duplicate_groups(candidates: DataFrame, min_rows: int = 2) -> DataFrame:
    """Content keys held by at least ``min_rows`` rows, with their row counts."""
    return (
        candidates.select(content_key().alias("_group"))
        .groupBy("_group")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= min_rows)
    )


def duplicate_content(messages: DataFrame, buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Every cleaned message whose exact, untrimmed content occurs in two or more cleaned rows."""
    candidates = content_candidates(messages)
    keyed = candidates.withColumn("_group", content_key())
    return salted_semi_join(keyed, duplicate_groups(candidates), "_group", buckets).drop("_group")


def _record_uuid():
    return F.when(F.col("uuid").isNull(), F.lit("unknown-uuid")).otherwise(strip_ws("uuid"))


def records_per_content(messages: DataFrame) -> DataFrame:
    """Per content held by two or more cleaned rows, how many of them ``duplicate_records`` keeps.

    One aggregate on the content's hash, so no text is moved.
    """
    kept = (_record_uuid() != "") & strip_ws("direction").isin(*DIRECTIONS)
    return (content_candidates(messages).select(content_key().alias("_group"), kept.alias("_kept")).groupBy("_group")
            .agg(F.count(F.lit(1)).alias("group_size"), F.count_if("_kept").alias("records")).where("group_size > 1"))


def duplicate_records(duplicates: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Shape duplicate rows into records; returns (kept, rejected).

    Text is trimmed of whitespace, a missing id becomes 0, a missing or
    unreadable insert time becomes ``as_of``, a missing uuid becomes
    ``unknown-uuid`` and a missing direction ``unknown``. A record is rejected
    when its trimmed uuid is empty or its trimmed direction is not a known one.
    """
    shaped = duplicates.select(
        F.coalesce(F.col("id"), F.lit(0).cast("bigint")).alias("id"),
        strip_ws("content").alias("content"),
        F.coalesce(read_time("inserted_at"), ntz(as_of)).alias("inserted_at"),
        _record_uuid().alias("uuid"),
        F.when(F.col("direction").isNull(), F.lit("unknown")).otherwise(strip_ws("direction")).alias("direction"),
        F.lit(None).cast("string").alias("duplicate_group"),
    )
    bad_uuid = F.col("uuid") == F.lit("")
    bad_direction = ~F.col("direction").isin(*DIRECTIONS)
    reasons = F.array_compact(
        F.array(F.when(bad_uuid, F.lit("uuid")), F.when(bad_direction, F.lit("direction")))
    )
    tagged = shaped.withColumn("errors", reasons)
    kept = tagged.where(F.size("errors") == 0).drop("errors")
    rejected = tagged.where(F.size("errors") > 0)
    return kept, rejected


def dq_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Raw ids found in two or more rows, with their row counts; null ids form one group."""
    return (
        messages.groupBy("id")
        .agg(F.count(F.lit(1)).alias("dup_count"))
        .where(F.col("dup_count") > 1)
        .select(F.col("id").alias("message_id"), "dup_count")
    )


def duplicate_uuid_messages(messages: DataFrame) -> DataFrame:
    """Non-null uuids carried by two or more raw rows, with row and distinct id counts."""
    return (
        messages.where(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))
        .where(F.col("rows") >= 2)
    )


def duplicate_resolution(messages: DataFrame) -> DataFrame:
    """One row per duplicated content: its hash, size and the earliest row to keep.

    Earliest is by read insert time, unreadable last, then smaller id, then
    smaller uuid, nulls last. The choice is an aggregate, so a large group is
    reduced before the shuffle instead of being sorted in one task.
    """
    ts = read_time("inserted_at")
    order = F.struct(
        ts.isNull(), ts, F.col("id").isNull(), F.col("id"), F.col("uuid").isNull(), F.col("uuid")
    )
    return (
        content_candidates(messages)
        .select(content_key().alias("duplicate_group"), "content", "id", "uuid", order.alias("_order"))
        .groupBy("duplicate_group")
        .agg(
            F.any_value("content").alias("content"),
            F.count(F.lit(1)).alias("group_size"),
            F.min_by(F.struct("id", "uuid"), F.col("_order")).alias("_kept"),
        )
        .where(F.col("group_size") >= 2)
        .select("duplicate_group", "content", "group_size",
                F.col("_kept.id").alias("kept_id"), F.col("_kept.uuid").alias("kept_uuid"))
    )


def duplicate_time_window(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Cleaned rows whose exact content repeats within ``window_seconds`` of their insert time.

    The count for a row at time t in second k (of its text) splits into the
    seconds k-w+1 .. k+w-1, which lie wholly inside [t-w, t+w], and the two edge
    seconds k-w and k+w, which lie partly inside. The whole seconds come from a
    per-(text, second) count table and a range window over it; that table has
    at most one row per second of the period, however many copies a bulk send
    makes. The edge parts are ranks of t-w and t+w among the rows of the edge
    seconds, computed in (text, second) partitions. So no task holds more than
    a few seconds of one text, and no pairs of rows are formed.
    """
    reach = window_seconds
    ts = read_time("inserted_at")
    rows = (
        clean_messages(messages)
        .where(has_text("content"))
        .select("id", "uuid", "content", ts.alias("inserted_at"))
        .where(F.col("inserted_at").isNotNull())
        .withColumn("_us", epoch_micros("inserted_at"))
        .withColumn("_sec", F.floor(F.col("_us") / F.lit(1_000_000)).cast("bigint"))
        .withColumn("_group", content_key())
    )
    # Rows with equal text and time have equal counts, so counting works on distinct times of repeated texts.
    times = rows.groupBy("_group", "_us", "_sec").agg(F.count(F.lit(1)).alias("_n"))
    repeated = times.groupBy("_group").agg(F.sum("_n").alias("_total")).where("_total > 1").select("_group")
    times = times.join(repeated, on="_group", how="left_semi")
    # Whole seconds: rows per (text, second), summed over the seconds within reach - 1 of each second.
    per_second = times.groupBy("_group", "_sec").agg(F.sum("_n").alias("_n"))
    inner = Window.partitionBy("_group").orderBy("_sec").rangeBetween(-(reach - 1), reach - 1)
    whole = per_second.select("_group", "_sec", F.sum("_n").over(inner).alias("_whole"))
    # Edge seconds: each row asks how many rows of second k+reach lie at or before t+reach (kind 1)
    # and how many rows of second k-reach lie at or after t-reach (kind -1); rows answer as data (kind 0).
    us = F.col("_us")
    shift = reach * 1_000_000
    probes = times.select(
        "_group", "_us", "_n",
        F.explode(F.array(
            F.struct((F.col("_sec")).alias("cell"), us.alias("at"), F.lit(0).alias("kind")),
            F.struct((F.col("_sec") + reach).alias("cell"), (us + shift).alias("at"), F.lit(1).alias("kind")),
            F.struct((F.col("_sec") - reach).alias("cell"), (us - shift).alias("at"), F.lit(-1).alias("kind")),
        )).alias("_p"),
    ).select("_group", "_us", "_n", F.col("_p.cell").alias("_cell"), F.col("_p.at").alias("_at"),
             F.col("_p.kind").alias("_kind"))
    is_data = F.when(F.col("_kind") == 0, F.col("_n")).otherwise(F.lit(0))
    cell = Window.partitionBy("_group", "_cell")
    # At equal times, data rows sort before upper probes (at or before counts them) and after lower probes.
    tie = F.when(F.col("_kind") == -1, F.lit(0)).when(F.col("_kind") == 0, F.lit(1)).otherwise(F.lit(2))
    running = cell.orderBy("_at", tie.alias("_tie")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = probes.select(
        "_group", "_us", "_kind",
        F.sum(is_data).over(running).alias("_upto"),
        F.sum(is_data).over(cell).alias("_in_cell"),
    ).where(F.col("_kind") != 0)
    edge_count = F.when(F.col("_kind") == 1, F.col("_upto")).otherwise(F.col("_in_cell") - F.col("_upto"))
    edges = ranked.groupBy("_group", "_us").agg(F.sum(edge_count).alias("_edges"))
    # Every time has its edge parts. Texts are joined once, to the times that have copies.
    copies = (
        edges.withColumn("_sec", F.floor(F.col("_us") / F.lit(1_000_000)).cast("bigint"))
        .join(whole, on=["_group", "_sec"])
        .select("_group", "_us", (F.col("_whole") + F.col("_edges") - 1).cast("bigint").alias("window_copies"))
        .where("window_copies > 0")
    )
    return rows.join(copies, on=["_group", "_us"]).select("id", "uuid", "content", "inserted_at", "window_copies")


def duplicate_key_clusters(messages: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Link (id, uuid) records sharing an id or a uuid into connected clusters.

    Each node starts labelled with its own key. Every round gives each node the
    smallest label among the nodes sharing its id or its uuid, then jumps to the
    label of that label's node, which shortens long chains by half each round.
    Rounds stop when no label changes. Each round is checkpointed to the
    session's checkpoint folder so the plan does not grow with the rounds.
    """
    checkpoint_dir(messages.sparkSession)
    src = messages.select("id", "uuid")
    if updates is not None:
        src = src.unionByName(updates.select("id", "uuid"))
    nodes = src.where("id IS NOT NULL OR uuid IS NOT NULL").distinct()
    labels = nodes.selectExpr("id", "uuid", "struct(id, uuid) AS node", "struct(id, uuid) AS label").checkpoint()
    changed = 1
    while changed:  # labels only ever get smaller, so this ends
        by_id = labels.where("id IS NOT NULL").groupBy("id").agg(F.min("label").alias("_lid"))
        by_uuid = labels.where("uuid IS NOT NULL").groupBy("uuid").agg(F.min("label").alias("_lu"))
        spread = (
            labels.join(by_id, on="id", how="left")
            .join(by_uuid, on="uuid", how="left")
            .selectExpr("id", "uuid", "node", "label AS _old", "least(label, _lid, _lu) AS _new")
        )
        hops = labels.selectExpr("node AS _new", "label AS _hop")
        step = (
            spread.join(hops, on="_new", how="left")
            .selectExpr("id", "uuid", "node", "_old", "least(_new, _hop) AS label")
            .checkpoint()
        )
        changed = step.where("label <> _old").limit(1).count()
        labels = step.drop("_old")
    sizes = labels.groupBy("label").agg(
        F.min("id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    ).where(F.col("cluster_size") >= 2)
    return labels.join(sizes, on="label", how="inner").select("id", "uuid", "cluster_id", "cluster_size")


# Reference SQL (DuckDB) over a view named messages, run time 2024-06-01 00:00:00.
_WS_SQL = WHITESPACE.replace("'", "''")
_CANDIDATES_SQL = (
    "SELECT * FROM messages WHERE id IS NOT NULL AND inserted_at IS NOT NULL "
    f"AND content IS NOT NULL AND trim(content, '{_WS_SQL}') <> ''"
)
_MCOLS = ", ".join(MESSAGE_COLUMNS)
DUPLICATE_CONTENT_SQL = (
    f"SELECT {_MCOLS} FROM ({_CANDIDATES_SQL}) c "
    f"WHERE content IN (SELECT content FROM ({_CANDIDATES_SQL}) g GROUP BY content HAVING count(*) >= 2)"
)
DUPLICATE_RECORDS_SQL = (
    "SELECT * FROM (SELECT coalesce(id, 0) AS id, trim(content, '{ws}') AS content, "
    "coalesce({ins}, TIMESTAMP '2024-06-01 00:00:00') AS inserted_at, "
    "CASE WHEN uuid IS NULL THEN 'unknown-uuid' ELSE trim(uuid, '{ws}') END AS uuid, "
    "CASE WHEN direction IS NULL THEN 'unknown' ELSE trim(direction, '{ws}') END AS direction, "
    "CAST(NULL AS VARCHAR) AS duplicate_group FROM ({dup}) d) r "
    "WHERE uuid <> '' AND direction IN ('inbound', 'outbound')"
).format(ws=_WS_SQL, ins=duckdb_read_time("inserted_at"), dup=DUPLICATE_CONTENT_SQL)
DUPLICATE_RECORDS_REJECTED_SQL = (
    "SELECT *, list_filter([CASE WHEN uuid = '' THEN 'uuid' END, "
    "CASE WHEN direction NOT IN ('inbound', 'outbound') THEN 'direction' END], lambda x: x IS NOT NULL) AS errors "
    "FROM (SELECT coalesce(id, 0) AS id, trim(content, '{ws}') AS content, "
    "coalesce({ins}, TIMESTAMP '2024-06-01 00:00:00') AS inserted_at, "
    "CASE WHEN uuid IS NULL THEN 'unknown-uuid' ELSE trim(uuid, '{ws}') END AS uuid, "
    "CASE WHEN direction IS NULL THEN 'unknown' ELSE trim(direction, '{ws}') END AS direction, "
    "CAST(NULL AS VARCHAR) AS duplicate_group FROM ({dup}) d) r "
    "WHERE uuid = '' OR direction NOT IN ('inbound', 'outbound')"
).format(ws=_WS_SQL, ins=duckdb_read_time("inserted_at"), dup=DUPLICATE_CONTENT_SQL)
DQ_DUPLICATE_MESSAGES_SQL = (
    "SELECT id AS message_id, count(*) AS dup_count FROM messages GROUP BY id HAVING count(*) > 1"
)
DUPLICATE_UUID_MESSAGES_SQL = (
    "SELECT uuid, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM messages "
    "WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) >= 2"
)
DUPLICATE_RESOLUTION_SQL = (
    f"SELECT sha256(content) AS duplicate_group, content, count(*) AS group_size, "
    f"first(id ORDER BY {duckdb_read_time('inserted_at')} ASC NULLS LAST, id ASC NULLS LAST, uuid ASC NULLS LAST) AS kept_id, "
    f"first(uuid ORDER BY {duckdb_read_time('inserted_at')} ASC NULLS LAST, id ASC NULLS LAST, uuid ASC NULLS LAST) AS kept_uuid "
    f"FROM ({_CANDIDATES_SQL}) c GROUP BY content HAVING count(*) >= 2"
)
DUPLICATE_TIME_WINDOW_SQL = (
    f"SELECT a.id, a.uuid, a.content, a.ts AS inserted_at, count(*) - 1 AS window_copies FROM "
    f"(SELECT row_number() OVER () AS rid, *, {duckdb_read_time('inserted_at')} AS ts FROM ({_CANDIDATES_SQL}) c) a "
    f"JOIN (SELECT content, {duckdb_read_time('inserted_at')} AS ts FROM ({_CANDIDATES_SQL}) c) b "
    f"ON a.content = b.content AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 60000000 "
    f"WHERE a.ts IS NOT NULL AND b.ts IS NOT NULL "
    f"GROUP BY a.rid, a.id, a.uuid, a.content, a.ts HAVING count(*) > 1"
)
_NODES_SQL = (
    "SELECT DISTINCT id, uuid, row(id, uuid) AS node FROM "
    "(SELECT id, uuid FROM messages UNION ALL SELECT id, uuid FROM message_updates) a "
    "WHERE id IS NOT NULL OR uuid IS NOT NULL"
)
DUPLICATE_KEY_CLUSTERS_SQL = (
    f"WITH RECURSIVE nodes AS ({_NODES_SQL}), "
    "edges AS (SELECT a.node AS src, b.node AS dst FROM nodes a JOIN nodes b "
    "ON (a.id = b.id OR a.uuid = b.uuid)), "
    "reach(node, label) AS (SELECT node, node FROM nodes UNION SELECT e.dst, r.label FROM reach r "
    "JOIN edges e ON e.src = r.node), "
    "labelled AS (SELECT n.id, n.uuid, min(r.label) AS label FROM nodes n JOIN reach r ON r.node = n.node "
    "GROUP BY n.id, n.uuid), "
    "sizes AS (SELECT label, min(id) AS cluster_id, count(*) AS cluster_size FROM labelled GROUP BY label) "
    "SELECT l.id, l.uuid, s.cluster_id, s.cluster_size FROM labelled l JOIN sizes s ON s.label = l.label "
    "WHERE s.cluster_size >= 2"
)
