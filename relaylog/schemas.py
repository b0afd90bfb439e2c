"""Declared schemas, value domains and fixed layouts of the message-delivery data.

Every input column is nullable. Times arrive as text and are read later by
``relaylog.functions.times.read_time``; ids are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five delivery statuses, in the order their columns appear in the rollup.
STATUSES = ("sent", "delivered", "read", "failed", "deleted")

# Allowed values of the three message enumerations (case-sensitive).
MESSAGE_TYPES = (
    "text", "interactive", "button", "image", "document", "audio", "hsm",
    "template", "video", "voice", "sticker", "contacts", "reaction",
)
AUTHOR_TYPES = ("OWNER", "USER", "STACK", "AUTOMATOR", "OPERATOR", "SYSTEM")
DIRECTIONS = ("inbound", "outbound")

MESSAGE_COLUMNS = (
    "id", "message_type", "masked_addressees", "masked_author", "content",
    "author_type", "direction", "external_id", "external_timestamp",
    "masked_from_addr", "is_deleted", "last_status", "last_status_timestamp",
    "rendered_content", "source_type", "uuid", "inserted_at", "updated_at",
)
MESSAGE_TIME_COLUMNS = ("inserted_at", "updated_at", "external_timestamp", "last_status_timestamp")

STATUS_COLUMNS = (
    "id", "status", "timestamp", "uuid", "message_uuid", "message_id",
    "number_id", "inserted_at", "updated_at",
)
STATUS_TIME_COLUMNS = ("timestamp", "inserted_at", "updated_at")

_MESSAGE_LONGS = {"id"}
_STATUS_LONGS = {"id", "message_id", "number_id"}

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in _MESSAGE_LONGS else T.StringType(), True) for c in MESSAGE_COLUMNS]
)
STATUS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in _STATUS_LONGS else T.StringType(), True) for c in STATUS_COLUMNS]
)

# Fields a message record must carry (non-null) and a status record must carry.
MESSAGE_REQUIRED = ("id", "message_type", "author_type", "direction", "uuid", "inserted_at", "updated_at")
STATUS_REQUIRED = ("id", "status", "timestamp", "uuid", "inserted_at", "updated_at")

# Columns that must be present for a message / status row to be kept by cleaning.
MESSAGE_CLEAN_KEYS = ("id", "inserted_at")
STATUS_CLEAN_KEYS = ("message_uuid", "status", "timestamp")

# Message columns renamed in the unified view; the rest keep their names.
CONFORM_RENAMES = {
    "id": "message_id",
    "uuid": "message_uuid",
    "inserted_at": "message_inserted_at",
    "updated_at": "message_updated_at",
    "last_status": "msg_last_status_raw",
    "last_status_timestamp": "msg_last_status_timestamp_raw",
}
# The 18 leading columns of the unified view, in order, as (output name, source column).
CONFORMED_LAYOUT = (
    ("message_id", "id"),
    ("message_uuid", "uuid"),
    ("message_type", "message_type"),
    ("masked_addressees", "masked_addressees"),
    ("masked_author", "masked_author"),
    ("content", "content"),
    ("author_type", "author_type"),
    ("direction", "direction"),
    ("external_id", "external_id"),
    ("external_timestamp", "external_timestamp"),
    ("masked_from_addr", "masked_from_addr"),
    ("is_deleted", "is_deleted"),
    ("rendered_content", "rendered_content"),
    ("source_type", "source_type"),
    ("message_inserted_at", "inserted_at"),
    ("message_updated_at", "updated_at"),
    ("msg_last_status_raw", "last_status"),
    ("msg_last_status_timestamp_raw", "last_status_timestamp"),
)

# Per-status detail fields of the rollup: (suffix, status column, type, is a time).
STATUS_DETAIL_FIELDS = (
    ("timestamp", "timestamp", T.TimestampNTZType(), True),
    ("inserted_at", "inserted_at", T.TimestampNTZType(), True),
    ("updated_at", "updated_at", T.TimestampNTZType(), True),
    ("status_uuid", "uuid", T.StringType(), False),
    ("status_id", "id", T.LongType(), False),
    ("status_message_id", "message_id", T.LongType(), False),
    ("status_number_id", "number_id", T.LongType(), False),
)


def detail_columns(statuses=STATUSES) -> list[str]:
    """Names of the 35 per-status detail columns, status-major."""
    return [f"{s}_{suffix}" for s in statuses for suffix, *_ in STATUS_DETAIL_FIELDS]


def flat_columns(statuses=STATUSES) -> list[str]:
    """The 41 columns of the status rollup: key, five counts, 35 details."""
    return ["message_uuid", *statuses, *detail_columns(statuses)]


def unified_columns(statuses=STATUSES) -> list[str]:
    """The 58 columns of the unified view."""
    return [name for name, _ in CONFORMED_LAYOUT] + flat_columns(statuses)[1:]


FLAT_SCHEMA = T.StructType(
    [T.StructField("message_uuid", T.StringType(), True)]
    + [T.StructField(s, T.LongType(), True) for s in STATUSES]
    + [
        T.StructField(f"{s}_{suffix}", dtype, True)
        for s in STATUSES
        for suffix, _src, dtype, _is_time in STATUS_DETAIL_FIELDS
    ]
)

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), True),
        T.StructField("check_type", T.StringType(), True),
        T.StructField("value", T.LongType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("severity", T.StringType(), True),
    ]
)
