"""Column expressions shared by the operators: time reading and text tests."""

from relaylog.functions.text import WHITESPACE, is_blank, strip_ws
from relaylog.functions.times import ISO_TIME_PATTERN, read_time

__all__ = ["ISO_TIME_PATTERN", "WHITESPACE", "is_blank", "read_time", "strip_ws"]
