"""Column expressions shared by the operators: time parsing, rules, frames, topics."""
from marketlake.functions.rules import TICK_QUALITY_RULES, TRADE_QUALITY_RULES, tick_rule, trade_rule
from marketlake.functions.time import bronze_date, event_timestamp, is_iso_datetime, micros
from marketlake.functions.topics import DEFAULT_TOPIC_PATTERN, topic_matches

__all__ = [
    "DEFAULT_TOPIC_PATTERN",
    "TICK_QUALITY_RULES",
    "TRADE_QUALITY_RULES",
    "bronze_date",
    "event_timestamp",
    "is_iso_datetime",
    "micros",
    "tick_rule",
    "topic_matches",
    "trade_rule",
]
