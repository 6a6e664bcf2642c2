"""Topic selection by name pattern, as a subscribe-by-pattern consumer does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every topic whose whole name ends in "events" or "ticks" (case-sensitive).
DEFAULT_TOPIC_PATTERN = ".*events|.*ticks"


def topic_matches(pattern: str = DEFAULT_TOPIC_PATTERN, topic: Column | str = "topic") -> Column:
    """True when the whole topic name matches the pattern (anchored, grouped)."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.coalesce(t.rlike(f"^(?:{pattern})\\z"), F.lit(False))
