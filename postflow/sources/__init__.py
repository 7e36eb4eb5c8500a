"""Readers for landed status lines, topic records, exports and reference tables."""

from postflow.sources.tables import read_table, stream_table
from postflow.sources.topic import read_topic, read_topic_stream
from postflow.sources.feed import read_status_feed, read_status_feed_stream

__all__ = [
    "read_table",
    "stream_table",
    "read_topic",
    "read_topic_stream",
    "read_status_feed",
    "read_status_feed_stream",
]
