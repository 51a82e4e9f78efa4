"""Table schemas, readers and sinks."""

from feedlens.sources.tables import (
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    PROFILE_SCHEMA,
    read_feed,
    read_messages,
    read_profiles,
    stream_feed,
    stream_messages,
)

__all__ = [
    "FEED_SCHEMA",
    "MESSAGE_SCHEMA",
    "PROFILE_SCHEMA",
    "read_feed",
    "read_messages",
    "read_profiles",
    "stream_feed",
    "stream_messages",
]
