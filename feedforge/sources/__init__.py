"""Readers with declared schemas and versioned table sinks."""

from feedforge.sources.feeds import FEED_SCHEMAS, read_feed
from feedforge.sources.store import publish, read_published

__all__ = ["FEED_SCHEMAS", "publish", "read_feed", "read_published"]
