"""Incremental processing of feed files as they arrive."""

from cumulus.streaming.feed_stream import FeedStreamTables, run_feed_stream

__all__ = ["FeedStreamTables", "run_feed_stream"]
