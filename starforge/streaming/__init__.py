"""Structured Streaming: the loads as files land, hourly counts, and sessions as they end."""

from starforge.streaming.incremental import (
    hourly_play_counts,
    log_file_stream,
    stream_new_rows,
    stream_staging_events,
)
from starforge.streaming.sessions import session_ends

__all__ = ["hourly_play_counts", "log_file_stream", "session_ends", "stream_new_rows", "stream_staging_events"]
