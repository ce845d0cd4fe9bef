"""Structured Streaming jobs over arriving log files."""

from playmart.streaming.jobs import (
    advert_upgrades_stream,
    dedup_lines_stream,
    ingest_log_stream,
    play_counts_stream,
    sessionize_stream,
    windowed_plays_stream,
)

__all__ = [
    "advert_upgrades_stream",
    "dedup_lines_stream",
    "ingest_log_stream",
    "play_counts_stream",
    "sessionize_stream",
    "windowed_plays_stream",
]
