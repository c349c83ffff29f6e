"""Readers: the project tables by name, and raw JSON folders."""

from encore.sources.tables import read_table, activity_log, song_catalog, log_lines, song_files, log_json_paths

__all__ = [
    "activity_log",
    "log_json_paths",
    "log_lines",
    "read_table",
    "song_catalog",
    "song_files",
]
