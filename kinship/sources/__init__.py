"""Readers for the raw line tables and text files, and the text sinks."""

from kinship.sources.lines import (
    FRIEND_LINE_COLUMNS,
    PROFILE_COLUMNS,
    load_table,
    parse_friend_lines,
    parse_profile_lines,
    parse_score_lines,
    read_friend_lists,
    read_profiles,
    read_scores,
    text_lines,
)
from kinship.sources.sinks import write_key_values, write_lines

__all__ = [
    "FRIEND_LINE_COLUMNS",
    "PROFILE_COLUMNS",
    "load_table",
    "parse_friend_lines",
    "parse_profile_lines",
    "parse_score_lines",
    "read_friend_lists",
    "read_profiles",
    "read_scores",
    "text_lines",
    "write_key_values",
    "write_lines",
]
