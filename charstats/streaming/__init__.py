"""Streaming and incremental letter counts kept in stored tables."""

from charstats.streaming.changes import ChangeTable
from charstats.streaming.running import (
    distinct_line_counts,
    file_letter_shares,
    letter_shares,
    read_line_stream,
    revised_file_shares,
    start_distinct_line_counts,
    start_letter_counts_by_file,
    start_letter_shares,
    start_revised_lines,
)
from charstats.streaming.upsert import start_partials_upsert, stored_partials, upsert_partials

__all__ = [
    "ChangeTable",
    "distinct_line_counts",
    "file_letter_shares",
    "letter_shares",
    "read_line_stream",
    "revised_file_shares",
    "start_distinct_line_counts",
    "start_letter_counts_by_file",
    "start_letter_shares",
    "start_partials_upsert",
    "start_revised_lines",
    "stored_partials",
    "upsert_partials",
]
