"""charstats: character statistics over large text corpora, as Spark DataFrame operators.

Count letters, ASCII characters and byte values of text files, raw bytes or
any string column; compute each letter's share of the corpus or of a group;
merge per-shard summaries; and write results as tables or text reports.
"""

from charstats.functions import ALPHABET, fold_letters, keep_ascii, keep_letters, normalize, percent
from charstats.operators import (
    ascii_histogram,
    byte_histogram,
    complete_alphabet,
    explode_chars,
    fold_histogram,
    frequency_map,
    letter_counts,
    letter_frequency,
    letter_total,
    merge_partials,
    shard_partials,
    with_total,
)
from charstats.sinks import format_report, show_report, write_counts, write_report
from charstats.sources import  read_ranges, read_table

__all__ = [
    "ALPHABET",
    "ascii_histogram",
    "byte_histogram",
    "complete_alphabet",
    "explode_chars",
    "fold_histogram",
    "fold_letters",
    "format_report",
    "frequency_map",
    "keep_ascii",
    "keep_letters",
    "letter_counts",
    "letter_frequency",
    "letter_total",
    "merge_partials",
    "normalize",
    "percent",
    "read_ranges",
    "read_table",
    "shard_partials",
    "show_report",
    "with_total",
    "write_counts",
    "write_report",
]
