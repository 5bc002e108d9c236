"""DataFrame operators: character streams, counts, shares, histograms and partials."""

from charstats.operators.chars import explode_chars, letter_rows, normalize_text, pieces
from charstats.operators.counts import complete_alphabet, letter_counts, letter_total
from charstats.operators.frequency import frequency_map, letter_frequency, with_percent, with_total
from charstats.operators.histograms import ascii_histogram, byte_histogram, fold_histogram, utf8_byte_histogram
from charstats.operators.partials import (
    latest_partials,
    merge_partials,
    merge_stored_partials_global,
    merge_stored_partials_per_letter,
    shard_partials,
)
from charstats.operators.saved_counts import (
    malformed_count_lines,
    parse_count_lines,
    stored_total_shares,
    well_formed_counts,
)

__all__ = [
    "ascii_histogram",
    "byte_histogram",
    "complete_alphabet",
    "explode_chars",
    "fold_histogram",
    "frequency_map",
    "latest_partials",
    "letter_counts",
    "letter_frequency",
    "letter_rows",
    "letter_total",
    "malformed_count_lines",
    "merge_partials",
    "merge_stored_partials_global",
    "merge_stored_partials_per_letter",
    "normalize_text",
    "parse_count_lines",
    "pieces",
    "shard_partials",
    "stored_total_shares",
    "utf8_byte_histogram",
    "well_formed_counts",
    "with_percent",
    "with_total",
]
