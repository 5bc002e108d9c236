"""Column functions: text normalisation, shares and report formats."""

from charstats.functions.numbers import (
    counts_line,
    percent,
    percent_scaled_first,
    plain_line,
    tsv_line,
    tuple_line,
)
from charstats.functions.text import (
    ALPHABET,
    fold_letters,
    is_hidden_path,
    keep_ascii,
    keep_letters,
    month_start_utc,
    normalize,
    unicode_fold_letters,
)

__all__ = [
    "ALPHABET",
    "counts_line",
    "fold_letters",
    "is_hidden_path",
    "keep_ascii",
    "keep_letters",
    "month_start_utc",
    "normalize",
    "percent",
    "percent_scaled_first",
    "plain_line",
    "tsv_line",
    "tuple_line",
    "unicode_fold_letters",
]
