"""Letter counts and totals.

Every task adds up its own counts first (at most 26 rows per group leave it), and
Spark adds those up after the shuffle. A group that holds a third of all rows
therefore costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from charstats.functions.text import ALPHABET, FOLDS, keep_letters, unicode_fold_letters
from charstats.operators.chars import letter_rows, piece_rows
from charstats.operators.kernels import arrow_letter_counts


def letter_total(df: DataFrame, col: Column | str = "text", by: Sequence[str] = (), fold: str = "ascii") -> DataFrame:
    """``(by..., total)``: the number of letters, 0 for groups (or input) without any.

    No explode is needed: the total is the summed length of the letter-only text.
    Without ``by`` there is always exactly one row.
    """
    rows = piece_rows(df, col, by, keep_groups=True)
    letters = keep_letters(F.col("_piece")) if fold == "ascii" else unicode_fold_letters(F.col("_piece"))
    total = F.coalesce(F.sum(F.length(letters)), F.lit(0)).cast("long").alias("total")
    return rows.groupBy(*by).agg(total)


def letter_counts(
    df: DataFrame,
    col: Column | str = "text",
    by: Sequence[str] = (),
    fold: str = "ascii",
    dense: bool = False,
    method: str = "arrow",
) -> DataFrame:
    """``(by..., letter, n)``: how often each letter occurs in each group.

    Sparse by default (only letters seen). With ``dense`` every group of the
    input, including groups without any letter, has all 26 letters.

    ``method='arrow'`` counts the bytes of Arrow batches with NumPy.
    ``method='builtin'`` gives the same counts without Python workers: every
    character becomes a row, which takes longer. ``col`` can also be binary with
    the former; a byte is then a letter if it is one in ASCII.
    """
    if fold not in FOLDS:
        raise ValueError(f"fold must be one of {FOLDS}, not {fold!r}")
    if method == "arrow":
        counts = arrow_letter_counts(df, col, by, fold, keep_groups=dense)
    elif method == "builtin":
        counts = letter_rows(df, col, by, fold, keep_groups=dense).groupBy(*by, "letter").agg(F.count(F.lit(1)).alias("n"))
    else:
        raise ValueError(f"method must be 'arrow' or 'builtin', not {method!r}")
    return complete_alphabet(counts, by) if dense else counts


def complete_alphabet(
    counts: DataFrame,
    by: Sequence[str] = (),
    letter: str = "letter",
    values: Sequence[str] = ("n",),
) -> DataFrame:
    """Fill in zeros so that every group has the 26 letters a-z.

    ``counts`` holds at most one row per group and letter; a row whose letter is
    not in a-z (such as the '' marker of a group without letters) only makes its
    group known. Each group's rows (at most 27) are gathered into one map of at
    most 26 entries, so no join is needed. Without ``by`` the result always has 26 rows,
    even for empty input. Every column in ``values`` is filled with 0.
    """
    entry = F.when(F.col(letter).isin(*ALPHABET), F.struct(F.col(letter), F.struct(*values).alias("_v")))
    per_group = counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(entry)).alias("_counts"))
    alphabet = F.array(*[F.lit(c) for c in ALPHABET])
    expanded = per_group.select(*by, "_counts", F.explode(alphabet).alias(letter))
    found = F.col("_counts")[F.col(letter)]
    return expanded.select(
        *by,
        letter,
        *[F.coalesce(found[v], F.lit(0)).cast("long").alias(v) for v in values],
    )
