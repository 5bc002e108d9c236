"""How many tokens a SentencePiece model makes of each text.

Only counts leave the Python workers. Texts are encoded in batches of similar
size in bytes; long ones are cut where no token can reach across, so that the
parts have as many tokens as the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 14
_SPACE = "▁"


class TokenCounter:
    """Counts tokens with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)

    @cached_property
    def _pieces(self) -> list[str]:
        p = self._processor
        return [p.id_to_piece(i) for i in range(p.vocab_size()) if not (p.is_control(i) or p.is_byte(i) or p.is_unknown(i))]

    @cached_property
    def _joined(self) -> set[str]:
        """Every two characters that stand together in some token."""
        return {piece[i : i + 2] for piece in self._pieces for i in range(len(piece) - 1)}

    @cached_property
    def _letters(self) -> set[str]:
        return {piece for piece in self._pieces if len(piece) == 1}

    @cached_property
    def _lead(self) -> str | None:
        """A character to put before later parts, which keeps the model from adding a space to them.

        No token goes on after it. There is none, and texts stay whole, if the
        model changes characters before it encodes them.
        """
        probe = "ﬁＡ①  a "
        if self._processor.normalize(probe).replace(_SPACE, " ").removeprefix(" ") != probe:
            return None
        return min(self._letters - {pair[0] for pair in self._joined} - {_SPACE}, default=None)

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts of about ``PART_CHARS`` characters; a stretch without a safe place to cut stays whole."""
        if len(text) <= PART_CHARS or self._lead is None:
            yield text
            return
        marked, start, lead = text.replace(" ", _SPACE), 0, ""
        while start < len(text):
            end = start + PART_CHARS
            while end < len(text) and (marked[end - 1 : end + 1] in self._joined or marked[end - 1] not in self._letters):
                end += 1
            yield lead + text[start:end]
            start, lead = end, self._lead

    def count(self, texts: Iterator[str | None]) -> list[int]:
        """The number of tokens of each text, without any added at its begin or end; 0 for NULL."""
        counts: list[int] = []
        batch: list[str] = []
        owners: list[int] = []
        size = 0

        def encode() -> None:
            for owner, tokens in zip(owners, self._processor.encode_as_numpy(batch, num_threads=1)):
                counts[owner] += len(tokens)
            batch.clear()
            owners.clear()

        for number, text in enumerate(texts):
            counts.append(0)
            for i, part in enumerate(self.parts(text or "")):
                if i:
                    counts[number] -= self._lead_tokens
                batch.append(part)
                owners.append(number)
                size += len(part.encode("utf-8", "replace"))
                if size >= BATCH_BYTES:
                    encode()
                    size = 0
        encode()
        return counts

    @cached_property
    def _lead_tokens(self) -> int:
        return len(self._processor.encode(self._lead))


@lru_cache(2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_count_column(text: Column | str, model: bytes) -> Column:
    """``bigint``: the tokens of a text column; 0 for NULL and empty texts.

    ``model`` is the content of a SentencePiece file. Texts that spell special
    tokens are ordinary text, as the library has it by default.
    """

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.array(_counter(model).count(t.as_py() for t in texts), np.int64))

    return n_tokens(text)


def with_token_counts(docs: DataFrame, model_path: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text as column ``name``.

    ``model_path`` is a file that the driver can read.
    """
    with open(model_path, "rb") as file:
        return docs.withColumn(name, token_count_column(text, file.read()))
