import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from charstats.llm import token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture
def odd_texts():
    """Long texts made up for the test, from words, white space, other scripts and spelled special tokens."""
    r = random.Random(8)
    words = ["hello", "Wörter", " ", "   ", "\n", "<s>", "</s>", "<0x0A>", "▁", "1234", "語", "日本語", "🙂", "aaaa", "é", "\t", ".", "", "\0", "the"]
    texts = ["".join(r.choice(words) + r.choice(["", " "]) for _ in range(n)) for n in (0, 1, 5, 3000, 20_000)]
    return [*texts, "a" * 50_000, " " * 50_000, "語" * 50_000, "" * 40_000 + "x", None, "word " * 30_000, " lead", "trail "]


def test_parts_have_as_many_tokens_as_the_whole(spark, odd_texts, monkeypatch):
    whole = SentencePieceProcessor(model_file=MODEL)
    expected = [len(whole.encode(t or "")) for t in odd_texts]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)], "n_bytes int, text string")
    found = {r.n_bytes: r.n_tokens for r in token_counts.with_token_counts(docs, MODEL).collect()}
    assert [found[i] for i in range(len(odd_texts))] == expected
    assert token_counts.with_token_counts(docs.limit(0), MODEL).count() == 0

    monkeypatch.setattr(token_counts, "PART_CHARS", 50)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 500)
    with open(MODEL, "rb") as file:
        counter = token_counts.TokenCounter(file.read())
    assert counter.count(iter(odd_texts)) == expected
    longest = max(len(part) for part in counter.parts(odd_texts[4]))
    assert longest < 200
