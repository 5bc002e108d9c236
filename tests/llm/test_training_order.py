import os

import numpy as np
import pytest

from charstats.llm.training_order import _encoding, packed_sequences, permuted, read_sequences, write_training_order


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation(size):
    slots = permuted(np.arange(size), size, key=7)
    assert sorted(slots) == list(range(size))
    if size > 100:
        assert (slots != permuted(np.arange(size), size, key=8)).any() and abs(np.corrcoef(slots, np.arange(size))[0, 1]) < 0.2


def test_round_trip_in_training_order(spark, workdir):
    rows = [(i, f"Document {i} says: " + "héllo wörld " * (i * 7 % 90), "x") for i in range(60)] + [(60, None, "x"), (61, "", "x"), (5, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3, "doc_id")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    slots = write_training_order(docs, workdir + "/out", length=64, files=5).orderBy("slot").collect()
    assert [s.slot for s in slots] == list(range(len(slots)))
    assert [(s.file, s.offset) for s in slots] == sorted((s.file, s.offset) for s in slots) and len({s.file for s in slots}) == 5
    stored = list(read_sequences(workdir + "/out", length=64))
    for start in (1, 70, len(slots) - 1, len(slots)):
        rest = list(read_sequences("file:" + workdir + "/out", start, length=64))
        assert len(rest) == len(slots) - start and all((a == b).all() for a, b in zip(stored[start:], rest))
    for s in slots[::17]:
        with open(f"{workdir}/out/{s.file}", "rb") as file:
            assert file.read()[s.offset : s.offset + 128] == stored[s.slot].tobytes()

    encoding = _encoding(open(vocabulary, "rb").read())
    packed = packed_sequences(docs, vocabulary, 64).collect()
    assert sorted(p.tokens for p in packed) == sorted(s.tobytes() for s in stored)
    texts = []
    for part in {p.part for p in packed}:
        sequences = sorted((p for p in packed if p.part == part), key=lambda p: p.at)
        tokens = np.concatenate([np.frombuffer(p.tokens, "<u2")[: p.n_tokens] for p in sequences])
        ends = np.flatnonzero(tokens == encoding.n_vocab)
        assert ends[-1] == len(tokens) - 1
        texts += [encoding.decode(part.tolist()) for part in np.split(tokens, ends + 1)[:-1] for part in [part[:-1]]]
    assert sorted(texts) == sorted(r[1] for r in rows if r[1])
    assert {d for s in slots for d in s.doc_ids} == {r[0] for r in rows if r[1]}


def test_no_text_gives_no_file(spark, workdir):
    assert write_training_order(spark.createDataFrame([(1, None)], "doc_id long, text string"), workdir + "/none").count() == 0
    assert not os.path.exists(workdir + "/none")
