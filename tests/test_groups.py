"""Groups of similar letter mix."""

import numpy as np
import pyarrow.parquet as pq

from charstats.operators.groups import letter_mix_groups
from charstats.plans import shared_text

import compare


def test_documents_are_nearest_to_their_own_group(spark):
    tables = compare.data_dir("sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{tables}/documents.parquet").to_pylist()}
    mixes = {i: np.array([t.lower().encode().count(c) for c in range(97, 123)]) for i, t in texts.items()}
    mixes = {i: n / n.sum() * 100 for i, n in mixes.items() if n.sum()}
    rows = shared_text.document_letter_mix_groups(spark, tables).collect()
    assert {r.doc_id for r in rows} == set(mixes) and len(rows) == len(mixes) and {r.group for r in rows} == set(range(4))
    means = np.array([np.mean([mixes[r.doc_id] for r in rows if r.group == g], axis=0) for g in range(4)])
    apart = np.array([[np.linalg.norm(mixes[r.doc_id] - m) for m in means] for r in rows])
    np.testing.assert_allclose([r.distance for r in rows], apart[range(len(rows)), [r.group for r in rows]], atol=1e-6)
    assert (apart.argmin(axis=1) != [r.group for r in rows]).mean() <= 0.001


def test_few_texts_and_none(spark):
    df = spark.createDataFrame([("a", "abc"), ("b", "CBA"), ("c", None), ("d", "12"), ("e", "zz")], "name string, text string")
    found = {r.name: (r.group, r.distance) for r in letter_mix_groups(df, "name").collect()}
    assert set(found) == {"a", "b", "e"} and found["a"] == found["b"] != found["e"] and all(abs(d) < 1e-9 for _, d in found.values())
    assert letter_mix_groups(df.where("name = 'd'"), "name").count() == 0
