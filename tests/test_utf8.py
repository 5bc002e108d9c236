"""Well-formed UTF-8 checks, with and without gzip."""

import gzip

import pytest

# Byte strings made up for the test, several of them deliberately malformed.
CASES = [
    (b"plain ascii", True),
    (b"\xef\xbb\xbfBOM first", True),
    (b"nul \x00 inside", True),
    ("café \U0001f600".encode(), True),
    (b"\xc3\x28", False),
    (b"\x80 stray continuation", False),
    (b"\xc0\xaf overlong slash", False),
    (b"\xe0\x80\xaf overlong", False),
    (b"\xed\xa0\x80 surrogate", False),
    (b"\xf4\x90\x80\x80 above 10FFFF", False),
    (b"truncated \xe2\x82", False),
    (b"\xff", False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_over_the_raw_listing_matches_python(spark, workdir, scale):
    import os
    import re
    import zlib

    import pyarrow.parquet as pq

    import compare
    from charstats.plans.raw_files import utf8_validation
    from charstats.plans.tables import table_path
    from charstats.sources import read_table

    tables = compare.data_dir(scale)
    rows = pq.read_table(table_path(tables, "corpus_blobs"), columns=["path", "content"]).to_pylist()
    expected = {}
    for r in rows:
        if re.search(r"(^|/)[_.]", r["path"]) or not r["content"]:
            continue
        data = r["content"]
        if r["path"].endswith(".gz"):
            try:
                data = gzip.decompress(data)
            except (OSError, EOFError, zlib.error):
                expected[r["path"]] = (len(r["content"]), False)
                continue
        try:
            data.decode("utf-8")
            expected[r["path"]] = (len(data), True)
        except UnicodeDecodeError:
            expected[r["path"]] = (len(data), False)
    quarantine = os.path.join(workdir, "quarantine")
    blobs = read_table(spark, table_path(tables, "corpus_blobs"), ["path", "content"])
    got = {r["path"]: (r["bytes"], r["valid"]) for r in utf8_validation(blobs, quarantine).collect()}
    assert got == expected
    listed = {r["value"] for r in spark.read.text(quarantine).collect()}
    assert listed == {p for p, (_, ok) in expected.items() if not ok}
