"""Files in ranges and letter counts of parts of them, against plain Python."""

import gzip
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from charstats import letter_counts
from charstats.operators.range_index import range_letter_shares, write_range_index
from charstats.sources import read_ranges


def put(folder, name, content):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)


@pytest.fixture(scope="module")
def files():
    """Made-up contents: multi-byte characters, bytes that are not UTF-8, compressed, hidden and empty files."""
    r = random.Random(4)
    text = "".join(r.choice("aBz Kİé語🙂\n") for _ in range(3000)).encode()
    return {"long é.txt": text, "sub/short+ %41.txt": b"xyz", "sub/bad.bin": bytes(r.choice([0x80, 0xBF, 0xC3, 65]) for _ in range(500)), "packed.txt.gz": gzip.compress(text[:900]) + gzip.compress(text[900:])}


@pytest.fixture
def folder(workdir, files):
    for name, content in {**files, "empty.txt": b"", "_hidden/x.txt": b"no", ".h": b"no"}.items():
        put(workdir, name, content)
    return workdir


def joined(rows):
    pieces = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(pieces.setdefault(r.file, b"")) and len(r.content) > 0
        pieces[r.file] += r.content
    return pieces


@pytest.mark.parametrize("whole_characters", [False, True])
def test_pieces_are_the_whole_file_and_several_tasks_read_it(spark, folder, files, whole_characters):
    pieces = read_ranges(spark, folder, whole_characters=whole_characters, range_bytes=1000, piece_bytes=101)
    rows = pieces.withColumn("task", F.spark_partition_id()).collect()
    assert {name[len("file:" + folder) + 1 :]: content for name, content in joined(rows).items()} == files
    assert len({r.task for r in rows if "long" in r.file}) > 4
    if whole_characters:
        assert all(r.content.decode() for r in rows if "long" in r.file)


def test_letters_are_counted_where_a_cut_falls_inside_a_character(spark, folder, files):
    pieces = read_ranges(spark, folder, decompress=True, whole_characters=True, range_bytes=700, piece_bytes=7)
    found = letter_counts(pieces.select("file", F.col("content").cast("string").alias("text")), by=["file"], fold="unicode")
    text = files["long é.txt"]
    assert {r.file.rpartition("/")[2] for r in found.collect()} == {"long é.txt", "short+ %41.txt", "bad.bin", "packed.txt.gz"}
    expected = {k: n for k, n in Counter(text.decode().lower()).items() if "a" <= k <= "z"}
    for name in ("long é.txt", "packed.txt.gz"):
        assert {r.letter: r.n for r in found.where(F.col("file").endswith(name)).collect()} == expected


def test_one_file_and_missing_folders(spark, folder):
    (row,) = read_ranges(spark, os.path.join(folder, "sub/short+ %41.txt")).collect()
    assert row.file.endswith("/sub/short+ %41.txt") and row.content == b"xyz"
    with pytest.raises(Exception, match="nowhere"):
        read_ranges(spark, os.path.join(folder, "nowhere")).collect()


@pytest.mark.parametrize("block_bytes", [1, 64, 1 << 16])
def test_any_range_from_stored_totals(spark, folder, files, block_bytes, workdir):
    r = random.Random(block_bytes)
    index_path = os.path.join(workdir, "_index")
    write_range_index(spark, folder, index_path, block_bytes=block_bytes)
    asked, expected = [], {}
    for name, content in files.items():
        for _ in range(15):
            start, stop = sorted(r.sample(range(len(content) + 1), 2))
            path = f"file:{folder}/{name}"
            asked.append((path, start, stop))
            counts = Counter(chr(b).lower() for b in content[start:stop] if 65 <= b <= 90 or 97 <= b <= 122)
            expected |= {(path, start, stop, k): (n, counts.total(), n / counts.total() * 100) for k, n in counts.items()}
        asked += [asked[-1], (f"file:{folder}/{name}", 5, 5), (f"file:{folder}/{name}", 0, 10**9), ("file:/nowhere", 0, 5)]
    ranges = spark.createDataFrame(asked, "file string, start bigint, stop bigint")
    rows = range_letter_shares(spark.read.parquet(index_path), ranges).collect()
    assert {(x.file, x.start, x.stop, x.letter): (x.n, x.total, x.pct) for x in rows} == expected and len(rows) == len(expected)
    assert range_letter_shares(spark.read.parquet(index_path).limit(0), ranges).count() == 0
