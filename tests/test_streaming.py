"""Streams and batch merges: results after all input equal the batch results, also across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from charstats import letter_frequency
from charstats.streaming import (
    ChangeTable,
    distinct_line_counts,
    file_letter_shares,
    letter_shares,
    read_line_stream,
    revised_file_shares,
    start_distinct_line_counts,
    start_letter_counts_by_file,
    start_letter_shares,
    start_partials_upsert,
    start_revised_lines,
    stored_partials,
    upsert_partials,
)
from charstats.streaming.running import latest_counts

LINES_SCHEMA = "file string, offset bigint, text string"

# Made-up lines delivered in three batches; the last batch repeats two lines.
BATCHES = [
    [("f1", 0, "Hello"), ("f1", 6, "World"), ("f2", 0, None)],
    [("f2", 5, "123"), ("f3", 0, "abc"), ("f1", 12, "zz")],
    [("f3", 0, "abc"), ("f1", 0, "Hello"), ("f4", 0, "")],
]


def deliver(spark, folder, index):
    spark.createDataFrame(BATCHES[index], LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch-{index}"))


def stream_of(spark, folder):
    return read_line_stream(spark, folder, max_files_per_trigger=1, schema=LINES_SCHEMA, recursive=True)


def run(start, spark, source, table, checkpoint):
    query = start(stream_of(spark, source), table, checkpoint)
    query.awaitTermination()


def all_rows(spark, upto):
    return spark.createDataFrame([r for b in BATCHES[:upto] for r in b], LINES_SCHEMA)


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("restart", [False, True])
def test_running_shares_across_restart(spark, workdir, restart):
    source, table, ckpt = (os.path.join(workdir, x) for x in ("in", "table", "ckpt"))
    deliver(spark, source, 0)
    if restart:
        run(start_letter_shares, spark, source, table, ckpt)
        deliver(spark, source, 1)
        deliver(spark, source, 2)
        run(start_letter_shares, spark, source, table, ckpt)
    else:
        deliver(spark, source, 1)
        deliver(spark, source, 2)
        run(start_letter_shares, spark, source, table, ckpt)
    got = letter_shares(spark, table)
    cols = ["letter", "n", "total", "pct"]
    assert rows_of(got, cols) == rows_of(letter_frequency(all_rows(spark, 3)), cols)


def test_file_shares_across_restart(spark, workdir):
    source, table, ckpt = (os.path.join(workdir, x) for x in ("in", "table", "ckpt"))
    deliver(spark, source, 0)
    run(start_letter_counts_by_file, spark, source, table, ckpt)
    deliver(spark, source, 1)
    deliver(spark, source, 2)
    run(start_letter_counts_by_file, spark, source, table, ckpt)
    cols = ["file", "letter", "n", "total", "pct"]
    expected = letter_frequency(all_rows(spark, 3), by=["file"])
    assert rows_of(file_letter_shares(spark, table), cols) == rows_of(expected, cols)


def test_distinct_line_counts_ignore_redelivery(spark, workdir):
    source, table, ckpt = (os.path.join(workdir, x) for x in ("in", "table", "ckpt"))
    for i in range(3):
        deliver(spark, source, i)
    run(start_distinct_line_counts, spark, source, table, ckpt)
    distinct = all_rows(spark, 3).dropDuplicates(["file", "offset"])
    expected = letter_frequency(distinct, by=["file"], dense=True).select("file", "letter", "n", "total")
    got = distinct_line_counts(spark, table)
    cols = ["file", "letter", "n", "total"]
    assert rows_of(got, cols) == rows_of(expected, cols)
    assert got.where(F.col("file") == "f4").count() == 26
    # A second run over the same input finds nothing new.
    commits = ChangeTable(spark, table).commits()
    run(start_distinct_line_counts, spark, source, table, ckpt)
    assert ChangeTable(spark, table).commits() == commits


def test_a_batch_stores_only_what_it_changed(spark, workdir):
    source, table, ckpt = (os.path.join(workdir, x) for x in ("in", "table", "ckpt"))
    for i in range(3):
        deliver(spark, source, i)
        run(start_letter_counts_by_file, spark, source, table, ckpt)
    written = [{r["file"] for r in spark.read.parquet(os.path.join(table, c.name)).collect()} for c in ChangeTable(spark, table).commits()]
    assert written == [{"f1"}, {"f1", "f3"}, {"f1", "f3"}]


def test_a_new_checkpoint_counts_again_from_nothing(spark, workdir):
    source, table = os.path.join(workdir, "in"), os.path.join(workdir, "table")
    deliver(spark, source, 0)
    for i in range(2):
        run(start_letter_shares, spark, source, table, os.path.join(workdir, f"ckpt-{i}"))
    assert rows_of(letter_shares(spark, table), ["letter", "n"]) == rows_of(letter_frequency(all_rows(spark, 1)), ["letter", "n"])


PARTIALS_SCHEMA = "shard bigint, attempt int, letter string, n bigint, total bigint, written timestamp"


def partial(spark, shard, attempt=0, n=1):
    return spark.createDataFrame([(shard, attempt, "a", n, n, None)], PARTIALS_SCHEMA)


def test_upserts_of_several_writers_lose_nothing(spark, workdir):
    source, table = os.path.join(workdir, "in"), os.path.join(workdir, "table")
    upsert_partials(spark, table, partial(spark, 1))
    upsert_partials(spark, table, partial(spark, 2, attempt=1, n=5))
    partial(spark, 3).union(partial(spark, 2)).write.parquet(source)
    for i in range(2):
        stream = read_line_stream(spark, source)
        start_partials_upsert(stream, table, os.path.join(workdir, f"ckpt-{i}")).awaitTermination()
        assert rows_of(stored_partials(spark, table), ["shard", "attempt", "n"]) == [(1, 0, 1), (2, 1, 5), (3, 0, 1)]


def test_change_table_skips_repeats_and_interrupted_writes_and_compacts(spark, workdir):
    table = ChangeTable(spark, os.path.join(workdir, "t"))
    assert table.changes() is None
    assert table.append(spark.range(3), "one", 0)
    os.makedirs(os.path.join(workdir, "t", "v000000000001-0123456789abcdef-1-changes-0123456789ab"))
    assert not table.append(spark.range(5), "one", 0)
    assert table.append(spark.range(5), "two", 0)
    assert table.changes().count() == 8
    table.compact(lambda rows: rows.distinct())
    assert table.changes().count() == 5
    assert table.append(spark.range(7, 9), "two", 1) and not table.append(spark.range(7, 9), "two", 0)
    assert table.changes().count() == 7


# Made-up edits of lines; an older version can arrive after a newer one.
EDITS = [("f", 1, 0, "Aa"), ("f", 1, 2, "b"), ("f", 1, 1, "ccc"), ("f", 2, 0, "zz"), ("f", 2, 1, None), ("f", 3, 0, "bz"), ("g", 1, 0, "1"), ("f", 3, 0, "bz")]


@pytest.mark.parametrize("turn", [0, 3, 5])
def test_revised_lines_count_as_last_edited_in_any_order(spark, workdir, turn):
    source, table, ckpt = (os.path.join(workdir, x) for x in ("in", "table", "ckpt"))
    edits = EDITS[turn:] + EDITS[:turn]
    for i, part in enumerate((edits[:4], edits[4:])):
        spark.createDataFrame(part, "file string, line_no long, version long, text string").write.parquet(os.path.join(source, str(i)))
        start_revised_lines(read_line_stream(spark, source, recursive=True), table, ckpt).awaitTermination()
    # A batch stores one row for each file that it changed; running again without new lines stores nothing.
    commits = ChangeTable(spark, table).commits()
    for commit in commits:
        stored = [r.file for r in spark.read.parquet(os.path.join(table, commit.name)).collect()]
        assert len(set(stored)) == len(stored)
    start_revised_lines(read_line_stream(spark, source, recursive=True), table, ckpt).awaitTermination()
    assert ChangeTable(spark, table).commits() == commits
    ChangeTable(spark, table).compact(latest_counts)
    rows = revised_file_shares(spark, table).collect()
    assert len(rows) == 52
    assert {(r.file, r.letter): (r.n, r.total, r.pct) for r in rows if r.n} == {("f", "b"): (2, 3, 2 / 3 * 100), ("f", "z"): (1, 3, 1 / 3 * 100)}


def test_a_table_can_be_one_file_or_a_folder_of_files(spark, workdir):
    folder = os.path.join(workdir, "lines.parquet")
    all_rows(spark, 2).repartition(3).write.parquet(folder)
    single = next(os.path.join(folder, name) for name in sorted(os.listdir(folder)) if name.startswith("part-"))
    for path in (folder, single):
        table = os.path.join(workdir, "table" + str(len(path)))
        start_letter_shares(read_line_stream(spark, path), table, table + "-ckpt").awaitTermination()
        assert rows_of(letter_shares(spark, table), ["letter", "n"]) == rows_of(letter_frequency(spark.read.parquet(path)), ["letter", "n"])


def test_line_stream_may_start_on_an_empty_folder(spark, workdir):
    folder = os.path.join(workdir, "empty")
    os.makedirs(folder)
    stream = read_line_stream(spark, folder, schema=LINES_SCHEMA)
    assert stream.isStreaming and stream.columns == ["file", "offset", "text"]


def test_revised_lines_of_a_new_checkpoint_count_from_nothing_and_go_on_after_compaction(spark, workdir):
    source, table = os.path.join(workdir, "in"), os.path.join(workdir, "table")
    schema = "file string, line_no long, version long, text string"
    spark.createDataFrame(EDITS, schema).write.parquet(os.path.join(source, "0"))
    for ckpt in ("a", "b"):
        start_revised_lines(read_line_stream(spark, source, recursive=True), table, os.path.join(workdir, ckpt)).awaitTermination()
    ChangeTable(spark, table).compact(latest_counts, last_writer=True)
    spark.createDataFrame([("f", 1, 9, "xx"), ("f", 100, 0, "b"), ("h", 1, 0, "b")], schema).write.parquet(os.path.join(source, "1"))
    start_revised_lines(read_line_stream(spark, source, recursive=True), table, os.path.join(workdir, "b")).awaitTermination()
    rows = revised_file_shares(spark, table).collect()
    assert {(r.file, r.letter): (r.n, r.total) for r in rows if r.n} == {("f", "b"): (2, 5), ("f", "x"): (2, 5), ("f", "z"): (1, 5), ("h", "b"): (1, 1)}
