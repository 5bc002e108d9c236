"""End-to-end jobs over folders of text files made by the tests."""

import glob
import math
import os

import pytest

from charstats.functions import ALPHABET
from charstats.plans import jobs


def make_corpus(folder):
    os.makedirs(os.path.join(folder, "a"))
    with open(os.path.join(folder, "a", "one.txt"), "w") as f:
        f.write("The quick brown fox\njumps over\r\nthe lazy dog\n")
    with open(os.path.join(folder, "two.txt"), "w") as f:
        f.write("AAab\n")
    with open(os.path.join(folder, "_SUCCESS"), "w") as f:
        f.write("zzzz")
    return folder


def lines_of(out):
    found = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        found.append(open(part).read().splitlines())
    return found


@pytest.mark.parametrize("reducers", [1, 4])
def test_two_pass_report(spark, workdir, reducers):
    corpus = make_corpus(os.path.join(workdir, "in"))
    out = os.path.join(workdir, "out")
    rows = jobs.two_pass_share_report(spark, corpus, out, reducers).collect()
    total = sum(r["n"] for r in rows)
    assert total == 35 + 4
    files = lines_of(out)
    assert 1 <= len(files) <= reducers
    letters = [line.split("\t")[0] for lines in files for line in lines]
    assert sorted(letters) == list(ALPHABET)
    assert all(lines == sorted(lines) for lines in files)
    # Nothing is left beside the output.
    assert sorted(os.listdir(workdir)) == ["in", "out"]


def test_jobs_fail_before_work_when_output_exists(spark, workdir):
    corpus = make_corpus(os.path.join(workdir, "in"))
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    for run in (
        lambda: jobs.two_pass_share_report(spark, corpus, out),
        lambda: jobs.split_partials_share_report(spark, corpus, out, dense=True),
        lambda: jobs.rdd_share_outputs(spark, corpus, out, out=lambda _: None),
    ):
        with pytest.raises(FileExistsError):
            run()


def test_partials_reports(spark, workdir):
    corpus = make_corpus(os.path.join(workdir, "in"))
    dense = {r["letter"]: r for r in jobs.split_partials_share_report(spark, corpus, os.path.join(workdir, "d"), dense=True).collect()}
    two = {r["letter"]: r for r in jobs.two_pass_share_report(spark, corpus, os.path.join(workdir, "t")).collect()}
    assert len(dense) == 26
    for letter, row in two.items():
        assert dense[letter]["pct"] == row["pct"] and dense[letter]["line"] == row["line"]
    sparse = {r["letter"]: r for r in jobs.split_partials_share_report(spark, corpus, os.path.join(workdir, "s")).collect()}
    # 'a' occurs in both files, 't' only in one: its share uses only that file's total.
    assert sparse["a"]["total"] == 39 and sparse["t"]["total"] == 35


def test_dense_partials_of_letter_free_input_are_nan(spark, workdir):
    folder = os.path.join(workdir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "digits.txt"), "w") as f:
        f.write("123\n")
    rows = jobs.split_partials_share_report(spark, folder, os.path.join(workdir, "out"), dense=True).collect()
    assert len(rows) == 26 and all(math.isnan(r["pct"]) and r["line"].endswith("\tNaN%") for r in rows)


def test_tuple_and_console_outputs(spark, workdir):
    corpus = make_corpus(os.path.join(workdir, "in"))
    printed = []
    out = os.path.join(workdir, "out")
    rows = jobs.rdd_share_outputs(spark, corpus, out, out=printed.append).collect()
    assert sorted(line for lines in lines_of(out) for line in lines) == sorted(r["tuple_line"] for r in rows)
    assert printed == sorted(r["console_line"] for r in rows)


def test_whole_file_and_byte_reports_print_26_lines(spark, workdir):
    corpus = make_corpus(os.path.join(workdir, "in"))
    printed = []
    rows = jobs.whole_file_counts_report(spark, corpus, out=printed.append).collect()
    assert len(rows) == 26 and [p[0] for p in printed] == list(ALPHABET)
    printed.clear()
    rows = jobs.byte_scan_share_report(spark, corpus, out=printed.append).collect()
    assert {r["letter"]: r["n"] for r in rows}["a"] == 4
    assert printed[0] == "a: " + format(4 / 39 * 100, ".6f") + " %"


@pytest.mark.parametrize(
    "args, folder",
    [
        (["two-pass", "{in}", "{out}", "--reducers", "2"], True),
        (["partials", "{in}", "{out}", "--dense"], True),
        (["partials", "{in}", "{out}"], True),
        (["tuples", "{in}", "{out}"], True),
        (["whole-files", "{in}"], False),
        (["bytes", "{in}"], False),
    ],
)
def test_command_line(spark, workdir, capsys, args, folder):
    from charstats import cli

    corpus = make_corpus(os.path.join(workdir, "in"))
    out = os.path.join(workdir, "out")
    cli.main([a.replace("{in}", corpus).replace("{out}", out) for a in args])
    if folder:
        assert 1 <= len(lines_of(out)) <= 2
    else:
        printed = capsys.readouterr().out.splitlines()
        assert [line[0] for line in printed[-26:]] == list(ALPHABET)
